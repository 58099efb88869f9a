"""Read a landing directory as a stream and run checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trackloom.schemas import TABLE_SCHEMAS
from trackloom.session import setting, transient
from trackloom.sources.folders import Folder


class TriggerSettings(NamedTuple):
    """Maximum files per micro-batch and an optional trigger interval.

    With an `interval`, such as "1 minute", the stream runs until it is stopped.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerSettings()

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    trigger_settings: TriggerSettings,
) -> DataFrame:
    """Read a table's landing directory as a stream. The directory may be empty and is created if missing."""
    Folder(spark, f"{landing_dir}/{table_name}").create()
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", trigger_settings.files_per_batch
    )
    return reader.parquet(f"{landing_dir}/{table_name}")


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    checkpoint_name: str,
    trigger_settings: TriggerSettings,
) -> None:
    """Start a stream from its checkpoint, call `process_batch` with each micro-batch and its id, and await termination.

    Intermediate tables are removed after each micro-batch. Duplicates can arrive at any time, so deduplication
    state is never evicted. It is stored on disk in RocksDB.
    """
    spark = stream_df.sparkSession

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with transient(spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
    trigger_kwargs = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    with setting(
        spark,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_STATE_STORE_PROVIDER,
    ):
        query = (
            writer.option(
                "checkpointLocation", f"{output_dir}/checkpoints/{checkpoint_name}"
            )
            .trigger(**trigger_kwargs)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
