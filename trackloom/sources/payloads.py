"""Upsert payloads for a remote database: `{"payload": [record, ...]}`, one per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.operators.ordering import collect_batches, with_position
from trackloom.sources.versions import publish

PAYLOAD_ROWS = 50


def to_payloads(df: DataFrame, key: str, batch_size: int = PAYLOAD_ROWS) -> DataFrame:
    """Batch rows in order of the unique `key` and serialise each batch as JSON with explicit nulls."""
    return _batch_records(df, key, batch_size).select(
        "batch_no",
        F.size("items").alias("row_count"),
        F.element_at("items", 1)[key].alias(f"first_{key}"),
        F.element_at("items", -1)[key].alias(f"last_{key}"),
        _payload_json_column(),
    )


def to_keyed_payloads(
    df: DataFrame, key: str, batch_size: int = PAYLOAD_ROWS
) -> DataFrame:
    """Return the same batches as `to_payloads`, with columns `(batch_no, ids, payload)`."""
    return _batch_records(df, key, batch_size).select(
        "batch_no", F.col("items")[key].alias("ids"), _payload_json_column()
    )


def to_grouped_payloads(df: DataFrame, group_col: str, key: str) -> DataFrame:
    """Return `(batch_no, <group_col>, ids, payload)` with one payload per group.

    Batches are numbered in `group_col` order and their records are sorted by `key`. Groups must be small.
    """
    items = F.sort_array(
        F.collect_list(F.struct(key, F.struct(*df.columns).alias("record")))
    )["record"]
    batches = with_position(
        df.groupBy(group_col).agg(items.alias("items")), [group_col], "batch_no"
    )
    return batches.select(
        "batch_no", group_col, F.col("items")[key].alias("ids"), _payload_json_column()
    )


def _batch_records(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    return collect_batches(
        df.select(key, F.struct("*").alias("record")), [key], "record", batch_size
    )


def _payload_json_column() -> Column:
    return F.to_json(
        F.expr("struct(items AS payload)"), {"ignoreNullFields": "false"}
    ).alias("payload")


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Publish payloads as JSON lines, skipping the write if there are none."""
    if not payloads.isEmpty():
        publish(
            payloads.sparkSession, payloads.select("payload").write.format("text"), path
        )
