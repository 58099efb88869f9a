"""Call a lookup service in batches and classify the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackloom.functions.scalars import quoted
from trackloom.operators.keyed import last_per_key
from trackloom.operators.ordering import collect_batches
from trackloom.session import checkpoint

IDS_PER_CALL = 50
MAX_ATTEMPTS = 3
_IDS_PER_CHUNK = 10_000
_RESULT_SCHEMA = pa.schema(
    {
        "id": "string",
        "batch_no": "int64",
        "attempts": "int32",
        "record": "string",
        "error": "string",
    }
)


class LookupRequest(NamedTuple):
    """A single request to the service. `attempt` is 1-based."""

    batch_no: int
    attempt: int
    ids: list[str]


class LookupFailure(NamedTuple):
    """The error a service returns instead of records when it rejects a request."""

    error: str


LookupService = Callable[[LookupRequest], Sequence[str | None] | LookupFailure]


def batched_lookup(
    ids_df: DataFrame,
    id_column: str,
    service: LookupService,
    batch_size: int = IDS_PER_CALL,
    max_attempts: int = MAX_ATTEMPTS,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Look up the distinct non-null ids and return `(id, batch_no, attempts, record, error)`.

    `service` runs on the executors. It returns one record per id (None if unknown) or a `LookupFailure`.
    Failures and I/O errors are retried. A batch that exhausts its attempts is returned with its error
    and does not affect other batches. `service` is responsible for authentication and retry backoff.
    Each task requests its ids in ascending order, so a service backed by sorted storage can read it in one pass.

    The results are checkpointed, so reading them never calls the service again. Batches are only
    replayed if their task is lost while running.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be positive")

    def fetch_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_size = max(1, _IDS_PER_CHUNK // batch_size)
        for chunk in chunks:
            for start in range(0, chunk.num_rows, slice_size):
                batch_nos, id_lists = (
                    column.to_numpy(zero_copy_only=False)
                    for column in chunk.slice(start, slice_size)
                )
                rows = [
                    row
                    for batch_no, ids in zip(batch_nos.tolist(), id_lists, strict=True)
                    for row in _fetch_with_retries(
                        service, batch_no, list(ids), max_attempts
                    )
                ]
                columns = [
                    pa.array(column, from_pandas=True)
                    for column in zip(*rows, strict=True)
                ]
                yield pa.record_batch(columns, _RESULT_SCHEMA.names).cast(
                    _RESULT_SCHEMA
                )

    batches_df = collect_batches(
        ids_df.select(id_column).dropna().distinct(), [id_column], id_column, batch_size
    )
    requests_df = batches_df.repartition(
        parallel_calls or ids_df.sparkSession.sparkContext.defaultParallelism,
        "batch_no",
    )
    results_df = requests_df.sortWithinPartitions("batch_no").mapInArrow(
        fetch_partition, from_arrow_schema(_RESULT_SCHEMA)
    )
    return checkpoint(results_df.withColumnRenamed("id", id_column))


def _fetch_with_retries(
    service: LookupService, batch_no: int, ids: list[str], max_attempts: int
) -> list[tuple]:
    for attempt in range(1, max_attempts + 1):
        try:
            response = service(LookupRequest(batch_no, attempt, ids))
        except OSError as exc:
            response = LookupFailure(type(exc).__name__)
        if not isinstance(response, LookupFailure):
            return [
                (
                    id_,
                    batch_no,
                    attempt,
                    record,
                    "not_found" if record is None else None,
                )
                for id_, record in zip(ids, response, strict=True)
            ]
    return [(id_, batch_no, max_attempts, None, response.error) for id_ in ids]


def to_lookup_responses(
    results_df: DataFrame, id_column: str, endpoint: str, fetched_at: datetime
) -> DataFrame:
    """Convert `batched_lookup` results whose records are JSON documents into `lookup_responses` rows.

    Each attempt produces one row. Failed attempts have a null status and body.
    Response ids are offset by `fetched_at` in microseconds, so ids from later runs sort after earlier ones.
    """
    entry_expr = f"struct({quoted(id_column)} AS id, coalesce(record, 'null') AS json)"
    batches_df = results_df.groupBy("batch_no", "attempts").agg(
        F.expr(f"sort_array(collect_list({entry_expr})) AS rows"),
        F.expr("every(error IS NULL OR error = 'not_found') AS answered"),
    )
    prefix, suffix = (
        ("[", "]") if endpoint == "audio_features" else (f'{{"{endpoint}":[', "]}")
    )
    attempts_df = batches_df.withColumn(
        "attempt", F.expr("explode(sequence(1, attempts))")
    )
    base_id = F.unix_micros(F.lit(fetched_at))
    succeeded = F.expr("answered AND attempt = attempts")
    return attempts_df.select(
        (base_id + F.expr(f"batch_no * {MAX_ATTEMPTS} + attempt")).alias("response_id"),
        (base_id + F.col("batch_no")).alias("batch_id"),
        "attempt",
        F.lit(endpoint).alias("endpoint"),
        F.col("rows.id").alias("requested_ids"),
        F.lit(fetched_at).alias("fetched_at"),
        F.when(succeeded, 200).alias("http_status"),
        F.when(
            succeeded,
            F.concat(F.lit(prefix), F.array_join("rows.json", ","), F.lit(suffix)),
        ).alias("body"),
    )


def classify_lookup_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Classify each requested id as `found`, `not_found` or `failed`, based on its batch's last attempt."""
    attempts_df = parsed_df.selectExpr(
        "batch_id",
        "attempt",
        "response_id",
        "endpoint",
        "http_status",
        "requested_ids",
        "entries.id AS answered_ids",
    )
    outcome = """CASE
        WHEN answered_ids IS NULL THEN 'failed'
        WHEN array_contains(answered_ids, requested_id) THEN 'found'
        ELSE 'not_found'
    END AS outcome"""
    return (
        last_per_key(attempts_df, ["batch_id"], ["attempt", "response_id"])
        .selectExpr("*", "posexplode(requested_ids) AS (position, requested_id)")
        .selectExpr(
            "batch_id",
            "position + 1 AS id_position",
            "endpoint",
            "requested_id",
            "attempt",
            "http_status",
            outcome,
        )
    )
