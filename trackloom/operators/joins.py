"""Join helpers for skewed keys and for matching a small batch against a large table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from trackloom.functions.scalars import collection_literal, quoted
from trackloom.session import estimated_bytes

ROWS_PER_TASK = 500_000
_KEY_BUCKETS = 16_384
_MAX_SALTS = 1_024
_MAX_PUSHDOWN_KEYS = 256


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a fact table whose join key may be skewed to a dimension table with few rows per key.

    If either side is under the session's broadcast threshold, this is a regular join. Otherwise fact
    rows are counted per hash bucket, rows in skewed buckets are salted, and the matching dimension
    rows are replicated once per salt. Unlike AQE skew handling, this also works when the dimension
    comes directly from an aggregation on the join key. `how` is inner, left, left_semi or left_anti.

    Counting rescans the join key of `fact_df`, so it should be stored or checkpointed rather than another join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    salts = (
        [1]
        if _is_broadcastable(dim_df) or _is_broadcastable(fact_df)
        else _compute_salts_per_bucket(fact_df, key, rows_per_task)
    )
    if max(salts) == 1:
        return fact_df.join(dim_df, key, how)
    salt_count = (
        f"{collection_literal(salts, 'array<int>')}[{_hash_bucket_expr(fact_df, key)}]"
    )
    salted_df = fact_df.selectExpr(
        "*", f"int(pmod(xxhash64(*), {salt_count})) AS _salt"
    )
    replicated_df = dim_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def _hash_bucket_expr(fact_df: DataFrame, key: str) -> str:
    """Return SQL for the key's hash bucket. Hashes are type-dependent, so both sides cast to the fact key's type."""
    return f"pmod(hash(try_cast({quoted(key)} AS {dict(fact_df.dtypes)[key]})), {_KEY_BUCKETS})"


def _compute_salts_per_bucket(
    fact_df: DataFrame, key: str, rows_per_task: int
) -> list[int]:
    counts = dict(
        fact_df.selectExpr(f"{_hash_bucket_expr(fact_df, key)} AS bucket")
        .groupBy("bucket")
        .count()
        .collect()
    )
    rows_per_salt = max(rows_per_task, sum(counts.values()) / _MAX_SALTS)
    return [
        math.ceil(counts.get(bucket, 1) / rows_per_salt)
        for bucket in range(_KEY_BUCKETS)
    ]


def filter_by_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` appears in `batch_df`.

    A small key set is pushed down to the scan as a predicate, which skips most of a table sorted by that key.
    """
    keys_df = batch_df.select(key).distinct()
    key_values = [row[0] for row in keys_df.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        return df.join(keys_df, key, "left_semi")
    return df.filter(df[key].isin(key_values))
