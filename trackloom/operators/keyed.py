"""Per-key deduplication, top-N selection and upserts.

Rows are reduced map-side before the shuffle, so even for a hot key each task shuffles no more
rows than the per-key limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.scalars import quoted

_SALTS = 1_024


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    agg_expr = F.expr(
        f"{agg_func}(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _chosen"
    )
    output_columns = [
        quoted(name) if name in keys else f"_chosen.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(agg_expr).selectExpr(*output_columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the `order_by` expressions. Null keys form one group."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the `order_by` expressions with nulls first."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each value of the `keys` expressions, with a 1-based `rank`.

    Spark applies the limit before the shuffle only up to `windowGroupLimitThreshold`. For larger limits,
    rows are first pre-filtered within salted partitions of each key.
    """

    def rank_and_limit(input_df: DataFrame, *partition_by: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}) AS rank"
        return input_df.selectExpr("*", rank_expr).filter(f"rank <= {limit}")

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, *keys, f"pmod(xxhash64(*), {_SALTS})").drop("rank")
    return rank_and_limit(df, *keys)


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert `updates_df`, replacing rows with matching keys. Both sides must have unique, non-null keys."""
    return (
        target_df.join(updates_df, list(keys), "left_anti")
        .unionByName(updates_df)
        .select(target_df.columns)
    )
