"""Exact-size random sampling.

Sampling uses a seeded hash of each row's unique id, so results depend only on the data and the seed,
not on row order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.scalars import quoted, seeded_hash
from trackloom.operators.joins import lookup_join
from trackloom.operators.ordering import with_position
from trackloom.schemas import DEFAULT_SEED
from trackloom.session import checkpoint, measured

_BUCKET_SHIFT = 63 - 12


def sample_fraction(
    df: DataFrame, id_column: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `round(fraction * n)` rows without replacement, taking those with the smallest hashes.

    A 4,096-bucket histogram of the hashes locates the cutoff, and only the bucket containing it is sorted.
    The full table is filtered but never shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    hashed_df = df.selectExpr("*", f"{seeded_hash(quoted(id_column), seed)} AS _key")
    bucket_expr = f"shiftright(_key, {_BUCKET_SHIFT})"
    histogram = sorted(hashed_df.groupBy(F.expr(bucket_expr)).count().collect())
    remaining = round(fraction * sum(count for _, count in histogram))
    for bucket, count in histogram:
        if remaining < count:
            boundary_df = checkpoint(hashed_df.filter(f"{bucket_expr} = {bucket}"))
            ranked_df = with_position(boundary_df, ["_key", id_column], "_place")
            selected_df = ranked_df.filter(f"_place < {remaining}").drop("_place")
            return (
                hashed_df.filter(f"{bucket_expr} < {bucket}")
                .unionByName(selected_df)
                .drop("_key")
            )
        remaining -= count
    return df


def sample_per_group(
    df: DataFrame,
    group_column: str,
    id_column: str,
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `sample_size` rows per non-null group, or all rows of smaller groups, and add `group_size`.

    Hashes are bucketed by bit length, so each bucket holds about as many rows as all lower buckets
    combined. Keeping the fewest buckets that cover `sample_size` leaves at most about twice that many
    rows to rank, regardless of group size.
    """
    group_key = quoted(group_column)
    hashed_df = df.filter(f"{group_key} IS NOT NULL").selectExpr(
        "*", f"{seeded_hash(quoted(id_column), seed)} AS _key"
    )
    bucketed_df = hashed_df.selectExpr("*", "int(log2(_key + 1D)) AS _level")
    running_count_expr = (
        f"sum(count) OVER (PARTITION BY {group_key} ORDER BY _level) AS reached"
    )
    cutoffs = (
        bucketed_df.groupBy(group_column, "_level")
        .count()
        .selectExpr("*", running_count_expr)
        .groupBy(group_column)
        .agg(
            F.expr("sum(count) AS group_size"),
            F.expr(
                f"max(_level) FILTER (WHERE reached - count < {sample_size}) AS _last_level"
            ),
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY {group_key} ORDER BY _key, {quoted(id_column)}) AS _place"
    candidates = lookup_join(bucketed_df, measured(cutoffs), group_column).filter(
        "_level <= _last_level"
    )
    return (
        candidates.selectExpr("*", rank_expr)
        .filter(f"_place <= {sample_size}")
        .select(*df.columns, "group_size")
    )


def sample_with_replacement(
    df: DataFrame, id_column: str, num_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `num_draws` rows uniformly with replacement, numbered by `draw_id`. Empty input returns no rows."""
    positions = with_position(df.select(id_column), [id_column], "_position")
    draws = df.sparkSession.range(num_draws).selectExpr(
        "id AS draw_id",
        f"pmod({seeded_hash('id', seed)}, {max(positions.count(), 1)}) AS _position",
    )
    sampled_ids = measured(positions.join(draws, "_position").drop("_position"))
    return df.join(sampled_ids, id_column).select("draw_id", *df.columns)
