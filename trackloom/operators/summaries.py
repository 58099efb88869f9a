"""Summary statistics for numeric columns. Null, NaN and infinite values are excluded per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.scalars import is_finite, quoted
from trackloom.operators.ordering import range_partition_and_sort
from trackloom.session import create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_SUMMARY_AGGREGATES = (
    "count(value) AS value_count",
    "avg(value) AS mean",
    "stddev_samp(value) AS stddev",
    "min(value) AS minimum",
    "max(value) AS maximum",
)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact, linearly interpolated quartiles per column."""
    values_df = _unpivot(df, columns)
    stats_df = values_df.groupBy("column_no").agg(*map(F.expr, _SUMMARY_AGGREGATES))
    return _format_summary(
        stats_df.join(_compute_exact_quartiles(values_df), "column_no"), columns
    )


def describe_approx(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Approximate `describe` in a single scan without sorting. Quartile rank error is at most `n / accuracy`."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    percentile_expr = (
        f"percentile_approx(value, array({probabilities}), {accuracy}) AS quartiles"
    )
    summary_df = (
        _unpivot(df, columns)
        .groupBy("column_no")
        .agg(*map(F.expr, (*_SUMMARY_AGGREGATES, percentile_expr)))
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return _format_summary(summary_df.selectExpr("*", *quartile_exprs), columns)


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.selectExpr(
        f"posexplode(array({values_sql})) AS (column_no, value)"
    ).filter(is_finite("value"))


def _compute_exact_quartiles(values_df: DataFrame) -> DataFrame:
    """Compute exact quartiles from a sorted frequency table.

    Spark's `percentile` holds all distinct values of a column in one task. This range-partitions them
    instead and computes a running count only over the partitions that contain a target rank.
    """
    frequencies = range_partition_and_sort(
        values_df.groupBy("column_no", "value").count(), ["column_no", "value"]
    )
    rank_predicates = {
        f"{name}_{rounding}": f"{rounding}({probability}D * (n - 1)) BETWEEN start AND start + count - 1"
        for name, probability in QUARTILES.items()
        for rounding in ("floor", "ceil")
    }
    target_partitions = (
        frequencies.groupBy("column_no", "_slice")
        .agg(F.expr("sum(count) AS count"))
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY column_no) AS n",
            "sum(count) OVER (PARTITION BY column_no ORDER BY _slice) - count AS start",
        )
        .filter(" OR ".join(rank_predicates.values()))
        .selectExpr("column_no", "_slice", "n", "start AS slice_start")
    )
    start_expr = "slice_start + sum(count) OVER (PARTITION BY column_no, _slice ORDER BY value) - count AS start"
    # Safe to broadcast: there are at most six target partitions per column.
    quartile_bounds = (
        frequencies.join(F.broadcast(target_partitions), ["column_no", "_slice"])
        .selectExpr("*", start_expr)
        .groupBy("column_no", "n")
        .agg(
            *(
                F.expr(f"max(value) FILTER (WHERE {predicate}) AS {name}")
                for name, predicate in rank_predicates.items()
            )
        )
    )
    interpolation_exprs = [
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({probability}D * (n - 1) % 1) AS {name}"
        for name, probability in QUARTILES.items()
    ]
    return quartile_bounds.selectExpr("column_no", *interpolation_exprs)


def _format_summary(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label each summary row with its column name, adding rows for columns with no finite values."""
    names_df = create_small_dataframe(
        summary_df.sparkSession,
        list(enumerate(columns)),
        "column_no int, column_name string",
    )
    return names_df.join(F.broadcast(summary_df), "column_no", "left").selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "mean",
        "stddev",
        "minimum",
        *QUARTILES,
        "maximum",
    )
