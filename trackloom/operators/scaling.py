"""Column scaling. Scalers are fitted on finite values only, preserve nulls and map constant columns to 0."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions.scalars import finite_or_null, quoted, rescale
from trackloom.session import create_small_dataframe


class ScaleParams(NamedTuple):
    """Parameters for scaling a column as `(x - origin) / unit`."""

    origin: float = 0.0
    unit: float = 0.0


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler with per-column scaling parameters."""

    scales: Mapping[str, ScaleParams]

    def transform(self, frame: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values, without clipping to the fitted range."""
        scaled_exprs = {
            name: rescale(f"double({quoted(name)})", *params)
            for name, params in self.scales.items()
        }
        return _replace(frame, scaled_exprs)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per column."""
        rows = [(name, *params) for name, params in self.scales.items()]
        return create_small_dataframe(
            spark, rows, "column_name string, origin double, unit double"
        )

    @classmethod
    def from_frame(cls, params_df: DataFrame) -> Scaler:
        """Load a scaler from the output of `to_frame`."""
        return cls(
            {
                row.column_name: ScaleParams(row.origin, row.unit)
                for row in params_df.collect()
            }
        )


def nullify_non_finite(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the floating-point columns among `columns`."""
    dtypes = dict(frame.dtypes)
    return _replace(
        frame,
        {
            name: finite_or_null(quoted(name))
            for name in columns
            if dtypes[name] in ("float", "double")
        },
    )


def fit_min_max(frame: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a min-max scaler that maps each column to [0, 1]."""
    stats = _compute_column_stats(frame, columns, ("min", "max"))
    return Scaler(
        {
            name: ScaleParams() if low == high else ScaleParams(low, high - low)
            for name, (low, high) in stats.items()
        }
    )


def fit_standard(frame: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a standard (z-score) scaler using the population standard deviation."""
    stats = _compute_column_stats(frame, columns, ("min", "max", "avg", "stddev_pop"))
    return Scaler(
        {
            name: ScaleParams() if low == high else ScaleParams(*moments)
            for name, (low, high, *moments) in stats.items()
        }
    )


def _compute_column_stats(
    frame: DataFrame, columns: Sequence[str], aggregates: Sequence[str]
) -> dict[str, tuple]:
    """Compute the aggregates over each column's finite values in a single scan."""
    agg_exprs = [
        f"double({aggregate}({quoted(name)}))"
        for name in columns
        for aggregate in aggregates
    ]
    stats_row = nullify_non_finite(frame, columns).selectExpr(*agg_exprs).first()
    return dict(zip(columns, batched(stats_row, len(aggregates)), strict=True))


def _replace(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
