"""Principal component analysis (PCA) with mean centring, no whitening and deterministic signs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from trackloom.functions import vectors
from trackloom.kernels.linear import ordered_product
from trackloom.operators.blocks import RowBlocks, sum_batches
from trackloom.operators.evaluation import apply_matrix_udf
from trackloom.session import create_small_dataframe

_AXES_SCHEMA = """
    component int, variance double, ratio double, cumulative_ratio double, loadings array<double>,
    input_names array<string>, means array<double>, fitted_rows bigint"""


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model.

    Each row of `axes` is a unit vector whose largest absolute loading has a positive sign. Axes are
    ordered by descending sample variance.
    """

    columns: Sequence[str]
    rows: int
    means: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> PrincipalAxes:
        """Fit on finite-valued columns in one scan. Only the second-moment matrix is collected to the driver."""
        points = df.selectExpr(
            *(f"double({name})" for name in vectors.columns(columns))
        )
        # Shift by the first row to avoid catastrophic cancellation when the mean is large.
        origin = np.array(points.first() or [0.0] * len(columns))
        moments = sum_batches(
            points,
            lambda batch: _compute_moments(np.column_stack(batch.columns) - origin),
        )
        return cls._from_moments(columns, origin, moments)

    @classmethod
    def fit_blocks(cls, blocks: RowBlocks, columns: Sequence[str]) -> PrincipalAxes:
        """Fit on already cached row blocks. Unlike `fit`, the result is bitwise reproducible."""
        origin = blocks.total(lambda block: block.points.sum(axis=0)) / max(
            blocks.rows, 1
        )
        return cls._from_moments(
            columns,
            origin,
            blocks.total(lambda block: _compute_moments(block.points - origin)),
        )

    @classmethod
    def _from_moments(
        cls, columns: Sequence[str], origin: np.ndarray, moments: np.ndarray
    ) -> PrincipalAxes:
        width = len(columns)
        if not moments.any():
            return cls(columns, 0, np.zeros(width), np.eye(width), np.zeros(width))
        sums = moments.reshape(width + 1, width + 1)
        row_count = int(sums[0, 0])
        offset = sums[0, 1:] / sums[0, 0]
        variances, axes = np.linalg.eigh(
            (sums[1:, 1:] - row_count * np.outer(offset, offset))
            / max(row_count - 1, 1)
        )
        axes = axes.T[::-1]
        signs = np.sign(axes[np.arange(width), np.abs(axes).argmax(axis=1)])
        return cls(
            columns,
            row_count,
            origin + offset,
            axes * signs[:, None],
            np.maximum(variances[::-1], 0),
        )

    def project(
        self, df: DataFrame, output_column: str, num_components: int | None = None
    ) -> DataFrame:
        """Add an array column with each row's projection onto the first `num_components` axes (default: all)."""
        means = self.means
        axes = self.axes[:num_components].T
        projection = apply_matrix_udf(
            lambda points: ordered_product(points - means, axes),
            vectors.columns(self.columns),
        )
        return df.withColumn(output_column, projection)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per component, with its individual and cumulative explained variance ratios."""
        cum_variance = np.cumsum(self.variances)
        rows = []
        for component, (variance, axis) in enumerate(
            zip(self.variances, self.axes, strict=True)
        ):
            ratios = (
                (
                    variance / cum_variance[-1],
                    cum_variance[component] / cum_variance[-1],
                )
                if cum_variance[-1]
                else (None, None)
            )
            rows.append(
                (
                    component,
                    variance,
                    *ratios,
                    axis,
                    list(self.columns),
                    self.means,
                    self.rows,
                )
            )
        return create_small_dataframe(spark, rows, _AXES_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame) -> PrincipalAxes:
        """Load a model from the output of `to_frame`."""
        rows = sorted(df.collect(), key=lambda row: row.component)
        axes = np.array([row.loadings for row in rows])
        variances = np.array([row.variance for row in rows])
        return cls(
            rows[0].input_names,
            rows[0].fitted_rows,
            np.array(rows[0].means),
            axes,
            variances,
        )


def _compute_moments(points: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums of `points` as one flattened matrix."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return (augmented.T @ augmented).ravel()
