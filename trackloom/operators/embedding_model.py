"""The fitted model for an embedding bundle, used to embed new listings without refitting."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from trackloom.functions import vectors
from trackloom.functions.scalars import collection_literal, rescale
from trackloom.operators.kmeans import with_nearest_centre
from trackloom.operators.pca import PrincipalAxes
from trackloom.operators.scaling import Scaler
from trackloom.schemas import AUDIO_FEATURES, EMBEDDING_COMPONENTS
from trackloom.session import run_concurrently, create_small_dataframe

BUNDLE_COLUMNS = ("src_pos AS unique_id", "cluster", "year_encoded", "embedding")


class EmbeddingModel(NamedTuple):
    """The fitted audio feature scaler, sorted catalog years, principal axes and cluster centres."""

    scaler: Scaler
    years: list[int]
    axes: PrincipalAxes
    centres: np.ndarray

    def embed(self, listings: DataFrame) -> DataFrame:
        """Transform raw listings with no missing values into bundle rows.

        `year_encoded` is the scaled count of earlier catalog years, so it can exceed 1.
        """
        year_rank_expr = f"size(filter({collection_literal(self.years, 'array<int>')}, known -> known < year))"
        with_year = listings.selectExpr(
            "*",
            f"{rescale(year_rank_expr, 0, max(len(self.years) - 1, 0))} AS year_encoded",
        )
        clustered = with_nearest_centre(
            self.scaler.transform(with_year),
            vectors.columns(AUDIO_FEATURES),
            self.centres,
        )
        return with_pca_embedding(clustered, self.axes).selectExpr(*BUNDLE_COLUMNS)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model as four small Parquet tables in a new directory."""
        tables = {
            "audio_scaling": self.scaler.to_frame(spark),
            "years": create_small_dataframe(
                spark, [(year,) for year in self.years], "year int"
            ),
            "principal_axes": self.axes.to_frame(spark),
            "centres": create_small_dataframe(
                spark,
                list(enumerate(self.centres)),
                "cluster int, centre array<double>",
            ),
        }
        run_concurrently(
            spark,
            *(
                lambda name=name: tables[name].write.parquet(f"{path}/{name}")
                for name in tables
            ),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> EmbeddingModel:
        """Load a model saved by `write`."""
        fields = run_concurrently(
            spark,
            lambda: Scaler.from_frame(spark.read.parquet(f"{path}/audio_scaling")),
            lambda: sorted(
                row.year for row in spark.read.parquet(f"{path}/years").collect()
            ),
            lambda: PrincipalAxes.from_frame(
                spark.read.parquet(f"{path}/principal_axes")
            ),
            lambda: np.array(
                [
                    row.centre
                    for row in sorted(spark.read.parquet(f"{path}/centres").collect())
                ]
            ),
        )
        return cls(*fields)


def with_pca_embedding(df: DataFrame, axes: PrincipalAxes) -> DataFrame:
    """Add `embedding`: the top principal components, then the scaled year. Rows must have no missing features."""
    projected = axes.project(df, "components", EMBEDDING_COMPONENTS)
    return projected.selectExpr(
        "* EXCEPT (components)", "concat(components, array(year_encoded)) AS embedding"
    )
