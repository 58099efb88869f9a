"""Load corpus tables from a data directory and define the train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.sources.tables import resolve_table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def held_out() -> Column:
    """Return a column that is true for the 20% of ids held out from training, and for null ids."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)").alias("held_out")
