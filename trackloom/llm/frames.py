"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_hash_join(
    df: DataFrame, build_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join `df` to a narrow table that grows with the corpus and has few rows per key.

    The build side is hashed per partition, which avoids broadcasting it or sorting the wide rows of `df`.
    """
    return df.join(hide_partitioning(build_df).hint("shuffle_hash"), on, how)


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to hide partitioning from an upstream aggregation or join.

    Adaptive query execution splits a skewed join key across tasks only if both sides come directly from a shuffle.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def row_key() -> Column:
    """Build a document join key that also works when `doc_id` is null or is shared by different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("checksum"))


def flatten_row_struct(df: DataFrame, **added: Column) -> DataFrame:
    """Flatten the `row` struct and append the `added` columns, which replace fields of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in added.items()),
    )


def uniform(*columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that sampling is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
