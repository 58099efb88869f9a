"""Helpers that control where and how often expensive expressions are evaluated."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.functions.vectors import Vector
from trackloom.session import estimated_bytes

# Spark does not create file splits below this size, so small inputs leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_REPARTITION_BYTES = 256 << 20


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    With `withColumn`, the optimizer inlines a parsing expression into every downstream filter on its result.
    It does not inline through a generator, so the columns are produced by a single-row generator.
    """
    row_struct = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row_struct)))


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small, highly compressed input to parallelise expensive work. Large inputs are unchanged."""
    if df.isStreaming:
        return df
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= min(
        num_cores * _MIN_SPLIT_BYTES, _MAX_REPARTITION_BYTES
    ):
        return df
    return df.repartition(num_partitions, *keys)


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], vector: Vector
) -> Column:
    """Apply a NumPy `func` to a matrix of rows and return its output as an array column. Nulls are passed as NaN.

    Intended for matrix multiplication. The equivalent Spark expressions generate a method too large for
    the JVM to JIT-compile, and run many times slower than an Arrow UDF.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        result = func(
            np.vstack([column.to_numpy(zero_copy_only=False) for column in columns]).T
        )
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.astype(np.float64).ravel())

    return F.arrow_udf(apply, "array<double>")(
        *(F.expr(f"double({component})") for component in vector)
    )
