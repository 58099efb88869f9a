"""Operators that need a global row order, implemented without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloom.functions.scalars import collection_literal, quoted
from trackloom.session import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1}"
_HEAD_ROWS = 1_000


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into similarly sized range partitions, adding the partition id `_slice` and 0-based index `_row`.

    Spark samples the data to choose partition boundaries, so the result is checkpointed to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS _row"
        )
    )


def with_position(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Add a consecutive, 0-based row number. Ties in the `order_by` columns are broken arbitrarily.

    The row number is the index within the partition plus the sizes of all preceding partitions. Only
    one row count per partition is collected to the driver.
    """
    partitioned_df = range_partition_and_sort(df, order_by)
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ),
    ]
    position_expr = f"{collection_literal(offsets, 'array<bigint>')}[_slice] + _row AS {quoted(output_column)}"
    return partitioned_df.selectExpr("* EXCEPT (_slice, _row)", position_expr)


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's `value_column` per key as `output_column`, or null for a key's first row.

    Equivalent to `lag` over a window, but the rows of one key can span multiple partitions.
    """
    numbered_df = with_position(df, [key, *order_by], "_position")
    lagged_df = numbered_df.selectExpr(
        quoted(key),
        "_position + 1 AS _position",
        f"{quoted(value_column)} AS {quoted(output_column)}",
    )
    return numbered_df.join(lagged_df, ["_position", key], "left").select(
        *df.columns, output_column
    )


def collect_batches(
    df: DataFrame,
    order_by: Sequence[str],
    value_column: str,
    batch_size: int,
    offset: int = 0,
) -> DataFrame:
    """Skip `offset` rows and group the rest into `(batch_no, items)`. Only the last batch may be partial."""
    if batch_size < 1 or offset < 0:
        raise ValueError("size must be positive and offset must not be negative")
    return (
        with_position(df, order_by, "_position")
        .filter(f"_position >= {offset}")
        .groupBy(F.expr(f"(_position - {offset}) div {batch_size}").alias("batch_no"))
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(_position, {quoted(value_column)} AS item))).item AS items"
            )
        )
    )


def paginate(
    df: DataFrame, order_by: Sequence[str], limit: int | None = 5, offset: int = 0
) -> DataFrame:
    """Skip `offset` rows and return the next `limit`, or all remaining rows if `limit` is None.

    The offset can be arbitrarily large. Early pages use a per-partition top-k to avoid a full sort.
    """
    if limit is not None and offset + limit <= _HEAD_ROWS:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint") - 1
        head_df = (
            df.orderBy(*order_by)
            .limit(offset + limit)
            .select(position.alias("position"), "*")
        )
        return head_df.filter(f"position >= {offset}")
    remaining_keys = with_position(df.select(*order_by), order_by).filter(
        f"position >= {offset}"
    )
    page_keys = (
        remaining_keys
        if limit is None
        else remaining_keys.filter(f"position < {offset + limit}")
    )
    return df.join(page_keys, list(order_by)).select("position", *df.columns)
