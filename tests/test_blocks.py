"""Tests for the contents and Arrow batch sizes of cached row blocks."""

import numpy as np
import pyarrow as pa
import pytest

from trackloom.operators import blocks
from trackloom.operators.blocks import RowBlocks


def test_batch_size_stays_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes(num_rows: int) -> int:
        with RowBlocks(
            spark.range(num_rows), "id", ["double(id)"] * 13, seed=1
        ) as row_blocks:
            return max(
                row.size
                for row in row_blocks._packed.mapInArrow(
                    get_batch_sizes, "size bigint"
                ).collect()
            )

    assert get_max_batch_bytes(300_000) < 1.1 * get_max_batch_bytes(50_000) < 8 << 20


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_blocks_stay_intact_across_arrow_batches(
    spark, settings, monkeypatch, large_types
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    settings("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    with RowBlocks(
        spark.range(5_000), "id", ["double(id)", "id / 3", "-double(id)"], seed=1
    ) as row_blocks:
        summaries = row_blocks.summarise(
            lambda block: [
                {
                    "number": block.number,
                    "ids": block.ids,
                    "points": block.points.tolist(),
                }
            ],
            "number int, ids array<bigint>, points array<array<double>>",
        ).collect()
    assert sorted(row.number for row in summaries) == list(range(50))
    assert sorted(np.concatenate([row.ids for row in summaries])) == list(range(5_000))
    assert all(row.points == [[n, n / 3, -n] for n in row.ids] for row in summaries)
