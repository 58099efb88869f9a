"""Block-wise aggregation for iterative fitting: tasks compute partial sums with NumPy, and Spark combines them."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackloom.functions.scalars import quoted, seeded_hash
from trackloom.functions.vectors import Vector, as_array
from trackloom.kernels.arrow import to_matrix

BLOCK_ROWS = 10_000
_BLOCKS_PER_TASK = 100
_FAN_IN = 32
_CHUNK_BYTES = 384
_PARTIAL_SCHEMA = "part bigint, numbers binary"

Combine = Callable[[list[np.ndarray]], np.ndarray]


def sum_batches(
    df: DataFrame, map_func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length vectors that `map_func` computes per batch. Return an empty array for empty input."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map_func(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"place": np.arange(len(total)), "term": total.astype(np.float64)}
            )

    totals = (
        df.mapInArrow(sum_partition, "place bigint, term double")
        .groupBy("place")
        .sum("term")
    )
    return np.array([total for _, total in sorted(totals.collect())])


class Block(NamedTuple):
    """A subset of a table's rows in random order. `points` is column-major, which suits a narrow matrix."""

    number: int
    ids: np.ndarray
    points: np.ndarray


class RowBlocks:
    """Context manager that caches a DataFrame of vectors as matrices of bounded size.

    Rows are assigned to blocks, and sorted within them, by a seeded hash of their id. Each block is thus a
    uniform sample, is independent of the input partitioning, and is recomputed identically from its
    lineage if an executor is lost. A task streams its blocks a few MB at a time, however many it has.
    """

    def __init__(self, df: DataFrame, id_col: str, vector: Vector, seed: int):
        self.rows, self.width = df.count(), len(vector)
        self.count = max(1, math.ceil(self.rows / BLOCK_ROWS))
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            min(self.count, parallelism), math.ceil(self.count / _BLOCKS_PER_TASK)
        )
        hash_expr = seeded_hash(quoted(id_col), seed)
        assigned = df.selectExpr(
            f"int({hash_expr} % {self.count}) AS block",
            f"{hash_expr} AS key",
            f"bigint({quoted(id_col)}) AS id",
            f"{as_array(vector)} AS point",
        )
        grouped = assigned.repartitionById(self._tasks, "block").groupBy("block")
        self._packed = grouped.applyInArrow(
            _serialize_block, "block int, ids binary, points binary"
        )

    def __enter__(self) -> RowBlocks:
        self._packed.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def total(self, map_func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum the fixed-length vectors that `map_func` computes per block."""
        return self.reduce(map_func, partial(np.sum, axis=0))

    def reduce(
        self, map_func: Callable[[Block], np.ndarray], combine: Combine
    ) -> np.ndarray:
        """Map blocks to vectors and tree-reduce them with `combine`, in a fixed order for bitwise reproducibility."""

        def compute_partial(block: Block) -> list[dict[str, Any]]:
            return [
                {
                    "part": block.number,
                    "numbers": map_func(block).astype(np.float64).tobytes(),
                }
            ]

        def combine_partials(group: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "part": group["parent"][:1],
                    "numbers": [
                        combine(_decode_sorted_partials(group.to_pylist())).tobytes()
                    ],
                }
            )

        partials = self.summarise(compute_partial, _PARTIAL_SCHEMA)
        num_partials = self.count
        while num_partials > _FAN_IN:
            groups = partials.selectExpr(f"part div {_FAN_IN} AS parent", "*").groupBy(
                "parent"
            )
            partials = groups.applyInArrow(combine_partials, _PARTIAL_SCHEMA)
            num_partials = math.ceil(num_partials / _FAN_IN)
        return combine(_decode_sorted_partials(partials.collect()))

    def checksum(self) -> int:
        """Return a checksum of the vectors: the sum of each block's CRC-32."""
        return int(
            self.total(lambda block: np.array([zlib.crc32(block.points.T)], float))[0]
        )

    def summarise(
        self, map_func: Callable[[Block], Iterable[dict[str, Any]]], schema: str
    ) -> DataFrame:
        """Apply `map_func` to each block and return the resulting rows as a DataFrame."""
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                yield pa.RecordBatch.from_pylist(list(map_func(block)), arrow_schema)

        return self._packed.mapInArrow(map_partition, spark_schema)


def _decode_sorted_partials(partials: list) -> list[np.ndarray]:
    return [
        np.frombuffer(row["numbers"])
        for row in sorted(partials, key=lambda row: row["part"])
    ]


def _serialize_block(rows: pa.Table) -> pa.Table:
    """Serialize a block into consecutive rows of bytes. Spark sizes batches by row count, so rows must be small."""
    rows = rows.sort_by([("key", "ascending"), ("id", "ascending")])
    ids = rows["id"].to_numpy().tobytes()
    points = to_matrix(rows["point"]).T.tobytes()
    num_chunks = math.ceil((len(ids) + len(points)) / _CHUNK_BYTES)
    block_ids = pa.repeat(rows["block"][0], num_chunks)
    return pa.table(
        {
            "block": block_ids,
            "ids": _split_into_chunks(ids, num_chunks),
            "points": _split_into_chunks(points, num_chunks),
        }
    )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for block_id, block_batches in groupby(
        _split_batches_by_block(batches), key=lambda batch: batch["block"][0].as_py()
    ):
        chunks = pa.Table.from_batches(block_batches)
        ids = np.frombuffer(_concat_chunks(chunks["ids"]), np.int64)
        yield Block(
            block_id,
            ids,
            np.frombuffer(_concat_chunks(chunks["points"])).reshape(-1, len(ids)).T,
        )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches at block boundaries."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=np.nan))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _split_into_chunks(data: bytes, num_chunks: int) -> pa.Array:
    offsets = (np.arange(num_chunks + 1) * len(data) // num_chunks).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), num_chunks, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _concat_chunks(chunks: pa.ChunkedArray) -> pa.Buffer:
    chunk_list = pa.ListArray.from_arrays([0, len(chunks)], chunks.combine_chunks())
    return pc.binary_join(chunk_list, pa.scalar(b"", chunks.type))[0].as_buffer()
