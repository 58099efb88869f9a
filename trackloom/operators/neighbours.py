"""Exact nearest-neighbour and radius joins between two vector tables, both of which can be large.

A k-d tree fitted on a bounded sample partitions the space into cells with similar row counts. Each query
first probes its own cell to find a radius that contains k vectors. It then probes every cell within that
radius, and the per-cell results are merged. No other cell can contain a closer vector, so the result
matches a brute-force search.

Skew is handled on both sides of the join. Among duplicate vectors, only the k with the smallest ids can
be returned, so only those are indexed. Cells probed by many queries are replicated across tasks, and
cells too large for one task are split into shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from trackloom.functions.scalars import collection_literal, quoted, seeded_hash
from trackloom.kernels.arrow import release_memory
from trackloom.kernels.boxes import KDTree, build_kd_tree
from trackloom.operators.keyed import top_per_key
from trackloom.operators.neighbour_tasks import (
    SearchSettings,
    SearchTask,
    RerankSettings,
)
from trackloom.schemas import DEFAULT_SEED
from trackloom.session import checkpoint
from trackloom.sources.versions import is_current, publish, require_version

_CELL_ROWS = (32_768, 262_144)
_MIN_CELLS = 8
_MAX_CELLS = 32_768
_SAMPLES_PER_CELL = 32
_CELLS_PER_SHARD = 4
_QUERIES_PER_TASK = (256, 65_536)
_ROUTING_BATCH_SIZE = 1_024
_VISITS_PER_BATCH = 250_000
_HITS_PER_MERGE = 200_000
_MERGES_PER_TASK = 64


@dataclass(frozen=True)
class NeighbourIndex:
    """A spatial index that assigns each `(unique_id, embedding, ...)` row to a cell.

    Queries are `(query_id, embedding)` rows with a unique, non-null id. Each hit contains `query_id`,
    `distance`, `unique_id` and any other indexed columns, which avoids joining them back onto the hits.
    """

    points: DataFrame
    settings: SearchSettings
    cells: KDTree | None
    shards: list[int]

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        settings: SearchSettings,
        cell_rows: int | None = None,
    ) -> NeighbourIndex:
        """Build an index of finite, equal-dimension vectors. The default cell size scales with the row count."""
        if settings.metric not in ("l2", "cosine"):
            raise ValueError(
                f"metric must be 'l2' or 'cosine', not {settings.metric!r}"
            )
        if settings.k is not None:
            if settings.k < 1:
                raise ValueError("k must be positive")
            dedup_keys = [
                "xxhash64(embedding)",
                "embedding",
                *map(quoted, settings.scope_columns),
            ]
            vectors_df = top_per_key(
                vectors_df, dedup_keys, ["unique_id"], settings.k
            ).drop("rank")
        points = checkpoint(vectors_df)
        row_count = points.count()
        cell_rows = cell_rows or int(np.clip(row_count / _MIN_CELLS, *_CELL_ROWS))
        if row_count <= cell_rows:
            return cls(_with_cells(points, None, settings), settings, None, [1])
        cells, shard_counts = _fit_cells(points, row_count, settings, cell_rows)
        return cls(
            checkpoint(_with_cells(points, cells, settings)),
            settings,
            cells,
            shard_counts,
        )

    def write(self, path: str, **metadata: Any) -> None:
        """Publish the index partitioned by cell, so small query sets benefit from partition pruning."""
        cells = self.cells and [field.tolist() for field in self.cells]
        output_df = (
            self.points.hint("rebalance", "_cell") if self.cells else self.points
        )
        metadata |= {
            "settings": self.settings,
            "cells": cells,
            "shards": self.shards,
            "schema": _to_schema_ddl(self.points),
        }
        publish(
            self.points.sparkSession,
            output_df.write.format("parquet").partitionBy("_cell"),
            path,
            **metadata,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        """Load a published index."""
        version_dir, metadata = require_version(spark, path)
        cells = metadata["cells"] and KDTree(*map(np.array, metadata["cells"]))
        points = spark.read.schema(metadata["schema"]).parquet(version_dir)
        return cls(
            points, SearchSettings(*metadata["settings"]), cells, metadata["shards"]
        )

    @classmethod
    def stored(
        cls,
        spark: SparkSession,
        path: str,
        source: str,
        build: Callable[[], NeighbourIndex],
    ) -> NeighbourIndex:
        """Load the index at `path`, first building and publishing it if it is missing or its `source` differs."""
        if not is_current(spark, path, source):
            build().write(path, source=source)
        return cls.read(spark, path)

    def without(self, *columns: str) -> NeighbourIndex:
        """Return a copy of the index that omits `columns` from its hits."""
        return replace(self, points=self.points.drop(*columns))

    def limited_to(self, k: int) -> NeighbourIndex:
        """Return a copy of the index that searches for `k` neighbours, up to the number it was built for."""
        if not 1 <= k <= (self.settings.k or 0):
            raise ValueError(
                f"k must be positive and at most the index's, which is {self.settings.k}"
            )
        return replace(self, settings=self.settings._replace(k=k))

    def nearest(
        self,
        queries: DataFrame,
        rerank: RerankSettings | None = None,
        reach: float = 1.0,
        as_lists: bool = False,
    ) -> DataFrame:
        """Return up to k nearest vectors per query, with a 1-based `rank` and ties broken by the smaller id.

        A `reach` below 1 trades recall for speed by searching only regions within that fraction of the
        squared radius. Distances remain exact, and only neighbours near the boundary can be missed.

        With `as_lists`, return one row per query, with each hit column as an array ordered by rank.
        """
        if self.settings.k is None or not 0 < reach <= 1:
            raise ValueError(
                "nearest needs an index built with k, and a reach above 0 and at most 1"
            )
        task = SearchTask(
            self.settings, self._carried(), reach, rerank, as_lists=as_lists
        )
        unbounded_queries = self._as_queries(queries, math.inf)
        hit_schema = (
            self._schema(unbounded_queries, "array<{}>")
            if as_lists
            else f"{self._schema(unbounded_queries)}, rank int"
        )
        initial_probes = checkpoint(
            _with_cells(unbounded_queries, self.cells, self.settings)
        )
        query_counts = _count_queries_per_cell(initial_probes)
        if self.cells is None:
            return _run(
                self._meet(initial_probes, query_counts), task.find_hits, hit_schema
            )
        route = partial(_route_to_cells, self.cells, self.settings, reach)
        pruned_index = replace(
            self,
            points=self.points.select(
                "unique_id", *self.settings.scope_columns, "embedding", "_cell"
            ),
        )
        initial_groups = pruned_index._meet(
            initial_probes, query_counts, every_shard=False
        )
        radius_task = task._replace(carried=pruned_index._carried())
        probes = checkpoint(
            _run(
                initial_groups,
                lambda batches: route(radius_task.find_radii(batches)),
                _to_schema_ddl(initial_probes),
            )
        )
        probe_counts = _count_queries_per_cell(probes)
        hit_lists = _run(
            self._meet(probes, probe_counts),
            task.find_lists,
            self._schema(unbounded_queries, "array<{}>"),
        )
        # Each probed shard can return k hits, and queries probe more shards as the index grows.
        max_hits = self.settings.k * sum(
            count * self.shards[cell] for cell, count in probe_counts.items()
        )
        return _run(_by_query(hit_lists, max_hits), task.merge_lists, hit_schema)

    def within(
        self, queries: DataFrame, squared_radius: float, larger_ids_only: bool = False
    ) -> DataFrame:
        """Return the vectors within a radius of each query. Rounding error may include some just outside it.

        For the cosine metric, the radius applies to L2-normalised vectors. In a self-join,
        `larger_ids_only` returns each pair once and filters out the rest before scoring.
        """
        if self.settings.k is not None:
            raise ValueError("within needs an index built without k")
        task = SearchTask(
            self.settings, self._carried(), larger_ids_only=larger_ids_only
        )
        probes = checkpoint(
            _with_cells(
                self._as_queries(queries, squared_radius),
                self.cells,
                self.settings,
                1.0,
            )
        )
        hits = _run(
            self._meet(probes, _count_queries_per_cell(probes)),
            task.find_hits,
            f"{self._schema(probes)}, rank int",
        )
        return hits.drop("rank")

    def _as_queries(self, queries: DataFrame, radius: float) -> DataFrame:
        return queries.select(
            *self.settings.query_keys,
            "embedding",
            F.lit(float(radius)).alias("_radius"),
        )

    def _carried(self) -> list[str]:
        return [
            name
            for name in self.points.columns
            if name not in ("embedding", "_cell", self.settings.scope)
        ]

    def _schema(self, queries: DataFrame, type_template: str = "{}") -> str:
        """Build the result schema DDL: query keys, then hit columns with types wrapped in `type_template`."""
        hit_dtypes = {
            "distance": "double",
            **dict(self.points.select(self._carried()).dtypes),
        }
        hit_fields = [
            f"{quoted(name)} {type_template.format(dtype)}"
            for name, dtype in hit_dtypes.items()
        ]
        return ", ".join(
            [_to_schema_ddl(queries.select(self.settings.query_keys)), *hit_fields]
        )

    def _meet(
        self, probes: DataFrame, query_counts: dict[int, int], every_shard: bool = True
    ) -> GroupedData:
        """Cogroup queries with the vectors of the cells they probe, bounding both sides of each group."""
        parallelism = probes.sparkSession.sparkContext.defaultParallelism
        queries_per_task = np.clip(
            sum(query_counts.values()) / parallelism, *_QUERIES_PER_TASK
        )
        replica_counts = [
            math.ceil(query_counts.get(cell, 0) / queries_per_task)
            for cell in range(len(self.shards))
        ]
        offsets = [
            0,
            *accumulate(
                a * b for a, b in zip(replica_counts, self.shards, strict=True)
            ),
        ]
        offset_expr, replicas_expr, shards_expr = (
            f"{collection_literal(values, 'array<int>')}[_cell]"
            for values in (offsets, replica_counts, self.shards)
        )
        points = self.points.filter(
            f"_cell IN ({', '.join(map(str, [-1, *query_counts]))})"
        ).selectExpr(
            "*",
            f"explode(sequence(0, {replicas_expr} - 1)) AS _copy",
            f"pmod(hash(unique_id), {shards_expr}) AS _shard",
        )
        probed_shards_expr = (
            f"explode(sequence(0, {shards_expr} - 1))" if every_shard else "0"
        )
        queries = probes.selectExpr(
            "*",
            f"pmod(hash(query_id), {replicas_expr}) AS _copy",
            f"{probed_shards_expr} AS _shard",
        )
        combined_df = points.unionByName(queries, allowMissingColumns=True)
        work_units = combined_df.selectExpr(
            "* EXCEPT (_cell, _copy, _shard)",
            f"{offset_expr} + _copy * {shards_expr} + _shard AS _unit",
        )
        return work_units.repartitionById(max(offsets[-1], 1), "_unit").groupBy("_unit")


def _to_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in df.dtypes)


def _run(groups: GroupedData, step: Callable, schema: str) -> DataFrame:
    """Stream each group through a `SearchTask` method, wrapped so Spark does not treat `self` as the group key."""

    def run_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return groups.applyInArrow(run_step, schema)


def _by_query(lists: DataFrame, hits: int) -> GroupedData:
    """Bucket hit lists by query id, using the total number of `hits` to bound each bucket's output."""
    num_buckets = max(1, math.ceil(hits / _HITS_PER_MERGE))
    num_partitions = max(
        min(num_buckets, lists.sparkSession.sparkContext.defaultParallelism),
        num_buckets // _MERGES_PER_TASK,
    )
    bucketed_df = lists.selectExpr(
        "*", f"int(pmod(xxhash64(query_id), {num_buckets})) AS _group"
    )
    return bucketed_df.repartitionById(num_partitions, "_group").groupBy("_group")


def _count_queries_per_cell(probes: DataFrame) -> dict[int, int]:
    return dict(probes.groupBy("_cell").count().collect())


def _fit_cells(
    points: DataFrame, row_count: int, settings: SearchSettings, cell_rows: int
) -> tuple[KDTree, list[int]]:
    """Fit a k-d tree on a sample of up to about a million vectors and return it with per-cell shard counts."""
    fraction = min(
        1.0, _SAMPLES_PER_CELL * min(row_count / cell_rows, _MAX_CELLS) / row_count
    )
    sample_df = points.filter(
        f"{seeded_hash('unique_id', DEFAULT_SEED)} <= {fraction * 2**63}D"
    )
    sample_table = (
        sample_df.select("unique_id", "embedding", *settings.scope_columns)
        .toArrow()
        .sort_by("unique_id")
    )
    cells, members = build_kd_tree(
        settings.placed(sample_table), _SAMPLES_PER_CELL, cover_space=True
    )
    estimated_sizes = [
        len(members.get(cell, ())) / fraction for cell in range(len(cells.child))
    ]
    return cells, [
        max(1, math.ceil(size / cell_rows / _CELLS_PER_SHARD))
        for size in estimated_sizes
    ]


def _with_cells(
    df: DataFrame,
    cells: KDTree | None,
    settings: SearchSettings,
    reach: float | None = None,
) -> DataFrame:
    """Assign each row to its `_cell`. If `reach` is set, emit one row per cell within the query's `_radius`."""
    if cells is None:
        return df.withColumn("_cell", F.lit(0))
    return df.mapInArrow(
        lambda batches: _route_to_cells(cells, settings, reach, batches),
        f"{_to_schema_ddl(df)}, _cell int",
    )


def _route_to_cells(
    cells: KDTree,
    settings: SearchSettings,
    reach: float | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign cells on the executors for `_with_cells`. Queries are chunked, as each can fan out to every cell."""
    num_leaves = (len(cells.child) + 1) // 2
    chunk_size = int(np.clip(_VISITS_PER_BATCH // num_leaves, 1, _ROUTING_BATCH_SIZE))
    for batch in batches:
        if reach is None:
            yield batch.append_column(
                "_cell", pa.array(cells.locate(settings.placed(batch)))
            )
            continue
        for start in range(0, batch.num_rows, chunk_size):
            queries = batch.slice(start, chunk_size)
            query_indices, cell_ids = cells.within(
                settings.placed(queries), queries["_radius"].to_numpy() * reach
            )
            yield queries.take(query_indices).append_column("_cell", pa.array(cell_ids))
