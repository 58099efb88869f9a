"""Executor-side Arrow batch processing for nearest-neighbour joins."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackloom.kernels.arrow import release_memory, to_lists, to_matrix
from trackloom.kernels.search import TiledVectorIndex, top_k_per_group, place


class SearchSettings(NamedTuple):
    """Search parameters for a vector index.

    `k` is the number of neighbours, or None for a radius search. `metric` is "l2" for the squared
    distance or "cosine" for the negated similarity. `scope` optionally names a non-null 32-bit integer
    column in both tables. A query then only matches vectors with the same value in that column.
    """

    k: int | None
    metric: str = "l2"
    scope: str | None = None

    @property
    def scope_columns(self) -> list[str]:
        """A list containing the scope column, or an empty list if there is none."""
        return [self.scope] if self.scope else []

    @property
    def query_keys(self) -> list[str]:
        """The query columns that are copied to each hit."""
        return ["query_id", *self.scope_columns]

    def scopes(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's scope value, or zeros if the search is unscoped."""
        return batch[self.scope].to_numpy() if self.scope else np.zeros(batch.num_rows)

    def placed(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's coordinates in the space that is partitioned into cells."""
        return place(self.scopes(batch), to_matrix(batch["embedding"]), self.metric)


class RerankSettings(NamedTuple):
    """Settings for keeping each query's top `count` neighbours, excluding self-matches.

    If `column` is set, neighbours are reranked by `distance * (1 + weight * column)`, nulls last. The limit is
    applied inside the search task, so discarded neighbours are never materialised as rows.
    """

    count: int
    column: str | None = None
    weight: float = 0.0


class SearchTask(NamedTuple):
    """The steps of a search. Every step except the merge receives one cell's vectors and the queries that probe it."""

    settings: SearchSettings
    carried: list[str]
    reach: float = 1.0
    shortlist: RerankSettings | None = None
    larger_ids_only: bool = False
    as_lists: bool = False

    def find_radii(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute a `_radius` for each query that contains k of this cell's vectors."""
        queries, _, index = self._open(batches)
        release_memory()
        radii = (
            pa.array(index.radii(self.settings.placed(queries), self.settings.k))
            if index
            else queries["_radius"]
        )
        yield queries.select([*self.settings.query_keys, "embedding"]).append_column(
            "_radius", radii
        )

    def find_hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield hits as final output rows, for searches that need no merge across cells."""
        for result in self._search(batches):
            yield self._final_rows(*result)

    def find_lists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per query with its hits in arrays, which is far cheaper to shuffle than one row per hit."""
        for result in self._search(batches):
            yield _group_hits_by_query(*result)

    def merge_lists(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge per-cell hit lists into final output rows. The input must contain all lists for its queries."""
        hit_lists = pa.concat_batches(list(batches))
        _, first_idx, list_query_idx = np.unique(
            hit_lists["query_id"], return_index=True, return_inverse=True
        )
        query_idx = np.repeat(list_query_idx, hit_lists["distance"].value_lengths())
        hits = pa.record_batch(
            {name: hit_lists[name].flatten() for name in ("distance", *self.carried)}
        )
        top_k = top_k_per_group(
            query_idx,
            hits["distance"].to_numpy(),
            hits["unique_id"].to_numpy(),
            self.settings.k,
        )
        yield self._final_rows(
            hit_lists.select(self.settings.query_keys).take(first_idx),
            query_idx[top_k],
            hits.take(top_k),
        )

    def _open(
        self, batches: Iterator[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, pa.RecordBatch, TiledVectorIndex | None]:
        """Return the queries, the vectors' passthrough columns sorted by id, and a tiled index of the vectors."""
        queries, column_chunks = self._separate(batches)
        points = _concat_and_sort_by_id(column_chunks)
        if not (queries.num_rows and points.num_rows):
            return queries, points, None
        vectors = to_matrix(points["embedding"], dtype=None)
        index = TiledVectorIndex(
            self.settings.scopes(points), vectors, self.settings.metric, self.reach
        )
        return queries, points.select(self.carried), index

    def _separate(
        self, batches: Iterator[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, dict[str, list[pa.Array]]]:
        """Split the input into queries and column chunks of vector rows. Each keeps only the columns it populates."""
        queries = []
        column_chunks = {
            name: []
            for name in (*self.carried, *self.settings.scope_columns, "embedding")
        }
        for batch in batches:
            query_columns = batch.select(
                [*self.settings.query_keys, "embedding", "_radius"]
            )
            queries.append(query_columns.filter(batch["query_id"].is_valid()))
            for name, chunks in column_chunks.items():
                chunks.append(batch[name].filter(batch["query_id"].is_null()))
        return pa.concat_batches(queries), column_chunks

    def _search(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]]:
        """For each batch of queries, yield their keys, each hit's query index, and the hits, nearest first."""
        queries, points, index = self._open(batches)
        if not index:
            return
        release_memory()
        k = self.settings.k
        coords = self.settings.placed(queries)
        radii = queries["_radius"].to_numpy().copy()
        unbounded = np.isinf(radii)
        if unbounded.any():
            radii[unbounded] = index.radii(coords[unbounded], k)
        start_idx = (
            np.searchsorted(points["unique_id"], queries["query_id"], "right")
            if self.larger_ids_only
            else None
        )
        vectors = to_matrix(queries["embedding"], dtype=None)
        for query_rows, query_idx, point_idx, distances in index.search(
            coords, vectors, radii, k, start_idx
        ):
            hits = (
                points.select(self.carried)
                .take(point_idx)
                .add_column(0, "distance", pa.array(distances))
            )
            yield queries.select(self.settings.query_keys).take(
                query_rows
            ), query_idx, hits

    def _final_rows(
        self, queries: pa.RecordBatch, query_idx: np.ndarray, hits: pa.RecordBatch
    ) -> pa.RecordBatch:
        if self.shortlist:
            count, column, weight = self.shortlist
            ids = hits["unique_id"].to_numpy()
            costs = hits["distance"].to_numpy()
            if column:
                costs = costs * (
                    1 + weight * hits[column].to_numpy(zero_copy_only=False)
                )
                costs[np.isnan(costs)] = np.inf
            non_self_idx = np.flatnonzero(
                ids != queries["query_id"].to_numpy()[query_idx]
            )
            top_k = non_self_idx[
                top_k_per_group(
                    query_idx[non_self_idx],
                    costs[non_self_idx],
                    ids[non_self_idx],
                    count,
                )
            ]
            query_idx = query_idx[top_k]
            hits = hits.take(top_k)
        if self.as_lists:
            return _group_hits_by_query(queries, query_idx, hits)
        ranks = (
            np.arange(1, len(query_idx) + 1)
            - np.searchsorted(query_idx, np.arange(queries.num_rows))[query_idx]
        )
        columns = [
            *queries.take(query_idx).columns,
            *hits.columns,
            pa.array(ranks, pa.int32()),
        ]
        return pa.record_batch(
            columns, [*queries.column_names, *hits.column_names, "rank"]
        )


def _concat_and_sort_by_id(column_chunks: dict[str, list[pa.Array]]) -> pa.RecordBatch:
    """Concatenate and sort each column, consuming `column_chunks` so only one is duplicated in memory at a time."""
    sort_idx = pc.sort_indices(pa.concat_arrays(column_chunks["unique_id"]))
    columns = {}
    for name in list(column_chunks):
        columns[name] = pa.concat_arrays(column_chunks.pop(name))
        release_memory()
        columns[name] = columns[name].take(sort_idx)
        release_memory()
    return pa.record_batch(columns)


def _group_hits_by_query(
    queries: pa.RecordBatch, query_idx: np.ndarray, hits: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per query that has hits, with each hit column collected into an array."""
    hit_lists = [
        to_lists(query_idx, column, queries.num_rows) for column in hits.columns
    ]
    grouped = pa.record_batch(
        [*queries.columns, *hit_lists], [*queries.column_names, *hits.column_names]
    )
    return grouped.take(np.flatnonzero(np.bincount(query_idx)))
