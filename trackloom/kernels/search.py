"""Exact nearest-neighbour search within one block of vectors.

Matrix products find candidates quickly but are less precise than computing distances directly. They are only
used as bounds, with a tolerance for rounding error. Candidates are then re-ranked by directly computed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from trackloom.kernels.boxes import build_kd_tree_in_place
from trackloom.kernels.linear import squared_distances

_TILE_ROWS = 1_024
_CANDIDATES_PER_NEIGHBOUR = 16
_QUERY_BATCH_SIZE = 1_024
_QUERIES_PER_PRODUCT = 128
_PAIR_BATCH_SIZE = 250_000
_RANK_BATCH_SIZE = 32_768
_ROUNDING_TOLERANCE = 1e-13


def place(scopes: np.ndarray, vectors: np.ndarray, metric: str) -> np.ndarray:
    """Map vectors to scope-prefixed coordinates where Euclidean distance gives the same ranking as `metric`."""
    if metric == "l2":
        return np.column_stack([scopes, vectors])
    # A zero vector has cosine similarity 0 with all others, so map it to an extra orthogonal axis.
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack(
        [scopes, vectors / np.where(norms > 0, norms, 1), norms == 0]
    )


class TiledVectorIndex:
    """A vector index partitioned into tiles (k-d tree leaves), most of which a search can prune.

    Input vectors must be sorted by id. With `reach` below 1, a query prunes tiles beyond that fraction of
    its squared radius. The radius is then computed from its own tile only, so it still finds k vectors.

    Vectors are stored contiguously by tile, and `rows` maps each storage position to its input row.
    Float32 vectors are upcast to float64 only during comparison.
    """

    def __init__(
        self, scopes: np.ndarray, vectors: np.ndarray, metric: str, reach: float = 1.0
    ):
        self.metric = metric
        self.reach = reach
        if metric == "l2":
            use_float32 = vectors.dtype == np.float32 and np.array_equal(
                scopes.astype(np.float32), scopes
            )
            self.points = np.empty(
                (len(vectors), 1 + vectors.shape[1]),
                np.float32 if use_float32 else np.float64,
                "F",
            )
            self.points[:, 0], self.points[:, 1:] = scopes, vectors
        else:
            vectors = vectors.astype(np.float64, copy=False)
            self.points = np.asfortranarray(place(scopes, vectors, metric))
        self.boxes, self.rows, self.tiles = build_kd_tree_in_place(
            self.points.T, _TILE_ROWS, cover_space=False
        )
        if metric == "l2":
            self.columns = self.points.T[1:]
        else:
            self.columns = vectors[self.rows].T
            self.lengths = np.sqrt(sum(column**2 for column in self.columns))

    def radii(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return a squared radius containing k vectors for each query, or infinity if its scope has fewer.

        `points` are query coordinates produced by `place`.
        """
        radii = np.full(len(points), np.inf)
        leaves = np.array(list(self.tiles))
        tile_sizes = np.array([tile.stop - tile.start for tile in self.tiles.values()])
        min_candidates = (
            _CANDIDATES_PER_NEIGHBOUR * k + _TILE_ROWS if self.reach == 1 else 1
        )
        for query_leaf, queries in _group_indices_by_label(self.boxes.locate(points)):
            distances = self.boxes.gaps(
                (self.boxes.low[[query_leaf]] + self.boxes.high[[query_leaf]]) / 2,
                leaves,
            )
            nearest = np.argsort(distances, kind="stable")[
                : np.isfinite(distances).sum()
            ]
            num_tiles = (
                np.searchsorted(np.cumsum(tile_sizes[nearest]), min_candidates) + 1
            )
            candidates = np.concatenate(
                [self.points[self.tiles[leaf]] for leaf in leaves[nearest[:num_tiles]]]
            )
            if len(candidates) >= k:
                for batch in np.array_split(
                    queries, -(-len(queries) // _QUERIES_PER_PRODUCT)
                ):
                    upper_bounds = self._bounds(
                        points[batch], candidates, _ROUNDING_TOLERANCE
                    )
                    upper_bounds.partition(k - 1, axis=1)
                    radii[batch] = upper_bounds[:, k - 1]
        return radii * (1 + _ROUNDING_TOLERANCE) + (
            _ROUNDING_TOLERANCE if self.metric == "cosine" else 0
        )

    def search(
        self,
        points: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        k: int | None,
        start_rows: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Find the k nearest vectors inside each radius, or all of them if k is None.

        If `start_rows` is given, query i excludes rows before `start_rows[i]`.

        Yields one tuple per query batch: the query indices, then each hit's query index within the batch,
        row index and distance. Hits are sorted by query, distance and row.
        """
        pending = np.argsort(self.boxes.locate(points), kind="stable")
        batch_size = _QUERY_BATCH_SIZE
        while len(pending):
            queries = pending[:batch_size]
            candidates = self._candidates(points[queries], radii[queries])
            if candidates is None:
                batch_size = len(queries) // 2
            else:
                query_ids, positions = candidates
                # Size the next batch from this one: its queries are nearby, so expect similar candidate counts.
                target_size = (
                    len(queries) * _PAIR_BATCH_SIZE * 2 // (3 * len(positions) + 1)
                )
                pending = pending[batch_size:]
                batch_size = int(np.clip(target_size, 1, _QUERY_BATCH_SIZE))
                if start_rows is not None:
                    is_eligible = self.rows[positions] >= start_rows[queries][query_ids]
                    query_ids = query_ids[is_eligible]
                    positions = positions[is_eligible]
                for start, end in _iter_batch_ranges(query_ids, len(queries)):
                    batch = queries[start:end]
                    pairs = np.flatnonzero((query_ids >= start) & (query_ids < end))
                    yield batch, *self._ranked(
                        vectors[batch], query_ids[pairs] - start, positions[pairs], k
                    )

    def _ranked(
        self,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        positions: np.ndarray,
        k: int | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, rows and distances of each query's k nearest candidates."""
        rows = self.rows[positions]
        distances = self._distances(vectors.astype(np.float64).T, query_ids, positions)
        top_k = top_k_per_group(query_ids, distances, rows, k)
        return query_ids[top_k], rows[top_k], distances[top_k]

    def _candidates(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return (query, position) pairs that may lie within the radius, or None if the batch has too many."""
        leaf_distances = self.boxes.gaps(points, self.boxes.locate(points))
        matched_queries, leaves = self.boxes.within(
            points, np.clip(leaf_distances, radii * self.reach, radii)
        )
        limits = np.minimum(radii, np.finfo(float).max)
        query_ids = [np.empty(0, int)]
        positions = [np.empty(0, int)]
        num_pairs = 0
        for leaf, match_indices in _group_indices_by_label(leaves):
            tile = self.tiles[leaf]
            for start in range(0, len(match_indices), _QUERIES_PER_PRODUCT):
                queries = matched_queries[
                    match_indices[start : start + _QUERIES_PER_PRODUCT]
                ]
                mask = (
                    self._bounds(
                        points[queries], self.points[tile], -_ROUNDING_TOLERANCE
                    )
                    <= limits[queries, None]
                )
                query_offsets, tile_offsets = np.divmod(
                    np.flatnonzero(mask), mask.shape[1]
                )
                query_ids.append(queries[query_offsets])
                positions.append(tile.start + tile_offsets)
                num_pairs += len(query_offsets)
                if num_pairs > _PAIR_BATCH_SIZE and len(points) > 1:
                    return None
        return np.concatenate(query_ids), np.concatenate(positions)

    @staticmethod
    def _bounds(queries: np.ndarray, points: np.ndarray, bias: float) -> np.ndarray:
        bounds = squared_distances(
            queries[:, 1:], points[:, 1:].astype(np.float64, copy=False), bias
        )
        if (queries[:, 0] != points[0, 0]).any() or (
            points[:, 0] != points[0, 0]
        ).any():
            bounds[queries[:, :1] != points[:, 0]] = np.inf
        return bounds

    def _distances(
        self, queries: np.ndarray, query_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute squared L2 distance or negated cosine, summing in coordinate order to match the SQL expressions."""
        pairs = (
            (query[query_ids], column[positions])
            for query, column in zip(queries, self.columns, strict=True)
        )
        if self.metric == "l2":
            return sum(np.square(a - b) for a, b in pairs)
        norm_products = np.sqrt(sum(queries**2))[query_ids] * self.lengths[positions]
        return -sum(a * b for a, b in pairs) / np.where(
            norm_products > 0, norm_products, np.inf
        )


def _iter_batch_ranges(
    query_ids: np.ndarray, num_queries: int
) -> Iterator[tuple[int, int]]:
    """Split the queries into (start, end) ranges of roughly `_RANK_BATCH_SIZE` candidate pairs each."""
    pair_counts = np.bincount(query_ids, minlength=num_queries)
    starts = np.flatnonzero(
        np.diff((np.cumsum(pair_counts) - pair_counts) // _RANK_BATCH_SIZE, prepend=-1)
    )
    return pairwise([*starts, num_queries])


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts[1:]), strict=False)


def top_k_per_group(
    group_ids: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int | None
) -> np.ndarray:
    """Return the indices of each group's k lowest-cost entries (all if k is None), sorted by group, cost and id."""
    # Sorting integers packed as (group, quantised cost, index) is many times faster than a three-key
    # lexsort, which is only used for the few entries that tie after quantisation.
    index_bits = len(group_ids).bit_length()
    cost_bits = min(31, 64 - index_bits - int(group_ids.max(initial=0)).bit_length())
    quantised_costs = (
        np.abs(np.minimum(costs - costs.min(initial=0), 1e38))
        .astype(np.float32)
        .view(np.uint32)
    )
    coarse_keys = (group_ids.astype(np.uint64) << cost_bits) | (
        quantised_costs >> (31 - cost_bits)
    )
    packed_keys = np.sort(
        (coarse_keys << index_bits) | np.arange(len(group_ids), dtype=np.uint64)
    )
    order = (packed_keys & ((1 << index_bits) - 1)).astype(np.intp)
    coarse_keys = packed_keys >> index_bits
    duplicates = np.flatnonzero(coarse_keys[1:] == coarse_keys[:-1])
    tie_positions = np.union1d(duplicates, duplicates + 1)
    tied_indices = order[tie_positions]
    order[tie_positions] = tied_indices[
        np.lexsort((ids[tied_indices], costs[tied_indices], group_ids[tied_indices]))
    ]
    if k is None:
        return order
    sorted_groups = coarse_keys >> cost_bits
    return np.concatenate(
        [order[:k], order[k:][sorted_groups[k:] != sorted_groups[:-k]]]
    )
