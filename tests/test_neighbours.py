"""Tests for nearest-neighbour search and similarity joins against a brute-force reference."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from trackloom.kernels.boxes import build_kd_tree
from trackloom.kernels.search import top_k_per_group
from trackloom.operators import neighbours
from trackloom.operators.neighbour_tasks import SearchTask
from trackloom.operators.neighbours import (
    NeighbourIndex,
    SearchSettings,
    RerankSettings,
)
from trackloom.operators.similarity import (
    score_all_pairs,
    find_most_similar,
    find_similar_pairs,
)
from trackloom.session import create_small_dataframe


def generate_points(shape: str, count: int = 1_500) -> np.ndarray:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(count, 4))
    if shape == "lattice":
        points = rng.integers(0, 4, (count, 4)) / 3
    elif shape == "copies":
        points[::3] = 0.25
    elif shape == "near copies far from the origin":
        points[::3] = 1e6 + points[::3] * 1e-9
    elif shape == "outliers":
        points[::100] *= 1e30
    return points


def make_vectors_df(spark, points: np.ndarray, scopes=None):
    scopes = np.zeros(len(points), int) if scopes is None else scopes
    rows = [
        (n, int(scopes[n]), point, None if n % 7 == 0 else n % 11 / 10)
        for n, point in enumerate(points)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "unique_id bigint, scope int, embedding array<double>, popularity double",
    )


def as_queries(df):
    return df.withColumnRenamed("unique_id", "query_id")


def distance_matrix(points: np.ndarray) -> np.ndarray:
    return sum(np.square(column[:, None] - column) for column in points.T)


def cosine_matrix(points: np.ndarray) -> np.ndarray:
    norms = np.sqrt(sum(points.T**2))
    norm_products = norms[:, None] * norms
    return sum(column[:, None] * column for column in points.T) / np.where(
        norm_products > 0, norm_products, np.inf
    )


def reference_top_k(distances: np.ndarray, k: int) -> list[tuple]:
    """Return `(query, rank, neighbour, distance)` for the k smallest finite distances in each row."""
    return [
        (query, rank, int(neighbour), row[neighbour])
        for query, row in enumerate(distances)
        for rank, neighbour in enumerate(np.argsort(row, kind="stable")[:k], start=1)
        if np.isfinite(row[neighbour])
    ]


def collect_hits(hits_df) -> list[tuple]:
    return collect_sorted_rows(hits_df, "query_id", "rank", "unique_id", "distance")


@pytest.mark.parametrize("cell_rows", [100_000, 200])
@pytest.mark.parametrize(
    "shape",
    ["spread", "lattice", "copies", "near copies far from the origin", "outliers"],
)
def test_search_is_exact(spark, shape, cell_rows):
    points = generate_points(shape)
    df = make_vectors_df(spark, points).repartition(3)
    index = NeighbourIndex.build(df, SearchSettings(12), cell_rows)
    assert collect_hits(index.nearest(as_queries(df))) == reference_top_k(
        distance_matrix(points), 12
    )


def test_search_is_exact_when_cells_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_CELLS", 2)
    monkeypatch.setattr(neighbours, "_CELLS_PER_SHARD", 1)
    points = generate_points("spread")
    df = make_vectors_df(spark, points)
    index = NeighbourIndex.build(df, SearchSettings(12), cell_rows=100)
    assert max(index.shards) > 2
    assert collect_hits(index.nearest(as_queries(df))) == reference_top_k(
        distance_matrix(points), 12
    )


def test_k_can_exceed_cell_and_index_size(spark):
    points = generate_points("spread", 90)
    df = make_vectors_df(spark, points)
    index = NeighbourIndex.build(df, SearchSettings(200), cell_rows=20)
    assert collect_hits(index.nearest(as_queries(df))) == reference_top_k(
        distance_matrix(points), 200
    )


@pytest.mark.parametrize("cell_rows", [100_000, 150])
def test_search_respects_scopes_of_any_size(spark, cell_rows):
    points = generate_points("lattice")
    ids = np.arange(1_500)
    scopes = np.where(ids % 2, 40, ids**2 // 10_000 - 20)
    df = make_vectors_df(spark, points, scopes)
    index = NeighbourIndex.build(df, SearchSettings(8, scope="scope"), cell_rows)
    distances = np.where(scopes[:, None] == scopes, distance_matrix(points), np.inf)
    assert collect_hits(index.nearest(as_queries(df))) == reference_top_k(distances, 8)
    assert index.nearest(as_queries(df).withColumn("scope", F.lit(9_999))).isEmpty()


@pytest.mark.parametrize("cell_rows", [100_000, 200])
def test_stored_index_reranks_by_weighted_distance(spark, tmp_path, cell_rows):
    points = generate_points("copies", 900)
    df = make_vectors_df(spark, points)
    NeighbourIndex.build(df, SearchSettings(6), cell_rows).write(str(tmp_path))
    hits_df = NeighbourIndex.read(spark, str(tmp_path)).nearest(
        as_queries(df), RerankSettings(4, "popularity", 5)
    )
    scores = np.full((900, 900), np.inf)
    for query, _, neighbour, distance in reference_top_k(distance_matrix(points), 6):
        if neighbour != query:
            scores[query, neighbour] = (
                1e300
                if neighbour % 7 == 0
                else distance * (1 + 5 * (neighbour % 11 / 10))
            )
    assert collect_sorted_rows(hits_df, "query_id", "rank", "unique_id") == [
        row[:3] for row in reference_top_k(scores, 4)
    ]


def test_search_supports_queries_not_in_index(spark):
    points = generate_points("spread")
    points[:50] *= 20
    df = make_vectors_df(spark, points)
    index = NeighbourIndex.build(
        df.filter("unique_id >= 100"), SearchSettings(5), cell_rows=200
    )
    distances = np.where(np.arange(1_500) >= 100, distance_matrix(points)[:100], np.inf)
    assert collect_hits(
        index.nearest(as_queries(df.filter("unique_id < 100")))
    ) == reference_top_k(distances, 5)
    assert index.nearest(as_queries(df.limit(0))).isEmpty()


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.floats(-1, 1e300) | st.sampled_from([0.0, -0.0, 1.0, np.inf]),
        )
    )
)
@hypothesis_settings(deadline=None, database=None)
def test_packed_sort_matches_lexsort(hits):
    group_ids = np.array([hit[0] for hit in hits], int)
    costs = np.array([hit[1] for hit in hits])
    ids = -np.arange(len(hits))
    assert (
        top_k_per_group(group_ids, costs, ids, None).tolist()
        == np.lexsort((ids, costs, group_ids)).tolist()
    )


@pytest.fixture(scope="module")
def clustered(spark):
    points = np.abs(generate_points("copies", 600))
    ids = np.arange(600)
    points[::10] = 0
    clusters = np.where(ids % 4, 0, ids // 20)
    df = (
        make_vectors_df(spark, points, clusters)
        .drop("popularity")
        .toDF("id", "cluster_id", "features")
    )
    return df, np.where(clusters[:, None] == clusters, cosine_matrix(points), -np.inf)


@pytest.mark.parametrize("cell_rows", [100_000, 80])
def test_find_most_similar_matches_brute_force(clustered, cell_rows):
    df, cosines = clustered
    expected = [
        (*row[:3], -row[3])
        for row in reference_top_k(np.diag(np.full(600, np.inf)) - cosines, 3)
    ]
    assert (
        collect_sorted_rows(
            find_most_similar(df, 3, cell_rows),
            "id",
            "rank",
            "other_id",
            "cosine_similarity",
        )
        == expected
    )


@pytest.mark.parametrize("cell_rows", [100_000, 80])
def test_find_similar_pairs_returns_all_pairs_meeting_threshold(clustered, cell_rows):
    df, cosines = clustered
    expected = list(map(tuple, np.argwhere(np.triu(cosines >= 0.99, 1))))
    assert (
        collect_sorted_rows(find_similar_pairs(df, 0.99, cell_rows), "id", "other_id")
        == expected
    )


def test_tiles_cover_every_pair_once(clustered, like_a_large_table):
    df, cosines = clustered
    expected = [
        (i, j, cosines[i, j]) for i, j in np.argwhere(np.isfinite(cosines[:150, :150]))
    ]
    pairs_df = score_all_pairs(df.filter("id < 150"), 4, tile_rows=16)
    assert_same_rows(pairs_df.drop("cluster_id").collect(), expected)


def test_cluster_of_duplicate_rows_is_balanced_across_partitions(
    spark, like_a_large_table
):
    duplicates_df = spark.range(400).selectExpr(
        "1L AS id", "0 AS cluster_id", "array(1D, 2D) AS features"
    )
    sizes = [
        row[1]
        for row in score_all_pairs(duplicates_df, 2, tile_rows=20)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 400**2
    assert max(sizes) <= 2 * sum(sizes) / min(spark.sparkContext.defaultParallelism, 8)


def test_pair_counts(spark):
    rows = [(n, cluster, [1.0]) for n, cluster in enumerate([0, 0, 0, 1, 1, 2])]
    df = create_small_dataframe(
        spark, rows, "id bigint, cluster_id int, features array<double>"
    )
    assert Counter(row.cluster_id for row in score_all_pairs(df, 1).collect()) == {
        0: 9,
        1: 4,
        2: 1,
    }
    assert collect_sorted_rows(
        score_all_pairs(df, 1, unique_pairs=True), "id", "other_id"
    ) == [(0, 1), (0, 2), (1, 2), (3, 4)]


def make_cell_batches(points: np.ndarray, queries: np.ndarray, radius: float = np.inf):
    """Yield a search task's input as Arrow batches: a cell's vectors, then the queries routed to it."""
    for vectors, id_col, null_col in (
        (points, "unique_id", "query_id"),
        (queries, "query_id", "unique_id"),
    ):
        for start in range(0, len(vectors), 10_000):
            chunk = vectors[start : start + 10_000]
            embeddings = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1, dtype=np.int32) * chunk.shape[1],
                chunk.ravel(),
            )
            ids = {
                id_col: start + np.arange(len(chunk)),
                null_col: pa.nulls(len(chunk), pa.int64()),
            }
            yield pa.record_batch(
                {
                    **dict(sorted(ids.items())),
                    "embedding": embeddings,
                    "_radius": [radius] * len(chunk),
                }
            )


def measure_exact_search_peak_bytes(
    points: np.ndarray, queries: np.ndarray, radius: float = np.inf
) -> int:
    """Search one cell, spot-check the results against brute force, and return peak traced memory in bytes."""
    task = SearchTask(SearchSettings(5), ["unique_id"])
    batches = list(make_cell_batches(points, queries, radius))
    tracemalloc.start()
    try:
        results = pa.concat_batches(list(task.find_lists(iter(batches))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(results["query_id"].to_pylist()) == list(range(len(queries)))
    for row in results.to_pylist()[:: len(queries) // 10]:
        distances = sum(np.square(points.astype(float) - queries[row["query_id"]]).T)
        nearest = np.argsort(distances, kind="stable")[:5]
        assert (row["unique_id"], row["distance"]) == (
            nearest.tolist(),
            distances[nearest].tolist(),
        )
    return peak_bytes


def test_task_memory_is_bounded_relative_to_cell_size():
    points = np.random.default_rng(7).normal(size=(200_000, 7)).astype(np.float32)
    assert measure_exact_search_peak_bytes(points, points[:20]) < 5 * points.nbytes


def test_search_uses_one_python_worker_per_task(spark, monkeypatch):
    df = make_vectors_df(spark, generate_points("spread", 200))
    index = NeighbourIndex.build(df, SearchSettings(3), cell_rows=80)
    plans = []
    original_checkpoint = neighbours.checkpoint
    monkeypatch.setattr(
        neighbours,
        "checkpoint",
        lambda input_df: plans.append(physical_plan(input_df))
        or original_checkpoint(input_df),
    )
    plans.append(physical_plan(index.nearest(as_queries(df))))
    assert (
        max(
            stage.count("InArrow") for plan in plans for stage in plan.split("Exchange")
        )
        == 1
    )


def test_distant_queries_use_bounded_memory():
    points = np.random.default_rng(8).normal(size=(8_000, 6)).astype(np.float32)
    assert (
        measure_exact_search_peak_bytes(points, points[:500] + 50, radius=1e6)
        < 40 << 20
    )


@pytest.mark.parametrize(("width", "scale"), [(2, 1e-40), (3, 1.0), (3, 3e38)])
def test_low_dimensional_search_is_exact_with_bounded_memory_at_any_magnitude(
    width, scale
):
    points = (np.random.default_rng(9).uniform(-1, 1, (200_000, width)) * scale).astype(
        np.float32
    )
    assert measure_exact_search_peak_bytes(points, points[:20]) < 100 * len(points)


def test_queries_fanning_out_to_all_cells_are_routed_in_batches():
    points = generate_points("spread", 10_000)
    settings = SearchSettings(5)
    (queries,) = make_cell_batches(points[:0], points)
    cells, members = build_kd_tree(settings.placed(queries), 500, cover_space=True)
    sizes = [
        batch.num_rows
        for batch in neighbours._route_to_cells(cells, settings, 1.0, iter([queries]))
    ]
    assert sum(sizes) == len(points) * len(members)
    assert max(sizes) < sum(sizes) / 8


def test_merge_group_size_is_bounded_with_high_fan_out(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_HITS_PER_MERGE", 2_000)
    groupings = []
    original_by_query = neighbours._by_query
    monkeypatch.setattr(
        neighbours,
        "_by_query",
        lambda *args: groupings.append(original_by_query(*args)) or groupings[-1],
    )
    points = generate_points("spread", 200)
    df = make_vectors_df(spark, points)
    hits_df = NeighbourIndex.build(df, SearchSettings(40), cell_rows=30).nearest(
        as_queries(df)
    )
    assert collect_hits(hits_df) == reference_top_k(distance_matrix(points), 40)
    assert (
        max(size for _, size in groupings[0].agg(F.sum(F.size("distance"))).collect())
        < 2 * 2_000
    )


@pytest.mark.parametrize("width", [2, 3, 32])
def test_cell_is_tiled_in_place(width):
    points = np.random.default_rng(10).normal(size=(200_000, width)).astype(np.float32)
    assert measure_exact_search_peak_bytes(
        points, points[:10]
    ) < points.nbytes + 56 * len(points)


def test_radius_pass_prunes_payload_columns(spark, monkeypatch):
    df = make_vectors_df(spark, generate_points("spread", 200))
    index = NeighbourIndex.build(df, SearchSettings(3), cell_rows=80)
    columns_per_call = []
    original_run = neighbours._run

    def spy_run(groups, *args):
        columns_per_call.append(groups.max().columns)
        return original_run(groups, *args)

    monkeypatch.setattr(neighbours, "_run", spy_run)
    assert "popularity" in index.nearest(as_queries(df)).columns
    assert ["max(popularity)" in columns for columns in columns_per_call[:2]] == [
        False,
        True,
    ]


@pytest.mark.parametrize("radius", [2.0, 1e6])
def test_ranking_many_candidates_uses_bounded_memory(radius):
    points = np.random.default_rng(11).normal(size=(4_000, 7)).astype(np.float32)
    assert (
        measure_exact_search_peak_bytes(points, points[:2_000] / 9, radius) < 16 << 20
    )


def test_routing_batch_size_does_not_grow_with_cell_count():
    points = generate_points("spread", 2_048)
    settings = SearchSettings(5)
    (queries,) = make_cell_batches(points[:0], points)

    def get_max_batch_rows(cell_rows: int) -> int:
        cells, members = build_kd_tree(
            settings.placed(queries), cell_rows, cover_space=True
        )
        sizes = [
            batch.num_rows
            for batch in neighbours._route_to_cells(
                cells, settings, 1.0, iter([queries])
            )
        ]
        assert sum(sizes) == len(points) * len(members)
        return max(sizes)

    assert get_max_batch_rows(2) <= get_max_batch_rows(8)
