"""Tests for k-means and silhouette scores against NumPy reference implementations."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.plain_numpy import (
    assert_clusters_converged,
    best_inertia,
    best_kmeans_plus_plus_inertia,
    column,
    load_complete_tracks,
    squared_distances_to_centres,
    run_lloyd,
    silhouette_scores,
)
from tests.support import (
    INTEGER_FEATURES,
    assert_same_rows,
    create_data_dir,
    make_catalog_row,
    collect_sorted_rows,
    run_sql,
)
from trackloom.operators import blocks as row_blocks
from trackloom.operators.blocks import RowBlocks
from trackloom.operators.clusters import compute_cluster_stats, refine_clusters
from trackloom.operators.kmeans import fit_kmeans
from trackloom.operators.sampling import sample_with_replacement
from trackloom.operators.silhouette import (
    compute_euclidean_silhouette,
    compute_squared_silhouette,
)
from trackloom.plans import clustering
from trackloom.plans.clustering_sql import CLUSTERED_VECTORS
from trackloom.plans.embeddings import build_pca_embeddings
from trackloom.plans.search_sql import VALID_VECTORS
from trackloom.schemas import AUDIO_FEATURES
from trackloom.session import create_small_dataframe
from trackloom.sources.versions import read_table


def fit(df, cluster_counts: list[int]):
    with RowBlocks(df, "id", df.columns[1:], seed=44) as blocks:
        return fit_kmeans(blocks, cluster_counts)


def make_collinear_vectors_df(spark, *members: tuple):
    rows = [
        (n, cluster, [float(coordinate)])
        for n, (cluster, coordinate) in enumerate(members)
    ]
    return create_small_dataframe(
        spark, rows, "unique_id bigint, cluster int, embedding array<double>"
    )


def test_sweep_reports_converged_clusters_with_low_inertia(spark, any_dir):
    audio_features = load_complete_tracks(any_dir).sound
    report = clustering.kmeans_k_sweep(spark, any_dir).orderBy("k", "cluster").collect()
    for k in range(2, 11):
        rows = [row for row in report if row.k == k]
        distances = squared_distances_to_centres(audio_features, column(rows, "centre"))
        labels = distances.argmin(axis=1)
        assert (
            list(dict.fromkeys(labels))
            == [row.cluster for row in rows]
            == list(range(k))
        )
        assert_allclose(column(rows, "size"), np.bincount(labels))
        assert_allclose(
            column(rows, "inertia"), np.bincount(labels, distances.min(axis=1))
        )
        assert all(
            np.linalg.norm(
                row.centre - audio_features[labels == row.cluster].mean(axis=0)
            )
            < 0.02
            for row in rows
        )
        assert column(rows, "inertia").sum() <= 1.2 * best_inertia(audio_features, k)


def test_sweep_skips_k_above_distinct_point_count(spark, tmp_path):
    input_dir = create_data_dir(
        tmp_path,
        track_catalog=[
            make_catalog_row(n, sound=n % 3, popularity=n) for n in range(30)
        ],
    )
    assert collect_sorted_rows(
        clustering.kmeans_k_sweep(spark, input_dir), "k", "cluster"
    ) == [(2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]


def test_rare_points_missed_by_initialisation_get_own_clusters(spark):
    df = spark.range(120_000).selectExpr(
        "id", "if(id % 30000 = 7, id / 1e4, 0.1D) AS x"
    )
    models = fit(df, [5, 6])
    assert list(models[5].sizes) == list(models[6].sizes) == [119_996, 1, 1, 1, 1]


def test_initialisation_accounts_for_rare_outliers_across_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(row_blocks, "BLOCK_ROWS", 400)
    rng = np.random.default_rng(0)
    catalog = [
        make_catalog_row(n, **dict.fromkeys(INTEGER_FEATURES, 1)) for n in range(20_000)
    ]
    for feature in sorted(set(AUDIO_FEATURES) - set(INTEGER_FEATURES)):
        for row_index in rng.choice(len(catalog), 4):
            catalog[row_index][feature] = 1000.0
    input_dir = create_data_dir(tmp_path, track_catalog=catalog)
    audio_features = load_complete_tracks(input_dir).sound
    reference_inertias = {
        k: best_kmeans_plus_plus_inertia(audio_features, k, iterations=10)
        for k in range(2, 11)
    }
    actual_inertias = dict(
        clustering.kmeans_k_sweep(spark, input_dir)
        .groupBy("k")
        .sum("inertia")
        .collect()
    )
    assert all(
        actual_inertias[k] <= 1.2 * reference_inertias[k] for k in reference_inertias
    )
    labels = column(
        build_pca_embeddings(spark, input_dir).orderBy("unique_id").collect(), "cluster"
    )
    assert (
        assert_clusters_converged(audio_features, labels, 6)
        <= 1.2 * reference_inertias[6]
    )


def test_fit_warns_when_not_converged(spark):
    with RowBlocks(spark.range(100), "id", ["double(id)"], seed=44) as blocks:
        with pytest.warns(
            RuntimeWarning, match=r"not settled after 1 iterations for k in \[3\]"
        ):
            assert len(fit_kmeans(blocks, [3], max_iterations=1)[3].centres) == 3


def test_fit_does_not_depend_on_partitioning(spark, like_a_large_table):
    df = spark.range(20_000).selectExpr(
        "id", "hash(id) / 2e9 AS x", "hash(id, 1) / 2e9 AS y"
    )
    first, second = (
        fit(df.repartition(num_partitions), [4])[4] for num_partitions in (1, 7)
    )
    assert np.array_equal(first.centres, second.centres)
    assert collect_sorted_rows(
        first.assign(df, ["x", "y"]).groupBy("cluster").count()
    ) == list(enumerate(second.sizes))


def test_refinement_matches_lloyd_iterations(spark, data_dir):
    stored_rows = run_sql(f"{VALID_VECTORS} ORDER BY unique_id", data_dir).to_pylist()
    points = column(stored_rows, "embedding")
    old_labels = column(stored_rows, "cluster")
    cluster_ids = np.array(sorted(set(old_labels) - {None}))
    labels, centres = run_lloyd(
        points,
        np.array(
            [
                points[old_labels == cluster_id].mean(axis=0)
                for cluster_id in cluster_ids
            ]
        ),
        20,
    )
    rows = clustering.kmeans_refine(spark, data_dir).orderBy("unique_id").collect()
    assert [(row.old_cluster, row.cluster) for row in rows] == list(
        zip(old_labels, cluster_ids[labels], strict=True)
    )
    assert_allclose(
        column(rows, "distance"), np.square(points - centres[labels]).sum(axis=1)
    )


@pytest.mark.parametrize("max_inline", [100, 1])
def test_refinement_breaks_ties_by_lowest_id_and_keeps_empty_cluster_centres(
    spark, max_inline
):
    df = make_collinear_vectors_df(spark, (7, 0), (-2, 4), (9, 4), (None, 2), (None, 5))
    expected_first_iteration = [
        (0, 7, 7, 0),
        (1, -2, -2, 1 / 16),
        (2, 9, -2, 1 / 16),
        (3, None, -2, 49 / 16),
        (4, None, -2, 25 / 16),
    ]
    assert_same_rows(
        refine_clusters(df, 1, 1, max_inline).collect(), expected_first_iteration
    )
    converged_df = refine_clusters(df, 1, 20, max_inline)
    assert collect_sorted_rows(converged_df, "unique_id", "cluster") == list(
        enumerate([7, 9, 9, -2, 9])
    )


def test_refinement_matches_for_joined_and_inlined_centres(spark):
    df = make_collinear_vectors_df(
        spark, *((min(n, 3), n * 1.01**n) for n in range(300))
    )
    assert_same_rows(
        refine_clusters(df, 1, 12, max_inline=1).collect(),
        refine_clusters(df, 1, 12).collect(),
    )


def test_refinement_is_empty_without_existing_clusters(spark):
    assert refine_clusters(
        make_collinear_vectors_df(spark, (None, 1), (None, 2)), 1
    ).isEmpty()


def test_stats_and_silhouettes_for_two_small_clusters(spark):
    df = make_collinear_vectors_df(spark, (0, 0), (0, 1), (1, 4), (1, 6))
    assert collect_sorted_rows(compute_cluster_stats(df, 1)) == [
        (0, 2, [0.5], 0.5),
        (1, 2, [5.0], 2.0),
    ]
    assert column(
        compute_euclidean_silhouette(df).collect(), "silhouette"
    ).mean() == pytest.approx(0.653734, abs=1e-6)
    assert column(
        compute_squared_silhouette(df, 1).collect(), "silhouette"
    ).mean() == pytest.approx(0.862892, abs=1e-6)


def test_silhouette_is_zero_for_singleton_and_coincident_clusters(spark):
    df = make_collinear_vectors_df(spark, *[(0, 0.1)] * 3, *[(1, 0.1)] * 7, (2, 5))
    assert collect_sorted_rows(compute_euclidean_silhouette(df)) == [
        (0, 3, 0.0),
        (1, 7, 0.0),
        (2, 1, 0.0),
    ]
    assert set(
        collect_sorted_rows(compute_squared_silhouette(df, 1).drop("unique_id"))
    ) == {(0, 1, 0.0), (1, 0, 0.0), (2, 0, 0.0)}


def test_single_cluster_has_no_silhouette(spark, tmp_path):
    vectors = [{"unique_id": n, "cluster": 0, "embedding": [n] * 7} for n in range(3)]
    input_dir = create_data_dir(tmp_path, track_vectors=vectors)
    assert clustering.silhouette_squared(spark, input_dir).isEmpty()
    assert clustering.silhouette_per_cluster_sample(spark, input_dir).isEmpty()
    assert clustering.silhouette_uniform_draws(spark, input_dir).isEmpty()


def test_squared_silhouette_matches_for_joined_and_inlined_centres(
    spark, like_a_large_table
):
    df = make_collinear_vectors_df(spark, *((n % 17, n * n % 101) for n in range(200)))
    assert_same_rows(
        compute_squared_silhouette(df, 1, max_inline=3).collect(),
        compute_squared_silhouette(df, 1).collect(),
    )


def test_chunked_silhouette_matches_full_silhouette(spark):
    members = [(n % 5, n * n % 101) for n in range(200)]
    labels, coordinates = np.array(members).T
    scores = silhouette_scores(coordinates[:, None], labels)
    expected = [(cluster, 40, scores[labels == cluster].mean()) for cluster in range(5)]
    assert_same_rows(
        compute_euclidean_silhouette(
            make_collinear_vectors_df(spark, *members), strip_rows=30
        ).collect(),
        expected,
        1e-7,
    )


def test_sampled_silhouettes_match_full_silhouette(spark, any_dir):
    stored_rows = run_sql(CLUSTERED_VECTORS, any_dir).to_pylist()
    labels = column(stored_rows, "cluster")
    scores = silhouette_scores(column(stored_rows, "embedding"), labels)
    expected = [
        (n, sum(labels == n), scores[labels == n].mean(), scores.mean())
        for n in np.unique(labels)
    ]
    assert_same_rows(
        clustering.silhouette_per_cluster_sample(spark, any_dir).collect(),
        expected,
        1e-7,
    )
    uniform_report = clustering.silhouette_uniform_draws(spark, any_dir).collect()
    scores_including_self = silhouette_scores(
        column(stored_rows, "embedding"), labels, count_self=True
    )
    assert_same_rows(
        uniform_report, [(len(stored_rows), 20_000, scores_including_self.mean())], 0.02
    )


def test_pca_cluster_quality(spark, awkward_dir):
    audio_features = load_complete_tracks(awkward_dir).sound
    labels = column(
        build_pca_embeddings(spark, awkward_dir).orderBy("unique_id").collect(),
        "cluster",
    )
    scores = silhouette_scores(audio_features, labels)
    sizes = np.bincount(labels)
    expected = [
        (
            n,
            size,
            size * audio_features[labels == n].var(axis=0).sum(),
            size,
            scores[labels == n].mean(),
        )
        for n, size in enumerate(sizes)
    ]
    assert_same_rows(
        clustering.pca_cluster_quality(spark, awkward_dir).collect(), expected, 1e-7
    )


def test_latent_cluster_quality(spark, data_dir, tmp_path):
    report = (
        clustering.latent_cluster_quality(spark, data_dir, str(tmp_path))
        .orderBy("cluster")
        .collect()
    )
    embeddings_df = read_table(spark, f"{tmp_path}/plain/embeddings")
    sampled_rows = sample_with_replacement(embeddings_df, "unique_id", 20_000).collect()
    labels = column(sampled_rows, "cluster")
    scores = silhouette_scores(column(sampled_rows, "embedding"), labels)
    assert [(row.cluster, row.size) for row in report] == collect_sorted_rows(
        embeddings_df.groupBy("cluster").count()
    )
    assert list(column(report, "sample_rows")) == list(np.bincount(labels))
    assert_allclose(
        column(report, "silhouette"),
        np.bincount(labels, scores) / np.bincount(labels),
        atol=1e-7,
    )
