"""Tests for PCA and the jobs that use it, checked against a singular value decomposition."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.awkward import catalog_rows
from tests.plain_numpy import (
    assert_clusters_converged,
    best_inertia,
    column,
    load_complete_tracks,
    principal_axes,
)
from tests.support import (
    create_data_dir,
    make_catalog_row,
    collect_sorted_rows,
    run_sql,
)
from trackloom.operators.blocks import RowBlocks
from trackloom.operators.pca import PrincipalAxes
from trackloom.plans import components
from trackloom.plans.catalog_sql import FINITE_CATALOG
from trackloom.plans.embeddings import build_pca_embeddings
from trackloom.plans.features_sql import FEATURE_TABLE
from trackloom.plans.ingest_sql import LATEST_AUDIO_FEATURES
from trackloom.plans.serving import publish_embeddings
from trackloom.schemas import AUDIO_FEATURES
from trackloom.sources.versions import read_table, require_version, iter_versions


def expected_components(audio_features: np.ndarray) -> np.ndarray:
    return (audio_features - audio_features.mean(axis=0)) @ principal_axes(
        audio_features
    )[0].T


def test_projection(spark, any_dir):
    tracks = load_complete_tracks(any_dir)
    rows = components.pca_project(spark, any_dir).orderBy("unique_id").collect()
    assert [row[:2] for row in rows] == [
        (row["unique_id"], row["src_pos"]) for row in tracks.rows
    ]
    assert_allclose(
        column(rows, "components"), expected_components(tracks.sound), atol=1e-9
    )


def test_explained_variance(spark, any_dir):
    axes, variances = principal_axes(load_complete_tracks(any_dir).sound)
    rows = components.explained_variance(spark, any_dir).orderBy("component").collect()
    assert_allclose(column(rows, "loadings"), axes, atol=1e-9)
    assert_allclose(column(rows, "variance"), variances)
    assert_allclose(column(rows, "ratio"), variances / variances.sum())
    assert_allclose(
        column(rows, "cumulative_ratio"), variances.cumsum() / variances.sum()
    )


def test_sample_fit_approximates_full_fit(spark, data_dir):
    audio_features = load_complete_tracks(data_dir).sound
    _, variances = principal_axes(audio_features)
    rows = components.pca_sample_fit(spark, data_dir).orderBy("component").collect()
    axes = column(rows, "loadings")
    assert {row.sample_rows for row in rows} == {round(len(audio_features) / 2)}
    assert_allclose(axes @ axes.T, np.eye(13), atol=1e-9)
    assert_allclose(
        column(rows, "ratio"),
        variances / variances.sum(),
        atol=2 / np.sqrt(len(audio_features)),
    )
    assert (audio_features @ axes[:6].T).var(axis=0, ddof=1).sum() >= 0.98 * variances[
        :6
    ].sum()


def test_pca_handles_too_few_or_identical_rows(spark, tmp_path):
    single_row_dir = create_data_dir(
        tmp_path / "single",
        track_catalog=[make_catalog_row(0), make_catalog_row(1, tempo=None)],
    )
    assert components.explained_variance(spark, single_row_dir).isEmpty()
    assert collect_sorted_rows(components.pca_project(spark, single_row_dir)) == [
        (0, 0, [0.0] * 13)
    ]
    zero_variance_rows = [
        make_catalog_row(0, sound=1),
        make_catalog_row(1, sound=1, popularity=9),
        make_catalog_row(2, year=None),
        make_catalog_row(3, year=None),
    ]
    zero_variance_dir = create_data_dir(
        tmp_path / "equal", track_catalog=zero_variance_rows
    )
    assert (
        collect_sorted_rows(
            components.explained_variance(spark, zero_variance_dir), "variance", "ratio"
        )
        == [(0.0, None)] * 13
    )
    assert components.pca_sample_fit(spark, zero_variance_dir).isEmpty()


def test_variance_is_numerically_stable_with_large_mean(spark):
    df = spark.range(1_000).selectExpr("1e9 + id % 2 AS x", "1e9 AS y")
    assert_allclose(
        PrincipalAxes.fit(df, ["x", "y"]).variances, [250 / 999, 0], atol=1e-12
    )


def test_fit_blocks_is_bitwise_identical_across_partition_counts(spark):
    def fit(num_partitions: int) -> PrincipalAxes:
        with RowBlocks(
            df.repartition(num_partitions), "id", ["x", "y"], seed=1
        ) as blocks:
            return PrincipalAxes.fit_blocks(blocks, ["x", "y"])

    df = spark.range(40_000).selectExpr(
        "id", "sin(id) AS x", "sin(id) + cos(id * id) / 3 AS y"
    )
    first, second = fit(2), fit(7)
    assert np.array_equal(first.axes, second.axes) and np.array_equal(
        first.means, second.means
    )
    assert_allclose(first.axes, PrincipalAxes.fit(df, ["x", "y"]).axes)


def test_fetched_tracks_are_projected_with_catalog_pca_model(spark, any_dir):
    def to_feature_matrix(rows):
        return np.array([[row[name] for name in AUDIO_FEATURES] for row in rows], float)

    catalog = run_sql(FINITE_CATALOG, any_dir).to_pylist()
    audio_features = load_complete_tracks(any_dir).sound
    fetched_rows = (
        run_sql(f"{LATEST_AUDIO_FEATURES} ORDER BY track_id", any_dir)
        .drop_null()
        .to_pylist()
    )
    mins = np.nanmin(to_feature_matrix(catalog), axis=0)
    maxs = np.nanmax(to_feature_matrix(catalog), axis=0)
    expected = (
        (to_feature_matrix(fetched_rows) - mins) / (maxs - mins)
        - audio_features.mean(axis=0)
    ) @ principal_axes(audio_features)[0][:6].T
    catalog_ids = {row["track_id"] for row in catalog}
    rows = components.embed_fetched_tracks(spark, any_dir).orderBy("track_id").collect()
    assert [row[:2] for row in rows] == [
        (row["track_id"], row["track_id"] in catalog_ids) for row in fetched_rows
    ]
    assert_allclose(column(rows, "components"), expected, atol=1e-9)


def test_embeddings_combine_components_and_year_with_low_inertia_clusters(
    spark, any_dir, tmp_path
):
    tracks = load_complete_tracks(any_dir)
    rows = (
        build_pca_embeddings(spark, any_dir, str(tmp_path))
        .orderBy("unique_id")
        .collect()
    )
    expected = np.column_stack(
        [expected_components(tracks.sound)[:, :6], column(tracks.rows, "year_encoded")]
    )
    assert_allclose(column(rows, "embedding"), expected, atol=1e-9)
    assert assert_clusters_converged(
        tracks.sound, column(rows, "cluster"), 6
    ) <= 1.2 * best_inertia(tracks.sound, 6)
    incomplete_count = read_table(spark, f"{tmp_path}/pca/incomplete_rows").count()
    assert len(rows) + incomplete_count == run_sql(FEATURE_TABLE, any_dir).num_rows
    csv_df = spark.read.csv(
        require_version(spark, f"{tmp_path}/pca/embeddings_csv").path, header=True
    )
    assert csv_df.columns == [
        "unique_id",
        "cluster",
        *(f"feature_{n}" for n in range(6)),
        "year_encoded",
    ]
    assert csv_df.count() == len(rows)
    assert (
        build_pca_embeddings(spark, any_dir, str(tmp_path))
        .orderBy("unique_id")
        .collect()
        == rows
    )


def test_models_sharing_output_dir_reuse_prepared_features(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    for expected_version_count, catalog in enumerate(
        [catalog_rows(), catalog_rows()[:50]], start=1
    ):
        input_dir = create_data_dir(tmp_path / "in", track_catalog=catalog)
        assert components.explained_variance(spark, input_dir, output_dir).count() == 13
        assert components.pca_project(spark, input_dir, output_dir).count() == len(
            load_complete_tracks(input_dir).rows
        )
        assert (
            len(list(iter_versions(spark, f"{output_dir}/features")))
            == expected_version_count
        )
