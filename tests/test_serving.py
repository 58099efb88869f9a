"""Tests for published embeddings, incremental appends and stored index search against a NumPy reference."""

import csv

import numpy as np
import pytest
from pyspark.sql.types import StructType

from tests.plain_numpy import column, load_complete_tracks, squared_distances_to_centres
from tests.support import (
    assert_same_rows,
    create_data_dir,
    make_catalog_row,
    collect_sorted_rows,
    run_sql,
    with_read_count,
)
from tests.test_components import expected_components
from trackloom import cli
from trackloom.operators.catalog import resolve_seed_positions
from trackloom.plans import components, indexes, serving
from trackloom.plans.autoencoders_sql import ENSEMBLE_EMBEDDINGS, PLAIN_EMBEDDINGS
from trackloom.plans.features import prepare_features
from trackloom.plans.features_sql import FEATURE_TABLE
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.session import create_small_dataframe
from trackloom.sources.tables import load
from trackloom.sources.versions import read_table, iter_versions


def nearest(vectors: np.ndarray, query) -> list[tuple[int, float]]:
    """Return the indices and squared distances of the 200 nearest vectors, rounding both inputs to float32."""
    distances = np.square(np.float32(vectors).astype(float) - np.float32(query)).sum(
        axis=1
    )
    return [
        (idx, distances[idx])
        for idx in np.argsort(distances, kind="stable")[:200].tolist()
    ]


def test_append_catalog_delivery_is_idempotent_and_does_not_refit(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        track_catalog=[make_catalog_row(n, year=2000 + n % 3 * 10) for n in range(40)],
    )
    deliveries = {
        "a.csv": [
            make_catalog_row(100, 3, year=2005),
            make_catalog_row(100, 4, year=1),
            make_catalog_row(5, 77),
            make_catalog_row(104, 6, year=2030),
        ],
        "b.csv": [
            make_catalog_row(100, 9),
            make_catalog_row(101, 3, year=2000),
            make_catalog_row(102, tempo=None),
            make_catalog_row(103, 6, year=2030),
        ],
    }
    for filename, listings in deliveries.items():
        with (tmp_path / filename).open("w", newline="") as file:
            writer = csv.DictWriter(
                file, StructType.fromDDL(TABLE_SCHEMAS["track_catalog"]).names
            )
            writer.writeheader()
            writer.writerows(listings)
    published = collect_sorted_rows(serving.serve_embeddings(spark, data_dir, data_dir))
    audio_features = load_complete_tracks(data_dir).sound
    labels = np.array([row[1] for row in published])
    clusters = squared_distances_to_centres(
        audio_features, [audio_features[labels == n].mean(axis=0) for n in range(6)]
    ).argmin(axis=1)
    expected = [(*row, False) for row in published]
    for position, reference_idx, scaled_year in [(100, 3, 0.5), (103, 6, 1.5)]:
        expected.append(
            (
                position,
                clusters[reference_idx],
                scaled_year,
                [*published[reference_idx][3][:6], scaled_year],
                True,
            )
        )

    assert_same_rows(
        serving.append_catalog_delivery(
            spark, f"{data_dir}/*.csv", data_dir, data_dir
        ).collect(),
        expected,
    )
    assert collect_sorted_rows(
        read_table(spark, f"{data_dir}/quarantine/listings"), "src_pos", "reason"
    ) == [
        (5, "position_taken"),
        *[(100, "position_repeated")] * 2,
        (101, "duplicate"),
        (102, "incomplete"),
        (104, "duplicate"),
    ]
    assert_same_rows(
        serving.append_catalog_delivery(
            spark, f"{data_dir}/*.csv", data_dir, data_dir
        ).collect(),
        expected,
    )
    assert collect_sorted_rows(
        serving.read_appended_listings(spark, data_dir), "track_id"
    ) == [("t100",), ("t103",)]
    assert len(list(iter_versions(spark, f"{data_dir}/track_vectors"))) == 2


def test_recommend_by_track_id_resolves_ids_dropped_by_deduplication(spark, tmp_path):
    catalog = [make_catalog_row(n, popularity=n) for n in range(40)]
    catalog += [
        make_catalog_row(50, 7, popularity=7),
        make_catalog_row(51, 2, popularity=0, track_id="t2"),
        make_catalog_row(52, tempo=None),
    ]
    catalog += [
        make_catalog_row(53, 8, popularity=8),
        make_catalog_row(54, track_id="t53"),
    ]
    data_dir = create_data_dir(tmp_path, track_catalog=catalog)
    requested_ids = ["t2", "t2", "t50", "t52", "t53", "T2"]
    cli.main(
        [
            "recommend_by_track_id",
            "--data-dir",
            data_dir,
            "--output-dir",
            data_dir,
            "--track-ids",
            *requested_ids,
        ]
    )

    tracks, audio_features = load_complete_tracks(data_dir)
    vectors = expected_components(audio_features)[:, :6]
    expected = []
    for track_id, seed in [("t2", 2), ("t50", 7), ("t53", 54)]:
        hits = [
            (tracks[n], distance)
            for n, distance in nearest(
                vectors, vectors[column(tracks, "src_pos") == seed]
            )
        ]
        candidates = [
            (row, distance)
            for row, distance in hits
            if row["src_pos"] != seed and row["track_id"] != track_id
        ]
        ranked = sorted(
            (distance * (1 + 5 * row["popularity"]), row["src_pos"], row["track_name"])
            for row, distance in candidates
        )
        expected += [
            (track_id, seed, rank, *row)
            for rank, row in enumerate(ranked[:10], start=1)
        ]
    recommendations_df = read_table(spark, f"{data_dir}/track_id_recommendations")
    actual_df = recommendations_df.select(
        "query_track_id", "seed_src_pos", "rank", "score", "src_pos", "track_name"
    )
    assert_same_rows(actual_df.collect(), expected, 1e-6)
    expected_unanswered = [("T2", "unknown_track"), ("t52", "incomplete_or_alone")]
    assert (
        collect_sorted_rows(read_table(spark, f"{data_dir}/unanswered_track_ids"))
        == expected_unanswered
    )


def test_dropped_ids_are_resolved_in_two_catalog_scans(
    spark, tmp_path, like_a_large_table
):
    rows = [
        make_catalog_row(0, track_id=None),
        make_catalog_row(1, tempo=None),
        make_catalog_row(2, tempo=0.0),
        make_catalog_row(3, genre=None),
    ]
    rows += [
        make_catalog_row(4, 0),
        make_catalog_row(5, 1, tempo=np.nan),
        make_catalog_row(6, 2, tempo=-0.0),
        make_catalog_row(7, 3, genre=None),
    ]
    rows += [
        make_catalog_row(8, 0, track_id="t7"),
        make_catalog_row(9, 0),
        make_catalog_row(10, track_id="t9"),
        make_catalog_row(11, 0, track_id=None),
    ]
    data_dir = create_data_dir(tmp_path, track_catalog=rows)
    catalog_df, rows_read = with_read_count(load(spark, data_dir, "track_catalog"))
    requested_ids = [
        (track_id,)
        for track_id in ("t1", "t4", "t4", "t5", "t6", "t7", "t9", "unknown", "", None)
    ]
    seeds_df = resolve_seed_positions(
        create_small_dataframe(spark, requested_ids, "track_id string"),
        catalog_df,
        prepare_features(spark, data_dir),
    )
    assert collect_sorted_rows(seeds_df) == [
        ("t1", 1),
        ("t4", 0),
        ("t5", 1),
        ("t6", 2),
        ("t7", 3),
        ("t9", 10),
    ]
    assert rows_read.value == 2 * len(rows)


def test_index_details_are_scanned_once(spark, tmp_path):
    bundle_df = spark.range(5).selectExpr(
        "id AS unique_id", "array(double(id)) AS embedding"
    )
    details_df, rows_read = with_read_count(
        spark.range(6).selectExpr("id AS unique_id", "-id AS label")
    )
    assert indexes.index_bundle(bundle_df, str(tmp_path), details=details_df) == 1
    hits_df = indexes.search_index(
        bundle_df.withColumnRenamed("unique_id", "query_id"), str(tmp_path), 1
    )
    assert collect_sorted_rows(hits_df, "query_id", "label") == [
        (n, -n) for n in range(5)
    ]
    assert rows_read.value == 6


def test_latent_code_search_uses_index_of_matching_dimension(spark, awkward_dir):
    from_clause = (
        f"FROM ({FEATURE_TABLE}) SEMI JOIN recommend_requests USING (track_id)"
    )
    seed_ids = run_sql(
        f"SELECT min(unique_id) {from_clause} GROUP BY track_id", awkward_dir
    )[0].to_pylist()
    expected = []
    for model, dim, sql in [
        ("plain", 2, PLAIN_EMBEDDINGS),
        ("ensemble", 3, ENSEMBLE_EMBEDDINGS),
    ]:
        embeddings = run_sql(
            f"FROM ({sql}) ORDER BY unique_id", awkward_dir
        ).to_pylist()
        for seed in (row for row in embeddings if row["unique_id"] in seed_ids):
            hits = enumerate(
                nearest(column(embeddings, "embedding"), seed["embedding"]), start=1
            )
            expected += [
                (
                    model,
                    dim,
                    seed["unique_id"],
                    rank,
                    embeddings[n]["unique_id"],
                    distance,
                )
                for rank, (n, distance) in hits
            ]
    assert expected
    assert_same_rows(
        indexes.search_latent_codes(spark, awkward_dir).collect(), expected, 1e-6
    )


def test_search_supports_fetched_tracks_not_in_index(spark, awkward_dir):
    catalog_rows = (
        components.pca_project(spark, awkward_dir).orderBy("src_pos").collect()
    )
    expected = [
        (query.track_id, rank, catalog_rows[idx].src_pos, distance)
        for query in components.embed_fetched_tracks(spark, awkward_dir).collect()
        for rank, (idx, distance) in enumerate(
            nearest(column(catalog_rows, "components")[:, :6], query.components),
            start=1,
        )
    ]
    assert expected
    assert_same_rows(
        indexes.search_fetched_tracks(spark, awkward_dir).drop("track_id").collect(),
        expected,
        1e-6,
    )


def test_index_uses_most_common_dimension_and_rejects_larger_k(spark, tmp_path):
    rows = [(1, [0.0]), (2, [3.0]), (3, [1.0, 1.0]), (4, [1e300]), (5, None)]
    create_small_dataframe(
        spark, rows, "unique_id bigint, embedding array<double>"
    ).write.parquet(f"{tmp_path}/vectors")
    create_small_dataframe(
        spark, [(0, [2.0]), *rows[2:]], "query_id int, embedding array<double>"
    ).write.parquet(f"{tmp_path}/q")
    assert collect_sorted_rows(
        indexes.index_vectors(spark, f"{tmp_path}/vectors", f"{tmp_path}/index", k=2)
    ) == [(0, 2)]
    hits_df = indexes.search_vectors(spark, f"{tmp_path}/q", f"{tmp_path}/index", k=1)
    assert collect_sorted_rows(hits_df, "query_id", "unique_id", "distance") == [
        (0, 2, 1.0)
    ]
    with pytest.raises(ValueError, match="at most"):
        indexes.search_vectors(spark, f"{tmp_path}/q", f"{tmp_path}/index", k=3)
