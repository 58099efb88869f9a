"""Small tests with hand-computed results, to catch mistakes shared by a job and its reference SQL."""

import math

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_data_dir,
    make_catalog_row,
    make_lookup_response,
    make_playlist_response,
    collect_sorted_rows,
    run_sql,
    make_stored_chart,
)
from trackloom.plans import catalog, charts, clustering
from trackloom.plans.catalog_sql import FINITE_CATALOG


@pytest.fixture(scope="module")
def on_a_line(spark, tmp_path_factory):
    """Create a dataset of collinear vectors at 0 to 6. Only listing 1 has nonzero popularity; vector 6 has no listing."""
    ids = ["a", "b", "b", "a", "c", "d"]
    genres = ["reel", "jig", None, None, "air", None]
    data_dir = tmp_path_factory.mktemp("line")
    return create_data_dir(
        data_dir,
        track_vectors=[
            {"unique_id": n, "cluster": cluster, "embedding": [float(n)] + [0.0] * 6}
            for n, cluster in enumerate([0, 0, 1, 1, None, 0, 2])
        ],
        track_catalog=[
            make_catalog_row(
                n,
                track_id=ids[n],
                genre=genres[n],
                popularity=90 * (n == 1),
                artist_name="xy"[n == 5],
            )
            | {
                "year": 2000 + n,
                "energy": math.nan if n else 0.5,
                "danceability": n / 10,
            }
            for n in range(6)
        ],
        recommend_requests=[
            {"request_id": n, "track_id": id_}
            for n, id_ in [(1, "a"), (1, "a"), (2, "d"), (3, "?")]
        ],
        stored_tracks=[
            {"track_id": id_, "track_preview_url": url, "artist_id": id_}
            for id_, url in [("a", "u"), ("b", ""), ("c", None), ("d", "u")]
        ],
        stored_artists=[{"artist_id": "b", "artist_name": "Bea"}],
        playlist_responses=[
            make_playlist_response(1, "p", 2, "ab"),
            make_playlist_response(2, "p", 1, "cd"),
        ],
    )


def test_cluster_profiles(spark, on_a_line):
    expected = [
        (0, 3, 2, 30, 2002, 0.5, 0.2, "jig", 1),
        (1, 2, 1, 0, 2002.5, None, 0.25, None, 0),
    ]
    assert_same_rows(clustering.cluster_profile(spark, on_a_line).collect(), expected)


def test_trending_board_and_chart_history(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        playlist_responses=[
            make_playlist_response(1, "p", 5, "bcb"),
            make_playlist_response(2, "p", 1, "ab"),
            make_playlist_response(3, "p", 9, []),
        ],
        stored_charts=[
            make_stored_chart("p", ("c", 1, "up"), ("z", 2, "up")),
            make_stored_chart("q", ("z", 4, "down")),
        ],
        stored_artists=[
            {"artist_id": "by-b", "artist_name": "Old", "artist_followers": 1}
        ],
        lookup_responses=[
            make_lookup_response(1, "artists", 1, [{"id": "by-b", "name": "New"}])
        ],
    )
    assert collect_sorted_rows(
        charts.trending_board(spark, data_dir).drop(
            "track_preview_url", "track_image_url"
        )
    ) == [
        ("p", "b", 1, "new", "song b", "by-b", "New", None),
        ("p", "c", 2, "up", "song c", "by-c", None, None),
        ("q", "z", 4, "down", None, None, None, None),
    ]
    assert collect_sorted_rows(
        charts.chart_history(spark, data_dir).drop("playlist_id")
    ) == [
        (1, "a", None, 1, "new", "dropped"),
        (1, "b", 1, 2, "down", "up"),
        (1, "c", 2, None, "new", "new"),
        (2, "a", 1, None, "still", "still"),
        (2, "b", 2, None, "still", "still"),
    ]


def test_duplicate_tracks(spark, tmp_path):
    listings = [
        make_catalog_row(9, 1, tempo=math.nan),
        make_catalog_row(4, 1, tempo=None, track_id=None),
        make_catalog_row(7, 1, tempo=math.inf),
        make_catalog_row(8, 1, tempo=None, genre="Reel"),
    ]
    expected = [(7, "t7", 4, None, 3), (9, "t9", 4, None, 3)]
    assert (
        collect_sorted_rows(
            catalog.duplicate_tracks(
                spark, create_data_dir(tmp_path, track_catalog=listings)
            )
        )
        == expected
    )


def test_approximate_summary_is_within_error_bounds(spark, any_dir, empty_dir):
    table = run_sql(FINITE_CATALOG, any_dir)
    summary = catalog.describe_catalog_approx(spark, any_dir).collect()
    assert sorted(row.column_name for row in summary) == sorted(catalog.NUMERIC_COLUMNS)
    for row in summary:
        values = np.sort(table[row.column_name].drop_null().to_numpy().astype(float))
        exact_stats = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values[0],
            values[-1],
        )
        assert (
            row.value_count,
            row.mean,
            row.stddev,
            row.minimum,
            row.maximum,
        ) == pytest.approx(exact_stats)
        assert row.q25 <= row.q50 <= row.q75
        for probability, quartile in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            ranks = np.flatnonzero(values == quartile) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )
    empty_summary = collect_sorted_rows(
        catalog.describe_catalog_approx(spark, empty_dir).drop("column_name")
    )
    assert empty_summary == [(0, *[None] * 7)] * 15
