"""Tests for batched lookups using a fake service."""

import json
import uuid
from collections import Counter

import pytest

from tests.support import (
    create_data_dir,
    make_catalog_row,
    collect_sorted_rows,
    make_track,
)
from trackloom.operators.lookups import LookupFailure, batched_lookup
from trackloom.plans.fetching import fetch_missing_details
from trackloom.plans.responses import fetch_and_land, missing_tracks
from trackloom.session import create_small_dataframe
from trackloom.sources.versions import read_log, read_table
from trackloom.streaming.tracks import stream_track_upserts


def test_each_batch_is_requested_once_per_attempt_and_failures_are_isolated(
    spark, tmp_path
):
    def fake_service(request):
        (tmp_path / uuid.uuid4().hex).write_text(
            f"{request.batch_no} {request.attempt} {''.join(request.ids)}"
        )
        if request.batch_no == 1:
            return LookupFailure("busy")
        if request.batch_no == 2 and request.attempt == 1:
            raise TimeoutError
        return [None if id_ == "a" else id_.upper() for id_ in request.ids]

    ids_df = create_small_dataframe(
        spark, [(id_,) for id_ in ["e", "b", "a", None, "d", "c", "a"]], "id string"
    )
    results_df = batched_lookup(ids_df, "id", fake_service, batch_size=2)
    assert results_df.count() == 5
    assert collect_sorted_rows(results_df) == [
        ("a", 0, 1, None, "not_found"),
        ("b", 0, 1, "B", None),
        ("c", 1, 3, None, "busy"),
        ("d", 1, 3, None, "busy"),
        ("e", 2, 2, "E", None),
    ]
    request_counts = Counter(file.read_text() for file in tmp_path.iterdir())
    assert request_counts == Counter(
        ["0 1 ab", "1 1 cd", "1 2 cd", "1 3 cd", "2 1 e", "2 2 e"]
    )


def test_stream_upserts_fetched_tracks_into_track_table(spark, tmp_path):
    documents = {"t1": json.dumps(make_track("t1")), "t9": json.dumps(make_track("t9"))}

    def fake_service(request):
        return (
            LookupFailure("busy")
            if "t9" in request.ids
            else [documents.get(id_) for id_ in request.ids]
        )

    input_dir = create_data_dir(
        tmp_path,
        track_catalog=[make_catalog_row(n) for n in range(60)],
        stored_tracks=[{"track_id": "t0"}],
    )
    landing_dir = f"{tmp_path}/landing"
    output_dir = f"{tmp_path}/output"
    assert (
        fetch_and_land(
            missing_tracks(spark, input_dir), "tracks", fake_service, landing_dir
        ).count()
        == 59
    )
    tracks_df = stream_track_upserts(spark, input_dir, landing_dir, output_dir)
    assert collect_sorted_rows(tracks_df, "track_id", "track_name") == [
        ("t0", None),
        ("t1", "song t1"),
    ]
    assert (
        collect_sorted_rows(
            read_log(spark, f"{output_dir}/quarantine/track_stream", "reason string")
        )
        == [("no_answer",)] * 3
    )


def test_fetch_missing_details_resumes_at_artists_after_interruption(spark, tmp_path):
    documents = {
        id_: json.dumps(make_track(id_, preview_url=url))
        for id_, url in [("t1", ""), ("t10", None), ("t11", "u")]
    }

    def fake_track_service(request):
        return (
            LookupFailure("busy")
            if "t9" in request.ids or request.attempt == 1
            else [documents.get(id_) for id_ in request.ids]
        )

    def fake_artist_service(request):
        return [
            json.dumps({"id": id_, "name": "Fresh"}) if id_ == "by-t1" else None
            for id_ in request.ids
        ]

    stored_artists = [
        {"artist_id": id_, "artist_name": "Stale"} for id_ in ("by-t1", "by-t11")
    ]
    base_dir = create_data_dir(
        tmp_path,
        track_catalog=[make_catalog_row(n) for n in range(51)],
        stored_artists=stored_artists,
    )
    with pytest.raises(KeyError, match="artists"):
        fetch_missing_details(spark, base_dir, {"tracks": fake_track_service}, base_dir)
    report_df = fetch_missing_details(
        spark, base_dir, {"tracks": None, "artists": fake_artist_service}, base_dir
    )
    assert report_df.count() == 53
    assert collect_sorted_rows(
        report_df.filter("outcome != 'not_found' OR endpoint = 'artists'")
    ) == [
        ("artists", "by-t1", 0, 1, "upserted", "Fresh", "by-t1"),
        ("artists", "by-t11", 0, 1, "not_found", None, None),
        ("tracks", "t1", 0, 2, "upserted", "song t1", "by-t1"),
        ("tracks", "t10", 0, 2, "no_preview", None, None),
        ("tracks", "t11", 0, 2, "upserted", "song t11", "by-t11"),
        ("tracks", "t9", 1, 3, "failed", None, None),
    ]
    attempts_df = (
        read_table(spark, f"{base_dir}/landed/tracks")
        .orderBy("response_id")
        .select("attempt", "http_status")
    )
    assert attempts_df.collect() == [
        (1, None),
        (2, 200),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_each_task_requests_batches_in_order(spark, like_a_large_table):
    requested_batches = []

    def fake_service(request):
        requested_batches.append(request.batch_no)
        return [str(requested_batches == sorted(requested_batches))] * len(request.ids)

    ids_df = spark.range(400).selectExpr("string(id) AS id")
    results_df = batched_lookup(
        ids_df, "id", fake_service, batch_size=5, parallel_calls=2
    )
    assert [row.record for row in results_df.collect()] == ["True"] * 400
