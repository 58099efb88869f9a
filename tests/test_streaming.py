"""Tests that streaming output is independent of arrival order, batch boundaries, duplicates and restarts."""

import json
import random
from pathlib import Path

import pytest

from tests.awkward import lookup_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_data_dir,
    make_lookup_response,
    physical_plan,
    make_playlist_response,
    collect_sorted_rows,
    run_sql,
    make_stored_chart,
    make_track,
    write_rows,
)
from trackloom.operators.joins import filter_by_keys
from trackloom.plans.autoencoders import autoencoder_encode
from trackloom.plans.recommendations_sql import REQUEST_RECOMMENDATIONS
from trackloom.session import get_shared_folder
from trackloom.sources.folders import Folder
from trackloom.sources.keyed_table import KeyedTable
from trackloom.sources.versions import read_log, iter_versions, write_table
from trackloom.streaming.charts import stream_trending_chart
from trackloom.streaming.landing import TriggerSettings
from trackloom.streaming.recommendations import stream_recommendations
from trackloom.streaming.tracks import (
    stream_artist_worklist,
    stream_encode_features,
    stream_track_upserts,
)


class StreamHarness:
    """Wraps a streaming job and its landing and output directories. Each `run` restarts from the checkpoint."""

    def __init__(self, spark, job, data_dir: str, base_dir: Path):
        self.landing = base_dir / "landing"
        self.output = base_dir / "output"
        self.run = lambda: job(
            spark,
            data_dir,
            str(self.landing),
            str(self.output),
            TriggerSettings(files_per_batch=1),
        )

    def land(self, table: str, rows: list[dict]) -> None:
        table_dir = self.landing / table
        write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash after the write, so the next run replays the batch."""
        commit = max(
            self.output.glob("checkpoints/*/commits/[0-9]*"),
            key=lambda file: int(file.name),
        )
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink()


def reference_charts(stored_charts: list[dict], responses: list[dict]) -> list[tuple]:
    state = {
        (chart["playlist_id"], item["track_id"]): (item["track_rank"], item["status"])
        for chart in stored_charts
        for item in json.loads(chart["body"])["items"]
    }
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        ids = [
            item["track"]["id"]
            for item in json.loads(response["body"])["tracks"]["items"]
        ]
        previous_ranks = {
            key[1]: rank
            for key, (rank, _) in state.items()
            if key[0] == response["playlist_id"] and rank
        }
        for track_id in {*ids, *previous_ranks} if ids else ():
            rank = ids.index(track_id) + 1 if track_id in ids else None
            if not previous_ranks or rank == previous_ranks.get(track_id):
                status = "still"
            elif rank and track_id in previous_ranks:
                status = "up" if rank > previous_ranks[track_id] else "down"
            else:
                status = "new"
            state[response["playlist_id"], track_id] = (rank, status)
    return sorted((*key, *value) for key, value in state.items())


def test_chart_stream_matches_snapshots_applied_in_event_time_order(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    stored_charts = [
        make_stored_chart(
            f"p{n}",
            *(
                (id_, rng.choice([None, rank]), "up")
                for rank, id_ in enumerate("ABCX", start=1)
            ),
        )
        for n in range(5, 35)
    ]
    responses = [
        make_playlist_response(
            n,
            f"p{rng.randrange(30)}",
            rng.randrange(4),
            rng.choices("ABCDEFG", k=rng.randrange(5)),
        )
        for n in range(120)
    ]
    stream = StreamHarness(
        spark,
        stream_trending_chart,
        create_data_dir(tmp_path, stored_charts=stored_charts),
        tmp_path,
    )
    stream.land("playlist_responses", responses[:40] + responses[:5])
    assert collect_sorted_rows(stream.run()) == reference_charts(
        stored_charts, responses[:40]
    )

    original_upsert = KeyedTable.upsert

    def fail_between_table_upserts(table, updates_df):
        if table.keys == ["playlist_id"]:
            raise InterruptedError
        original_upsert(table, updates_df)

    stream.land("playlist_responses", responses[30:80])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", fail_between_table_upserts)
        stream.run()
    stream.land("playlist_responses", responses[80:] + responses[:20])
    assert collect_sorted_rows(stream.run()) == reference_charts(
        stored_charts, responses
    )
    stream.forget_last_commit()
    assert collect_sorted_rows(stream.run()) == reference_charts(
        stored_charts, responses
    )


def test_track_stream_ignores_stale_updates(spark, tmp_path):
    stored_tracks = [{"track_id": id_, "track_popularity": 0} for id_ in ("a", "idle")]
    stream = StreamHarness(
        spark,
        stream_track_upserts,
        create_data_dir(tmp_path, stored_tracks=stored_tracks),
        tmp_path,
    )
    stream.land(
        "playlist_responses",
        [
            make_playlist_response(
                1, "p", 5, [make_track("a", popularity=1, preview_url=None)]
            )
        ],
    )
    stream.land(
        "lookup_responses",
        [
            make_lookup_response(
                1,
                "tracks",
                5,
                [make_track("b", popularity=2), make_track("c", popularity=2)],
            )
        ],
    )
    stream.run()
    next_responses = [
        make_playlist_response(2, "p", 4, [make_track("a", popularity=3)]),
        make_playlist_response(3, "p", 5, [make_track("b", popularity=3)]),
        make_playlist_response(4, "p", 6, [make_track("c", popularity=None)]),
        make_playlist_response(5, "p", 7, "abc", http_status=500),
    ]
    stream.land("playlist_responses", next_responses)
    no_preview_response = make_lookup_response(
        2, "tracks", 9, [make_track("a", preview_url=None)]
    )
    stream.land(
        "lookup_responses",
        [no_preview_response, make_lookup_response(3, "tracks", 9, [])],
    )
    stream.run()
    stream.forget_last_commit()
    assert collect_sorted_rows(stream.run(), "track_id", "track_popularity") == [
        ("a", 1),
        ("b", 2),
        ("c", None),
        ("idle", 0),
    ]
    rejected_df = read_log(
        spark,
        f"{stream.output}/quarantine/track_stream",
        "source string, reason string",
    )
    assert collect_sorted_rows(rejected_df) == [
        ("lookup", "empty"),
        ("playlist", "http_error"),
    ]


def test_artist_worklist_deduplicates_unknown_artists(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, stored_artists=[{"artist_id": "by-a"}])
    stream = StreamHarness(spark, stream_artist_worklist, data_dir, tmp_path)
    stream.land(
        "playlist_responses",
        [
            make_playlist_response(
                1,
                "p",
                500,
                ["a", "b", "b", make_track("x", artists=[]), make_track(None)],
            )
        ],
    )
    assert collect_sorted_rows(stream.run()) == [("by-b",)]
    stream.land(
        "playlist_responses",
        [
            make_playlist_response(2, "q", 1, "bc"),
            make_playlist_response(3, "q", 9_000, "cb"),
        ],
    )
    stream.run()
    stream.forget_last_commit()
    assert collect_sorted_rows(stream.run()) == [("by-b",), ("by-c",)]


def test_artist_worklist_deduplicates_across_batches_and_cleans_up_temp_files(
    spark, empty_dir, tmp_path
):
    stream = StreamHarness(spark, stream_artist_worklist, empty_dir, tmp_path)
    for response_id, track_id in enumerate("abcdefga"):
        stream.land(
            "playlist_responses",
            [make_playlist_response(response_id, "p", 1000 * response_id, track_id)],
        )
    shared_folder = Folder(spark, get_shared_folder(spark))
    entries_before = set(shared_folder.names("*"))
    assert collect_sorted_rows(stream.run()) == [
        (f"by-{track_id}",) for track_id in "abcdefg"
    ]
    assert set(shared_folder.names("*")) <= entries_before
    assert (
        "RocksDBStateStoreProvider"
        in (stream.output / "checkpoints/unknown_artists/offsets/7").read_text()
    )


def test_filter_by_keys_pushes_down_small_key_sets(spark, tmp_path):
    table_df = write_table(spark.range(2000), str(tmp_path))
    filtered_df = filter_by_keys(table_df, spark.range(3), "id")
    assert "In(id, [0,1,2])" in physical_plan(filtered_df) and filtered_df.count() == 3
    assert filter_by_keys(table_df, spark.range(1000, 3000), "id").count() == 1000


def test_recommendation_stream_serves_each_request_once_and_reuses_index(
    spark, awkward_dir, tmp_path
):
    requests = run_sql("FROM recommend_requests", awkward_dir).to_pylist()
    stream = StreamHarness(spark, stream_recommendations, awkward_dir, tmp_path)
    stream.land("recommend_requests", requests[:12])
    stream.run()
    stream.land("recommend_requests", requests[3:])
    stream.run()
    stream.forget_last_commit()
    assert_matches_sql(stream.run(), REQUEST_RECOMMENDATIONS, awkward_dir)
    assert len(list(iter_versions(spark, f"{stream.output}/serving/index"))) == 1


def test_encoding_stream_keeps_latest_record_even_if_incomplete(
    spark, awkward_dir, tmp_path
):
    stream = StreamHarness(spark, stream_encode_features, awkward_dir, tmp_path)
    stream.land(
        "lookup_responses", [row for row in lookup_rows() if row["response_id"] != 8]
    )
    stream.run()
    stream.land(
        "lookup_responses", [row for row in lookup_rows() if row["response_id"] == 8]
    )
    stream.run()
    stream.forget_last_commit()
    rows_by_track_id = {row.track_id: row for row in stream.run().collect()}
    expected_embedding = (
        autoencoder_encode(spark, awkward_dir).filter("src_pos = 9").first().embedding
    )
    assert len(rows_by_track_id.pop("new").embedding) == 2
    assert_same_rows(
        rows_by_track_id.values(),
        [("bare", 9, None), ("t12", 9, None), ("t9", 8, expected_embedding)],
    )
