"""Tests for CSV, text and JSON file I/O, checked against Python's standard library parsers."""

import csv
import json
import random
from pathlib import Path

import pytest

from tests.awkward import catalog_line_rows, vector_line_rows
from tests.support import (
    assert_matches_sql,
    create_data_dir,
    make_catalog_row,
    make_lookup_response,
    make_playlist_response,
    collect_sorted_rows,
    run_sql,
    make_stored_chart,
    make_track,
)
from trackloom.plans import catalog, exports, features, similarity
from trackloom.plans.similarity_sql import VALID_LINES, ROW_SCALED, scored_pairs_sql
from trackloom.schemas import ARTIST_COLUMNS, CHART_COLUMNS, TRACK_COLUMNS
from trackloom.sources.text_lines import read_lines
from trackloom.sources.versions import read_table, require_version


def write_input_csv(input_dir: Path, lines: list[dict], line_end: str = "\n") -> str:
    input_dir.mkdir()
    for file_name in {row["file_name"] for row in lines}:
        text = "".join(
            row["line"] + line_end for row in lines if row["file_name"] == file_name
        )
        (input_dir / file_name).write_bytes(text.encode())
    return f"{input_dir}/*.csv"


def shards(spark, path: Path) -> list[Path]:
    return sorted(Path(require_version(spark, str(path)).path).glob("part-*"))


def read_csv_records(spark, path: Path, expected_header: list[str]) -> list[list[str]]:
    records = []
    for shard in shards(spark, path):
        with shard.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == expected_header
        records += rows
    return sorted(records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_catalog_csv_parses_valid_lines_and_quarantines_invalid(
    spark, tmp_path, settings, line_end
):
    settings("spark.sql.files.maxPartitionBytes", "700")
    loaded_df = catalog.load_catalog_csv(
        spark,
        write_input_csv(tmp_path / "in", catalog_line_rows(), line_end),
        f"{tmp_path}/out",
    )
    rows = loaded_df.collect()
    rejected_df = read_table(spark, f"{tmp_path}/out/quarantine/catalog_lines")
    assert {row.src_pos for row in rows} == {1, 2, 7, 8, -9}
    assert {row.artist_name for row in rows} == {
        "Ann",
        'Ann, "B"',
        None,
        '"',
        " Ann ",
        "NULL",
        "a\\",
        '12" mix',
        "#1",
    }
    assert {row.popularity for row in rows} == {5, 7, None}
    assert {row.danceability for row in rows} == {0.5, 0.001, 5.0, 2.0, None}
    expected_reason_counts = {
        "broken_quotes": 3,
        "wrong_field_count": 2,
        "not_a_number": 8,
        "number_out_of_range": 3,
        "no_index": 2,
    }
    assert (
        dict(rejected_df.groupBy("reason").count().collect()) == expected_reason_counts
    )
    input_rows = [
        row for row in catalog_line_rows() if row["line_no"] > 1 and row["line"].strip()
    ]
    records = [(row["file_name"], row["line"]) for row in input_rows]
    assert set(collect_sorted_rows(rejected_df, "file_name", "line")) <= set(records)
    assert len(rows) + rejected_df.count() == len(records)
    assert not features.prepare_features(spark, f"{tmp_path}/out").isEmpty()


def test_similarity_job_reads_and_writes_text(spark, awkward_dir, tmp_path):
    pairs_df = similarity.similarity_job(
        spark, write_input_csv(tmp_path / "in", vector_line_rows()), f"{tmp_path}/out"
    )
    assert_matches_sql(pairs_df, scored_pairs_sql(VALID_LINES, ROW_SCALED), awkward_dir)
    lines = [
        line
        for shard in shards(spark, tmp_path / "out/similarities")
        for line in shard.read_text().splitlines()
    ]
    assert len(lines) == pairs_df.count()
    assert "100,101,0,0.0" in lines
    rejected_df = read_table(spark, f"{tmp_path}/out/quarantine/vector_lines")
    assert rejected_df.groupBy("file_name").count().collect() == [("a b.csv", 14)]


def test_read_lines_skips_only_first_line_of_each_file(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "300")
    settings("spark.sql.files.openCostInBytes", "1")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lines_by_day = {
        "day=1": ["", "a", "b"],
        "day=2": ["a", "a"],
        "day=3": ["head", *map(str, range(400))],
        "day=4": [],
    }
    for day, lines in lines_by_day.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "part-0.csv").write_text("\n".join(lines))
    rows = (
        read_lines(spark, f"{tmp_path}/day=*/part-0.csv")
        .orderBy("file_path", "place")
        .collect()
    )
    expected = [
        ([day, "part-0.csv"], line)
        for day, lines in lines_by_day.items()
        for line in lines[1:]
    ]
    assert [(row.file_path.split("/")[-2:], row.line) for row in rows] == expected
    assert len({row.place.start for row in rows}) > 3


def test_similarity_job_reads_exported_embeddings(spark, tmp_path):
    vectors = [
        {"unique_id": n, "cluster": n % 2, "embedding": [n / 3, 1e-9, 2, 3, 4, 5, 6]}
        for n in range(5)
    ]
    exports.export_embeddings_csv(
        spark,
        create_data_dir(tmp_path, track_vectors=vectors),
        str(tmp_path),
        cluster_last=True,
    )
    exported_version = require_version(spark, f"{tmp_path}/embeddings_csv")
    pairs_df = similarity.similarity_job(
        spark, exported_version.path, unique_pairs=True
    )
    assert collect_sorted_rows(pairs_df, "id", "other_id", "cluster_id") == [
        (0, 2, 0),
        (0, 4, 0),
        (1, 3, 1),
        (2, 4, 0),
    ]


def test_track_export_is_standard_csv(spark, awkward_dir, tmp_path):
    exports.export_tracks_csv(spark, awkward_dir, str(tmp_path))
    stored_rows = run_sql(
        "SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM stored_tracks", awkward_dir
    ).to_pylist()
    records = read_csv_records(spark, tmp_path / "tracks_csv", list(TRACK_COLUMNS))
    assert records == sorted(list(row.values()) for row in stored_rows)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV dialects treat specially.
    rng, alphabet = random.Random(1), 'a ,"\\\n\r\t#\0\x1a\x85\u2028\ufeff'
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3_000)
    ] + ['"a,\n' * 100_000]
    tracks = [
        {"track_id": f"{text}{n}", "track_name": text, "artist_id": text}
        for n, text in enumerate(texts)
    ]
    round_trip_df = exports.export_tracks_csv(
        spark, create_data_dir(tmp_path, stored_tracks=tracks)
    )
    assert collect_sorted_rows(round_trip_df, *tracks[0]) == sorted(
        tuple(row.values()) for row in tracks
    )


def test_csv_export_keeps_record_with_null_track_id(spark, tmp_path):
    base_dir = create_data_dir(
        tmp_path,
        track_catalog=[
            make_catalog_row(0, track_id=None),
            make_catalog_row(1),
            make_catalog_row(7),
        ],
    )
    exports.export_artist_first_tracks(spark, base_dir, base_dir)
    assert read_csv_records(
        spark, tmp_path / "artist_first_tracks_csv", ["track_id"]
    ) == [[""], ["t1"]]


def test_json_payloads_match_source_table_batches(
    spark, any_dir, tmp_path, like_a_large_table
):
    stored_rows = run_sql(
        "SELECT * FROM stored_tracks ORDER BY track_id", any_dir
    ).to_pylist()
    batches = [
        stored_rows[start : start + 50] for start in range(0, len(stored_rows), 50)
    ]
    payloads = (
        exports.export_json_payloads(spark, any_dir, str(tmp_path))
        .orderBy("batch_no")
        .collect()
    )
    assert [(*row[:4], json.loads(row.payload)) for row in payloads] == [
        (
            batch_no,
            len(batch),
            batch[0]["track_id"],
            batch[-1]["track_id"],
            {"payload": batch},
        )
        for batch_no, batch in enumerate(batches)
    ]
    files = shards(spark, tmp_path / "payloads/stored_tracks")
    written_lines = [
        line for shard in files for line in shard.read_bytes().splitlines()
    ]
    assert sorted(written_lines) == sorted(row.payload.encode() for row in payloads)


def test_ingest_payloads_contain_changed_records(spark, tmp_path):
    ids = [f"t{n:02d}" for n in range(51)]
    lookup_responses = [
        make_lookup_response(
            1,
            "tracks",
            1,
            [make_track("t00", popularity=7), make_track("silent", preview_url=None)],
        ),
        make_lookup_response(2, "artists", 1, [{"id": "x", "name": 'a "b"\n'}]),
    ]
    base_dir = create_data_dir(
        tmp_path,
        playlist_responses=[
            make_playlist_response(1, "q", 1, ids),
            make_playlist_response(2, "p", 1, ["t01", "t00"]),
        ],
        lookup_responses=lookup_responses,
        stored_charts=[
            make_stored_chart(
                "p", ("t00", 1, "new"), ("gone", 2, "new"), ("old", None, "new")
            )
        ],
    )
    rows = (
        exports.export_ingest_payloads(spark, base_dir, base_dir)
        .orderBy("endpoint", "batch_no")
        .collect()
    )
    assert [row[:4] for row in rows] == [
        ("artists", 0, None, ["x"]),
        ("tracks", 0, None, ids[:50]),
        ("tracks", 1, None, ids[50:]),
        ("trending", 0, "p", ["gone", "t00", "t01"]),
        ("trending", 1, "q", ids),
    ]
    artists, tracks, _, chart, _ = (json.loads(row.payload)["payload"] for row in rows)
    assert artists == [
        dict.fromkeys(ARTIST_COLUMNS) | {"artist_id": "x", "artist_name": 'a "b"\n'}
    ]
    assert tuple(tracks[0]) == TRACK_COLUMNS and [
        row["track_popularity"] for row in tracks[:2]
    ] == [7, 50]
    expected_entries = [
        ("p", "gone", None, "new"),
        ("p", "t00", 2, "up"),
        ("p", "t01", 1, "new"),
    ]
    assert chart == [
        dict(zip(CHART_COLUMNS, entry, strict=True)) for entry in expected_entries
    ]
    assert (
        sum(
            len(shard.read_text().splitlines())
            for shard in shards(spark, tmp_path / "payloads/trending")
        )
        == 2
    )
