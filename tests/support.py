"""Test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackloom.schemas import AUDIO_FEATURES, TABLE_SCHEMAS
from trackloom.session import run_concurrently

INTEGER_FEATURES = ("key", "mode", "time_signature", "duration_ms")


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing columns default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


def create_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Create a data directory with the given rows and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_audio_features(seed: int, **values) -> dict:
    rng = np.random.default_rng(seed)
    features = {
        name: int(rng.integers(0, 6)) if name in INTEGER_FEATURES else rng.random()
        for name in AUDIO_FEATURES
    }
    return features | values


def make_catalog_row(src_pos: int, sound: int | None = None, **values) -> dict:
    """Build a catalog row. Rows with the same `sound` seed have identical audio features."""
    names = {
        "artist_name": f"artist {src_pos % 7}",
        "track_name": f"song {src_pos}",
        "track_id": f"t{src_pos}",
    }
    attributes = {"popularity": 40, "year": 2010, "genre": "reel"}
    return {
        "src_pos": src_pos,
        **names,
        **attributes,
        **make_audio_features(abs(src_pos) if sound is None else sound),
        **values,
    }


def make_track(track_id: str | None, **values) -> dict:
    """Build a fake track payload in the catalog service's format."""
    return {
        "id": track_id,
        "name": f"song {track_id}",
        "preview_url": f"https://clips.example/{track_id}",
        "popularity": 50,
        "external_urls": {"web": f"https://tracks.example/{track_id}"},
        "artists": [{"id": f"by-{track_id}", "name": f"artist {track_id}"}],
        "album": {
            "images": [{"url": "large"}, {"url": "medium"}, {"url": "small"}],
            "release_date": "1994-11-01",
        },
        **values,
    }


def at_hour(hour: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_playlist_response(
    response_id: int, playlist_id: str, hour: float, tracks, **values
) -> dict:
    """Build a playlist response. Each track is a payload, a track ID, or None for a null item."""
    items = [
        entry and {"track": make_track(entry) if isinstance(entry, str) else entry}
        for entry in tracks
    ]
    body = json.dumps({"tracks": {"items": items}})
    metadata = {
        "response_id": response_id,
        "playlist_id": playlist_id,
        "fetched_at": at_hour(hour),
    }
    return {**metadata, "http_status": 200, "body": body, **values}


def make_lookup_response(
    response_id: int, endpoint: str, hour: float, entries: list, **values
) -> dict:
    """Build a lookup response whose `requested_ids` are the IDs of its entries."""
    return {
        "response_id": response_id,
        "batch_id": response_id,
        "attempt": 1,
        "endpoint": endpoint,
        "requested_ids": [entry and entry.get("id") for entry in entries],
        "fetched_at": at_hour(hour),
        "http_status": 200,
        "body": json.dumps(
            entries if endpoint == "audio_features" else {endpoint: entries}
        ),
        **values,
    }


def make_stored_chart(playlist_id: str, *rows: tuple) -> dict:
    items = [
        dict(zip(("track_id", "track_rank", "status"), row, strict=True))
        for row in rows
    ]
    return {"playlist_id": playlist_id, "body": json.dumps({"items": items})}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )


def assert_job_matches_sql(spark, job, sql: str, *data_dirs: str) -> None:
    """Assert that a job matches its reference SQL, checking the data directories concurrently."""

    def check_data_dir(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), sql, data_dir)
        except AssertionError as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark, *(partial(check_data_dir, data_dir) for data_dir in data_dirs)
    )


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that increments each time a row is read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_read_udf()), read_count


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
