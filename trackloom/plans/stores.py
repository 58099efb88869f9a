"""Keyed tables maintained by batch and streaming jobs. Each is initialised from its `stored_*` input table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trackloom.sources.keyed_table import KeyedTable
from trackloom.sources.responses import parse_stored_charts
from trackloom.sources.tables import load


def open_track_table(spark: SparkSession, data_dir: str, output_dir: str) -> KeyedTable:
    """Open the track table, keyed by `track_id`."""
    return KeyedTable(
        f"{output_dir}/tracks", ["track_id"], load(spark, data_dir, "stored_tracks")
    )


def open_artist_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> KeyedTable:
    """Open the artist table, keyed by `artist_id`."""
    return KeyedTable(
        f"{output_dir}/artists", ["artist_id"], load(spark, data_dir, "stored_artists")
    )


def open_chart_table(spark: SparkSession, data_dir: str, output_dir: str) -> KeyedTable:
    """Open the chart table, keyed by `playlist_id` and `track_id`."""
    stored_charts = parse_stored_charts(load(spark, data_dir, "stored_charts"))
    return KeyedTable(
        f"{output_dir}/charts", ["playlist_id", "track_id"], stored_charts
    )
