"""Jobs that maintain playlist charts and report track rank changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators import charts, entities
from trackloom.operators.joins import lookup_join
from trackloom.operators.keyed import last_per_key, upsert
from trackloom.plans.stores import open_chart_table
from trackloom.schemas import CHART_COLUMNS
from trackloom.session import checkpoint, run_concurrently, resolve_output_folder
from trackloom.sources.keyed_table import with_null_revision
from trackloom.sources.responses import (
    ID_ONLY_SCHEMA,
    parse_lookups,
    parse_playlists,
    parse_stored_charts,
)
from trackloom.sources.tables import load
from trackloom.sources.versions import write_table


def read_stored_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the database's JSON chart payloads into chart rows."""
    return parse_stored_charts(load(spark, data_dir, "stored_charts"))


def update_trending_chart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rank changes between each playlist's stored chart and latest snapshot into the chart table."""
    chart_table = open_chart_table(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    chart_table.upsert(
        charts.compute_latest_rank_changes(
            _load_snapshots(spark, data_dir), chart_table.read(with_revision=True)
        )
    )
    return chart_table.read()


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank changes, new entries and dropped tracks in each playlist's latest snapshot, without writing."""
    stored_df = with_null_revision(read_stored_charts(spark, data_dir))
    rank_changes_df = charts.compute_latest_rank_changes(
        _load_snapshots(spark, data_dir), stored_df
    )
    rank_gain_expr = "previous_rank - track_rank AS places_gained"
    return rank_changes_df.selectExpr(
        "playlist_id",
        "track_id",
        "track_rank",
        "previous_rank",
        rank_gain_expr,
        "movement",
    )


def chart_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and write the rank changes between all consecutive snapshots of every playlist."""
    history_df = charts.compute_rank_change_history(
        _load_snapshots(spark, data_dir)
    ).select(
        "playlist_id",
        "revision.response_id",
        "track_id",
        "track_rank",
        "previous_rank",
        "status",
        "movement",
    )
    return write_table(
        history_df, f"{resolve_output_folder(spark, output_dir)}/chart_history"
    )


def chart_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks in each playlist's latest snapshot that are not ranked on its stored chart."""
    latest_df = load_latest_chart_tracks(spark, data_dir)
    entries_df = latest_df.select(
        "playlist_id", "track_id", "track_rank", "track_name", "artist_id"
    )
    return charts.find_new_entries(entries_df, read_stored_charts(spark, data_dir))


def trending_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's chart enriched with track and artist details, after applying all responses."""
    stored_df = read_stored_charts(spark, data_dir)
    playlists_df = checkpoint(
        parse_playlists(load(spark, data_dir, "playlist_responses"))
    )
    rank_changes_df = charts.compute_latest_rank_changes(
        charts.extract_snapshots(playlists_df), with_null_revision(stored_df)
    )
    fetched_artists_df = entities.flatten_lookup_artists(
        parse_lookups(load(spark, data_dir, "lookup_responses"), "artists")
    )
    chart_df, tracks_df, artists_df = run_concurrently(
        spark,
        lambda: _upsert_latest(stored_df, rank_changes_df, "playlist_id", "track_id"),
        lambda: _upsert_latest(
            load(spark, data_dir, "stored_tracks"),
            entities.flatten_playlist_tracks(playlists_df),
            "track_id",
        ),
        lambda: _upsert_latest(
            load(spark, data_dir, "stored_artists"), fetched_artists_df, "artist_id"
        ),
    )
    track_columns = ("track_name", "track_preview_url", "track_image_url", "artist_id")
    artist_columns = ("artist_name", "artist_followers")
    leaderboard_df = checkpoint(chart_df.filter("track_rank IS NOT NULL"))
    leaderboard_df = checkpoint(
        lookup_join(
            leaderboard_df,
            tracks_df.select("track_id", *track_columns),
            "track_id",
            "left",
        )
    )
    leaderboard_df = lookup_join(
        leaderboard_df,
        artists_df.select("artist_id", *artist_columns),
        "artist_id",
        "left",
    )
    return leaderboard_df.select(*CHART_COLUMNS, *track_columns, *artist_columns)


def load_latest_chart_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the track rows from each playlist's latest snapshot."""
    playlists_df = parse_playlists(load(spark, data_dir, "playlist_responses"))
    return entities.flatten_playlist_tracks(charts.get_latest_responses(playlists_df))


def _upsert_latest(
    target_df: DataFrame, updates_df: DataFrame, *keys: str
) -> DataFrame:
    latest_df = last_per_key(
        updates_df.select(*target_df.columns, "revision"), keys, ["revision"]
    ).drop("revision")
    return upsert(target_df, checkpoint(latest_df), keys)


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.extract_snapshots(
        parse_playlists(load(spark, data_dir, "playlist_responses"), ID_ONLY_SCHEMA)
    )
