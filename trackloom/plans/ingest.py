"""Jobs that ingest landed responses into the track, artist, chart and audio-feature tables.

Each job parses its responses once and derives all outputs from the checkpointed result. Upserts are
idempotent, so an interrupted job can be completed by rerunning it with the same `output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators import charts, entities
from trackloom.operators.catalog import first_track_per_artist, missing_track_ids
from trackloom.operators.joins import lookup_join
from trackloom.operators.keyed import last_per_key
from trackloom.plans.stores import open_artist_table, open_chart_table, open_track_table
from trackloom.schemas import AUDIO_FEATURE_SCHEMA, TRACK_COLUMNS
from trackloom.session import (
    checkpoint,
    run_concurrently,
    meanwhile,
    resolve_output_folder,
)
from trackloom.sources.csv_files import write_csv
from trackloom.sources.keyed_table import KeyedTable
from trackloom.sources.responses import (
    deduplicate_responses,
    parse_lookups,
    parse_playlists,
    get_rejected_responses,
)
from trackloom.sources.tables import load
from trackloom.sources.versions import write_unless_empty


def ingest_playlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert tracks and charts from playlist responses, write the artist worklist, and return the track table."""
    output = resolve_output_folder(spark, output_dir)
    tracks = open_track_table(spark, data_dir, output)
    chart = open_chart_table(spark, data_dir, output)
    parsed = checkpoint(parse_playlists(load(spark, data_dir, "playlist_responses")))
    run_concurrently(
        spark,
        lambda: tracks.upsert(entities.flatten_playlist_tracks(parsed)),
        lambda: chart.upsert(
            charts.compute_latest_rank_changes(
                charts.extract_snapshots(parsed), chart.read(with_revision=True)
            )
        ),
        lambda: _write_worklist(
            entities.extract_primary_artist_ids(parsed),
            f"{output}/worklists/playlist_artists",
        ),
        lambda: write_unless_empty(
            get_rejected_responses(parsed, "playlist"), f"{output}/quarantine/playlists"
        ),
    )
    return tracks.read()


def ingest_track_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert playable tracks from lookup responses, write the artist worklist, and return the track table."""
    output = resolve_output_folder(spark, output_dir)
    tracks = open_track_table(spark, data_dir, output)
    parsed = _load_parsed_lookups(spark, data_dir, "tracks")
    primary_artists = entities.extract_primary_artist_ids(parsed, playable_only=True)
    run_concurrently(
        spark,
        lambda: tracks.upsert(
            entities.filter_playable(entities.flatten_lookup_tracks(parsed))
        ),
        lambda: _write_worklist(primary_artists, f"{output}/worklists/lookup_artists"),
        lambda: _quarantine_lookups(parsed, output, "tracks"),
    )
    return tracks.read()


def ingest_artist_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert artists from lookup responses and return the artist table."""
    output = resolve_output_folder(spark, output_dir)
    artists = open_artist_table(spark, data_dir, output)
    parsed = _load_parsed_lookups(spark, data_dir, "artists")
    with meanwhile(spark, lambda: _quarantine_lookups(parsed, output, "artists")):
        artists.upsert(entities.flatten_lookup_artists(parsed))
    return artists.read()


def ingest_audio_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each track's latest audio features from lookup responses and return the audio-feature table."""
    output = resolve_output_folder(spark, output_dir)
    parsed = _load_parsed_lookups(spark, data_dir, "audio_features")
    features = KeyedTable.from_nothing(
        spark, f"{output}/audio_features", ["track_id"], AUDIO_FEATURE_SCHEMA
    )
    with meanwhile(
        spark, lambda: _quarantine_lookups(parsed, output, "audio_features")
    ):
        features.upsert(entities.flatten_lookup_audio_features(parsed))
    return features.read()


def backfill_missing_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing playable catalog tracks, refresh their artists, and report the outcome for each id.

    Missing ids are computed against the input `stored_tracks` table, not the output table, so rerunning a job
    interrupted between the two upserts selects the same tracks and completes the artist upsert.
    """
    output = resolve_output_folder(spark, output_dir)
    responses = load(spark, data_dir, "lookup_responses")
    catalog = load(spark, data_dir, "track_catalog")
    stored_tracks = load(spark, data_dir, "stored_tracks")
    fetched_tracks = entities.flatten_lookup_tracks(
        parse_lookups(responses, "tracks")
    ).select(*TRACK_COLUMNS, "revision")
    deduplicated = last_per_key(
        fetched_tracks, ["track_id"], ["isnotnull(track_preview_url)", "revision"]
    )
    missing_ids = checkpoint(
        missing_track_ids(catalog, stored_tracks).select("track_id")
    )
    matched_tracks = checkpoint(deduplicated.join(missing_ids, "track_id"))
    added_tracks = entities.filter_playable(matched_tracks)
    artist_ids = added_tracks.select("artist_id").distinct()
    tracks = open_track_table(spark, data_dir, output)
    artists = open_artist_table(spark, data_dir, output)
    fetched_artists = entities.flatten_lookup_artists(
        _load_parsed_lookups(spark, data_dir, "artists")
    )
    run_concurrently(
        spark,
        lambda: tracks.upsert(added_tracks),
        lambda: artists.upsert(
            lookup_join(fetched_artists, artist_ids, "artist_id", "left_semi")
        ),
        lambda: write_csv(
            added_tracks.select(*TRACK_COLUMNS), f"{output}/added_tracks_csv"
        ),
    )
    current_artists = artists.read()
    write_csv(
        current_artists.join(artist_ids, "artist_id", "left_semi"),
        f"{output}/added_artists_csv",
    )
    outcomes = matched_tracks.selectExpr(
        "track_id",
        "if(track_preview_url IS NULL, 'no_preview', 'added') AS outcome",
        "if(track_preview_url IS NULL, NULL, artist_id) AS artist_id",
    )
    enriched = lookup_join(
        outcomes,
        current_artists.select("artist_id", "artist_name"),
        "artist_id",
        "left",
    )
    report = missing_ids.join(enriched, "track_id", "left").fillna(
        {"outcome": "unanswered"}
    )
    return report.select("track_id", "outcome", "artist_id", "artist_name")


def resolve_catalog_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each catalog artist name to its service id using the lookup response for the artist's first track."""
    fetched_tracks = entities.flatten_lookup_tracks(
        parse_lookups(load(spark, data_dir, "lookup_responses"), "tracks")
    )
    track_artists = fetched_tracks.select(
        "track_id", "artist_id", F.col("artist_name").alias("service_name"), "revision"
    )
    first_tracks = checkpoint(
        first_track_per_artist(load(spark, data_dir, "track_catalog"))
    )
    matched = lookup_join(
        first_tracks,
        last_per_key(track_artists, ["track_id"], ["revision"]),
        "track_id",
    )
    resolved = checkpoint(
        matched.select(
            "src_pos", "artist_name", "track_id", "artist_id", "service_name"
        )
    )
    artist_names = resolved.selectExpr("artist_id", "service_name AS artist_name")
    write_csv(
        artist_names, f"{resolve_output_folder(spark, output_dir)}/catalog_artists_csv"
    )
    return resolved


def _load_parsed_lookups(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    return checkpoint(
        parse_lookups(
            load(spark, data_dir, "lookup_responses").drop("requested_ids"), endpoint
        )
    )


def _quarantine_lookups(parsed: DataFrame, output: str, endpoint: str) -> None:
    write_unless_empty(
        get_rejected_responses(parsed, "lookup"), f"{output}/quarantine/{endpoint}"
    )


def _write_worklist(primary_artists: DataFrame, path: str) -> None:
    write_unless_empty(
        deduplicate_responses(primary_artists).selectExpr(
            "explode(artist_ids) AS artist_id"
        ),
        path,
    )
