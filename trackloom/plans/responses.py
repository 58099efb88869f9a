"""Jobs that flatten landed responses, quarantine failures and identify ids that still need fetching."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators import entities, lookups
from trackloom.operators.catalog import missing_track_ids
from trackloom.operators.ordering import collect_batches
from trackloom.schemas import ARTIST_COLUMNS, AUDIO_FEATURES, TRACK_COLUMNS
from trackloom.session import resolve_output_folder
from trackloom.sources.responses import (
    ENDPOINT_ENTRY_SCHEMAS,
    ID_ONLY_SCHEMA,
    TRACK_CREDITS_SCHEMA,
    deduplicate_responses,
    parse_lookup_ids,
    parse_lookups,
    parse_playlists,
    get_rejected_responses,
)
from trackloom.sources.tables import load
from trackloom.sources.versions import write_table


def flatten_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten playlist responses into ranked track rows, including tracks without a preview."""
    parsed = parse_playlists(load(spark, data_dir, "playlist_responses"))
    tracks = entities.flatten_playlist_tracks(
        deduplicate_responses(parsed.filter("reason IS NULL"))
    )
    return tracks.select("response_id", "playlist_id", "track_rank", *TRACK_COLUMNS)


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten track lookup responses into a history of the playable tracks returned by the service."""
    tracks = entities.filter_playable(
        entities.flatten_lookup_tracks(
            _load_distinct_lookups(spark, data_dir, "tracks")
        )
    )
    return tracks.select("response_id", "position", *TRACK_COLUMNS)


def flatten_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten artist lookup responses into a history of each artist's followers and popularity."""
    artists = entities.flatten_lookup_artists(
        _load_distinct_lookups(spark, data_dir, "artists")
    )
    return artists.select("response_id", "position", *ARTIST_COLUMNS)


def flatten_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten audio-feature lookup responses into a history of each track's feature values."""
    features = entities.flatten_lookup_audio_features(
        _load_distinct_lookups(spark, data_dir, "audio_features")
    )
    return features.select("response_id", "position", "track_id", *AUDIO_FEATURES)


def quarantine_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return responses that yield no data, with the rejection reason, so they can be refetched."""
    playlists = parse_playlists(
        load(spark, data_dir, "playlist_responses"), ID_ONLY_SCHEMA
    )
    parsed_lookups = parse_lookup_ids(load(spark, data_dir, "lookup_responses"))
    rejected = get_rejected_responses(playlists, "playlist").union(
        get_rejected_responses(parsed_lookups, "lookup")
    )
    return write_table(
        rejected, f"{resolve_output_folder(spark, output_dir)}/quarantine/responses"
    ).drop("body")


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested id as found, unknown or failed, based on its lookup's last attempt."""
    return lookups.classify_lookup_outcomes(
        parse_lookup_ids(load(spark, data_dir, "lookup_responses"))
    )


def artist_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary artist mentions in playlists and playable track lookups, and flag artists already stored."""
    playlists = parse_playlists(
        load(spark, data_dir, "playlist_responses"), TRACK_CREDITS_SCHEMA
    )
    tracks = parse_lookups(
        load(spark, data_dir, "lookup_responses"), "tracks", TRACK_CREDITS_SCHEMA
    )
    playlist_artists = deduplicate_responses(
        entities.extract_primary_artist_ids(playlists)
    )
    lookup_artists = deduplicate_responses(
        entities.extract_primary_artist_ids(tracks, playable_only=True)
    )
    mentions = playlist_artists.selectExpr(
        "explode(artist_ids) AS artist_id", "true AS in_playlist"
    ).union(lookup_artists.selectExpr("explode(artist_ids)", "false"))
    counts = mentions.groupBy("artist_id").agg(
        F.expr("count_if(in_playlist) AS playlist_mentions"),
        F.expr("count_if(NOT in_playlist) AS lookup_mentions"),
    )
    stored_artists = load(spark, data_dir, "stored_artists").selectExpr(
        "artist_id", "true AS is_stored"
    )
    return counts.join(stored_artists, "artist_id", "left").fillna({"is_stored": False})


def missing_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog track ids missing from the track table, each with its first `src_pos`."""
    return missing_track_ids(
        load(spark, data_dir, "track_catalog"), load(spark, data_dir, "stored_tracks")
    )


def fetch_and_land(
    ids: DataFrame, endpoint: str, service: lookups.LookupService, landing_dir: str
) -> DataFrame:
    """Look up the ids in the first column and append the responses to `landing_dir` for streaming ingestion.

    The service must return the endpoint's JSON documents. Returns the record or error for each id.
    """
    if endpoint not in ENDPOINT_ENTRY_SCHEMAS:
        raise ValueError(
            f"endpoint must be one of {sorted(ENDPOINT_ENTRY_SCHEMAS)}, not {endpoint!r}"
        )
    results = lookups.batched_lookup(ids, ids.columns[0], service)
    responses = lookups.to_lookup_responses(
        results, ids.columns[0], endpoint, datetime.now(UTC)
    )
    responses.write.mode("append").parquet(f"{landing_dir}/lookup_responses")
    return results


def resume_request_batches(
    spark: SparkSession,
    data_dir: str,
    offset: int = 98,
    batch_size: int = lookups.IDS_PER_CALL,
) -> DataFrame:
    """Split the missing track ids into request batches, skipping the first `offset` ids as already processed."""
    batches = collect_batches(
        missing_tracks(spark, data_dir), ["src_pos"], "track_id", batch_size, offset
    )
    return batches.selectExpr(
        "batch_no", "size(items) AS id_count", "items AS track_ids"
    )


def _load_distinct_lookups(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    parsed = parse_lookups(load(spark, data_dir, "lookup_responses"), endpoint)
    return deduplicate_responses(parsed.filter("reason IS NULL"))
