"""Streaming jobs that update the track table, the artist worklist and the track embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators import entities
from trackloom.operators.autoencoder import encode
from trackloom.operators.joins import filter_by_keys
from trackloom.operators.scaling import nullify_non_finite, fit_min_max
from trackloom.plans.autoencoders import load_saved_networks
from trackloom.plans.stores import open_track_table
from trackloom.schemas import AUDIO_FEATURES
from trackloom.session import checkpoint, run_concurrently
from trackloom.sources.keyed_table import KeyedTable
from trackloom.sources.responses import (
    TRACK_CREDITS_SCHEMA,
    parse_lookups,
    parse_playlists,
    get_rejected_responses,
)
from trackloom.sources.tables import compute_file_fingerprint, load
from trackloom.sources.versions import append_batch, read_log, reuse_or_write
from trackloom.streaming.landing import (
    AVAILABLE_NOW,
    TriggerSettings,
    read_landing_stream,
    run_stream,
)


def stream_track_upserts(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert tracks from playlist responses, and playable tracks from lookups, into the track table."""
    track_table = open_track_table(spark, data_dir, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(batch_df)
        playlists = parsed.filter("endpoint IS NULL")
        lookups = parsed.filter("endpoint IS NOT NULL")
        playable_tracks = entities.filter_playable(
            entities.flatten_lookup_tracks(lookups)
        )
        rejected = get_rejected_responses(playlists, "playlist").union(
            get_rejected_responses(lookups, "lookup")
        )
        run_concurrently(
            spark,
            lambda: track_table.upsert(
                entities.flatten_playlist_tracks(playlists).unionByName(
                    playable_tracks, allowMissingColumns=True
                )
            ),
            lambda: append_batch(
                rejected, f"{output_dir}/quarantine/track_stream", batch_id
            ),
        )

    responses = parse_playlists(
        read_landing_stream(spark, landing_dir, "playlist_responses", pace)
    ).unionByName(
        parse_lookups(
            read_landing_stream(spark, landing_dir, "lookup_responses", pace).drop(
                "requested_ids"
            ),
            "tracks",
        ),
        allowMissingColumns=True,
    )
    run_stream(responses, process_batch, output_dir, "tracks", pace)
    return track_table.read()


def stream_artist_worklist(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append each playlist artist missing from `stored_artists` to a worklist exactly once."""
    output_path = f"{output_dir}/worklists/unknown_artists"
    playlists = parse_playlists(
        read_landing_stream(spark, landing_dir, "playlist_responses", pace),
        TRACK_CREDITS_SCHEMA,
    )
    playlist_artist_ids = entities.extract_primary_artist_ids(playlists).selectExpr(
        "explode(array_distinct(artist_ids)) AS artist_id"
    )
    artists = load(spark, data_dir, "stored_artists")
    sorted_ids = artists.select("artist_id").orderBy("artist_id")
    stored_ids = reuse_or_write(
        spark,
        f"{output_dir}/serving/artist_ids",
        compute_file_fingerprint(artists),
        lambda: sorted_ids,
    )

    def append_unknown_artists(batch_df: DataFrame, batch_id: int) -> None:
        incoming_ids = checkpoint(batch_df)
        unknown_ids = incoming_ids.join(
            filter_by_keys(stored_ids, incoming_ids, "artist_id"),
            "artist_id",
            "left_anti",
        )
        append_batch(checkpoint(unknown_ids), output_path, batch_id)

    run_stream(
        playlist_artist_ids.dropDuplicates(),
        append_unknown_artists,
        output_dir,
        "unknown_artists",
        pace,
    )
    return read_log(spark, output_path, "artist_id string")


def stream_encode_features(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each track's autoencoder embedding from audio-feature lookups. It is null if any feature is missing."""
    scaler, networks = run_concurrently(
        spark,
        lambda: fit_min_max(load(spark, data_dir, "track_catalog"), AUDIO_FEATURES),
        lambda: load_saved_networks(spark, data_dir),
    )
    schema = "track_id string, response_id bigint, embedding array<double>"
    embedding_table = KeyedTable.from_nothing(
        spark, f"{output_dir}/track_codes", ["track_id"], schema
    )
    lookups = parse_lookups(
        read_landing_stream(spark, landing_dir, "lookup_responses", pace),
        "audio_features",
    )
    features = nullify_non_finite(
        entities.flatten_lookup_audio_features(lookups), AUDIO_FEATURES
    )
    encoded = encode(scaler.transform(features), [networks["plain"]], "code")
    is_complete = " AND ".join(f"{feature} IS NOT NULL" for feature in AUDIO_FEATURES)
    updates = encoded.selectExpr(
        "track_id",
        "response_id",
        f"if({is_complete}, code, NULL) AS embedding",
        "revision",
    )
    run_stream(
        updates,
        lambda batch_df, _: embedding_table.upsert(batch_df),
        output_dir,
        "track_codes",
        pace,
    )
    return embedding_table.read()
