"""Collector job that fetches missing track details, followed by the artists of those tracks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators import entities, lookups
from trackloom.operators.catalog import missing_track_ids
from trackloom.plans.stores import open_artist_table, open_track_table
from trackloom.session import checkpoint, resolve_output_folder
from trackloom.sources.responses import parse_lookups
from trackloom.sources.tables import compute_file_fingerprint, load
from trackloom.sources.versions import get_latest_version, reuse_or_write, write_table


def fetch_missing_details(
    spark: SparkSession,
    data_dir: str,
    services: Mapping[str, lookups.LookupService],
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch and upsert the catalog tracks missing from the stored table, along with their artists.

    `services` maps "tracks" and "artists" to clients that return JSON documents. Each response is landed under
    `landed/<endpoint>`, and the tables are updated from there. Returns the outcome for each id.

    A run is complete once its report is published. Restarting an incomplete run reuses the landed responses
    instead of fetching them again.
    """
    output = resolve_output_folder(spark, output_dir)
    catalog = load(spark, data_dir, "track_catalog")
    stored_tracks = load(spark, data_dir, "stored_tracks")
    run_fingerprint = f"{compute_file_fingerprint(catalog, stored_tracks)} after {get_latest_version(spark, f'{output}/fetch_outcomes')}"

    def fetch_and_parse(endpoint: str, ids: DataFrame) -> DataFrame:
        fetch = partial(fetch_responses, ids, endpoint, services[endpoint])
        return checkpoint(
            parse_lookups(
                reuse_or_write(
                    spark, f"{output}/landed/{endpoint}", run_fingerprint, fetch
                ),
                endpoint,
            )
        )

    tracks = open_track_table(spark, data_dir, output)
    artists = open_artist_table(spark, data_dir, output)
    track_responses = fetch_and_parse(
        "tracks", missing_track_ids(catalog, stored_tracks).select("track_id")
    )
    playable = entities.filter_playable(entities.flatten_lookup_tracks(track_responses))
    tracks.upsert(playable)
    artist_responses = fetch_and_parse("artists", playable.select("artist_id"))
    fetched_artists = entities.flatten_lookup_artists(artist_responses)
    artists.upsert(fetched_artists)

    upserted_tracks = (
        tracks.read()
        .join(playable, "track_id", "left_semi")
        .select("track_id", "track_name", "artist_id")
    )
    upserted_artists = (
        artists.read()
        .join(fetched_artists, "artist_id", "left_semi")
        .select("artist_id", "artist_name", "artist_id")
    )
    report = _build_outcome_report(track_responses, upserted_tracks).union(
        _build_outcome_report(artist_responses, upserted_artists)
    )
    return write_table(report, f"{output}/fetch_outcomes")


def fetch_responses(
    ids: DataFrame, endpoint: str, service: lookups.LookupService
) -> DataFrame:
    """Look up a single column of ids and return one `lookup_responses` row per call."""
    results = lookups.batched_lookup(ids.toDF("id"), "id", service)
    return lookups.to_lookup_responses(results, "id", endpoint, datetime.now(UTC))


def _build_outcome_report(responses: DataFrame, upserted: DataFrame) -> DataFrame:
    """Build one row per requested id from an endpoint's parsed responses and upserted `(id, name, artist_id)` rows."""
    outcome = "CASE WHEN outcome != 'found' THEN outcome WHEN is_upserted THEN 'upserted' ELSE 'no_preview' END"
    flagged_upserts = upserted.toDF("requested_id", "name", "artist_id").selectExpr(
        "*", "true AS is_upserted"
    )
    return (
        lookups.classify_lookup_outcomes(responses)
        .withColumn("first_batch_id", responses.selectExpr("min(batch_id)").scalar())
        .join(flagged_upserts, "requested_id", "left")
        .selectExpr(
            "endpoint",
            "requested_id",
            "batch_id - first_batch_id AS batch_no",
            "attempt AS attempts",
            f"{outcome} AS outcome",
            "name",
            "artist_id",
        )
    )
