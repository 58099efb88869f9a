"""Search and deduplicate the raw catalog, where `src_pos` defines the order of listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.joins import lookup_join
from trackloom.operators.keyed import first_per_key
from trackloom.operators.scaling import nullify_non_finite
from trackloom.schemas import AUDIO_FEATURES
from trackloom.session import measured

# Deduplication key: listings that match on these columns are the same recording, regardless of ids and names.
IDENTITY_COLUMNS = ("popularity", "year", "genre", *AUDIO_FEATURES)


def filter_by_artist(catalog: DataFrame, pattern: str) -> DataFrame:
    """Return the listings whose artist name contains a case-insensitive match of the regex `pattern`."""
    return catalog.filter(F.col("artist_name").rlike(f"(?iu){pattern}"))


def first_listings(
    catalog: DataFrame, track_ids: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the `listings` count and first `src_pos` and `columns` for each of the distinct `track_ids` found."""
    matched = lookup_join(
        catalog.select("track_id", "src_pos", *columns),
        track_ids,
        "track_id",
        "left_semi",
    )
    first_value_exprs = [
        F.expr(f"min_by({name}, src_pos) AS {name}") for name in columns
    ]
    return matched.groupBy("track_id").agg(
        F.expr("count(*) AS listings"),
        F.expr("min(src_pos) AS src_pos"),
        *first_value_exprs,
    )


def first_track_per_artist(catalog: DataFrame) -> DataFrame:
    """`(src_pos, artist_name, track_id)` of each artist name's first listing. Null is a name too."""
    return first_per_key(
        catalog.select("src_pos", "artist_name", "track_id"),
        ["artist_name"],
        ["src_pos"],
    )


def missing_track_ids(catalog: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the catalog's track ids that are missing from `tracks`, each with its first `src_pos`."""
    catalog_ids = (
        catalog.filter("track_id IS NOT NULL")
        .groupBy("track_id")
        .agg(F.expr("min(src_pos) AS src_pos"))
    )
    return catalog_ids.join(tracks, "track_id", "left_anti")


def distinct_recordings(catalog: DataFrame) -> DataFrame:
    """Return one row per recording, with its `IDENTITY_COLUMNS`, first `src_pos` and listing count, `group_size`.

    NaN and infinities are treated as null, and nulls compare equal. Name columns are excluded from the shuffle.
    """
    recordings = nullify_non_finite(catalog, IDENTITY_COLUMNS).groupBy(
        *IDENTITY_COLUMNS
    )
    return recordings.agg(
        F.expr("min(src_pos) AS src_pos"), F.expr("count(*) AS group_size")
    )


def with_recording(listings: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and a `recording` struct that serves as the deduplication key."""
    recording_expr = f"struct({', '.join(IDENTITY_COLUMNS)}) AS recording"
    return nullify_non_finite(listings, IDENTITY_COLUMNS).selectExpr(
        *columns, recording_expr
    )


def duplicate_listings(catalog: DataFrame) -> DataFrame:
    """Return all but the first listing of each recording, with the position and track id of the retained listing."""
    listings = with_recording(catalog, "src_pos", "track_id")
    agg_exprs = (
        "min(src_pos) AS kept_src_pos",
        "min_by(track_id, src_pos) AS kept_track_id",
        "count(*) AS group_size",
    )
    duplicate_groups = measured(
        listings.groupBy("recording")
        .agg(*map(F.expr, agg_exprs))
        .filter("group_size > 1")
    )
    return (
        lookup_join(listings, duplicate_groups, "recording")
        .filter("src_pos != kept_src_pos")
        .drop("recording")
    )


def resolve_seed_positions(
    track_ids: DataFrame, catalog: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return `(track_id, src_pos)` for the first listing in `deduplicated` of each id found in the catalog.

    If all of an id's listings were dropped as duplicates, use the listing retained in place of its first one.
    """
    matched = lookup_join(
        deduplicated.select("track_id", "src_pos"), track_ids, "track_id", "left_semi"
    )
    matched_positions = measured(
        matched.groupBy("track_id").agg(F.expr("min(src_pos) AS src_pos"))
    )
    unmatched_ids = measured(
        track_ids.select("track_id")
        .distinct()
        .join(matched_positions, "track_id", "left_anti")
    )
    duplicates = duplicate_listings(
        _get_listings_with_duplicates(catalog, unmatched_ids)
    ).join(unmatched_ids, "track_id", "left_semi")
    return matched_positions.union(
        duplicates.groupBy("track_id").agg(
            F.expr("min_by(kept_src_pos, src_pos) AS src_pos")
        )
    )


def _get_listings_with_duplicates(
    catalog: DataFrame, track_ids: DataFrame
) -> DataFrame:
    """Return the listings for the given distinct `track_ids`, along with all their duplicates.

    Recordings are matched by hash, so a collision may add an unrelated recording, but always with all its listings.
    """
    listings = nullify_non_finite(catalog, IDENTITY_COLUMNS).select(
        "src_pos", "track_id", *IDENTITY_COLUMNS
    )
    hashed = listings.withColumn("recording_hash", F.xxhash64(*IDENTITY_COLUMNS))
    target_hashes = measured(
        hashed.join(track_ids, "track_id").select("recording_hash").distinct()
    )
    return measured(
        hashed.join(target_hashes, "recording_hash", "left_semi").drop("recording_hash")
    )


def validate_delivery(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each incoming listing, or null if it can be added as a new, complete recording.

    Among listings sharing a `src_pos`, only the first by `origin` is eligible, and none if the catalog already uses it.
    """
    positions = incoming.groupBy("src_pos").agg(F.expr("min(origin) AS first_origin"))
    positions = positions.join(
        catalog.selectExpr("src_pos", "true AS is_taken"), "src_pos", "left"
    )
    any_null_expr = " OR ".join(
        f"{name} IS NULL" for name in IDENTITY_COLUMNS if name != "genre"
    )
    reason_expr = f"""CASE
        WHEN is_taken THEN 'position_taken'
        WHEN origin != first_origin THEN 'position_repeated'
        WHEN {any_null_expr} THEN 'incomplete'
    END AS reason"""
    joined = lookup_join(incoming, measured(positions), "src_pos")
    flagged = measured(with_recording(joined, *incoming.columns, reason_expr))
    candidates = measured(
        flagged.filter("reason IS NULL")
        .groupBy("recording")
        .agg(F.expr("min(src_pos) AS src_pos"))
    )
    existing = (
        lookup_join(with_recording(catalog), candidates, "recording")
        .select("src_pos")
        .distinct()
    )
    accepted = measured(
        candidates.join(existing, "src_pos", "left_anti").selectExpr(
            "src_pos", "true AS is_fresh"
        )
    )
    reason_expr = "coalesce(reason, if(is_fresh, NULL, 'duplicate')) AS reason"
    return lookup_join(flagged, accepted, "src_pos", "left").selectExpr(
        *incoming.columns, reason_expr
    )
