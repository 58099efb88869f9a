"""Flatten parsed responses into track, artist and audio-feature rows.

Every row has the 1-based `position` of its entry, assigned before empty entries are dropped, and a
`revision` used to deduplicate rows with the same id. The order of precedence is: latest fetch, lookup
over playlist, latest response, highest position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.documents import first_artist, middle_image_url, release_year
from trackloom.schemas import AUDIO_FEATURES

_PLAYLIST, _LOOKUP = 0, 1


def _explode_entries(parsed_df: DataFrame, source: int) -> DataFrame:
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (entries)", "posexplode(entries) AS (position, entry)"
    )
    return exploded_df.filter("entry.id IS NOT NULL").selectExpr(
        "* EXCEPT (position)",
        "position + 1 AS position",
        f"struct(fetched_at, {source} AS source, response_id, position + 1 AS position) AS revision",
    )


def _select_track_columns(
    entries_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    artist = first_artist("entry.artists")
    return entries_df.select(
        *passthrough_columns,
        F.expr("entry.id AS track_id"),
        F.expr("entry.name AS track_name"),
        F.expr("entry.external_urls.web AS track_url"),
        F.expr("entry.preview_url AS track_preview_url"),
        F.expr("entry.popularity AS track_popularity"),
        middle_image_url("entry.album.images").alias("track_image_url"),
        release_year("entry.album.release_date").alias("track_release_year"),
        artist["id"].alias("artist_id"),
        artist["name"].alias("artist_name"),
        "revision",
    )


def flatten_playlist_tracks(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed playlists into track rows with `response_id`, `playlist_id` and `track_rank`."""
    ranked_df = _explode_entries(parsed_df, _PLAYLIST).withColumnRenamed(
        "position", "track_rank"
    )
    return _select_track_columns(ranked_df, "response_id", "playlist_id", "track_rank")


def flatten_lookup_tracks(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed track lookups into track rows, including unplayable tracks."""
    return _select_track_columns(
        _explode_entries(parsed_df, _LOOKUP), "response_id", "position"
    )


def filter_playable(tracks_df: DataFrame) -> DataFrame:
    """Keep tracks with a non-null preview URL, even if it is an empty string."""
    return tracks_df.filter("track_preview_url IS NOT NULL")


def flatten_lookup_artists(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed artist lookups into artist rows."""
    return _explode_entries(parsed_df, _LOOKUP).select(
        "response_id",
        "position",
        F.expr("entry.id AS artist_id"),
        F.expr("entry.name AS artist_name"),
        F.expr("entry.popularity AS artist_popularity"),
        middle_image_url("entry.images").alias("artist_image_url"),
        F.expr("entry.followers.total AS artist_followers"),
        F.expr("entry.external_urls.web AS artist_url"),
        "revision",
    )


def flatten_lookup_audio_features(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed feature lookups into rows of unscaled audio features."""
    feature_columns = [f"entry.{name}" for name in AUDIO_FEATURES]
    return _explode_entries(parsed_df, _LOOKUP).selectExpr(
        "response_id", "position", "entry.id AS track_id", *feature_columns, "revision"
    )


def extract_primary_artist_ids(
    parsed_df: DataFrame, playable_only: bool = False
) -> DataFrame:
    """Return `(response_id, artist_ids)` with the first artist of each track, keeping duplicates."""
    condition = "track.id IS NOT NULL" + (
        " AND track.preview_url IS NOT NULL" if playable_only else ""
    )
    artist_ids = f"array_compact(transform(entries, track -> if({condition}, get(track.artists, 0).id, NULL)))"
    return parsed_df.filter("reason IS NULL").selectExpr(
        "response_id", f"{artist_ids} AS artist_ids"
    )
