"""DuckDB reference queries for the jobs in `ingest`."""

from collections.abc import Sequence

from trackloom.plans.responses_sql import (
    ARTIST_ENTRIES,
    FEATURE_ENTRIES,
    PLAYABLE_ENTRIES,
    PLAYLIST_ENTRIES,
    TRACK_ENTRIES,
)
from trackloom.schemas import ARTIST_COLUMNS, TRACK_COLUMNS


def latest_per_key_sql(entries: str, key: str) -> str:
    """Return SQL that selects the latest entry per key, ordered by fetch time, response id and position."""
    return f"""
    SELECT * FROM ({entries})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
    """


def upsert_sql(table: str, updates: str, columns: Sequence[str]) -> str:
    """Return SQL for the contents of `table` after upserting `updates`, using the first of `columns` as the key."""
    return f"""
    WITH winners AS (SELECT {", ".join(columns)} FROM ({updates}))
    SELECT * FROM winners UNION ALL SELECT * FROM {table} ANTI JOIN winners USING ({columns[0]})
    """


TRACKS_AFTER_PLAYLISTS = upsert_sql(
    "stored_tracks", latest_per_key_sql(PLAYLIST_ENTRIES, "track_id"), TRACK_COLUMNS
)

TRACKS_AFTER_LOOKUPS = upsert_sql(
    "stored_tracks", latest_per_key_sql(PLAYABLE_ENTRIES, "track_id"), TRACK_COLUMNS
)

ARTISTS_AFTER_LOOKUPS = upsert_sql(
    "stored_artists", latest_per_key_sql(ARTIST_ENTRIES, "artist_id"), ARTIST_COLUMNS
)

LATEST_AUDIO_FEATURES = f"""
SELECT * EXCLUDE (response_id, fetched_at, position) FROM ({latest_per_key_sql(FEATURE_ENTRIES, "track_id")})
"""

BACKFILL_OUTCOMES = f"""
SELECT track_id, CASE
    WHEN added.track_preview_url IS NOT NULL THEN 'added'
    WHEN track_id IN (SELECT track_id FROM ({TRACK_ENTRIES})) THEN 'no_preview'
    ELSE 'unanswered'
END AS outcome, artist_id, artists.artist_name
FROM (SELECT track_id FROM track_catalog WHERE track_id IS NOT NULL EXCEPT SELECT track_id FROM stored_tracks)
LEFT JOIN ({latest_per_key_sql(PLAYABLE_ENTRIES, "track_id")}) added USING (track_id)
LEFT JOIN ({ARTISTS_AFTER_LOOKUPS}) artists USING (artist_id)
"""

FIRST_TRACK_PER_ARTIST = """
SELECT src_pos, artist_name, track_id FROM track_catalog
QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY src_pos) = 1
"""

RESOLVED_ARTISTS = f"""
SELECT src_pos, firsts.artist_name, track_id, artist_id, answers.artist_name AS service_name
FROM ({FIRST_TRACK_PER_ARTIST}) firsts JOIN ({latest_per_key_sql(TRACK_ENTRIES, "track_id")}) answers USING (track_id)
"""
