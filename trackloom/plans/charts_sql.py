"""DuckDB reference queries for the jobs in `charts`."""

from trackloom.plans.ingest_sql import ARTISTS_AFTER_LOOKUPS, TRACKS_AFTER_PLAYLISTS
from trackloom.plans.responses_sql import PLAYLIST_ENTRIES

_MOVEMENT_LABELS = """
    CASE WHEN is_first OR track_rank = previous_rank THEN 'still' WHEN track_rank > previous_rank THEN 'up'
         WHEN track_rank < previous_rank THEN 'down' ELSE 'new' END AS status,
    CASE WHEN is_first OR track_rank = previous_rank THEN 'still' WHEN track_rank < previous_rank THEN 'up'
         WHEN track_rank > previous_rank THEN 'down' WHEN track_rank IS NULL THEN 'dropped' ELSE 'new'
    END AS movement
"""

STORED_CHART_ROWS = """
SELECT playlist_id, item ->> 'track_id' AS track_id, (item ->> 'track_rank')::INT AS track_rank,
       item ->> 'status' AS status
FROM (
    SELECT playlist_id, unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.items[*]') END) AS item
    FROM stored_charts
)
WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY track_rank NULLS LAST, status NULLS LAST) = 1
"""

LATEST_ENTRIES = f"""
SELECT * FROM ({PLAYLIST_ENTRIES})
QUALIFY rank() OVER (PARTITION BY playlist_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

_LATEST_RANK_CHANGES = f"""
WITH fresh AS (SELECT playlist_id, track_id, min(track_rank) AS track_rank FROM ({LATEST_ENTRIES}) GROUP BY ALL),
standing AS (
    SELECT playlist_id, track_id, track_rank AS previous_rank
    FROM ({STORED_CHART_ROWS}) SEMI JOIN fresh USING (playlist_id) WHERE track_rank IS NOT NULL
)
SELECT *, playlist_id NOT IN (SELECT playlist_id FROM standing) AS is_first
FROM fresh FULL JOIN standing USING (playlist_id, track_id)
"""

LATEST_MOVEMENT = f"""
SELECT playlist_id, track_id, track_rank, previous_rank, previous_rank - track_rank AS places_gained, movement
FROM (SELECT *, {_MOVEMENT_LABELS} FROM ({_LATEST_RANK_CHANGES}))
"""

UPDATED_CHARTS = f"""
WITH moves AS (SELECT *, {_MOVEMENT_LABELS} FROM ({_LATEST_RANK_CHANGES}))
SELECT playlist_id, track_id, track_rank, status FROM moves
UNION ALL SELECT * FROM ({STORED_CHART_ROWS}) ANTI JOIN moves USING (playlist_id, track_id)
"""

MOVEMENT_HISTORY = f"""
WITH ranks AS (
    SELECT playlist_id, response_id, track_id, min(track_rank) AS track_rank,
           dense_rank() OVER (PARTITION BY playlist_id ORDER BY fetched_at, response_id) AS step
    FROM ({PLAYLIST_ENTRIES}) GROUP BY playlist_id, fetched_at, response_id, track_id
), moves AS (
    SELECT *, step = 1 AS is_first
    FROM (SELECT * EXCLUDE (response_id) FROM ranks)
    FULL JOIN (SELECT playlist_id, track_id, step + 1 AS step, track_rank AS previous_rank FROM ranks)
        USING (playlist_id, step, track_id)
)
SELECT playlist_id, response_id, track_id, track_rank, previous_rank, {_MOVEMENT_LABELS}
FROM moves JOIN (SELECT DISTINCT playlist_id, step, response_id FROM ranks) USING (playlist_id, step)
"""

NEW_ENTRIES = f"""
WITH stored AS ({STORED_CHART_ROWS}), entrants AS (
    SELECT playlist_id, track_id, track_rank, track_name, artist_id FROM ({LATEST_ENTRIES})
    ANTI JOIN (SELECT playlist_id, track_id FROM stored WHERE track_rank IS NOT NULL) USING (playlist_id, track_id)
    QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY track_rank) = 1
)
SELECT *, EXISTS (
    SELECT 1 FROM stored WHERE stored.playlist_id = entrants.playlist_id AND stored.track_id = entrants.track_id
) AS is_return
FROM entrants
"""

CHART_LEADERBOARD = f"""
SELECT playlist_id, track_id, track_rank, status, track_name, track_preview_url, track_image_url, artist_id,
       artist_name, artist_followers
FROM ({UPDATED_CHARTS})
LEFT JOIN ({TRACKS_AFTER_PLAYLISTS}) USING (track_id)
LEFT JOIN ({ARTISTS_AFTER_LOOKUPS}) USING (artist_id)
WHERE track_rank IS NOT NULL
"""
