"""DuckDB SQL reference queries for the jobs in `responses`."""

from trackloom.schemas import AUDIO_FEATURES, TRACK_COLUMNS

_FEATURE_TYPES = {
    "key": "INT",
    "mode": "INT",
    "time_signature": "INT",
    "duration_ms": "BIGINT",
}


def _middle_image_url_sql(images_path: str) -> str:
    images = f"json_extract(entry, '{images_path}[*]')"
    return f"json_extract_string({images}[len({images}) // 2 + 1], '$.url')"


def _unnest_entries_sql(responses_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE (body, listing, entries), unnest(entries) AS entry,
               generate_subscripts(entries, 1)::INT AS position
        FROM ({responses_sql}) WHERE http_status = 200
    ) WHERE (entry ->> 'id') IS NOT NULL
    """


_TRACK_FIELDS = f"""
    entry ->> 'id' AS track_id, entry ->> 'name' AS track_name, entry ->> '$.external_urls.web' AS track_url,
    entry ->> 'preview_url' AS track_preview_url, (entry ->> 'popularity')::INT AS track_popularity,
    {_middle_image_url_sql("$.album.images")} AS track_image_url,
    try_cast(regexp_extract(split_part(entry ->> '$.album.release_date', '-', 1), '^[0-9]{{1,4}}$') AS INT)
        AS track_release_year,
    entry ->> '$.artists[0].id' AS artist_id, entry ->> '$.artists[0].name' AS artist_name
"""

PARSED_PLAYLISTS = """
SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.tracks.items') END AS listing,
       list_transform(json_extract(listing, '$[*]'), lambda item: json_extract(item, '$.track')) AS entries
FROM (SELECT DISTINCT * FROM playlist_responses)
"""

PARSED_LOOKUPS = """
SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, if(endpoint = 'audio_features', '$', '$.' || endpoint))
          END AS listing,
       json_extract(listing, '$[*]') AS entries
FROM (SELECT DISTINCT * FROM lookup_responses)
"""

PLAYLIST_ENTRIES = f"""
SELECT response_id, playlist_id, fetched_at, position, position AS track_rank, {_TRACK_FIELDS}
FROM ({_unnest_entries_sql(PARSED_PLAYLISTS)})
"""

TRACK_ENTRIES = f"""
SELECT response_id, fetched_at, position, {_TRACK_FIELDS} FROM ({_unnest_entries_sql(PARSED_LOOKUPS)}) WHERE endpoint = 'tracks'
"""

PLAYABLE_ENTRIES = (
    f"SELECT * FROM ({TRACK_ENTRIES}) WHERE track_preview_url IS NOT NULL"
)

ARTIST_ENTRIES = f"""
SELECT response_id, fetched_at, position, entry ->> 'id' AS artist_id, entry ->> 'name' AS artist_name,
       (entry ->> 'popularity')::INT AS artist_popularity, {_middle_image_url_sql("$.images")} AS artist_image_url,
       (entry ->> '$.followers.total')::BIGINT AS artist_followers, entry ->> '$.external_urls.web' AS artist_url
FROM ({_unnest_entries_sql(PARSED_LOOKUPS)}) WHERE endpoint = 'artists'
"""

FEATURE_ENTRIES = f"""
SELECT response_id, fetched_at, position, entry ->> 'id' AS track_id,
       {", ".join(f"(entry ->> '{name}')::{_FEATURE_TYPES.get(name, 'DOUBLE')} AS {name}" for name in AUDIO_FEATURES)}
FROM ({_unnest_entries_sql(PARSED_LOOKUPS)}) WHERE endpoint = 'audio_features'
"""

PLAYLIST_TRACKS = f"SELECT response_id, playlist_id, track_rank, {', '.join(TRACK_COLUMNS)} FROM ({PLAYLIST_ENTRIES})"

LOOKUP_TRACKS = f"SELECT response_id, position, {', '.join(TRACK_COLUMNS)} FROM ({PLAYABLE_ENTRIES})"

LOOKUP_ARTISTS = f"SELECT * EXCLUDE (fetched_at) FROM ({ARTIST_ENTRIES})"

LOOKUP_FEATURES = f"SELECT * EXCLUDE (fetched_at) FROM ({FEATURE_ENTRIES})"

REJECTED_RESPONSES = f"""
SELECT source, response_id, http_status, CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status != 200 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
    WHEN json_type(listing) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
    WHEN len(list_filter(entries, lambda entry: (entry ->> 'id') IS NOT NULL)) = 0 THEN 'empty'
END AS reason
FROM (
    SELECT 'playlist' AS source, * FROM ({PARSED_PLAYLISTS})
    UNION ALL BY NAME SELECT 'lookup' AS source, * FROM ({PARSED_LOOKUPS})
)
WHERE reason IS NOT NULL
"""

REQUEST_OUTCOMES = f"""
WITH deciding AS (
    SELECT *, list_transform(entries, lambda entry: json_extract_string(entry, '$.id')) AS answered
    FROM ({PARSED_LOOKUPS})
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, response_id DESC) = 1
)
SELECT batch_id, id_position, endpoint, requested_id, attempt, http_status, CASE
    WHEN http_status IS DISTINCT FROM 200 OR json_type(listing) IS DISTINCT FROM 'ARRAY' THEN 'failed'
    WHEN list_contains(answered, requested_id) THEN 'found'
    ELSE 'not_found'
END AS outcome
FROM (
    SELECT *, unnest(requested_ids) AS requested_id, generate_subscripts(requested_ids, 1)::INT AS id_position
    FROM deciding
)
"""

ARTIST_MENTIONS = f"""
SELECT artist_id, count(*) FILTER (in_playlist) AS playlist_mentions,
       count(*) FILTER (NOT in_playlist) AS lookup_mentions,
       artist_id IN (SELECT artist_id FROM stored_artists) AS is_stored
FROM (
    SELECT artist_id, true AS in_playlist FROM ({PLAYLIST_ENTRIES})
    UNION ALL SELECT artist_id, false FROM ({PLAYABLE_ENTRIES})
)
WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

MISSING_TRACKS = """
SELECT track_id, min(src_pos) AS src_pos
FROM track_catalog ANTI JOIN stored_tracks USING (track_id) WHERE track_id IS NOT NULL GROUP BY track_id
"""

REMAINING_BATCHES = f"""
WITH missing AS (SELECT track_id, row_number() OVER (ORDER BY src_pos) - 99 AS place FROM ({MISSING_TRACKS}))
SELECT place // 50 AS batch_no, count(*)::INT AS id_count, list(track_id ORDER BY place) AS track_ids
FROM missing WHERE place >= 0 GROUP BY batch_no
"""
