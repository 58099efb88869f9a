"""Column lists, table schemas and constants shared across jobs."""

DEFAULT_SEED = 44

# Audio features in vector order, and the two attributes that precede them in a full feature vector.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
    "duration_ms",
)
ATTRIBUTES = ("popularity", "year_encoded")
SCALED_COLUMNS = (*ATTRIBUTES, *AUDIO_FEATURES)

# A serving embedding consists of the principal components followed by the scaled year.
EMBEDDING_COMPONENTS = 6
EMBEDDING_WIDTH = EMBEDDING_COMPONENTS + 1

TRACK_COLUMNS = (
    "track_id",
    "track_name",
    "track_url",
    "track_preview_url",
    "track_popularity",
    "track_image_url",
    "track_release_year",
    "artist_id",
)
ARTIST_COLUMNS = (
    "artist_id",
    "artist_name",
    "artist_popularity",
    "artist_image_url",
    "artist_followers",
    "artist_url",
)
CHART_COLUMNS = ("playlist_id", "track_id", "track_rank", "status")
AUDIO_FEATURE_SCHEMA = """
    track_id string, danceability double, energy double, key int, loudness double, mode int,
    speechiness double, acousticness double, instrumentalness double, liveness double, valence double,
    tempo double, time_signature int, duration_ms bigint"""

TABLE_SCHEMAS = {
    "track_catalog": """
        src_pos bigint, artist_name string, track_name string, track_id string, popularity int, year int,
        genre string, danceability double, energy double, key int, loudness double, mode int,
        speechiness double, acousticness double, instrumentalness double, liveness double, valence double,
        tempo double, duration_ms bigint, time_signature int""",
    "catalog_lines": "file_name string, line_no bigint, line string",
    "playlist_responses": """
        response_id bigint, playlist_id string, fetched_at timestamp, http_status int, body string""",
    "lookup_responses": """
        response_id bigint, batch_id bigint, attempt int, endpoint string, requested_ids array<string>,
        fetched_at timestamp, http_status int, body string""",
    "stored_tracks": """
        track_id string, track_name string, track_url string, track_preview_url string,
        track_popularity int, track_image_url string, track_release_year int, artist_id string""",
    "stored_artists": """
        artist_id string, artist_name string, artist_popularity int, artist_image_url string,
        artist_followers bigint, artist_url string""",
    "stored_charts": "playlist_id string, body string",
    "track_vectors": "unique_id bigint, cluster int, year_encoded double, embedding array<double>",
    "vector_lines": "file_name string, line_no bigint, line string",
    "recommend_requests": "request_id bigint, requested_at timestamp, track_id string",
    "network_layers": """
        layer_name string, network string, layer int, activation string, input_names array<string>,
        weights array<array<double>>, bias array<double>""",
}
