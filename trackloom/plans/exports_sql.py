"""DuckDB reference queries for the jobs in `exports`."""

from trackloom.plans.charts_sql import LATEST_ENTRIES
from trackloom.plans.search_sql import VALID_VECTORS

TRACKS_READ_BACK = """
SELECT nullif(track_id, '') AS track_id, nullif(track_name, '') AS track_name, nullif(track_url, '') AS track_url,
       nullif(track_preview_url, '') AS track_preview_url, track_popularity,
       nullif(track_image_url, '') AS track_image_url, track_release_year, nullif(artist_id, '') AS artist_id
FROM stored_tracks
"""

CHARTS_READ_BACK = f"""
SELECT nullif(playlist_id, '') AS playlist_id, track_rank, nullif(track_id, '') AS track_id,
       nullif(track_name, '') AS track_name, track_release_year AS release_year,
       nullif(artist_id, '') AS artist_id, nullif(artist_name, '') AS artist_name, track_popularity AS popularity,
       nullif(track_preview_url, '') AS preview_url
FROM ({LATEST_ENTRIES})
"""

FLAT_EMBEDDINGS = f"""
SELECT unique_id, cluster, {", ".join(f"embedding[{index + 1}] AS feature_{index}" for index in range(6))},
       embedding[7] AS year_encoded
FROM ({VALID_VECTORS})
"""
