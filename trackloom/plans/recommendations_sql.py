"""DuckDB reference queries for the jobs in `recommendations`."""

from trackloom.plans.charts_sql import LATEST_ENTRIES
from trackloom.plans.features_sql import min_max_scale_sql
from trackloom.plans.search_sql import (
    FIRST_LISTINGS,
    FIRST_VECTOR,
    REQUEST_SEEDS,
    nearest_neighbours_sql,
)


def _scored_neighbours_sql(seeds: str) -> str:
    return f"""
    SELECT query_id, unique_id, track_id, distance, popularity, distance * (1 + 5 * popularity) AS score
    FROM ({nearest_neighbours_sql(seeds)})
    LEFT JOIN (SELECT src_pos AS unique_id, track_id, {min_max_scale_sql("popularity")} AS popularity FROM track_catalog)
        USING (unique_id)
    """


def _rank_within_sql(partition_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY score NULLS LAST, unique_id))::INT"


def _top_ten_sql(seeds: str) -> str:
    return f"""
    SELECT query_id, {_rank_within_sql("query_id")} AS rank, unique_id, distance, popularity, score
    FROM ({_scored_neighbours_sql(seeds)}) WHERE unique_id != query_id QUALIFY rank <= 10
    """


RERANKED_NEIGHBOURS = f"""
SELECT query_id, {_rank_within_sql("query_id")} AS rank, unique_id, distance, popularity, score
FROM ({_scored_neighbours_sql(FIRST_VECTOR)})
"""

ALL_TRACK_RECOMMENDATIONS = _top_ten_sql("SELECT unique_id FROM track_vectors")

REQUEST_RECOMMENDATIONS = f"""
SELECT request_id, best.* FROM ({REQUEST_SEEDS}) requests
JOIN ({_top_ten_sql(REQUEST_SEEDS)}) best ON best.query_id = requests.unique_id
"""

PLAYABLE_RECOMMENDATIONS = f"""
WITH listings AS (
    SELECT request_id, scored.* FROM ({REQUEST_SEEDS}) requests
    JOIN ({_scored_neighbours_sql(REQUEST_SEEDS)}) scored ON query_id = requests.unique_id AND scored.track_id != requests.track_id
), tracks AS (SELECT * FROM listings QUALIFY {_rank_within_sql("request_id, track_id")} = 1)
SELECT request_id, {_rank_within_sql("request_id")} AS rank, track_id, track_name, track_preview_url, artist_name, score
FROM tracks JOIN stored_tracks USING (track_id) LEFT JOIN stored_artists USING (artist_id)
WHERE track_preview_url IS NOT NULL QUALIFY rank <= 10
"""

PLAYLIST_RECOMMENDATIONS = f"""
WITH members AS (SELECT DISTINCT playlist_id, track_id FROM ({LATEST_ENTRIES})),
seeds AS (SELECT playlist_id, unique_id FROM members JOIN ({FIRST_LISTINGS}) USING (track_id)),
found AS (
    SELECT playlist_id, scored.* FROM seeds JOIN ({_scored_neighbours_sql("SELECT * FROM seeds")}) scored ON query_id = seeds.unique_id
), candidates AS (
    SELECT playlist_id, unique_id, min(score) AS score, count(*) AS seed_count
    FROM found ANTI JOIN members USING (playlist_id, track_id) GROUP BY ALL
)
SELECT playlist_id, {_rank_within_sql("playlist_id")} AS rank, unique_id, score, seed_count
FROM candidates QUALIFY rank <= 10
"""
