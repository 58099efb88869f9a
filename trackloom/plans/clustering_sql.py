"""DuckDB reference queries for the deterministic jobs in `clustering`."""

from trackloom.plans.catalog_sql import FINITE_CATALOG
from trackloom.plans.search_sql import VALID_VECTORS, squared_distance_sql

CLUSTERED_VECTORS = f"SELECT * FROM ({VALID_VECTORS}) WHERE cluster IS NOT NULL"

INERTIA_BY_CLUSTER = f"""
WITH members AS ({CLUSTERED_VECTORS}), centres AS (
    SELECT cluster, [{", ".join(f"avg(embedding[{dim}])" for dim in range(1, 8))}] AS centre
    FROM members GROUP BY cluster
)
SELECT *, sum(inertia) OVER () AS total_inertia FROM (
    SELECT cluster, count(*) AS size, centre, sum({squared_distance_sql("embedding", "centre")}) AS inertia
    FROM members JOIN centres USING (cluster) GROUP BY ALL
)
"""

SQUARED_SILHOUETTES = f"""
WITH members AS ({CLUSTERED_VECTORS}), means AS (
    SELECT one.unique_id, one.cluster, other.cluster AS target,
           avg({squared_distance_sql("one.embedding", "other.embedding")}) AS distance
    FROM members one JOIN members other ON one.unique_id != other.unique_id GROUP BY ALL
), nearest AS (
    SELECT unique_id, cluster, target AS nearest_cluster, distance AS b FROM means WHERE target != cluster
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY distance, target) = 1
)
SELECT unique_id, cluster, nearest_cluster, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
FROM nearest LEFT JOIN (SELECT unique_id, distance AS a FROM means WHERE target = cluster) USING (unique_id)
"""

CLUSTER_PROFILES = f"""
WITH members AS (
    SELECT * FROM track_vectors JOIN ({FINITE_CATALOG}) ON src_pos = unique_id WHERE cluster IS NOT NULL
), top AS (
    SELECT cluster, genre AS top_genre, count(*) AS top_count FROM members WHERE genre IS NOT NULL
    GROUP BY cluster, genre QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY top_count DESC, genre) = 1
)
SELECT cluster, count(*) AS tracks, count(DISTINCT artist_name) AS artists, avg(popularity) AS mean_popularity,
       avg(year) AS mean_year, avg(energy) AS mean_energy, avg(danceability) AS mean_danceability, top_genre,
       coalesce(top_count, 0) AS top_genre_tracks
FROM members LEFT JOIN top USING (cluster) GROUP BY ALL
"""
