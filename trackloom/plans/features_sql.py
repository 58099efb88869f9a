"""DuckDB reference queries for the jobs in `features`."""

from trackloom.plans.catalog_sql import GROUPED_LISTINGS
from trackloom.schemas import AUDIO_FEATURES, SCALED_COLUMNS


def min_max_scale_sql(column: str) -> str:
    """Return SQL that min-max scales a column to [0, 1] over all rows of the query."""
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"CASE WHEN {max_expr} > {min_expr} THEN ({column} - {min_expr}) / ({max_expr} - {min_expr}) ELSE {column} - {column} END::DOUBLE"


def cosine_similarity_sql(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two lists, which is 0 if either is a zero vector."""
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def _z_score_sql(column: str) -> str:
    return f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), {column} - {column})"


DEDUPLICATED_LISTINGS = f"""
SELECT *, row_number() OVER (ORDER BY src_pos) - 1 AS unique_id,
       CASE WHEN year IS NOT NULL THEN dense_rank() OVER (ORDER BY year NULLS LAST) - 1 END AS year_encoded
FROM ({GROUPED_LISTINGS}) WHERE src_pos = kept_src_pos
"""

FEATURE_TABLE = f"""
SELECT unique_id, src_pos, artist_name, track_name, track_id,
       {", ".join(f"{min_max_scale_sql(name)} AS {name}" for name in SCALED_COLUMNS)}, genre
FROM ({DEDUPLICATED_LISTINGS})
"""

COMPLETE_ROWS = f"""
SELECT *, [{", ".join(AUDIO_FEATURES)}] AS sound FROM ({FEATURE_TABLE})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in SCALED_COLUMNS)}
"""

Z_SCORES = f"""
SELECT src_pos, key::BIGINT + 1 AS shifted_key, year_encoded::INT AS year_code,
       {", ".join(f"{_z_score_sql(name)} AS {name}" for name in SCALED_COLUMNS)}
FROM ({DEDUPLICATED_LISTINGS})
"""

GENRE_VECTORS = """
WITH vocabulary AS (
    SELECT coalesce(list_sort(list_distinct(list(genre))), []) AS genres FROM track_catalog
)
SELECT src_pos, genre, list_position(genres, genre) - 1 AS genre_index,
       list_transform(genres, lambda name: (name IS NOT DISTINCT FROM genre)::INT) AS one_hot
FROM track_catalog, vocabulary
"""

SEED_COSINES = f"""
WITH tracks AS (
    SELECT unique_id, track_id, sound, [popularity] || one_hot::DOUBLE[] || sound AS profile
    FROM ({COMPLETE_ROWS}) JOIN ({GENRE_VECTORS}) USING (src_pos)
), seed AS (SELECT * FROM tracks ORDER BY unique_id LIMIT 1)
SELECT tracks.unique_id, tracks.track_id, {cosine_similarity_sql("tracks.sound", "seed.sound")} AS feature_cosine,
       {cosine_similarity_sql("tracks.profile", "seed.profile")} AS genre_cosine
FROM tracks, seed
"""

MOST_SIMILAR_TO_SEED = f"""
WITH tracks AS (SELECT *, [popularity, year_encoded] || sound AS profile FROM ({COMPLETE_ROWS})),
seed AS (SELECT profile AS wanted FROM tracks ORDER BY unique_id LIMIT 1),
scored AS (SELECT *, {cosine_similarity_sql("profile", "wanted")} AS similarity FROM tracks, seed)
SELECT (row_number() OVER (ORDER BY similarity DESC, unique_id))::INT AS rank,
       unique_id, track_id, track_name, artist_name, similarity
FROM scored QUALIFY rank <= 10
"""
