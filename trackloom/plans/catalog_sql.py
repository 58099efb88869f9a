"""DuckDB reference queries for the jobs in `catalog`."""

from trackloom.schemas import AUDIO_FEATURES

_NUMERIC_COLUMNS = ("popularity", "year", *AUDIO_FEATURES)

FINITE_CATALOG = f"""
SELECT src_pos, artist_name, track_name, track_id, genre,
       {", ".join(f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS {name}" for name in _NUMERIC_COLUMNS)}
FROM track_catalog
"""

GROUPED_LISTINGS = f"""
SELECT *, min(src_pos) OVER recording AS kept_src_pos, count(*) OVER recording AS group_size
FROM ({FINITE_CATALOG})
WINDOW recording AS (PARTITION BY genre, {", ".join(_NUMERIC_COLUMNS)})
"""

COLUMN_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS minimum, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
           quantile_cont(x, 0.75) AS q75, max(x) AS maximum
    FROM (SELECT {name}::DOUBLE AS x FROM track_catalog) WHERE isfinite(x)
    """ for name in _NUMERIC_COLUMNS)

NUMBERED_LISTINGS = """
SELECT row_number() OVER (ORDER BY src_pos) - 1 AS position, src_pos, artist_name, track_name, track_id
FROM track_catalog
"""

ARTIST_MATCHES = """
SELECT src_pos, artist_name, track_name, track_id, popularity, year, genre
FROM track_catalog WHERE regexp_matches(artist_name, 'zév(or|im)', 'i')
"""

REQUESTED_LISTINGS = """
WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY track_id) AS listings FROM track_catalog
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY src_pos) = 1
)
SELECT track_id, coalesce(listings, 0) AS listings, src_pos, artist_name, track_name, genre, popularity
FROM (SELECT DISTINCT track_id FROM recommend_requests WHERE track_id IS NOT NULL)
LEFT JOIN firsts USING (track_id)
"""

DUPLICATE_LISTINGS = f"""
SELECT dropped.src_pos, dropped.track_id, kept_src_pos, kept.track_id AS kept_track_id, group_size
FROM ({GROUPED_LISTINGS}) dropped JOIN track_catalog kept ON kept.src_pos = kept_src_pos
WHERE dropped.src_pos != kept_src_pos
"""
