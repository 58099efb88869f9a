"""DuckDB SQL reference queries for the jobs in `similarity`, scoring all pairs within each cluster."""

from trackloom.plans.features_sql import cosine_similarity_sql, min_max_scale_sql

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

VALID_LINES = f"""
SELECT file_name, line_no, try_cast(fields[1] AS BIGINT) AS id, try_cast(numbers[9] AS INT) AS cluster_id,
       numbers[2:8] AS features
FROM (
    SELECT *, string_split(replace(line, ' ', ''), ',') AS fields, try_cast(fields AS DOUBLE[]) AS numbers
    FROM vector_lines WHERE line_no > 1 AND regexp_full_match(line, '{_NUMBER_PATTERN}(,{_NUMBER_PATTERN}){{8}}')
)
WHERE len(list_filter(numbers, lambda x: isfinite(x))) = 9 AND id = numbers[1] AND cluster_id = numbers[9]
"""

FIRST_LINE_PER_ID = f"""
SELECT * FROM ({VALID_LINES}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
"""

ROW_SCALED = """list_transform(features, lambda x:
    coalesce((x - list_min(features)) / nullif(list_max(features) - list_min(features), 0), 0))"""

COLUMN_SCALED = (
    "["
    + ", ".join(min_max_scale_sql(f"features[{index}]") for index in range(1, 8))
    + "]"
)


def scored_pairs_sql(lines_sql: str, scaling_expr: str) -> str:
    """Build SQL for the cosine similarity of every ordered within-cluster pair of rows in `lines_sql`."""
    return f"""
    WITH scaled AS (SELECT id, cluster_id, {scaling_expr} AS vector FROM ({lines_sql}))
    SELECT one.id, other.id AS other_id, cluster_id, {cosine_similarity_sql("one.vector", "other.vector")} AS cosine_similarity
    FROM scaled one JOIN scaled other USING (cluster_id)
    """


MOST_SIMILAR = f"""
SELECT id, other_id, cluster_id,
       (row_number() OVER (PARTITION BY id ORDER BY cosine_similarity DESC, other_id))::INT AS rank,
       cosine_similarity
FROM ({scored_pairs_sql(FIRST_LINE_PER_ID, ROW_SCALED)}) WHERE id != other_id QUALIFY rank <= 10
"""

HIGHLY_SIMILAR_PAIRS = f"""
SELECT * FROM ({scored_pairs_sql(FIRST_LINE_PER_ID, COLUMN_SCALED)}) WHERE id < other_id AND cosine_similarity >= 0.99
"""
