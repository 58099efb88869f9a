"""DuckDB SQL reference queries for the jobs in `search`, using brute-force nearest-neighbour search."""


def squared_distance_sql(left: str, right: str) -> str:
    """Build SQL for the squared Euclidean distance between two seven-element lists, in double precision."""
    differences = [
        f"({left}[{index}]::DOUBLE - {right}[{index}]::DOUBLE)" for index in range(1, 8)
    ]
    return (
        "("
        + " + ".join(f"{difference} * {difference}" for difference in differences)
        + ")"
    )


VALID_VECTORS = """
SELECT unique_id, cluster, embedding FROM track_vectors
WHERE len(embedding) = 7 AND len(list_filter(embedding, lambda x: isfinite(x))) = 7
"""

INDEXED_VECTORS = f"""
SELECT * FROM (SELECT unique_id, cluster, try_cast(embedding AS FLOAT[]) AS embedding FROM ({VALID_VECTORS}))
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = 7
"""


def nearest_neighbours_sql(seeds_sql: str, condition: str = "true") -> str:
    """Build SQL for the 200 nearest indexed vectors that satisfy `condition`, per `unique_id` in `seeds_sql`."""
    return f"""
    WITH indexed AS ({INDEXED_VECTORS})
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY distance, unique_id))::INT AS rank
    FROM (
        SELECT seed.unique_id AS query_id, seed.cluster AS seed_cluster, other.unique_id, other.cluster,
               {squared_distance_sql("seed.embedding", "other.embedding")} AS distance
        FROM (SELECT * FROM indexed SEMI JOIN ({seeds_sql}) USING (unique_id)) seed JOIN indexed other ON {condition}
    )
    QUALIFY rank <= 200
    """


FIRST_VECTOR = f"SELECT min(unique_id) AS unique_id FROM ({INDEXED_VECTORS})"

FIRST_LISTINGS = (
    "SELECT track_id, min(src_pos) AS unique_id FROM track_catalog GROUP BY track_id"
)

REQUEST_SEEDS = f"""
SELECT DISTINCT request_id, track_id, unique_id FROM recommend_requests JOIN ({FIRST_LISTINGS}) USING (track_id)
"""

FIRST_VECTOR_NEIGHBOURS = f"SELECT query_id, rank, unique_id, distance FROM ({nearest_neighbours_sql(FIRST_VECTOR)})"

REQUESTED_NEIGHBOURS = f"SELECT query_id, rank, unique_id, distance FROM ({nearest_neighbours_sql(REQUEST_SEEDS)})"

NEIGHBOURS_WITHIN_CLUSTER = f"""
SELECT query_id, cluster, rank, unique_id, distance
FROM ({nearest_neighbours_sql(REQUEST_SEEDS, "seed.cluster = other.cluster")})
"""

SEED_CLUSTER_MEMBERS = f"""
WITH clustered AS (SELECT * FROM ({VALID_VECTORS}) WHERE cluster IS NOT NULL)
SELECT query_id, unique_id, cluster, embedding
FROM clustered JOIN (SELECT unique_id AS query_id, cluster FROM clustered ORDER BY 1 LIMIT 1) USING (cluster)
"""

RECALL_BY_CLUSTER = f"""
SELECT seed_cluster AS cluster, count(*) AS seeds, sum(found)::BIGINT AS neighbours, sum(own)::BIGINT AS inside,
       sum(own) / sum(found) AS recall, min(own / found) AS worst_recall
FROM (
    SELECT seed_cluster, count(*) AS found, count(*) FILTER (cluster = seed_cluster) AS own
    FROM ({nearest_neighbours_sql(REQUEST_SEEDS)}) WHERE seed_cluster IS NOT NULL GROUP BY seed_cluster, query_id
)
GROUP BY seed_cluster
"""
