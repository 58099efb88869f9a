"""DuckDB reference queries for the inference jobs in `autoencoders`."""

from trackloom.plans.features_sql import COMPLETE_ROWS
from trackloom.schemas import SCALED_COLUMNS

_LAYER_COUNTS = {"plain": 6, "weighted": 6, "genre": 4, "audio": 4}


def forward_pass_sql(source_query: str, network: str, num_layers: int) -> str:
    """Build a query that adds the network's `input_names`, `inputs` and `signal` (its output after `num_layers`)."""
    column_lookup_expr = (
        "CASE name "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in SCALED_COLUMNS)
        + " END"
    )
    input_expr = (
        "(name IS NOT DISTINCT FROM genre)::DOUBLE"
        if network == "genre"
        else column_lookup_expr
    )
    query = f"""
    SELECT *, list_transform(input_names, lambda name: {input_expr}) AS inputs, inputs AS signal
    FROM ({source_query}), (SELECT input_names FROM network_layers WHERE network = '{network}' AND layer = 1)
    """
    for layer in range(1, num_layers + 1):
        query = f"""
        SELECT passed.* REPLACE (list_transform(
            list_transform(weights, lambda unit, i: bias[i] + list_dot_product(unit, signal)),
            lambda x: CASE activation WHEN 'relu' THEN greatest(x, 0) WHEN 'linear' THEN x ELSE 1 / (1 + exp(-x)) END
        ) AS signal)
        FROM ({query}) passed, network_layers WHERE network = '{network}' AND layer = {layer}
        """
    return query


PLAIN_EMBEDDINGS = f"SELECT unique_id, src_pos, signal AS embedding FROM ({forward_pass_sql(COMPLETE_ROWS, 'plain', 3)})"

ENSEMBLE_EMBEDDINGS = f"""
WITH tracks AS ({COMPLETE_ROWS})
SELECT unique_id, src_pos, by_genre.signal || by_sound.signal AS embedding
FROM ({forward_pass_sql("SELECT * FROM tracks", "genre", 2)}) by_genre
JOIN ({forward_pass_sql("SELECT * FROM tracks", "audio", 2)}) by_sound USING (unique_id, src_pos)
"""

RECONSTRUCTION_ERRORS = f"WITH tracks AS ({COMPLETE_ROWS})" + " UNION ALL ".join(f"""
    SELECT '{network}' AS network, count(DISTINCT unique_id) AS row_count, avg(error * error) AS mse,
           avg(error * error * if(name IN ('popularity', 'year_encoded'), 2, 1)) AS weighted_mse
    FROM (
        SELECT unique_id, unnest(input_names) AS name, unnest(inputs) - unnest(signal) AS error
        FROM ({forward_pass_sql("SELECT * FROM tracks", network, num_layers)})
    )
    """ for network, num_layers in _LAYER_COUNTS.items())
