import math

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, reference_connected_components
from trackloom.llm.embedding_dedup import embedding_groups
from trackloom.llm.queries import deduplicate_embeddings
from trackloom.llm.tables import load
from trackloom.session import create_small_dataframe


def reference_embedding_groups(rows) -> list[tuple]:
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows], float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1), strict=True)
    ]


def make_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", "1 AS cell", "2 AS node", "3 AS kept", "4 AS digest")


def test_groups_match_all_pairs_reference(spark, like_a_large_table):
    rng = np.random.default_rng(0)
    # A third of the rows form one dense cluster. The chain is connected only transitively, via adjacent vectors.
    dense = 1 + rng.normal(size=(200, 16)) * rng.choice(
        [0.01, 0.2], size=(200, 1), p=[0.8, 0.2]
    )
    chain = [
        [math.cos(step / 4), math.sin(step / 4)] + [0.0] * 14 for step in range(12)
    ]
    random_vectors = rng.normal(size=(380, 16))
    matrix = rng.permutation(
        np.vstack(
            [dense, chain, random_vectors, random_vectors[:5], 7 * random_vectors[:3]]
        )
    )
    rows = [*enumerate(matrix.tolist()), (0, matrix[0].tolist())]
    assert to_multiset(
        embedding_groups(make_vectors_df(spark, rows), block_rows=40).collect()
    ) == to_multiset(reference_embedding_groups(rows))


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    matrix = np.vstack([bases[:, :, 0], bases @ [0.951, math.sqrt(1 - 0.951**2)]])
    actual = embedding_groups(
        make_vectors_df(spark, list(enumerate(matrix.tolist())))
    ).collect()
    assert np.mean([row.n_links for row in actual]) == pytest.approx(1, abs=0.005)


def test_invalid_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.1]),
        (24, [-1.0, 0.0]),
    ]
    actual = embedding_groups(
        make_vectors_df(
            spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
        )
    ).collect()
    expected_duplicates = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert to_multiset(actual) == to_multiset(
        [
            *expected_duplicates,
            *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 24, None)),
        ]
    )


def test_report_matches_reference_on_test_data(spark, data_dir):
    rows = load(spark, data_dir, "embeddings").collect()
    assert to_multiset(
        deduplicate_embeddings(spark, data_dir).collect()
    ) == to_multiset(reference_embedding_groups(rows))
