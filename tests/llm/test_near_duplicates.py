import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    reference_near_duplicates,
    generate_text,
    shingles,
    reference_connected_components,
    replace_words,
)
from trackloom.llm.arrays import SPLIT_AT_SPACES, mix64, word_hashes
from trackloom.llm.graph import connected_components
from trackloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_sets,
)
from trackloom.llm.queries import group_near_duplicates
from trackloom.llm.setsketch import estimate_similarity, compute_sketches
from trackloom.llm.tables import load
from trackloom.session import scratch, create_small_dataframe


def build_sketches(*sets: range) -> np.ndarray:
    hashes = mix64(np.concatenate([np.array(elements, np.uint64) for elements in sets]))
    return compute_sketches(hashes, np.array([len(elements) for elements in sets]), 160)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aAÉé\0 \n\xa0", max_size=60), min_size=1, max_size=5))
def test_distinct_words_and_shingles_have_distinct_hashes(texts):
    encoded = [text.encode() for text in texts]
    hashes, counts = word_hashes(encoded, SPLIT_AT_SPACES)
    words = [word for text in encoded for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    hash_sets = shingle_sets(encoded, 5)
    for text, hash_set in zip(texts, hash_sets, strict=True):
        assert len(hash_set) == len(shingles(text))
        assert len(np.intersect1d(hash_set, hash_sets[0])) == len(
            shingles(text) & shingles(texts[0])
        )


def test_sketches_merge_by_elementwise_maximum():
    singleton, small, large, union, empty = build_sketches(
        range(1), range(1, 40), range(30, 9000), range(9000), range(0)
    )
    assert (np.maximum.reduce([singleton, small, large, empty]) == union).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "size, shift, similarity", [(7, 1, 0.75), (700, 100, 0.75), (600, 360, 0.25)]
)
def test_joint_estimate_approximates_jaccard_similarity(size, shift, similarity):
    starts = range(0, 2_000_000, 5000)
    left, right = (
        build_sketches(
            *(range(start + offset, start + offset + size) for start in starts)
        )
        for offset in (0, shift)
    )
    sizes = np.full(len(starts), size)
    estimate, evidence = estimate_similarity(left, right, sizes, sizes, 0.75)
    assert estimate.mean() == pytest.approx(similarity, abs=0.01)
    # With independent registers, the estimate has the standard deviation of a binomial proportion.
    assert estimate.std() == pytest.approx(
        (similarity * (1 - similarity) / 160) ** 0.5, rel=0.15
    )
    assert ((evidence < 14) == (similarity >= 0.75)).all()


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(1000, leaf) for leaf in range(900, 1100)]
        + [(-5, -6), (7, 6)]
    )
    with scratch(spark) as materialize:
        actual = dict(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint"), materialize
            ).collect()
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_all_pairs_reference(spark, like_a_large_table):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 90)
    short_text = generate_text(3, 12)
    # Edited copies above and below the similarity threshold. Some match only their own suffixed variant.
    edited = [
        replace_words(base_text, rng.sample(range(150), i % 9), i) for i in range(90)
    ]
    texts = edited + [f"{text} end" for text in edited[::4]]
    texts += [f"{passage} {generate_text(100 + i, 4 + i)}" for i in range(50)]
    texts += [
        short_text,
        " ".join(short_text.split()[:10]),
        " ".join(short_text.split()[3:]),
        "Few WORDS",
        "few\twords",
        "É b",
        "é b",
    ]
    texts += [
        generate_text(4, 50_000),
        generate_text(4, 45_000),
        *[generate_text(5, 40)] * 30,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, base_text), *EDGE_CASE_ROWS]
    assert to_multiset(
        near_duplicate_groups(make_documents_df(spark, rows)).collect()
    ) == to_multiset(reference_near_duplicates(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 100)
    docs = make_documents_df(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (5, generate_text(2, 100)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id").collect()) == to_multiset(
        [(2,), (5,), (-1,), (-2,), (-3,), (-4,), (None,)]
    )


def test_report_matches_reference_on_test_data(spark, data_dir):
    rows = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(group_near_duplicates(spark, data_dir).collect()) == to_multiset(
        reference_near_duplicates(rows)
    )
