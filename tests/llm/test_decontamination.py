import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from trackloom.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    fewest_edits,
    mark_benchmark_items,
    normalise,
)
from trackloom.llm.queries import find_benchmark_leaks
from trackloom.llm.tables import load
from trackloom.session import create_small_dataframe


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    positions = np.arange(len(text) + 1)
    symbols = np.frombuffer(text, np.uint8)
    dp_row = np.zeros(len(text) + 1, int)
    for symbol in pattern:
        dp_row = np.append(
            dp_row[0] + 1, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (symbols != symbol))
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return int(dp_row.min())


def apply_random_edits(text: bytes, num_edits: int, rng: random.Random) -> bytes:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice([b"", b"a", b"d"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert fewest_edits(pattern.encode(), text.encode()) == reference_edit_distance(
        pattern.encode(), text.encode()
    )


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_piece_index_finds_all_matches(error_rate):
    rng = random.Random(1)
    items = [
        generate_text(num_words, num_words, "abc").encode()
        for num_words in (1, 2, 5, 11, 12, 40)
    ]
    texts = [
        b"ab" * rng.randint(0, 2)
        + apply_random_edits(
            item, int(len(item) * error_rate * factor) + extra_edits, rng
        )
        for item in items
        for factor in (0.5, 1, 1.3, 1.6, 2)
        for extra_edits in (0, 1, 2)
    ]
    distances = [
        (t, i, reference_edit_distance(item, text))
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (t, i, edits)
        for t, i, edits in distances
        if edits <= int(error_rate * len(items[i]))
    ]
    assert sorted(PieceIndex(items, error_rate).search(texts)) == expected


@pytest.mark.parametrize("period", [b"a", b"0 ", b"abcab"])
def test_piece_index_finds_all_matches_in_periodic_text(period):
    rng = random.Random(2)
    items = [
        apply_random_edits(period * (size // len(period)), edits, rng)
        for size in (30, 90)
        for edits in (0, 4, 12)
    ]
    texts = [
        period * rng.randrange(150)
        + apply_random_edits(item, edits, rng)
        + period * rng.randrange(3)
        for item in items
        for edits in (0, 2, 5, 9, 14)
    ]
    distances = [
        (t, i, reference_edit_distance(item, text))
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (t, i, edits) for t, i, edits in distances if edits <= int(0.1 * len(items[i]))
    ]
    assert sorted(PieceIndex(items, 0.1).search(texts)) == expected


def test_search_memory_is_bounded_when_all_items_share_a_prefix():
    prefix = "which of the following is true "
    items = [(prefix + generate_text(seed, 40))[:150].encode() for seed in range(500)]
    index = PieceIndex(items, 0.1)
    text = " ".join(
        prefix + generate_text(-seed, 30) for seed in range(600, 900)
    ).encode()
    tracemalloc.start()
    try:
        matches = list(
            index.search([text.replace(b"following", b"following one"), items[7]])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert matches == [(1, 7, 0)] and peak_bytes < 20e6


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_matching_tolerates_case_punctuation_and_edits(spark, block_bytes):
    first = f"Große {generate_text(1, 30)}"
    second = generate_text(2, 30)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, first),
            (2, second),
            (2, second),
            (3, None),
            (4, " ?! "),
            (None, generate_text(3, 9)),
        ],
    )
    rows = [
        (1, f"{generate_text(10, 50_000)} {first.upper().replace(' ', '!! ')}"),
        (2, f"“{second[:40]}xyz{second[40:]}” and {first}"),
        (3, second[:100]),
        (None, generate_text(3, 9)),
    ]
    docs = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    marked_df = mark_benchmark_items(docs, benchmark_df, block_bytes=block_bytes)
    assert marked_df.columns == [*docs.columns, "matches"]
    expected = [
        (1, (1, 0)),
        (2, (1, 0), (2, 3)),
        (3,),
        (None, (None, 0)),
        *(row[:1] for row in EDGE_CASE_ROWS),
    ]
    assert to_multiset(
        (row.doc_id, *(match[:2] for match in row.matches))
        for row in marked_df.collect()
    ) == to_multiset(expected)


def test_keeps_uncontaminated_documents(spark):
    docs = make_documents_df(
        spark,
        [(1, generate_text(1, 20)), (2, generate_text(2, 20))],
        ("matches", "doc", "row"),
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, generate_text(1, 20))])
    )
    assert clean_df.collect() == docs.filter("doc_id = 2").collect()
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 2


def test_report_matches_reference_on_test_data(spark, data_dir):
    items = [
        normalise(item.text.encode())
        for item in load(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        doc.doc_id: normalise(doc.text.encode())
        for doc in load(spark, data_dir, "documents").collect()
    }
    report = find_benchmark_leaks(spark, data_dir).collect()
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    for row in report:
        text = texts[row.doc_id]
        assert (row.fewest_edits == 0) == any(item in text for item in items)
        assert not row.fewest_edits or any(
            reference_edit_distance(item, text) == row.fewest_edits for item in items
        )
