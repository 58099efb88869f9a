import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    merged,
    reference_repeats,
    generate_text,
)
from tests.support import physical_plan
from trackloom.llm import repeats as search
from trackloom.llm.bwt import build_lcp_array, find_repeated_spans, build_suffix_array
from trackloom.llm.queries import remove_repeated_passages
from trackloom.llm.repeats import (
    cut_repeated_passages,
    find_word_dense_spans,
    key_segments,
    mark_repeats,
    remaining_text,
)
from trackloom.llm.tables import load

short_texts = st.lists(
    st.lists(st.sampled_from(b"ab\0\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def reference_passages(
    texts: list[bytes], word_threshold: int
) -> list[list[tuple[int, int]]]:
    """Return the repeated passage spans of each text by brute-force counting of every window."""
    repeated_spans = reference_repeats(texts, 4 * word_threshold)
    dense_spans = list(
        zip(
            *find_word_dense_spans(texts, 4 * word_threshold, word_threshold),
            strict=True,
        )
    )
    dense_repeats = reference_repeats(
        [texts[text_idx][offset:end] for text_idx, offset, end in dense_spans],
        2 * word_threshold + 1,
    )
    for (text_idx, offset, _), spans in zip(dense_spans, dense_repeats, strict=True):
        repeated_spans[text_idx] += [
            (offset + start, offset + end) for start, end in spans
        ]
    return [
        [
            (a, b)
            for a, b in merged(spans)
            if b - a >= 8 * word_threshold or len(text[a:b].split()) > word_threshold
        ]
        for text, spans in zip(texts, repeated_spans, strict=True)
    ]


def test_suffix_and_lcp_arrays_match_known_values():
    symbols = np.array([*(byte + 1 for byte in b"mississippi"), 0], np.int32)
    suffixes = build_suffix_array(symbols, 12)
    assert suffixes.tolist() == [11, 10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]
    assert build_lcp_array(symbols[suffixes - 1], 1, 9).tolist() == [
        0,
        0,
        1,
        1,
        4,
        0,
        0,
        1,
        0,
        2,
        1,
        3,
    ]
    assert build_lcp_array(symbols[suffixes - 1], 1, 2).tolist() == [
        0,
        0,
        1,
        1,
        2,
        0,
        0,
        1,
        0,
        2,
        1,
        2,
    ]


@settings(max_examples=300, deadline=None)
@given(short_texts, st.integers(1, 12), st.booleans())
def test_interval_expansion_matches_reference(texts, length, first_is_duplicated):
    is_duplicated = (np.arange(len(texts)) == 0) & first_is_duplicated
    matches = list(zip(*find_repeated_spans(texts, is_duplicated, length), strict=True))
    spans = [
        merged((start, end) for text_idx, start, end in matches if text_idx == i)
        for i in range(len(texts))
    ]
    assert (
        spans
        == reference_repeats(texts + texts[:first_is_duplicated], length)[: len(texts)]
    )


@settings(max_examples=300, deadline=None)
@given(
    short_texts, st.lists(st.integers(1, 12), min_size=1, max_size=3), st.integers(1, 9)
)
def test_chunk_overlap_is_not_reported_as_a_repeat(texts, lengths, stride):
    chunk_offsets = [
        (text_idx, offset)
        for text_idx, text in enumerate(texts)
        for offset in range(0, len(text) + 1, stride)
    ]
    chunks = [
        texts[text_idx][offset : offset + stride - 1 + max(lengths)]
        for text_idx, offset in chunk_offsets
    ]
    matches = find_repeated_spans(
        chunks,
        np.zeros(len(chunks), bool),
        *lengths,
        starts=np.full(len(chunks), stride),
    )
    spans_by_length = [[[] for _ in texts] for _ in lengths]
    for flat_idx, start, end in zip(*matches, strict=True):
        text_idx, offset = chunk_offsets[flat_idx % len(chunks)]
        spans_by_length[flat_idx // len(chunks)][text_idx].append(
            (offset + start, offset + end)
        )
    assert [list(map(merged, spans)) for spans in spans_by_length] == [
        reference_repeats(texts, length) for length in lengths
    ]


@settings(max_examples=300, deadline=None)
@given(short_texts, st.integers(1, 9))
def test_identical_windows_share_a_key_and_are_detectable_as_repeats(texts, num_grams):
    texts = [text + b"ababababa" for text in texts]
    segments = list(zip(*key_segments(texts, 9, num_grams), strict=True))
    occurrences = {}
    for segment_id, (text_idx, key, first, last, is_repeated) in enumerate(segments):
        assert last - first < num_grams
        for start in range(first, last + 1):
            occurrences.setdefault(texts[text_idx][start : start + 9], []).append(
                (key, segment_id, is_repeated)
            )
    assert sum(map(len, occurrences.values())) == sum(len(text) - 8 for text in texts)
    for keys, segment_ids, is_repeated in (
        zip(*group, strict=True) for group in occurrences.values()
    ):
        assert len(set(keys)) == 1
        assert len(keys) == 1 or len(set(segment_ids)) > 1 or all(is_repeated)


@pytest.mark.parametrize("crowd", [256, 2])
def test_mark_repeats_matches_reference(spark, like_a_large_table, crowd):
    passage = generate_text(1, 30)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {passage[doc_id % 7 :]} {generate_text(-doc_id, 9)}",
        )
        for doc_id in range(10, 40)
    ]
    rows += [
        (1, "z" * 5000),
        (2, "abc" * 14 + generate_text(2, 30)),
        (3, generate_text(3, 60_000) + passage),
        (4, "é" * 20),
    ]
    rows += [
        (5, generate_text(5, 20)),
        (5, generate_text(5, 20)),
        (6, passage),
        (6, generate_text(6, 30)),
        (None, "ü" + passage),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    marked_df = mark_repeats(docs.withColumn("repeats", F.lit(1)), 40, crowd)
    expected = reference_repeats([(text or "").encode() for _, text in rows], 40)
    assert marked_df.columns == [*docs.columns, "repeats"]
    assert to_multiset(
        (row.doc_id, row.text, *map(tuple, row.repeats)) for row in marked_df.collect()
    ) == to_multiset((*row, *spans) for row, spans in zip(rows, expected, strict=True))


@pytest.mark.parametrize("length, crowd", [(40, 256), (40, 2), (20, 256), (11, 256)])
def test_mark_repeats_with_passages_matches_reference(
    spark, like_a_large_table, length, crowd
):
    shared_text = generate_text(1, 14)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {shared_text[doc_id:]} {generate_text(doc_id + 99, doc_id % 4)}",
        )
        for doc_id in range(70)
    ]
    rows += [
        (71, "z" * 500),
        (72, "abc" * 9),
        (73, "a b c d e f!"),
        (74, "a b c d e f?"),
        *[(75, generate_text(75, 6))] * 2,
    ]
    rows += [
        (76, generate_text(76, 7)),
        (77, f"{generate_text(76, 7)} {generate_text(77, 30)}"),
        (None, "ü" + shared_text),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    marked_df = mark_repeats(
        docs.withColumn("passages", F.lit(1)), length, crowd, words=5
    )
    texts = [(text or "").encode() for _, text in rows]
    expected = zip(
        rows,
        reference_repeats(texts, length),
        reference_passages(texts, 5),
        strict=True,
    )
    assert marked_df.columns == [*docs.columns, "repeats", "passages"]
    assert to_multiset(
        (row.doc_id, row.text, tuple(row.repeats), tuple(row.passages))
        for row in marked_df.collect()
    ) == to_multiset(
        (*row, tuple(repeats), tuple(passages)) for row, repeats, passages in expected
    )


def assert_repeats_match_reference(
    spark, rows: list[tuple], length: int, hot_key_threshold: int, word_threshold: int
) -> None:
    marked_df = mark_repeats(
        make_documents_df(spark, rows), length, hot_key_threshold, word_threshold
    )
    texts = [(text or "").encode() for _, text in rows]
    expected = zip(
        rows,
        reference_repeats(texts, length),
        reference_passages(texts, word_threshold),
        strict=True,
    )
    assert to_multiset(
        (row.doc_id, row.text, tuple(row.repeats), tuple(row.passages))
        for row in marked_df.collect()
    ) == to_multiset(
        (*row, tuple(repeats), tuple(passages)) for row, repeats, passages in expected
    )


def test_near_duplicates_are_distributed_across_shards_and_tasks(spark, monkeypatch):
    shard_sizes = []
    plans = []
    original_cut_pieces = search._cut_pieces
    original_measured = search.measured

    def spy_cut_pieces(*args):
        chunks_df = original_cut_pieces(*args)
        shard_sizes_df = (
            chunks_df.select("shard", "bytes")
            .distinct()
            .groupBy("shard")
            .agg(F.sum(F.length("bytes")))
        )
        shard_sizes.extend(size for _, size in shard_sizes_df.collect())
        return chunks_df

    monkeypatch.setattr(search, "_cut_pieces", spy_cut_pieces)
    monkeypatch.setattr(
        search,
        "measured",
        lambda spans: plans.append(physical_plan(spans)) or original_measured(spans),
    )
    text = generate_text(1, 200)
    rows = [
        (doc_id, f"{text[: 20 * doc_id]}#{text[20 * doc_id :]}") for doc_id in range(60)
    ]
    assert_repeats_match_reference(
        spark, [*rows, rows[0], (None, text), *EDGE_CASE_ROWS], 80, 256, 10
    )
    assert max(shard_sizes) < sum(shard_sizes) / 3
    assert "REPARTITION_BY_NUM" in plans[0] and "REPARTITION_BY_COL" not in plans[0]


def test_common_passage_is_routed_once_regardless_of_suffix(spark, monkeypatch):
    routed_texts = []
    original_repeated_ranges = search._repeated_ranges

    def spy_repeated_ranges(texts, kinds, crowd, keep, depth=0):
        if depth == 1 and kinds == {"passages": 40}:
            routed_texts.extend(bytes(row.bytes) for row in texts.collect())
        return original_repeated_ranges(texts, kinds, crowd, keep, depth)

    monkeypatch.setattr(search, "_repeated_ranges", spy_repeated_ranges)
    passage = generate_text(1, 20)
    rows = [
        (doc_id, f"{passage} {generate_text(doc_id, 20)}") for doc_id in range(10, 40)
    ]
    assert_repeats_match_reference(
        spark, [*rows, rows[0], (None, passage), *EDGE_CASE_ROWS], 120, 24, 10
    )
    assert routed_texts and len(routed_texts) == len(set(routed_texts))


def test_partially_covered_multibyte_character_is_fully_removed(spark):
    spans = F.expr(
        "transform(array(array(2, 4), array(5, 6)), s -> named_struct('start', s[0], 'end', s[1]))"
    )
    assert (
        spark.range(1).select(remaining_text(F.lit("aé😀b"), spans)).first()[0] == "ab"
    )


def test_removes_only_long_passages(spark):
    passage = generate_text(1, 52)
    short_repeat = generate_text(2, 42)
    rows = [(1, f"one:{passage}!"), (2, f"two;{passage}?"), (3, passage)]
    rows += [(4, f"a{short_repeat}"), (5, f"b{short_repeat}"), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(-1).cast("bigint")
    )
    cleaned_df = cut_repeated_passages(docs)
    assert cleaned_df.dtypes == docs.dtypes
    unchanged_rows = [(*row, -1) for row in rows[3:]]
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "n_chars").collect()
    ) == to_multiset([(1, "one:!", 5), (2, "two;?", 5), *unchanged_rows])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aé \n", max_size=30).map(str.encode), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_word_dense_spans_match_brute_force(texts, word_threshold):
    expected = []
    for text_idx, text in enumerate(texts):
        windows = (
            (start, min(start + 4 * word_threshold - 1, len(text)))
            for start in range(len(text))
        )
        dense_spans = merged(
            (start, end)
            for start, end in windows
            if len(text[start:end].split()) > word_threshold
        )
        expected += [(text_idx, *span) for span in dense_spans]
    assert (
        list(
            zip(
                *find_word_dense_spans(texts, 4 * word_threshold, word_threshold),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize("crowd", [256, 2])
def test_removes_passages_of_very_short_words(spark, crowd):
    passage, short_repeat = (
        " ".join(word[0] for word in generate_text(num_words, num_words).split())
        for num_words in (51, 50)
    )
    rows = [
        (1, f"{generate_text(1, 90)}:{passage}!"),
        (2, f"two;{passage}?"),
        (3, passage),
        *[(4, " ".join(["is"] * 51))] * 2,
    ]
    # Neither a repeat of exactly 50 words nor two adjacent shorter prose repeats count as a passage.
    left = generate_text(7, 28)
    right = generate_text(8, 28)
    unchanged_rows = [
        (5, short_repeat),
        (6, short_repeat),
        (7, f"{left} "),
        (8, right),
        (9, f"{left} {right}"),
        *EDGE_CASE_ROWS,
    ]
    cleaned_df = cut_repeated_passages(
        make_documents_df(spark, rows + unchanged_rows), crowd=crowd
    )
    assert to_multiset(cleaned_df.select("doc_id", "text").collect()) == to_multiset(
        [(1, f"{generate_text(1, 90)}:!"), (2, "two;?"), *unchanged_rows]
    )


def test_report_shows_passages_that_are_too_short_to_remove(spark, tmp_path):
    passage = generate_text(1, 51)
    short_repeat = generate_text(2, 50)
    long_passage = generate_text(3, 90)
    assert len(passage) < 400 <= len(long_passage)
    rows = [
        (1, f"{generate_text(4, 80)}:{passage}!"),
        (2, f"two;{passage}?"),
        (3, short_repeat),
        (4, short_repeat),
        (5, long_passage),
        (6, long_passage),
    ]
    make_documents_df(
        spark, [*rows, (7, generate_text(7, 900)), (8, None)], ()
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = remove_repeated_passages(spark, str(tmp_path))
    assert report.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert to_multiset(
        report.select(
            "doc_id", "n_removed", "has_passage", "n_passages", "n_passage_bytes"
        ).collect()
    ) == to_multiset(
        [(doc_id, 0, True, 1, len(passage)) for doc_id in (1, 2)]
        + [(doc_id, len(long_passage), True, 1, len(long_passage)) for doc_id in (5, 6)]
        + [(doc_id, 0, False, 0, 0) for doc_id in (3, 4, 7, 8)]
    )


def test_report_matches_reference_on_test_data(spark, data_dir):
    docs = load(spark, data_dir, "documents").collect()
    texts = [(doc.text or "").encode() for doc in docs]
    expected = []
    annotated_docs = zip(
        docs,
        texts,
        reference_repeats(texts, 400),
        reference_passages(texts, 50),
        strict=True,
    )
    for doc, text, spans, passages in annotated_docs:
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        remaining_bytes = b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        removal_stats = (
            doc.doc_id,
            len(text),
            len(text) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        expected.append(
            (
                *removal_stats,
                bool(passages),
                len(passages),
                sum(end - start for start, end in passages),
            )
        )
    assert to_multiset(
        remove_repeated_passages(spark, data_dir).collect()
    ) == to_multiset(expected)
