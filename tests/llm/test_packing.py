import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    group_rows_by,
    generate_text,
)
from trackloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    fix_dominant_sets,
    pack,
    plan_patterns,
)
from trackloom.llm.queries import TOKENIZER_FILE, pack_documents
from trackloom.llm.tables import load
from trackloom.llm.tokens import ID_TYPE, make_text_encoder, tokenize_and_chunk
from trackloom.session import create_small_dataframe

CAPACITY = 24
WORD_PARTS = [*"aZÉÍÿİΣß'.,!<|7 \n\x0b\x1c\xa0\N{COMBINING ACUTE ACCENT}"]
WORD_PARTS += ["'s", "The", "aaa", "ing", "tion", "<|endoftext|>", "<|ENDOFTEXT|>"]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str):
    return make_text_encoder(tokenizer(name).to_str())


def reference_token_chunks(rows, max_tokens: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


@cache
def fewest_sequences(lengths: tuple, rooms: tuple = ()) -> int:
    if not lengths:
        return len(rooms)
    candidates = [
        rooms[:i] + (free_space - lengths[0],) + rooms[i + 1 :]
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(candidate)))
        for candidate in candidates
        if min(candidate) >= 0
    )


def histogram(lengths) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, count in pattern for _ in range(count)]
        for pattern, num_sequences in patterns
        for _ in range(num_sequences)
    ]


def assert_contiguous_offsets(rows, capacity: int) -> None:
    for sequence_rows in group_rows_by(rows, "sequence_id").values():
        ends = sorted(row.offset + row.length for row in sequence_rows)
        assert (
            sorted(row.offset for row in sequence_rows) == [0, *ends[:-1]]
            and ends[-1] <= capacity
        )


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(5, 12), max_size=11))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining_counts = fix_dominant_sets(histogram(lengths))
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_patterns(fixed_patterns), remaining_lengths)) == sorted(
        lengths
    )
    assert all(
        sum(sequence) <= CAPACITY for sequence in expand_patterns(fixed_patterns)
    )
    assert len(expand_patterns(fixed_patterns)) + fewest_sequences(
        tuple(remaining_lengths[::-1])
    ) == fewest_sequences(tuple(sorted(lengths)[::-1]))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_best_fit_decreasing_matches_per_chunk_reference(lengths):
    loads = [0] * len(lengths)
    for length in sorted(lengths, reverse=True):
        loads[
            loads.index(max(load for load in loads if load + length <= CAPACITY))
        ] += length
    sequences = expand_patterns(best_fit_decreasing(histogram(lengths)))
    assert sorted(map(sum, sequences)) == sorted(filter(None, loads))
    assert sorted(sum(sequences, [])) == sorted(lengths)


def test_dominant_sets_are_fixed_in_bulk():
    counts = histogram([24, 20, 4, 13, 6, 5]) * 10**9
    fixed_patterns, remaining_counts = fix_dominant_sets(counts)
    assert [pattern for pattern, _ in fixed_patterns] == [
        ((24, 1),),
        ((20, 1), (4, 1)),
        ((13, 1), (6, 1), (5, 1)),
    ]
    assert (
        not remaining_counts.any()
        and sum(num_sequences for _, num_sequences in plan_patterns(counts))
        == 3 * 10**9
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(WORD_PARTS), max_size=14).map("".join))
def test_batched_word_encoding_matches_tokenizer(name, text):
    token_ids = np.frombuffer(encoder(name)([text.encode()])[0], ID_TYPE)
    assert (
        token_ids.tolist() == tokenizer(name).encode(text, add_special_tokens=False).ids
    )


def test_packed_sequences_contain_all_chunks(spark):
    rows = [(i, generate_text(i, i)) for i in range(40)] + [
        (99, generate_text(99, 3000)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack(
        tokenize_and_chunk(make_documents_df(spark, rows), tokenizer_path(), 64, 1), 64
    )
    packed_rows = packed_df.collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        reference_token_chunks(rows, 64)
    )
    assert_contiguous_offsets(packed_rows, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_pack_handles_invalid_lengths_and_conflicting_columns(spark):
    rows = [
        (doc_id, 0, length, "extra", "old")
        for doc_id, length in enumerate([None, 0, 11, 6, 4])
    ]
    packed_df = pack(
        create_small_dataframe(
            spark,
            rows,
            "doc_id bigint, piece int, length int, position string, offset string",
        ),
        10,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "position",
        "sequence_id",
        "offset",
    ]
    assert [row[4:] for row in sorted(packed_df.collect())] == [(None, None)] * 3 + [
        (0, 0),
        (0, 6),
    ]


def test_report_matches_reference_on_test_data(spark, data_dir):
    packed_rows = pack_documents(spark, data_dir).collect()
    expected_chunks = reference_token_chunks(
        load(spark, data_dir, "documents").select("doc_id", "text").collect(), 4096
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert_contiguous_offsets(packed_rows, 4096)
    assert (
        len({row.sequence_id for row in packed_rows})
        <= sum(row.length for row in packed_rows) // 4096 + 2
    )
