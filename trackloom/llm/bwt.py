"""Repeated substring detection within one size-limited text shard, using the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from trackloom.llm.arrays import counts_to_offsets, concat_ranges


def find_repeated_spans(
    texts: list[bytes],
    has_duplicates: np.ndarray,
    *lengths: int,
    starts: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return `(text_id, start, end)` arrays for the spans covered by repeated substrings of the given lengths.

    A text flagged in `has_duplicates` represents several identical texts. Each text gets a unique
    terminator, so matches cannot cross text boundaries. Spans are sorted and may overlap.

    All `lengths` share one BWT, and text ids are offset by `len(texts)` for each successive length.
    Only substrings beginning in the first `starts[i]` positions of text i are counted, so that overlapping
    chunks do not match each other.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    offsets = counts_to_offsets(sizes)
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int32) + len(
        texts
    )
    symbols[offsets[1:] - 1] = np.arange(len(texts))

    suffix_array = build_suffix_array(symbols, max(lengths))
    lcp = build_lcp_array(symbols[suffix_array - 1], len(texts), max(lengths))
    spans = []
    for index, length in enumerate(lengths):
        window_counts = np.clip(sizes - length, 0, starts)
        occurrences = np.zeros(len(symbols), np.int8)
        occurrences[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
            1 + has_duplicates, window_counts
        )
        occurrences = occurrences[suffix_array]
        substring_ids = np.cumsum(lcp < length)
        is_repeated = np.zeros(len(symbols), bool)
        is_repeated[suffix_array] = (occurrences > 0) & (
            np.bincount(substring_ids, occurrences) > 1
        )[substring_ids]

        start, stop = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        text_ids = np.searchsorted(offsets, start, "right") - 1
        spans.append(
            [
                index * len(texts) + text_ids,
                start - offsets[text_ids],
                stop - 1 + length - offsets[text_ids],
            ]
        )
    return tuple(np.hstack(spans))


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first `depth` symbols.

    A backward search for up to `depth` symbols does not depend on the order beyond them. Each pass sorts
    by as many ranks from the previous pass as fit into one 64-bit key.
    """
    ranks, prefix_length = symbols, 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.astype(np.int64)
        for step in range(1, 63 // rank_bits):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        prefix_length *= 63 // rank_bits
        order = np.argsort(keys)
        if prefix_length >= depth:
            return order
        keys = keys[order]
        ranks = np.zeros(len(keys), np.int32)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)


def build_lcp_array(bwt: np.ndarray, num_terminators: int, max_lcp: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array from the BWT alone, capped at `max_lcp`.

    Entry i is the length of the prefix that row i shares with the previous row.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). Level n holds the row
    intervals of substrings of length n + 1. If the LCP at an interval's end is unset, it is set to n and the
    interval is extended backwards by each BWT symbol it contains. The search stops at `max_lcp`, so unvisited
    boundaries are those inside a repeat. Symbols below `num_terminators` are never used for extension.
    """
    size = len(bwt)
    order = np.argsort(
        bwt.astype(np.min_scalar_type(num_terminators + 255)), kind="stable"
    )
    first_column = bwt[order]
    same_symbol = first_column[1:] == first_column[:-1]
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_row[order] = np.append(-1, np.where(same_symbol, order[:-1], -1))
    next_row[order] = np.append(np.where(same_symbol, order[1:], size), size)
    prev_row[order[:num_terminators]], next_row[order[:num_terminators]] = size, -1

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    boundaries = np.flatnonzero(~same_symbol) + 1
    starts = np.append(0, boundaries)
    ends = np.append(boundaries, size)
    for level in range(max_lcp):
        unvisited = lcp[ends] == max_lcp
        if not unvisited.any():
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
        # The first and last occurrence of each symbol in an interval map to the extended interval's endpoints.
        # Intervals within a level are disjoint, so sorting starts and ends separately pairs them up.
        lengths = ends - starts
        rows = concat_ranges(starts, lengths)
        is_first = prev_row[rows] < np.repeat(starts, lengths)
        is_last = next_row[rows] >= np.repeat(ends, lengths)
        mapped_rows = lf_mapping[rows]
        starts = np.sort(mapped_rows[is_first])
        ends = np.sort(mapped_rows[is_last]) + 1
    return lcp[:size]
