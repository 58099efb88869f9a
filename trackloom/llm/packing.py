"""Bin-pack pieces into sequences using dominance reduction (Martello and Toth, 1990), then best-fit decreasing.

Pieces of equal length are interchangeable, so both steps operate on a length histogram whose size depends on the
capacity, not the corpus size. They produce packing patterns, each with the number of sequences that use it.
Each piece is then assigned to a sequence from its rank by length. The packing is therefore global, and no
capacity is wasted at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.arrays import counts_to_offsets
from trackloom.llm.frames import flatten_row_struct
from trackloom.operators.ordering import with_position
from trackloom.session import scratch, create_small_dataframe


class PackingPattern(NamedTuple):
    """A sequence layout of ordered `(length, piece count)` pairs, and the number of sequences that use it."""

    parts: tuple[tuple[int, int], ...]
    sequences: int


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece `(doc_id, piece, length, ...)` a `sequence_id` and a contiguous, zero-based `offset` in it.

    Pieces of equal length are assigned in order of `doc_id` (nulls first) and `piece`; duplicate rows each get their
    own slot. Empty input produces empty output. Existing `sequence_id` and `offset` columns are overwritten, and
    other columns pass through. Both are null for pieces whose length is null, below 1 or above `capacity`.
    """
    spark = pieces.sparkSession
    length_or_zero = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .alias("length")
    )
    with scratch(spark) as checkpoint:
        wrapped = checkpoint(
            pieces.select(F.struct("*").alias("row"), length_or_zero, "doc_id", "piece")
        )
        counts = np.zeros(capacity + 1, np.int64)
        for length, count in wrapped.groupBy("length").count().collect():
            counts[length] = count
        ranked = with_position(wrapped, ["length", "doc_id", "piece"])

    # Safe to broadcast: there are only a few patterns per length, so the capacity bounds the table size.
    schema = "size bigint, first bigint, stop bigint, first_sequence bigint, each bigint, first_offset bigint"
    placements = F.broadcast(
        create_small_dataframe(
            spark,
            _assign_placements(
                plan_patterns(counts), counts_to_offsets(counts).tolist()
            ),
            schema,
        )
    )
    return flatten_row_struct(
        ranked.join(
            placements,
            F.expr("length = size AND position >= first AND position < stop"),
            "left",
        ),
        sequence_id=F.expr("first_sequence + (position - first) div each"),
        offset=F.expr("first_offset + (position - first) % each * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one row per sequence: `(sequence_id, doc_ids, offsets, ids)`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concat_ids_sql = (
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        concat_ids_sql,
    )


def plan_patterns(counts: np.ndarray) -> list[PackingPattern]:
    """Compute packing patterns for `counts[n]` pieces of each length n >= 1, with capacity `len(counts) - 1`."""
    fixed_patterns, remaining = fix_dominant_sets(counts)
    return fixed_patterns + best_fit_decreasing(remaining)


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns that belong to some optimal packing, and the counts of the remaining pieces.

    Removing pieces only removes alternatives, so a dominant set is fixed as many times as the counts allow.
    """
    remaining = counts.copy()
    remaining[0] = 0
    fixed_patterns: list[PackingPattern] = []
    while True:
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (partners := _dominant_partners(length, remaining)) is not None
            ):
                lengths, per_sequence = np.unique(
                    [length, *partners], return_counts=True
                )
                n_sequences = int((remaining[lengths] // per_sequence).min())
                remaining[lengths] -= n_sequences * per_sequence
                fixed_patterns.append(
                    PackingPattern(
                        tuple(
                            zip(lengths.tolist(), per_sequence.tolist(), strict=True)
                        )[::-1],
                        n_sequences,
                    )
                )
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, remaining


def _dominant_partners(length: int, counts: np.ndarray) -> list[int] | None:
    """Return up to two lengths to pack with a piece that dominate all other choices, or None if no such set is found."""
    free_space = len(counts) - 1 - length
    lengths = np.flatnonzero(counts[: free_space + 1])
    candidates = np.repeat(
        lengths, np.minimum(counts[lengths] - (lengths == length), 3)
    )
    if not len(candidates):
        return []
    longest = candidates[-1]
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the longest preceding one that fits alongside it.
    partner_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[partner_idx])[partner_idx >= 0].max() <= longest:
        return [longest]
    if partner_idx[-1] < 0:
        return None
    alternatives = candidates[candidates > candidates[partner_idx[-1]]][:2]
    return (
        [longest, candidates[partner_idx[-1]]]
        if len(alternatives) < 2 or alternatives.sum() > free_space
        else None
    )


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, processing one pattern at a time."""
    capacity = len(counts) - 1
    by_free_space = [(capacity, PackingPattern((), int(counts.sum())))]
    for length in range(capacity, 0, -1):
        remaining = int(counts[length])
        while remaining:
            free_space, (parts, n_available) = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_available, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    PackingPattern((*parts, (length, per_sequence)), n_filled),
                ),
            )
            if n_filled < n_available:
                insort(
                    by_free_space,
                    (free_space, PackingPattern(parts, n_available - n_filled)),
                )
            remaining -= n_filled * per_sequence
    return [pattern for _, pattern in by_free_space if pattern.parts]


def _assign_placements(
    patterns: list[PackingPattern], next_position: list[int]
) -> list[tuple[int, ...]]:
    """Assign a contiguous range of pieces, ranked by length, to each part of each pattern."""
    placements, sequence_id = [], 0
    for parts, n_sequences in patterns:
        offset = 0
        for length, per_sequence in parts:
            start = next_position[length]
            next_position[length] += per_sequence * n_sequences
            placements.append(
                (
                    length,
                    start,
                    next_position[length],
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += n_sequences
    return placements
