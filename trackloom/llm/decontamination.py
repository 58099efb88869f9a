"""Detect benchmark items in documents by approximate string matching.

An item that allows k edits is split into k + 1 pieces, so any match must contain at least one piece unchanged. The
pieces are matched exactly, and each hit is verified with the bit-parallel edit distance of Myers (1999).

Short pieces match often, so verification has two levels (Navarro and Baeza-Yates, 1999). By the same pigeonhole
argument, some group of g adjacent pieces has fewer than g edits. A group fits in a machine word, so its check is
vectorised across hits; only the hits that pass are verified against the full item. A segment with dense hits for one
piece, such as a table of zeros, bypasses the group filter and is verified once. There are no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.arrays import (
    SPLIT_AT_PUNCTUATION,
    normalise_unicode,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from trackloom.llm.frames import shuffle_hash_join, row_key, flatten_row_struct
from trackloom.session import measured, scratch

_MATCHES_SCHEMA = "array<struct<item_id: bigint, edits: int, item_bytes: int>>"
_MATCH_TYPES = {"item_id": "int64", "edits": "int32", "item_bytes": "int32"}
_PIECES_PER_GROUP = 3
_WORD_BITS = 64
_HIT_BATCH_SIZE = 8_192
_CHECK_BATCH_SIZE = 32_768
# A piece's hits are dense if there are more than _DENSITY_THRESHOLD of them in one segment of _SEGMENT_BYTES.
_SEGMENT_BYTES = 128
_DENSITY_THRESHOLD = 4


def mark_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Add `matches`, a sorted array of `(item_id, edits, item_bytes)` for the `items (item_id, text)` found in `text`.

    Both sides are compared as UTF-8 bytes, ignoring case and collapsing runs of spaces and punctuation to one space.
    An item matches if its Levenshtein distance to a substring of the document is at most `error_rate` times the
    item's length. Items are sent to tasks in blocks of about `block_bytes`. A single block needs no shuffle; each
    additional block requires another scan of the documents, and its matches are joined back.

    Items and documents that are null or contain no words never match. Duplicate items are reported once. Ids may be
    null or duplicated on either side, and either input may be empty. An existing `matches` column is replaced; all
    other columns are preserved.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below one half")
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    with scratch(docs.sparkSession) as checkpoint:
        unique_items = items.selectExpr(
            "bigint(item_id) AS item_id", "binary(text) AS text"
        ).distinct()
        unique_items = checkpoint(unique_items.filter("text IS NOT NULL"))
        num_blocks = math.ceil(
            (unique_items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_bytes
        )

        def match_block(block_id: int) -> Column:
            block = unique_items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            ).collect()
            return _find_matches(
                F.col("row.text").cast("string"),
                [tuple(item) for item in block],
                error_rate,
            )

        matches = match_block(0)
        if num_blocks > 1:
            block_hits = (
                checkpoint(rows.select("key", F.explode(match_block(i)).alias("hit")))
                for i in range(1, num_blocks)
            )
            extra_hits = measured(
                reduce(DataFrame.union, block_hits)
                .groupBy("key")
                .agg(F.collect_set("hit").alias("hits"))
            )
            rows, matches = shuffle_hash_join(
                rows, extra_hits, "key", "left"
            ), F.concat(matches, F.coalesce("hits", F.array()))
    return flatten_row_struct(rows, matches=F.sort_array(matches))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Drop documents that match a benchmark item, preserving all input columns."""
    marked = mark_benchmark_items(
        docs.select(F.struct("*").alias("doc"), "doc_id", "text"), items, error_rate
    )
    return marked.filter("size(matches) = 0").select("doc.*")


def normalise(text: bytes) -> bytes:
    """Return the case-normalised words joined by single spaces, with a leading and a trailing space."""
    return b" ".join(
        [b"", *normalise_unicode(text).translate(SPLIT_AT_PUNCTUATION).split(), b""]
    )


def myers_distances(match_masks: Iterable, length, full_mask) -> Iterator:
    """Yield, for each text position, the minimum edit distance between a pattern and a substring ending there.

    Each match mask marks the pattern positions equal to one text symbol, and `full_mask` has all `length` bits set.
    Values are Python integers for a single pattern of any length, or arrays of machine words for many short patterns.
    """
    high_bit = full_mask ^ (full_mask >> 1)
    vert_pos = full_mask
    vert_neg = full_mask ^ full_mask
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + ((horiz_pos & high_bit) != 0) - ((horiz_neg & high_bit) != 0)
        )
        horiz_pos = horiz_pos << 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def fewest_edits(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    masks = _symbol_masks(pattern)
    min_distance = len(pattern)
    for distance in myers_distances(
        map(masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
    ):
        if not (min_distance := min(min_distance, distance)):
            break
    return min_distance


def _symbol_masks(pattern: bytes) -> list[int]:
    masks = [0] * 256
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


class PieceIndex:
    """Aho-Corasick search index over the pieces of a non-empty block of normalised items."""

    def __init__(self, items: list[bytes], error_rate: float):
        self.items = items
        self.budgets = [int(error_rate * len(item)) for item in items]
        occurrences = defaultdict(list)
        groups = []
        patterns = []
        for index, (item, max_edits) in enumerate(
            zip(items, self.budgets, strict=True)
        ):
            offsets = [
                len(item) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            for pieces in np.array_split(
                np.arange(max_edits + 1), max((max_edits + 1) // _PIECES_PER_GROUP, 1)
            ):
                for piece in pieces:
                    occurrences[item[offsets[piece] : offsets[piece + 1]]].append(
                        (len(groups), offsets[piece + 1] - 1)
                    )
                patterns.append(
                    item[offsets[pieces[0]] : offsets[pieces[-1] + 1]][:_WORD_BITS]
                )
                groups.append(
                    (index, offsets[pieces[0]], len(patterns[-1]), len(pieces) - 1)
                )

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, piece in enumerate(occurrences):
            self.automaton.add_word(piece.decode("latin-1"), index)
        self.automaton.make_automaton()
        self.use_counts = np.array(
            [len(positions) for positions in occurrences.values()]
        )
        self.first_use = counts_to_offsets(self.use_counts)
        self.uses = np.array(list(chain.from_iterable(occurrences.values()))).T
        self.groups = np.array(groups).T

        # Store masks only for bytes that occur in the patterns. All other bytes map to column 0.
        in_alphabet = (
            np.bincount(np.frombuffer(b"".join(patterns), np.uint8), minlength=256) > 0
        )
        self.column_of = (np.cumsum(in_alphabet) * in_alphabet).astype(np.uint8)
        self.masks = np.zeros((len(patterns), in_alphabet.sum() + 1), np.uint64)
        for row, pattern in zip(self.masks, patterns, strict=True):
            row[1:] = np.array(_symbol_masks(pattern), np.uint64)[in_alphabet]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield `(text_idx, item_idx, edits)` for each item that matches a normalised text within its edit limit."""
        data = b"".join(texts)
        offsets = counts_to_offsets([len(text) for text in texts])
        symbols = np.frombuffer(data.translate(self.column_of.tobytes()), np.uint8)
        candidate_starts = defaultdict(set)
        for hits in self._hits(data, offsets):
            text_idxs, item_idxs, starts = self._candidates(symbols, *hits)
            for text_idx, item_idx, start in np.stack(
                [text_idxs, item_idxs, starts - offsets[text_idxs]], axis=1
            ).tolist():
                candidate_starts[text_idx, item_idx].add(start)
        for (text_idx, item_idx), starts in candidate_starts.items():
            pattern, max_edits = self.items[item_idx], self.budgets[item_idx]
            sorted_starts, span = (
                np.array(sorted(starts)),
                len(pattern) + _SEGMENT_BYTES,
            )
            runs = np.split(
                sorted_starts, np.flatnonzero(np.diff(sorted_starts) > span) + 1
            )
            windows = {
                texts[text_idx][max(run[0] - max_edits, 0) : run[-1] + span + max_edits]
                for run in runs
            }
            if (
                edits := min(fewest_edits(pattern, window) for window in windows)
            ) <= max_edits:
                yield text_idx, item_idx, edits

    def _hits(self, data: bytes, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of exact hits as arrays with the rows `text_idx, end, piece, is_dense`.

        Only the first of a piece's dense hits in a segment is kept. Each hit is verified once per occurrence of its
        piece in the items, so batches are smaller when many items share a piece.
        """
        hit_stream = chain.from_iterable(self.automaton.iter(data.decode("latin-1")))
        while len(
            chunk := np.fromiter(islice(hit_stream, 2 * _HIT_BATCH_SIZE), np.int64)
        ):
            ends, pieces = chunk.reshape(-1, 2).T
            text_idxs = np.searchsorted(offsets, ends, "right") - 1
            segments = np.unique_all(
                (text_idxs + ends // _SEGMENT_BYTES) * len(self.use_counts) + pieces
            )
            is_dense = segments.counts[segments.inverse_indices] > _DENSITY_THRESHOLD
            keep_mask = ~is_dense
            keep_mask[segments.indices] = True
            batch_ids = self.use_counts[pieces[keep_mask]].cumsum() // _CHECK_BATCH_SIZE
            yield from np.hsplit(
                np.stack([text_idxs, ends, pieces, is_dense])[:, keep_mask],
                np.flatnonzero(np.diff(batch_ids)) + 1,
            )

    def _candidates(
        self,
        symbols: np.ndarray,
        text_idxs: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        is_dense: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return text indices, item indices and candidate starts for hits that are dense or pass the group filter."""
        hit_idxs = counts_to_segment_ids(self.use_counts[pieces])
        group_idxs, end_in_item = self.uses[
            :, concat_ranges(self.first_use[pieces], self.use_counts[pieces])
        ]
        item_idxs, group_starts, lengths, max_edits = self.groups[:, group_idxs]
        starts = ends[hit_idxs] - end_in_item
        window_starts = starts + group_starts - max_edits
        row_offsets = group_idxs * self.masks.shape[1]
        steps = range((lengths + 2 * max_edits).max())
        masks = (
            self.masks.take(
                row_offsets + symbols.take(window_starts + step, mode="clip")
            )
            for step in steps
        )
        full_mask = ~np.uint64(0) >> (_WORD_BITS - lengths).astype(np.uint64)
        passed = (
            reduce(np.minimum, myers_distances(masks, lengths, full_mask)) <= max_edits
        ) | (is_dense[hit_idxs] > 0)
        return text_idxs[hit_idxs[passed]], item_idxs[passed], starts[passed]


def _find_matches(
    text: Column, items: list[tuple[int | None, bytes]], error_rate: float
) -> Column:
    ids_by_pattern = defaultdict(set)
    for item_id, item_text in items:
        if (pattern := normalise(item_text)).strip():
            ids_by_pattern[pattern].add(item_id)
    if not ids_by_pattern:
        return F.array().cast(_MATCHES_SCHEMA)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(list(ids_by_pattern), error_rate)
        for batch in batches:
            matches = [[] for _ in range(len(batch))]
            offset = 0
            for texts in iter_text_blocks(batch, block_bytes=1 << 20):
                for row, item_idx, edits in index.search(
                    [normalise(text) for text in texts]
                ):
                    pattern = index.items[item_idx]
                    matches[offset + row] += [
                        (item_id, edits, len(pattern))
                        for item_id in ids_by_pattern[pattern]
                    ]
                offset += len(texts)
            yield pa.array(matches, pa.list_(pa.struct(_MATCH_TYPES)))

    return search(text)
