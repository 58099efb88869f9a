"""NumPy helpers shared by the text operators: splitting batches into blocks, tokenising and hashing words."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Translation tables that lowercase A-Z and map word delimiters to spaces.
SPLIT_AT_SPACES = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

# The Latin-1, general and CJK punctuation blocks.
_NON_ASCII_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive segment lengths into one segment id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = 1 << 18, block_rows: int = 1024
) -> Iterator[list[bytes]]:
    """Yield texts as bytes in blocks sized for the CPU cache. Nulls become empty, and texts are never split."""
    block, num_bytes = [], 0
    for value in texts.cast(pa.large_binary()):
        block.append(value.as_py() or b"")
        num_bytes += len(block[-1])
        if num_bytes >= block_bytes or len(block) == block_rows:
            yield block
            block, num_bytes = [], 0
    if block:
        yield block


def normalise_unicode(text: bytes) -> bytes:
    """Apply NFKC normalisation and case folding, and replace non-ASCII punctuation with spaces."""
    if text.isascii():
        return text.lower()
    return _NON_ASCII_PUNCTUATION.sub(
        " ", unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    ).encode()


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight-byte sliding window at each offset of `data` as a uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def word_hashes(
    texts: list[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text."""
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = uint64_windows(data)

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (chunks[chunk_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, num_extra_chunks)
    offsets = 8 * concat_ranges(1, num_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes, np.diff(
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts]))
    )
