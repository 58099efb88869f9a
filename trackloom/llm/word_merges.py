"""Vectorized byte-pair encoding (BPE) for batches of short words."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trackloom.llm.arrays import counts_to_offsets

ID_TYPE = np.dtype("<u4")

# Byte-level BPE maps bytes that are not printable in Latin-1 to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


class WordMerges:
    """Byte-level BPE merge rules with an end-of-word suffix, loaded from the `model` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = bytes(range(256)).decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        self._inner, self._final = np.array(
            [
                [vocab.get(symbol + end, 0) for symbol in alphabet]
                for end in ("", suffix)
            ]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode normalized, pre-tokenized words as packed token ids.

        Words with the same number of symbols are processed as one matrix. Each row applies its highest-priority
        merge and moves to the next narrower matrix, or is finished if no merge applies.
        """
        lengths = pc.binary_length(words).to_numpy()
        offsets = counts_to_offsets(lengths)
        data = np.frombuffer(
            pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
                0
            ].as_buffer(),
            "u1",
        )
        word_indices, tokens = np.empty(0, int), np.empty(
            (0, lengths.max(initial=0)), np.int64
        )
        output_indices = [np.flatnonzero(lengths == 0)]
        output_ids = [pa.repeat(b"", np.count_nonzero(lengths == 0))]
        for width in range(tokens.shape[1], 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            word_bytes = data[offsets[new_indices, None] + np.arange(width)]
            tokens = np.vstack(
                [
                    tokens,
                    np.column_stack(
                        [
                            self._inner[word_bytes[:, :-1]],
                            self._final[word_bytes[:, -1]],
                        ]
                    ),
                ]
            )
            word_indices = np.append(word_indices, new_indices)

            # A pair with no merge rule has rank -1, which sorts last when viewed as unsigned.
            pairs = tokens << 32 | np.pad(
                tokens[:, 1:], [(0, 0), (0, 1)], constant_values=-1
            )
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(tokens.shape)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(tokens)), merge_pos]
            finished = tokens[rank < 0].astype(ID_TYPE)
            output_indices.append(word_indices[rank < 0])
            output_ids.append(_as_binary(finished))

            word_indices, tokens, merge_pos, rank = (
                values[rank >= 0] for values in (word_indices, tokens, merge_pos, rank)
            )
            tokens[np.arange(len(tokens)), merge_pos] = self._results[rank]
            tokens = tokens[np.arange(width) != merge_pos[:, None] + 1].reshape(
                len(tokens), width - 1
            )
        return pa.concat_arrays(output_ids).take(
            np.argsort(np.concatenate(output_indices))
        )


def _as_binary(matrix: np.ndarray) -> pa.Array:
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())
