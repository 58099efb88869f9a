"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trackloom.llm.arrays import iter_text_blocks
from trackloom.llm.word_merges import ID_TYPE, WordMerges

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_TYPES = {
    "doc_id": "int64",
    "piece": "int32",
    "start": "int64",
    "length": "int64",
    "ids": "binary",
}
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PROBE_TEXT = " The  QUICK fox,\tit's said,\r\nran 12 times (so!). Déjà aquí, Maß.\x0b\x0cOf the <b>end</b>... \n".encode()


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and split the result into chunks of at most `max_length` tokens.

    Returns `(doc_id, piece, start, length, ids)`, where `start` is the chunk's token offset within the document
    and `ids` holds packed little-endian uint32 token ids. The tokenizer file is read on the driver and shipped
    to executors in the task closure.

    A null or empty text produces one chunk containing only `eos_token_id`. Rows are encoded independently, even if
    their ids are null or duplicated. Other columns are ignored, and empty input produces no chunks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()
    bytes_per_token = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(tokenizer_json)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_blocks(
                batch["text"], block_bytes=1 << 22, block_rows=len(batch)
            ):
                chunks = []
                for encoded_text, doc_id in zip(encode(texts), doc_ids, strict=False):
                    ids = encoded_text + eos_bytes
                    for chunk_idx, start in enumerate(
                        range(0, len(ids) // bytes_per_token, max_length)
                    ):
                        chunk = ids[
                            start
                            * bytes_per_token : (start + max_length)
                            * bytes_per_token
                        ]
                        chunks.append(
                            (
                                doc_id,
                                chunk_idx,
                                start,
                                len(chunk) // bytes_per_token,
                                chunk,
                            )
                        )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunks, pa.struct(_CHUNK_TYPES))
                )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    return texts.mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def make_text_encoder(tokenizer_json: str) -> Callable[[list[bytes]], list[bytes]]:
    """Build a function that encodes UTF-8 texts as packed token ids, given the contents of a tokenizer file.

    A byte-level tokenizer that ignores whitespace and case encodes a word the same way in any context, so each
    distinct word is encoded once. Words made of Latin letters need only lowercasing and the BPE merges, which are
    applied in bulk, and everything else goes through the tokenizer. This is several times faster than tokenizing
    full texts, which is the fallback when a probe shows that the tokenizer is incompatible.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]

    def encode_full_texts(texts: list[bytes]) -> list[bytes]:
        encodings = (
            tokenizer.encode(text.decode(), add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    if not model.get("end_of_word_suffix"):
        return encode_full_texts
    merges = WordMerges(model)

    def encode_with_tokenizer(words: pa.Array) -> pa.Array:
        return pa.array(
            encode_full_texts(words.cast(pa.binary()).to_pylist()), pa.binary()
        )

    def encode_words(words: pa.Array) -> pa.Array:
        stripped = pc.ascii_rtrim(words, string.punctuation + string.digits)
        is_latin = pc.match_substring_regex(stripped, f"^[{_LATIN_LETTERS}]{{1,32}}$")
        latin_ids = _encode_with_deduplication(
            merges.encode, pc.if_else(is_latin, pc.utf8_lower(stripped), "")
        )
        remainder_ids = _encode_with_deduplication(
            encode_with_tokenizer,
            pc.if_else(is_latin, pc.utf8_ltrim(words, _LATIN_LETTERS), words),
        )
        return pc.binary_join_element_wise(latin_ids, remainder_ids, b"")

    def encode_by_word(texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        ids = pa.ListArray.from_arrays(
            words.offsets, _encode_with_deduplication(encode_words, words.flatten())
        )
        return pc.binary_join(ids, b"").to_pylist()

    return (
        encode_by_word
        if encode_by_word([_PROBE_TEXT]) == encode_full_texts([_PROBE_TEXT])
        else encode_full_texts
    )


def _encode_with_deduplication(
    encode: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    dict_encoded = words.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices)
