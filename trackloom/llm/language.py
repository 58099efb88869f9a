"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel of two texts is the number of distinct character n-grams they share, up to a maximum length, divided by
the geometric mean of their distinct n-gram counts. N-grams are hashed to a fixed number of features, so the
kernel is a product of presence matrices. The Nyström method restricts each language's one-versus-rest
function to a weighted sum of kernels with a few landmark texts, which reduces training to a small linear system.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.arrays import iter_text_blocks
from trackloom.llm.frames import uniform, flatten_row_struct
from trackloom.session import scratch, create_small_dataframe

UNDETERMINED = "und"

_COLUMN_BITS = 15
_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Language labels, maximum n-gram length and feature weights (landmark features times dual coefficients)."""

    languages: list[str]
    longest_gram: int
    weights: np.ndarray


def fit_languages(
    docs: DataFrame,
    max_examples: int = 20_000,
    landmarks: int = 384,
    longest_gram: int = 3,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on at most `max_examples` rows sampled by a hash of `doc_id`.

    Examples and landmarks are balanced across languages. Rows with a null id, text or language, or with no letters,
    do not contribute to the fit. Empty input gives a model with no languages.
    """
    spark = docs.sparkSession
    labelled = docs.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    ).dropna()
    lang_stats = sorted(
        labelled.groupBy("lang").agg(F.count("*"), F.min(uniform("doc_id"))).collect()
    )
    if not lang_stats:
        return LanguageModel(
            [], longest_gram, np.zeros((1 << _COLUMN_BITS, 0), np.float32)
        )

    # Scale each row's hash by its language's row count to approximate its rank in that language without a sort.
    indexed_stats = [(*row, label) for label, row in enumerate(lang_stats)]
    lookup = F.broadcast(
        create_small_dataframe(
            spark, indexed_stats, "lang string, size bigint, least double, label int"
        )
    )
    rank = (uniform("doc_id") - F.col("least")) * F.col("size")
    ranked = (
        labelled.join(lookup, "lang")
        .withColumn("rank", rank)
        .filter(f"rank < {2 * max_examples / len(lang_stats)}")
    )
    sampled_ids = F.broadcast(
        ranked.select("rank", "doc_id").orderBy("rank", "doc_id").limit(max_examples)
    )
    with scratch(spark) as checkpoint:
        examples = checkpoint(
            ranked.join(sampled_ids, "doc_id", "left_semi").hint("rebalance")
        )
        landmark_docs = (
            examples.filter(f"rank < {landmarks}")
            .orderBy("rank", "label", "text")
            .limit(landmarks)
        )
        packed = landmark_docs.mapInArrow(
            partial(_pack_presence_batches, longest_gram), "bits binary"
        ).collect()
        bits = np.stack([np.frombuffer(row.bits, np.uint8) for row in sorted(packed)])
        sums = examples.mapInArrow(
            partial(_kernel_sums, longest_gram, bits, len(lang_stats)),
            "cell bigint, part double",
        )
        totals = (
            sums.groupBy("cell")
            .agg(F.sum("part").alias("total"))
            .toArrow()
            .sort_by("cell")["total"]
            .to_numpy()
        )

    columns, basis = _landmark_rows(bits)
    gram_matrix, targets = np.hsplit(totals.reshape(len(bits), -1), [len(bits)])
    dual_coefs = np.linalg.solve(
        gram_matrix + ridge * (basis @ basis.T + 1e-4 * np.eye(len(bits))), targets
    )
    weights = np.zeros((1 << _COLUMN_BITS, len(lang_stats)), np.float32)
    weights[columns] = basis.T @ dual_coefs.astype(np.float32)
    return LanguageModel([row.lang for row in lang_stats], longest_gram, weights)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the highest regression output clipped to [0, 1]. Only `text` is read.

    Texts are never truncated. The result is `und` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the language that sorts first. Each row is scored independently, including duplicates.
    Existing `lang_pred` and `score` columns are replaced; all other columns are preserved.
    """
    lang_names = pa.array([*model.languages, UNDETERMINED])
    weights = (
        model.weights
        if model.languages
        else np.zeros((len(model.weights), 1), np.float32)
    )
    longest_gram = model.longest_gram

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_table()
        for batch in batches:
            labels, scores = [], []
            for presence, scale in iter_ngram_presence(batch, letters, longest_gram):
                outputs = presence.astype(np.float32) @ weights * scale
                labels.append(
                    np.where(
                        scale[:, 0] > 0, outputs.argmax(axis=1), len(lang_names) - 1
                    )
                )
                scores.append(outputs.max(axis=1).clip(0, 1).astype(np.float64))
            yield pa.StructArray.from_arrays(
                [lang_names.take(np.concatenate(labels)), np.concatenate(scores)],
                ["lang", "score"],
            )

    scored = docs.select(
        F.struct("*").alias("row"), predict(F.col("text").cast("string")).alias("best")
    )
    return flatten_row_struct(
        scored, lang_pred=F.col("best.lang"), score=F.col("best.score")
    )


def letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def iter_ngram_presence(
    column: pa.Array, letters: np.ndarray, longest_gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hashed n-gram presence matrix and its per-row L2 normalisation factors for each block of texts.

    All non-letters map to the same blank symbol. All-blank n-grams hash to column 0, which is ignored.
    """
    for block in iter_text_blocks(column, block_bytes=1 << 16, block_rows=32):
        padding = " " * longest_gram
        texts = [
            padding + text.decode(errors="replace").lower() + padding for text in block
        ]
        symbols = letters.take(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"))
        row_offsets = np.repeat(
            np.arange(len(texts)) << _COLUMN_BITS, [len(text) for text in texts]
        )
        presence = np.zeros((len(texts), 1 << _COLUMN_BITS), bool)
        hashes = np.zeros(len(symbols) + 1, np.uint32)
        for length in range(1, longest_gram + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1]
                + symbols[length - 1 :] * (2 * length + 1)
            ) * _MULTIPLIER
            presence.ravel()[
                row_offsets[: len(hashes)] + (hashes >> (32 - _COLUMN_BITS))
            ] = True
        presence[:, 0] = False
        yield presence, _row_scale(presence)


def _row_scale(presence: np.ndarray) -> np.ndarray:
    counts = np.array([[np.count_nonzero(row)] for row in presence], np.float32)
    return (counts > 0) / np.sqrt(np.maximum(counts, 1))


def _pack_presence_batches(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    letters = letter_table()
    for batch in batches:
        for presence, _ in iter_ngram_presence(batch["text"], letters, longest_gram):
            yield pa.record_batch(
                {"bits": [row.tobytes() for row in np.packbits(presence, axis=1)]}
            )


def _landmark_rows(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature columns present in any landmark, and the L2-normalised landmark rows for those columns."""
    presence = np.unpackbits(bits, axis=1)
    columns = np.flatnonzero(presence.any(axis=0))
    return columns, presence.take(columns, axis=1) * _row_scale(presence)


def _kernel_sums(
    longest_gram: int,
    bits: np.ndarray,
    languages: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sum of K'[K, Y], for the landmark kernel matrix K and one-hot targets Y."""
    letters, (columns, basis) = letter_table(), _landmark_rows(bits)
    total = np.zeros((len(bits), len(bits) + languages))
    for batch in batches:
        blocks = iter_ngram_presence(batch["text"], letters, longest_gram)
        kernels = np.vstack(
            [
                presence.take(columns, axis=1) * scale @ basis.T
                for presence, scale in blocks
            ],
            dtype=float,
        )
        total += kernels.T @ np.hstack(
            [kernels, batch["label"].to_numpy()[:, None] == np.arange(languages)]
        )
    yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})
