"""Toxicity classification using two class-conditional Kneser-Ney bigram models.

A text's margin is its per-word log-likelihood under the toxic model minus that under the non-toxic model. Each
model discounts its own bigram counts and backs off to its own continuation counts, then to the pooled continuation
counts of both classes, so a bigram unseen in one class still has non-zero probability.

Non-discriminative words, including all rare words, map to a single out-of-vocabulary (OOV) symbol and share its
counts. Their probabilities within that symbol would be identical in both models and cancel out in the margin.
Without this, incidental topic and language differences between the classes outweigh a few insults in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.arrays import (
    SPLIT_AT_PUNCTUATION,
    normalise_unicode,
    counts_to_offsets,
    counts_to_segment_ids,
    iter_text_blocks,
    word_hashes,
)
from trackloom.llm.frames import uniform
from trackloom.session import scratch

DISCOUNT = 0.75

# To get its own symbol, a word must reach both thresholds: the G statistic of its document counts (p = 0.0001)
# and the ratio between its document frequencies in the two classes.
_MIN_EVIDENCE = 15.0
_MIN_RATIO = 4.0
# Smoothing term added to a text's word count so that a single word cannot dominate the score of a short text.
_PRIOR_WORDS = 100


class BigramModels(NamedTuple):
    """P(symbol | previous symbol), with one row per class.

    `cells` holds the sorted ids of bigrams observed in either class, encoded as `previous * num_symbols + symbol`, and
    `seen` holds their probabilities. Unseen bigrams have probability `backoff[previous] * continuation[symbol]`.
    """

    cells: np.ndarray
    seen: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray


class ToxicityModel(NamedTuple):
    """A vocabulary of sorted word hashes, its bigram models, and the logistic calibration from margin to score."""

    words: np.ndarray
    bigrams: BigramModels
    slope: float = 1.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 1 or 0 in `labels (doc_id, toxic)`.

    At most `max_examples` labelled rows are sampled by id hash. Their ids are broadcast to avoid shuffling the
    corpus. Each discriminative word gets its own symbol. Only observed bigrams are stored, so the size of the
    model is bounded by the training set.

    Null ids and labels are ignored. Duplicate texts count once and take the majority label, with ties resolved as
    toxic. With no training examples, every text scores below 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    votes = valid_labels.groupBy("doc_id").agg(F.expr("avg(int(toxic)) AS vote"))
    candidates = votes.filter(uniform("doc_id") * votes.count() < 2 * max_examples)
    sampled_labels = F.broadcast(
        candidates.orderBy(uniform("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.selectExpr("doc_id", "string(text) AS text").join(
        sampled_labels, "doc_id"
    )
    with scratch(docs.sparkSession) as checkpoint:
        examples = checkpoint(
            texts.groupBy("text").agg(F.expr("avg(vote) >= 0.5 AS toxic"))
        )
        words = _select_discriminative_words(examples)
        model = ToxicityModel(
            words,
            fit_kneser_ney(*_collect_bigram_counts(examples, words), len(words) + 1),
        )
        # Margins are means of bounded log-ratios, so rounding bounds the size of the collected histogram.
        histogram = (
            examples.groupBy(F.round(_log_likelihood_margin(model), 3), "toxic")
            .count()
            .collect()
        )
    slope, intercept = _calibrate(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label that is 1 when `score >= 0.5`. Only `text` is read.

    Texts are never truncated. Null and empty texts score the same as texts with no discriminative words. Rows are scored
    independently, including duplicates. Existing `score` and `predicted` columns are overwritten; others are preserved.
    """
    score = (
        1 + F.tanh((model.slope * _log_likelihood_margin(model) + model.intercept) / 2)
    ) / 2
    return docs.withColumn("score", score).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, preserving all input columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter("predicted = 0").select("row.*")


def fit_kneser_ney(
    bigram_ids: np.ndarray, counts: np.ndarray, num_symbols: int
) -> BigramModels:
    """Fit one model per class over `num_symbols` symbols, where `counts[class, i]` is the count of `bigram_ids[i]`."""
    previous, symbol = np.divmod(bigram_ids, num_symbols)

    def sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(groups, row, num_symbols) for row in values])

    def interpolate(
        symbol_counts: np.ndarray, lower_order: np.ndarray | float
    ) -> np.ndarray:
        discounted = np.maximum(symbol_counts - DISCOUNT, 0) / np.maximum(
            symbol_counts.sum(axis=-1, keepdims=True), 1
        )
        return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order

    pooled = interpolate(np.bincount(symbol, minlength=num_symbols), 1 / num_symbols)
    continuation = interpolate(sum_by_group(symbol, counts > 0), pooled)
    discounted = (
        np.maximum(counts - DISCOUNT, 0)
        / np.maximum(sum_by_group(previous, counts), 1)[:, previous]
    )
    backoff = 1.0 - sum_by_group(previous, discounted)
    return BigramModels(
        bigram_ids,
        discounted + backoff[:, previous] * continuation[:, symbol],
        backoff,
        continuation,
    )


def _select_discriminative_words(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of words whose document frequency differs significantly between the classes."""
    num_toxic, num_non_toxic = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not num_toxic or not num_non_toxic:
        return np.empty(0, np.uint64)
    by_word = examples.mapInArrow(
        _count_document_frequencies, "word bigint, toxic boolean, texts bigint"
    ).groupBy("word")
    doc_freqs = by_word.agg(
        F.expr("sum(if(toxic, texts, 0)) AS toxic"),
        F.expr("sum(if(toxic, 0, texts)) AS ordinary"),
    )

    def log_likelihood(doc_freq: Column, num_docs: int) -> Column:
        return sum(
            F.coalesce(count * F.log(count / num_docs), F.lit(0.0))
            for count in (doc_freq, num_docs - doc_freq)
        )

    pooled = log_likelihood(
        doc_freqs.toxic + doc_freqs.ordinary, num_toxic + num_non_toxic
    )
    g_statistic = 2 * (
        log_likelihood(doc_freqs.toxic, num_toxic)
        + log_likelihood(doc_freqs.ordinary, num_non_toxic)
        - pooled
    )
    rates = doc_freqs.toxic / num_toxic, doc_freqs.ordinary / num_non_toxic
    discriminative = doc_freqs.filter(
        (g_statistic >= _MIN_EVIDENCE)
        & (F.greatest(*rates) >= _MIN_RATIO * F.least(*rates))
    )
    return np.sort(
        discriminative.select("word").toArrow()["word"].to_numpy().view(np.uint64)
    )


def _iter_texts_by_class(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[tuple[bool, list[bytes]]]:
    labels = batch["toxic"].to_numpy(zero_copy_only=False)
    for is_toxic in (False, True):
        for texts in iter_text_blocks(
            batch["text"].filter(labels == is_toxic), block_bytes
        ):
            yield is_toxic, texts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic, texts in _iter_texts_by_class(batch, 1 << 21):
            hashes, lengths = word_hashes(
                [normalise_unicode(text) for text in texts], SPLIT_AT_PUNCTUATION
            )
            distinct_per_doc = [
                np.unique(words) for words in np.split(hashes, np.cumsum(lengths))
            ]
            words, counts = np.unique(
                np.concatenate(distinct_per_doc), return_counts=True
            )
            yield pa.record_batch(
                {
                    "word": words.view(np.int64),
                    "toxic": np.full(len(words), is_toxic),
                    "texts": counts,
                }
            )


def _bigrams(texts: list[bytes], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of each word's (previous symbol, symbol) bigram, and the word count of each text.

    Symbol 0 is the OOV symbol, which also serves as the start-of-text marker.
    """
    hashes, lengths = word_hashes(
        [normalise_unicode(text) for text in texts], SPLIT_AT_PUNCTUATION
    )
    symbols = np.searchsorted(words, hashes, "right")
    symbols[np.insert(words, 0, 0)[symbols] != hashes] = 0
    previous = np.insert(symbols, 0, 0)
    previous[counts_to_offsets(lengths)] = 0
    return previous[:-1] * (len(words) + 1) + symbols, lengths


def _count_bigrams(
    words: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic, texts in _iter_texts_by_class(batch, 1 << 21):
            bigram_ids, counts = np.unique(
                _bigrams(texts, words)[0], return_counts=True
            )
            yield pa.record_batch(
                {
                    "cell": bigram_ids,
                    "toxic": np.full(len(bigram_ids), is_toxic),
                    "seen": counts,
                }
            )


def _collect_bigram_counts(
    examples: DataFrame, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids of observed bigrams and their counts in the non-toxic and toxic examples."""
    partial_counts = examples.mapInArrow(
        partial(_count_bigrams, words), "cell bigint, toxic boolean, seen bigint"
    )
    sums = F.expr("sum(if(toxic, 0, seen)) AS ordinary"), F.expr(
        "sum(if(toxic, seen, 0)) AS toxic"
    )
    table = partial_counts.groupBy("cell").agg(*sums).toArrow().sort_by("cell")
    return table["cell"].to_numpy(), np.stack(
        [table["ordinary"].to_numpy(), table["toxic"].to_numpy()]
    )


def _log_likelihood_margin(model: ToxicityModel) -> Column:
    """Return the per-word log-likelihood of `text` under the toxic model minus that under the non-toxic model."""
    words, (observed_ids, *tables) = model.words, model.bigrams
    observed_log_ratios, backoff, continuation = (
        np.log(toxic / non_toxic) for non_toxic, toxic in tables
    )

    def lookup_log_ratios(bigram_ids: np.ndarray) -> np.ndarray:
        previous, symbol = np.divmod(bigram_ids, len(words) + 1)
        log_ratios = backoff[previous] + continuation[symbol]
        indices = np.searchsorted(observed_ids, bigram_ids)
        is_observed = np.searchsorted(observed_ids, bigram_ids, "right") > indices
        log_ratios[is_observed] = observed_log_ratios[indices[is_observed]]
        return log_ratios

    # Most bigrams are a pair of OOV symbols, so look up that log-ratio only once.
    (oov_log_ratio,) = lookup_log_ratios(np.zeros(1, np.int64))

    @F.arrow_udf("double")
    def margin(column: pa.Array) -> pa.Array:
        margins = []
        for texts in iter_text_blocks(column):
            bigram_ids, lengths = _bigrams(texts, words)
            informative_idx = np.flatnonzero(bigram_ids)
            excess = np.bincount(
                counts_to_segment_ids(lengths)[informative_idx],
                lookup_log_ratios(bigram_ids[informative_idx]) - oov_log_ratio,
                len(texts),
            )
            margins.append(oov_log_ratio + excess / (lengths + _PRIOR_WORDS))
        return pa.array(np.concatenate(margins))

    return margin(F.col("text").cast("string"))


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of labels on margins using damped Newton steps, and return its slope and intercept.

    A weak prior keeps both finite when the classes are separable, and favours non-toxic when there is no data.
    """
    features = np.stack([margins, np.ones_like(margins)], axis=1)
    prior = np.array([0.0, -1.0])
    precision = np.array([1e-3, 1e-1])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + precision @ (weights - prior) ** 2 / 2
        )

    weights = prior
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + precision * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.diag(
            precision
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return float(weights[0]), float(weights[1])
