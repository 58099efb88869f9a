"""Tests for the toxicity classifier. Nonsense words stand in for real toxic terms."""

import random
import zlib

import numpy as np
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    replace_words,
)
from trackloom.llm.queries import rate_toxicity
from trackloom.llm.tables import held_out, load
from trackloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    fit_kneser_ney,
    score_toxicity,
)
from trackloom.session import create_small_dataframe

VOCABULARY = generate_text(0, 300).split()


def generate_comment(seed: int, is_toxic: bool, num_words: int = 80) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=num_words) + rng.choices(
        ["Zorblat,", "qüxling", "WUZZ!"], k=is_toxic * num_words // 40
    )
    return " ".join(rng.sample(words, len(words)))


def build_probability_table(counts: np.ndarray) -> np.ndarray:
    bigram_indices = np.flatnonzero(counts.any(axis=0))
    models = fit_kneser_ney(
        bigram_indices, counts.reshape(2, -1)[:, bigram_indices], counts.shape[-1]
    )
    table = models.backoff[:, :, None] * models.continuation[:, None, :]
    table.reshape(2, -1)[:, bigram_indices] = models.seen
    return table


def test_kneser_ney_matches_hand_computed_values():
    probabilities = build_probability_table(
        np.array([[[4, 0], [0, 0]], [[2, 1], [1, 0]]])
    )
    assert_allclose(probabilities.sum(axis=2), 1)
    # Symbol 1 ends one of three shared bigram types: (0.25 + 0.75) / 3. It never occurs in the non-toxic class.
    assert_allclose(probabilities[0, :, 1], [0.75 / 4 * 0.75 / 3, 0.75 / 3])
    assert_allclose(probabilities[1, 0, 1], (0.25 + 1.5 * (0.25 + 1.5 / 3) / 3) / 3)


def test_classifies_unseen_texts_despite_label_noise_and_duplicates(spark):
    training_rows = [(n, generate_comment(n, n % 8 == 0)) for n in range(600)] + [
        (n, generate_comment(0, True)) for n in range(600, 900)
    ]
    label_rows = [(n, int(n % 8 == 0 or n % 25 == 1 or n >= 600)) for n in range(900)]
    label_rows += [(None, 1), (-1, 0), (3, None), (0, 1)]
    model = fit_toxicity(
        make_documents_df(spark, training_rows + EDGE_CASE_ROWS),
        create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int"),
    )
    rows = [
        (n, generate_comment(n, n % 2 == 1, 40_000 if n < 1002 else 80))
        for n in range(1000, 1100)
    ]
    docs = make_documents_df(
        spark, rows + EDGE_CASE_ROWS, ("score", "predicted", "row")
    )
    cleaned_df = drop_toxic(docs, model)
    assert cleaned_df.dtypes == docs.dtypes
    assert to_multiset(cleaned_df.select("doc_id", "text").collect()) == to_multiset(
        rows[::2] + EDGE_CASE_ROWS
    )
    scored_rows = score_toxicity(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_long_near_duplicates_do_not_displace_toxic_terms(spark):
    long_text = generate_text(1, 2_000, "qrstuvwxyz")
    training_rows = [(n, generate_comment(n, n % 4 == 0)) for n in range(600)]
    training_rows += [(n, replace_words(long_text, {n}, n)) for n in range(600, 900)]
    labels_df = create_small_dataframe(
        spark,
        [(n, int(n % 4 == 0 or n >= 600)) for n in range(900)],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity(make_documents_df(spark, training_rows), labels_df)
    rows = [(n, generate_comment(n, n % 2 == 1)) for n in range(1000, 1100)]
    scored_df = score_toxicity(make_documents_df(spark, rows), model)
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {
        n: n % 2 for n, _ in rows
    }
    assert len(model.words) >= len(set(long_text.split())) + 3


def test_model_fit_without_labels_drops_no_rows(spark):
    docs = make_documents_df(spark, [(1, generate_comment(1, True)), *EDGE_CASE_ROWS])
    model = fit_toxicity(
        docs, create_small_dataframe(spark, [], "doc_id bigint, toxic int")
    )
    assert to_multiset(drop_toxic(docs, model).collect()) == to_multiset(docs.collect())


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels_df = load(spark, data_dir, "labels")
    report = rate_toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in report
    )
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    pairs = np.array(
        [
            (row.predicted, true_labels[row.doc_id])
            for row in report
            if row.held_out and row.doc_id in true_labels
        ]
    )
    assert np.mean(pairs[:, 0] == pairs[:, 1]) > max(0.9, np.mean(pairs[:, 1] == 0))

    flipped_df = labels_df.withColumn(
        "toxic", F.when(held_out(), 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(rate_toxicity(spark, str(tmp_path)).collect()) == to_multiset(
        report
    )
