import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, generate_text
from trackloom.llm.language import (
    fit_languages,
    letter_table,
    predict_languages,
    iter_ngram_presence,
)
from trackloom.llm.queries import identify_languages
from trackloom.llm.tables import load
from trackloom.session import create_small_dataframe

# Synthetic languages. The first two share most of their alphabet.
ALPHABETS = {"north": "aeiklmnst", "south": "aeoklmrst", "east": "авгдиклмн"}


def make_labelled_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).repartition(3)
    return df.selectExpr("*", "1 AS score", "2 AS label", "3 AS row", "4 AS best")


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set:
        padded = f"  {text}  "
        return {
            ngram
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
            if (ngram := padded[start : start + n]).strip()
        }

    ((presence, scale),) = iter_ngram_presence(
        pa.array(["Banana, 7", "ananas"]), letter_table(), 3
    )
    features = presence * scale
    left = extract_ngrams("banana")
    right = extract_ngrams("ananas")
    assert features[0] @ features[1] == pytest.approx(
        len(left & right) / np.sqrt(len(left) * len(right))
    )


def test_predicts_language_for_unseen_texts_and_edge_cases(spark):
    class_sizes = {"north": 900, "south": 60, "east": 6}
    train_rows = [
        (n, generate_text(n, 5 + n % 40, ALPHABETS[lang]), lang)
        for lang, size in class_sizes.items()
        for n in range(size)
    ]
    train_rows += [
        (None, "aaa", None),
        (1, None, "north"),
        (2, "123", "south"),
        train_rows[0],
    ]
    model = fit_languages(
        make_labelled_df(spark, train_rows), max_examples=300, landmarks=60
    )
    assert model.languages == ["east", "north", "south"]

    lengths = [8, 20, 20, 30_000]
    rows = [
        (None, generate_text(5000 + n, n, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in lengths
    ]
    rows += [(1, text, "und") for text in (None, "", "12 + 3 … ½ 😀")]
    predictions = predict_languages(make_labelled_df(spark, rows), model).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.lang_pred) for row in predictions
    ) == to_multiset(rows)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang == "und")
        for row in predictions
    )


def test_predicts_undetermined_without_training_examples(spark):
    docs = make_labelled_df(spark, [(1, "some text", None)])
    assert predict_languages(docs, fit_languages(docs)).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]


def test_held_out_accuracy_on_test_data(spark, data_dir):
    report = (
        identify_languages(spark, data_dir)
        .join(load(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in report if row.held_out]) >= 0.97
    )
