"""Tests for row-level expressions against hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_TEXTS
from trackloom.functions import scalars, vectors
from trackloom.functions.documents import first_artist, middle_image_url, release_year
from trackloom.functions.movement import movement_label
from trackloom.session import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


@pytest.fixture
def applied(spark):
    def apply_expression(expression, values, data_type):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return apply_expression


def test_release_year_requires_one_to_four_ascii_digits(applied):
    dates = [
        "1994",
        "1994-11",
        "1994-11-01",
        "0000",
        "7-",
        "",
        "19945",
        "-5",
        "1994\n",
        "١٩٩٤",
        None,
    ]
    assert applied(release_year("x"), dates, "string") == [
        1994,
        1994,
        1994,
        0,
        7,
        *[None] * 6,
    ]


def test_middle_image_url(applied):
    image_lists = [
        *([{"url": str(n)} for n in range(count)] for count in range(5)),
        [None],
        None,
    ]
    assert applied(
        middle_image_url("x"), image_lists, "array<struct<url: string>>"
    ) == [None, "0", "1", "1", "2", None, None]


def test_first_artist_never_falls_back_to_the_second(applied):
    artist_lists = [[{"id": "a"}, {"id": "b"}], [None, {"id": "b"}], [], None]
    assert applied(
        first_artist("x")["id"], artist_lists, "array<struct<id: string>>"
    ) == ["a", None, None, None]


@pytest.mark.parametrize(
    ("style", "labels"),
    [
        ("numeric", ["up", "down", "still", "new", "new", "still"]),
        ("chart", ["down", "up", "still", "dropped", "new", "still"]),
    ],
)
def test_movement_labels(spark, style, labels):
    rank_changes = [
        (2, 1, False),
        (1, 2, False),
        (3, 3, False),
        (None, 4, False),
        (4, None, False),
        (1, None, True),
    ]
    df = create_small_dataframe(
        spark, rank_changes, "rank int, previous int, first boolean"
    )
    label_col = movement_label(F.col("rank"), F.col("previous"), F.col("first"), style)
    assert [row[0] for row in df.select(label_col).collect()] == labels


def test_movement_label_rejects_unknown_style(spark):
    with pytest.raises(ValueError, match="style"):
        movement_label(F.lit(1), F.lit(1), F.lit(False), "sideways")


def test_literals_round_trip_through_sql(evaluate):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    numbers = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, math.inf]
    assert evaluate(*map(scalars.string, texts)) == texts
    assert evaluate(scalars.collection_literal(texts, "array<string>")) == [texts]
    assert evaluate(*map(scalars.number, numbers)) == numbers


def test_finite_or_null_replaces_non_finite_values_and_normalises_negative_zero(
    applied,
):
    values = applied(
        F.expr(scalars.finite_or_null("x")),
        [1.5, math.nan, math.inf, -math.inf, None, -0.0],
        "double",
    )
    assert list(map(repr, values)) == ["1.5", "None", "None", "None", "None", "0.0"]


def test_squared_l2_and_cosine_similarity(evaluate):
    zero, unit_x, diagonal, point = map(
        vectors.constants, ([0, 0], [1, 0], [1, 1], [3, 4])
    )
    actual = evaluate(
        vectors.squared_l2(zero, point),
        vectors.cosine(unit_x, diagonal),
        vectors.cosine(zero, diagonal),
    )
    assert actual == pytest.approx([25, math.sqrt(0.5), 0])


def test_dot_rejects_mismatched_vector_lengths():
    with pytest.raises(ValueError):
        vectors.dot(["a"], ["a", "b"])


def test_vector_slicing_and_concatenation(applied):
    elements = vectors.array_elements("x", 3)
    assert applied(
        F.expr(vectors.as_array(elements[2:] + elements[:1])),
        [[1, 2, 3]],
        "array<float>",
    ) == [[3, 1]]


def test_row_minmax(applied):
    scaled_col = F.expr(vectors.as_array(vectors.row_minmax("x", 3)))
    assert applied(scaled_col, [[1, 2, 6], [5, 5, 5]], "array<double>") == [
        [0, 0.2, 1],
        [0, 0, 0],
    ]


def test_vector_validation_errors(applied):
    arrays = [[1, 2], None, [1], [1, None], [math.nan, 1], [1, -math.inf]]
    expected = [
        None,
        "missing",
        "wrong_length",
        "null_value",
        "not_finite",
        "not_finite",
    ]
    assert (
        applied(
            F.expr(vectors.vector_validation_error("x", 2)), arrays, "array<double>"
        )
        == expected
    )
