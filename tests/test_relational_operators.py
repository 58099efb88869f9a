"""Tests for ordering, per-key selection, salted joins, scaling, encoding and summaries on multi-partition input."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from trackloom.operators.encoding import Vocabulary
from trackloom.operators.joins import lookup_join
from trackloom.operators.keyed import first_per_key, last_per_key, top_per_key, upsert
from trackloom.operators.ordering import (
    collect_batches,
    paginate,
    with_position,
    with_previous,
)
from trackloom.operators.scaling import (
    Scaler,
    nullify_non_finite,
    fit_min_max,
    fit_standard,
)
from trackloom.operators.summaries import describe, describe_approx
from trackloom.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("like_a_large_table")


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_positions_are_contiguous_regardless_of_partitioning(spark, partitions):
    df = (
        spark.range(500)
        .selectExpr("id * id * id - 1000 AS key")
        .repartition(partitions)
    )
    numbered_df = with_position(df, ["key"])
    assert collect_sorted_rows(numbered_df) == [(n**3 - 1000, n) for n in range(500)]
    assert max_partition_rows(numbered_df) < 200


def test_with_position_handles_empty_input(spark):
    assert with_position(spark.range(0), ["id"]).count() == 0


def test_with_previous_matches_per_key_lag_across_partitions(spark):
    df = spark.range(300).selectExpr("if(id < 290, 'hot', string(id % 2)) AS key", "id")
    expected_df = df.selectExpr("*", "lag(id) OVER (PARTITION BY key ORDER BY id)")
    assert collect_sorted_rows(
        with_previous(df, "key", ["id"], "id", "previous")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("offset", "sizes"), [(0, [50, 50, 20]), (20, [50, 50]), (119, [1]), (120, [])]
)
def test_collect_batches_preserves_order_from_offset(spark, offset, sizes):
    batches = collect_sorted_rows(
        collect_batches(spark.range(120).repartition(5), ["id"], "id", 50, offset)
    )
    assert [(batch_index, len(items)) for batch_index, items in batches] == list(
        enumerate(sizes)
    )
    assert [item for _, items in batches for item in items] == list(range(offset, 120))


def test_paginate_applies_limit_and_offset(spark):
    df = spark.range(0, 200, 2).repartition(3)
    assert collect_sorted_rows(paginate(df, ["id"], limit=2, offset=7)) == [
        (7, 14),
        (8, 16),
    ]
    assert paginate(df, ["id"], limit=None, offset=98).count() == 2


def test_first_and_last_per_key_preserve_whole_rows_and_null_keys(spark):
    rows = [("a", 1, None), ("a", 2, "x"), (None, 4, None), (None, 3, "y")]
    df = create_small_dataframe(spark, rows, "k string, n int, v string")
    assert collect_sorted_rows(first_per_key(df, ["k"], ["n"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], ["n"])) == [
        (None, 4, None),
        ("a", 2, "x"),
    ]


@pytest.mark.parametrize("count", [3, 1_500])
def test_top_per_key(spark, count):
    df = spark.range(4_000).selectExpr("id < 2 AS rare", "id")
    expected = [(False, n + 2, n + 1) for n in range(count)] + [
        (True, 0, 1),
        (True, 1, 2),
    ]
    assert collect_sorted_rows(top_per_key(df, ["rare"], ["id"], count)) == expected


def test_upsert_replaces_whole_rows(spark):
    target_df = create_small_dataframe(spark, [("a", 1), ("b", 2)], "k string, v int")
    updates_df = create_small_dataframe(
        spark, [("b", None), ("c", 5)], "k string, v int"
    )
    assert collect_sorted_rows(upsert(target_df, updates_df, ["k"])) == [
        ("a", 1),
        ("b", None),
        ("c", 5),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    dimension_df = spark.range(1_000).selectExpr("int(id div 2) AS key", "id AS detail")
    salted_df = lookup_join(fact_df, dimension_df, "key", how, rows_per_task=50)
    assert "_salt" in physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    fact_df = spark.range(8_000).selectExpr("if(id % 10 = 0, id, 7) AS key", "id")
    joined_df = lookup_join(
        fact_df, fact_df.groupBy("key").count(), "key", rows_per_task=50
    )
    assert max_partition_rows(joined_df) < 2_000


def test_scalers(spark):
    rows = [
        (1.0, 5, None),
        (2.0, 5, None),
        (6.0, None, None),
        (math.inf, 5, None),
        (math.nan, 5, None),
    ]
    df = create_small_dataframe(spark, rows, "x double, constant int, absent double")
    expected_others = [(0, None), (0, None), (None, None), (0, None), (0, None)]
    for fit, expected_x in (
        (fit_min_max, [0, 0.2, 1]),
        (fit_standard, [-0.925820, -0.462910, 1.388730]),
    ):
        scaler = Scaler.from_frame(fit(df, df.columns).to_frame(spark))
        expected = [
            (x, *others)
            for x, others in zip(
                [*expected_x, None, None], expected_others, strict=True
            )
        ]
        assert_same_rows(
            scaler.transform(nullify_non_finite(df, df.columns)).collect(),
            expected,
            1e-6,
        )


@pytest.mark.parametrize("max_inline", [100, 1])
def test_vocabulary_sorts_numbers_by_value_and_strings_by_bytes(spark, max_inline):
    df = create_small_dataframe(
        spark, [(10, "🎸"), (2, "￮"), (None, "Z"), (10, None)], "year int, genre string"
    )
    indexed_df = Vocabulary.fit(df, "year", max_inline).encode(df, "year_code")
    encoded_df = Vocabulary.fit(df, "genre", max_inline).one_hot(
        indexed_df, "code", "vector"
    )
    assert collect_sorted_rows(encoded_df, "year_code", "code", "vector") == [
        (None, 0, [1, 0, 0]),
        (0, 1, [0, 1, 0]),
        (1, None, [0, 0, 0]),
        (1, 2, [0, 0, 1]),
    ]


def test_indicator_columns(spark):
    df = create_small_dataframe(spark, [("b.c",), ("a",), (None,)], "genre string")
    indicators_df = Vocabulary.fit(df, "genre").indicator_columns(df, "is_")
    assert indicators_df.columns == ["genre", "is_a", "is_b.c"]
    assert collect_sorted_rows(indicators_df) == [
        (None, 0, 0),
        ("a", 1, 0),
        ("b.c", 0, 1),
    ]


def test_describe_interpolates_quartiles_and_keeps_empty_columns(spark):
    df = spark.range(1, 5).selectExpr(
        "id AS x", "if(id = 1, 9, NULL) AS single", "double('nan') AS none"
    )
    expected = [
        ("none", 0, *[None] * 7),
        ("single", 1, 9, None, 9, 9, 9, 9, 9),
        ("x", 4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4),
    ]
    assert_same_rows(describe(df, df.columns).collect(), expected)


def test_quartiles_of_skewed_column(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0.5D, hash(id) / 1e9) AS x")
    values = np.sort(df.toArrow()["x"].to_numpy())
    exact = describe(df, ["x"]).select("q25", "q50", "q75").first()
    approximate = describe_approx(df, ["x"]).select("q25", "q50", "q75").first()
    assert list(exact) == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), abs=1e-12
    )
    for position, value in zip((7_500, 15_000, 22_500), approximate, strict=True):
        assert value in values[position - 30 : position + 30]
