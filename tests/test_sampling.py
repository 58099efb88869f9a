"""Tests that samples are exact in size, uniform and independent of input partitioning."""

import math
from collections import Counter

import pytest

from tests.support import collect_sorted_rows, run_sql
from trackloom.operators.sampling import (
    sample_fraction,
    sample_per_group,
    sample_with_replacement,
)
from trackloom.plans import samples
from trackloom.plans.features_sql import DEDUPLICATED_LISTINGS


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(5, 0.5, 2), (7, 0.5, 4), (1, 0.5, 0), (0, 0.5, 0), (9, 1, 9)],
)
def test_sample_size_rounds_half_to_even(spark, rows, fraction, size):
    assert sample_fraction(spark.range(rows), "id", fraction).count() == size


def test_sample_fraction_is_uniform_and_deterministic(spark, like_a_large_table):
    df = spark.range(40_000)
    sampled = collect_sorted_rows(sample_fraction(df, "id", 0.5))
    assert len(set(sampled)) == len(sampled) == 20_000
    assert all(
        abs(count - 2_000) < 3 * math.sqrt(4_000)
        for count in Counter(n // 4_000 for (n,) in sampled).values()
    )
    assert sampled == collect_sorted_rows(sample_fraction(df.repartition(7), "id", 0.5))
    assert sampled != collect_sorted_rows(sample_fraction(df, "id", 0.5, seed=1))


def test_sample_per_group_returns_requested_size_or_whole_group(
    spark, like_a_large_table
):
    cluster_expr = "CASE WHEN id < 50000 THEN 0 WHEN id < 55001 THEN 1 WHEN id < 55004 THEN 2 END AS cluster"
    df = spark.range(55_010).selectExpr("id", cluster_expr)
    sampled = collect_sorted_rows(sample_per_group(df, "cluster", "id", 5_000))
    assert Counter(row[1:] for row in set(sampled)) == {
        (0, 50_000): 5_000,
        (1, 5_001): 5_000,
        (2, 3): 3,
    }
    assert all(
        380 <= count <= 620
        for count in Counter(
            n // 5_000 for n, cluster, _ in sampled if cluster == 0
        ).values()
    )
    assert sampled == collect_sorted_rows(
        sample_per_group(df.repartition(7), "cluster", "id", 5_000)
    )


def test_sample_with_replacement_is_uniform_over_sparse_ids(spark, like_a_large_table):
    df = spark.range(10_000).selectExpr("id * id * id AS key", "id div 1000 AS tenth")
    sampled = collect_sorted_rows(sample_with_replacement(df, "key", 20_000))
    assert [row[0] for row in sampled] == list(range(20_000))
    assert all(
        abs(count - 2_000) < 6 * math.sqrt(2_000)
        for count in Counter(row[2] for row in sampled).values()
    )
    assert len({row[1] for row in sampled}) == pytest.approx(
        10_000 * (1 - math.exp(-2)), abs=300
    )
    assert sampled == collect_sorted_rows(
        sample_with_replacement(df.repartition(7), "key", 20_000)
    )


def test_catalog_sample_is_half_of_deduplicated_listings(spark, awkward_dir):
    deduplicated = run_sql(
        f"SELECT src_pos, track_id, genre FROM ({DEDUPLICATED_LISTINGS})", awkward_dir
    ).to_pylist()
    sampled = [
        row.asDict() for row in samples.sample_fraction(spark, awkward_dir).collect()
    ]
    assert len(sampled) == round(len(deduplicated) / 2)
    assert all(row in deduplicated for row in sampled)


def test_vector_sampling_does_not_validate_embeddings(spark, awkward_dir, empty_dir):
    vectors = {
        (row["unique_id"], row["cluster"])
        for row in run_sql("FROM track_vectors", awkward_dir).to_pylist()
    }
    clustered = {row for row in vectors if row[1] is not None}
    assert (
        set(
            collect_sorted_rows(
                samples.sample_per_cluster(spark, awkward_dir), "unique_id", "cluster"
            )
        )
        == clustered
    )
    assert (
        set(
            collect_sorted_rows(
                samples.sample_with_replacement(spark, awkward_dir),
                "unique_id",
                "cluster",
            )
        )
        == vectors
    )
    assert samples.sample_with_replacement(spark, empty_dir).isEmpty()
