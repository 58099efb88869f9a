import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    group_rows_by,
    generate_text,
)
from tests.support import physical_plan
from trackloom.llm.queries import shard_documents
from trackloom.llm.sharding import assign_shards, walk_ring
from trackloom.llm.tables import load


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    rows_by_shard = group_rows_by(rows, "shard")
    sizes = [len(rows_by_shard.get(shard, [])) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )


def test_overflow_skips_full_shards_clockwise():
    # Shard 0 keeps two of its five rows. Shard 1 is already at capacity, so the rest overflow to shard 2, then shard 3.
    runs = walk_ring(
        owners=[3, 0, 1, 2], arc_sizes=[0, 5, 2, 0, 1], capacities=[2, 2, 2, 2]
    )
    assert runs == [(0, 0, 0), (2, 2, 0), (4, 3, 1), (5, 1, 0), (7, 3, 0)]


def test_shards_stay_balanced_with_hot_key_and_edge_cases(spark, like_a_large_table):
    rows = (
        [(7, str(n)) for n in range(100)]
        + [(n, "x") for n in range(200)]
        + [(1, generate_text(1, 50_000)), *EDGE_CASE_ROWS]
    )
    docs = make_documents_df(spark, rows)
    sharded_df = assign_shards(docs.selectExpr("*", "map(1, 2) AS shard"), "doc_id", 7)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    sharded_rows = sharded_df.collect()
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(rows)
    assert_balanced_and_contiguous(sharded_rows, 7)


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.17), (1.0, 0.12)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    keys_df = spark.range(9900)
    before, after = (
        dict(assign_shards(keys_df, "id", n, slack=slack).drop("slot").collect())
        for n in (10, 11)
    )
    reassignments = Counter(after[key] for key in before if before[key] != after[key])
    assert 0.07 < reassignments.total() / len(before) < most_moved
    assert not slack or set(reassignments) == {10}


def test_shard_report_on_test_data(spark, data_dir):
    report = shard_documents(spark, data_dir)
    assert not any(
        operator in physical_plan(report)
        for operator in ("Python", "Arrow", "Pandas", "Window")
    )
    sharded_rows = report.collect()
    texts = [
        (doc.doc_id, (doc.text or "").encode())
        for doc in load(spark, data_dir, "documents").collect()
    ]
    assert to_multiset(row[:4] for row in sharded_rows) == to_multiset(
        (key, len(text) + 8, zlib.crc32(text), "rows") for key, text in texts
    )
    assert_balanced_and_contiguous(sharded_rows, 24)
