"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned to the first node after its key's hash and
overflows clockwise while that node's shard is full. All rows between two nodes probe the same sequence, so assignments
are computed from row counts, and the rows themselves need only built-in expressions and one range sort.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.functions.scalars import collection_literal, quoted
from trackloom.llm.frames import flatten_row_struct
from trackloom.operators.ordering import with_position


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` to each row, and a `slot` that numbers the rows of each shard consecutively from 0.

    Each shard holds at most `1 + slack` times its even share. With no slack, shard sizes differ by at most one.
    More slack means fewer rows overflow and fewer are reassigned when shards or rows are added.

    Null keys are hashed like any other value. Rows that share a key, including duplicates, each get their own slot
    and overflow into other shards if needed. Empty input gives empty output. Other columns are preserved,
    except that existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = sorted(
        (_hash_virtual_node(shard, replica), shard)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )
    node_hashes, owners = zip(*ring, strict=True)

    # Using the row hash as a secondary sort key lets the range sort split a hot key across tasks.
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed = df.select(
        F.struct("*"), F.xxhash64(quoted(key)), F.xxhash64(*hashable_cols)
    ).toDF("row", "point", "rest")
    ordered = with_position(hashed, ["point", "rest"])
    arc_counts = dict(
        ordered.groupBy(_bisect_right(node_hashes, "point").alias("arc"))
        .count()
        .collect()
    )

    base_size, remainder = divmod(sum(arc_counts.values()), num_shards)
    capacities = [
        int((base_size + (shard < remainder)) * (1 + slack))
        for shard in range(num_shards)
    ]
    runs = walk_ring(
        owners, [arc_counts.get(arc, 0) for arc in range(len(ring) + 1)], capacities
    )
    starts, run_shards, first_slots = (
        [run[field] for run in runs] for field in range(3)
    )
    slot_offsets = [
        slot - start for start, slot in zip(starts, first_slots, strict=True)
    ]
    return flatten_row_struct(
        ordered.withColumn("run", _bisect_right(starts, "position") - 1),
        shard=F.expr(f"{collection_literal(run_shards, 'array<int>')}[run]"),
        slot=F.expr(
            f"position + {collection_literal(slot_offsets, 'array<bigint>')}[run]"
        ),
    )


def walk_ring(
    owners: Sequence[int], arc_sizes: Sequence[int], capacities: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Assign runs of rows in ring order to shards, returning sorted `(first position, shard, first slot)` tuples.

    Arc i ends at virtual node i, and the last arc wraps around to node 0. Every row tries its primary shard before
    any overflow is assigned, so overflow never displaces a row from its primary shard.
    """
    loads = [0] * len(capacities)
    starts = accumulate(arc_sizes, initial=0)
    pending = deque(zip(starts, arc_sizes, range(len(arc_sizes)), strict=False))
    runs = []
    while pending:
        start, size, node_idx = pending.popleft()
        shard = owners[node_idx % len(owners)]
        if num_assigned := min(size, capacities[shard] - loads[shard]):
            runs.append((start, shard, loads[shard]))
            loads[shard] += num_assigned
        if num_assigned < size:
            pending.append((start + num_assigned, size - num_assigned, node_idx + 1))
    return sorted(runs)


def _hash_virtual_node(shard: int, replica: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(),
        signed=True,
    )


def _bisect_right(sorted_values: Sequence[int], column: str) -> Column:
    """Count the `sorted_values` that are less than or equal to the column's value, using binary search."""
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )
    probe = f"get({collection_literal(list(sorted_values), 'array<bigint>')}, passed + step - 1)"
    return F.expr(
        f"aggregate({steps}, 0, (passed, step) -> if({probe} <= {column}, passed + step, passed))"
    )
