"""Build an index of web captures sorted by URL and time, using an external merge sort.

Each task sorts its input in bounded runs. Sampled range boundaries divide the key space into partitions of similar
size, which splits every run into sorted slices. One task per partition merges its slices with a loser tree.
Boundaries use the full sort key, so a URL with a very long history can span consecutive partitions.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.llm.frames import uniform, flatten_row_struct
from trackloom.operators.ordering import with_position
from trackloom.session import measured, scratch

_SAMPLES_PER_PART = 32
_BOUNDARY_CHARACTERS = 4096
# Matches the scheme, user info, host, port, path and query. The fragment is ignored.
_URL = r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^?#]*?)/?(?:\?([^#]*)|#|$)"


def url_key(url: Column) -> Column:
    """Convert a URL to a sort key: `https://www.Example.com:443/a/?y=1&x=2#top` becomes `com,example)/a?x=2&y=1`."""
    normalised = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, path, query = (
        F.regexp_extract(normalised, _URL, group) for group in (1, 2, 3)
    )
    sorted_query = F.concat(
        F.lit("?"),
        F.array_join(F.sort_array(F.split(F.nullif(query, F.lit("")), "&")), "&"),
    )
    return F.concat_ws(
        "",
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.lit(")"),
        path,
        sorted_query,
    )


def build_capture_index(
    captures: DataFrame, rows_per_partition: int = 100_000
) -> DataFrame:
    """Add `url_key`, `part` and `line` to captures `(url, date, page_id, ...)` with ISO 8601 date strings.

    Ordering by `part` and `line` sorts the rows by URL key, date and page id, so each URL's history is contiguous.
    Nulls sort first, and tied or duplicate rows each get their own line. Empty input gives empty output. Existing
    `url_key`, `part` and `line` columns are replaced; all other columns are preserved.
    """
    spark = captures.sparkSession
    # Flip the sign bit so that hexadecimal ids sort numerically. The row hash breaks any remaining ties.
    page_key = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    key_fields = url_key(F.col("url")), F.col("date"), page_key, F.hex(F.xxhash64("*"))
    sort_key = F.concat_ws(" ", *(F.coalesce(field, F.lit("")) for field in key_fields))
    with scratch(spark) as checkpoint:
        keyed = checkpoint(
            captures.select(sort_key.alias("key"), F.struct("*").alias("row"))
        )
        boundaries = _sample_range_boundaries(keyed, rows_per_partition)
        schema = f"key string, row {keyed.schema['row'].dataType.simpleString()}"
        slices = keyed.mapInArrow(
            partial(_sort_and_partition_batches, boundaries),
            f"part int, run array<struct<{schema}>>",
        )
        partitions = slices.repartitionById(len(boundaries) + 1, "part").groupBy("part")
        merged = partitions.applyInArrow(
            _merge_part, f"{schema}, part int, line bigint"
        )
        return measured(
            flatten_row_struct(
                merged,
                url_key=F.substring_index("key", " ", 1),
                part=merged.part,
                line=merged.line,
            )
        )


def capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures of one URL, oldest first. In a stored index, unrelated files are pruned by key range."""
    return index.filter(F.col("url_key") == url_key(F.lit(url))).orderBy("part", "line")


def merge_order(keys: Sequence, offsets: Sequence[int]) -> Iterator[int]:
    """Yield the indices of `keys` in ascending key order, given sorted runs `keys[offsets[i]:offsets[i + 1]]`.

    Uses a loser tree, in which each internal node stores the loser of its comparison. When the winning run advances,
    only the comparisons on the path from its leaf to the root are repeated. Ties go to the earlier run.
    """
    num_runs = len(offsets) - 1

    def make_entry(run: int, index: int) -> tuple:
        exhausted = index == offsets[run + 1]
        return exhausted, None if exhausted else keys[index], run, index

    winners = [None] * num_runs + [
        make_entry(run, offsets[run]) for run in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, _, run, index = winner
        yield index
        winner = make_entry(run, index + 1)
        node = num_runs + run
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]


def _sample_range_boundaries(keyed: DataFrame, rows_per_partition: int) -> list[str]:
    """Pick evenly spaced partition boundaries from a sorted key sample, targeting at least one partition per task."""
    num_rows = keyed.count()
    num_partitions = max(
        math.ceil(num_rows / rows_per_partition),
        int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sample = keyed.select("key").filter(
        uniform("key") * num_rows < num_partitions * _SAMPLES_PER_PART
    )
    boundary_keys = with_position(sample, ["key"]).filter(
        f"(position + 1) % {_SAMPLES_PER_PART} = 0"
    )
    return sorted(
        key
        for (key,) in boundary_keys.select(
            F.left("key", F.lit(_BOUNDARY_CHARACTERS))
        ).collect()
    )


def _sort_and_partition_batches(
    boundaries: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run = batch.sort_by("key")
        partition_ids, starts = np.unique(
            [bisect_right(boundaries, key) for key in run["key"].to_pylist()],
            return_index=True,
        )
        slices = pa.ListArray.from_arrays(
            np.append(starts, len(run)).astype(np.int32), run.to_struct_array()
        )
        yield pa.record_batch({"part": partition_ids.astype(np.int32), "run": slices})


def _merge_part(slices: pa.Table) -> pa.Table:
    runs = slices["run"].combine_chunks()
    order = list(
        merge_order(runs.values.field("key").to_pylist(), runs.offsets.to_pylist())
    )
    keys, rows = runs.values.take(order).flatten()
    partition_ids = pa.repeat(slices["part"][0], len(order))
    return pa.table(
        {"key": keys, "row": rows, "part": partition_ids, "line": np.arange(len(order))}
    )
