"""Group near-duplicate documents using LSH banding of SetSketch registers and exact Jaccard verification.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Assign sketches to the same bucket if they match on every register of a band.
3. Pair each bucket member only with the bucket's most central member, so the cost of a group of
   duplicates is linear in its size rather than quadratic.
4. Prune clearly dissimilar pairs with a joint likelihood estimate, and verify the rest on full shingle sets.
5. Skip buckets whose members all belong to one component. Run an exact prefix filter on the members of the
   remaining buckets, so that no match between two of them is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloom.llm.arrays import (
    GOLDEN_RATIO_64,
    SPLIT_AT_SPACES,
    mix64,
    counts_to_offsets,
    concat_ranges,
    iter_text_blocks,
    word_hashes,
)
from trackloom.llm.frames import (
    shuffle_hash_join,
    hide_partitioning,
    flatten_row_struct,
)
from trackloom.llm.graph import connected_components, relabel
from trackloom.llm.setsketch import REGISTER_TYPE, estimate_similarity, compute_sketches
from trackloom.session import CheckpointFn, measured, scratch

# With this cutoff, a pair at the similarity threshold is wrongly pruned with probability of about 1e-7.
_EVIDENCE_THRESHOLD = 14.0


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_registers) ** bands. With the defaults
    that is 2.5e-7 at the threshold and 7e-10 at 80 percent.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 4


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates and return one row per document: `(doc_id, n_shingles, component_id, kept)`.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Each document becomes a set of 64-bit
    shingle hashes; a text shorter than the shingle size is a single shingle. Two documents match if their Jaccard
    similarity is at least `similarity.percent` percent. `component_id` is the smallest id in the connected
    component of matches, and `kept` is true for that document.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing, and is kept
    with a null component. Rows with the same id are treated as one document, but each gets an output row. Other
    columns are ignored, and empty input produces empty output.
    """
    if min(similarity) < 1 or similarity.percent > 100:
        raise ValueError(
            f"{similarity} must be positive, with a percentage of at most 100"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    with scratch(docs.sparkSession) as checkpoint:
        schema = "doc_id bigint, size bigint, digest binary, registers binary"
        sketches = checkpoint(
            texts.mapInArrow(partial(_sketch_batches, similarity), schema)
        )
        valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
        representatives = checkpoint(
            valid_sketches.groupBy("digest", "size", "registers").agg(
                F.min("doc_id").alias("doc_id")
            )
        )

        members = checkpoint(_bucket_members(representatives, similarity))
        centres = members.groupBy("bucket").agg(
            F.expr("min(struct(-centrality, doc_id)).doc_id AS a")
        )
        pairs = (
            shuffle_hash_join(members, centres, "bucket")
            .selectExpr("a", "doc_id AS b")
            .filter("a != b")
            .distinct()
        )
        candidate_pairs = checkpoint(
            _filter_by_sketch_similarity(pairs, representatives, similarity)
        )

        large_bucket_members = members.filter("members > 2").select("bucket", "doc_id")
        candidate_ids = (
            candidate_pairs.selectExpr("explode(array(a, b)) AS doc_id")
            .union(large_bucket_members.select("doc_id"))
            .distinct()
        )
        compute_shingles = partial(_shingle_set_batches, similarity.shingle_words)
        doc_shingles = checkpoint(
            shuffle_hash_join(texts, candidate_ids, "doc_id").mapInArrow(
                compute_shingles, "doc_id bigint, shingles array<bigint>"
            )
        )
        components = connected_components(
            _filter_by_exact_jaccard(candidate_pairs, doc_shingles, similarity),
            checkpoint,
        )

        unresolved_docs = shuffle_hash_join(
            doc_shingles,
            _multi_group_bucket_members(large_bucket_members, components),
            "doc_id",
        )
        cross_group_pairs = _cross_group_candidate_pairs(
            checkpoint(unresolved_docs), similarity.percent, checkpoint
        )
        cross_group_edges = _filter_by_exact_jaccard(
            _filter_by_sketch_similarity(
                cross_group_pairs, representatives, similarity
            ),
            doc_shingles,
            similarity,
        )
        merged_components = connected_components(
            cross_group_edges.selectExpr("group_a AS a", "group_b AS b"), checkpoint
        )

        assignments = shuffle_hash_join(
            sketches,
            representatives.selectExpr("digest", "doc_id AS original"),
            "digest",
            "left",
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "nvl2(doc_id, coalesce(original, doc_id), NULL) AS component_id",
        )
        assignments = relabel(
            relabel(assignments, components, "component_id"),
            merged_components,
            "component_id",
        )
        return measured(
            assignments.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group (the smallest id) and all rows with a null id, preserving all columns."""
    kept_ids = (
        near_duplicate_groups(docs, similarity)
        .filter("kept")
        .select("doc_id")
        .distinct()
    )
    kept_docs = shuffle_hash_join(
        docs.select(F.struct("*").alias("row"), "doc_id"), kept_ids, "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return flatten_row_struct(
        kept_docs.withColumn("repeat_no", row_number).filter("repeat_no = 1")
    ).union(docs.filter("doc_id IS NULL"))


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(doc_id, centrality, bucket, members)` for shared buckets. Centrality sums a document's bucket sizes."""
    band_bytes = similarity.band_registers * REGISTER_TYPE.itemsize
    bands = sketches.selectExpr(
        "doc_id", "registers", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    bands = bands.selectExpr(
        "doc_id",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = (
        bands.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    )
    return (
        shuffle_hash_join(bands, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.sum("members").alias("centrality"),
            F.collect_list(F.struct("bucket", "members")).alias("buckets"),
        )
        .selectExpr("doc_id", "centrality", "inline(buckets)")
    )


def _join_pair_columns(
    pairs: DataFrame, doc_features: DataFrame, *columns: str
) -> DataFrame:
    """Join `columns` for both documents in each pair `(a, b)`, suffixing the names with `_a` and `_b`."""
    for side in "ab":
        side_features = doc_features.selectExpr(
            f"doc_id AS {side}", *(f"{name} AS {name}_{side}" for name in columns)
        )
        pairs = pairs.join(side_features.hint("merge"), side)
    return pairs


def _filter_by_sketch_similarity(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop pairs whose sketches give strong evidence that their similarity is below the threshold."""

    @F.arrow_udf("double")
    def compute_evidence(
        registers_a: pa.Array, registers_b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        left, right = (
            np.frombuffer(b"".join(column.to_pylist()), REGISTER_TYPE).reshape(
                len(column), -1
            )
            for column in (registers_a, registers_b)
        )
        threshold = similarity.percent / 100
        return pa.array(
            estimate_similarity(
                left, right, size_a.to_numpy(), size_b.to_numpy(), threshold
            )[1]
        )

    is_candidate = (
        compute_evidence("registers_a", "registers_b", "size_a", "size_b")
        < _EVIDENCE_THRESHOLD
    )
    return (
        _join_pair_columns(pairs, sketches, "registers", "size")
        .filter(is_candidate)
        .select(*pairs.columns)
    )


def _filter_by_exact_jaccard(
    pairs: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold, using union = |A| + |B| - intersection."""
    overlap_sql = "size(array_intersect(shingles_a, shingles_b))"
    total_size_sql = "(size(shingles_a) + size(shingles_b))"
    meets_threshold = f"{100 + similarity.percent}L * {overlap_sql} >= {similarity.percent}L * {total_size_sql}"
    return (
        _join_pair_columns(pairs, doc_shingles, "shingles")
        .filter(meets_threshold)
        .select(*pairs.columns)
    )


def _multi_group_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `(doc_id, component)` for the members of buckets that span multiple components."""
    labelled = relabel(
        members.withColumn("component", F.col("doc_id")), components, "component"
    )
    multi_group_buckets = (
        labelled.groupBy("bucket")
        .agg(F.expr("min(component) < max(component) AS split"))
        .filter("split")
    )
    return (
        shuffle_hash_join(labelled, multi_group_buckets, "bucket")
        .select("doc_id", "component")
        .distinct()
    )


def _cross_group_candidate_pairs(
    doc_shingles: DataFrame, threshold_pct: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Use prefix filtering to find candidate pairs `(a, b, group_a, group_b)` covering every cross-group match.

    With shingles sorted by ascending frequency, a pair's overlap is bounded by the suffix of either set starting at
    their first common shingle. This gives each shingle of a document a `reach`: the maximum size of a set it could
    still match. Boilerplate shared by many unrelated texts sorts last and produces no candidates. Members of a
    shingle's largest group are joined only to other groups, never to each other.
    """
    shingles = doc_shingles.selectExpr(
        "doc_id", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.expr("if(min(component) < max(component), count(*), 0) AS holders")
    )
    prefix_index = checkpoint(
        shuffle_hash_join(shingles, doc_frequencies.filter("holders > 0"), "shingle")
        .groupBy("doc_id", "component", "size")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(holders, shingle))).shingle AS shared"
            )
        )
        .selectExpr(
            "doc_id",
            "component",
            "size",
            "size(shared) AS most",
            "posexplode(shared) AS (place, shingle)",
        )
        .filter(f"100L * (most - place) >= {threshold_pct}L * size")
        .selectExpr(
            "* EXCEPT (most, place)",
            f"{100 + threshold_pct}L * (most - place) div {threshold_pct} - size AS reach",
        )
    )
    group_stats = prefix_index.groupBy("shingle", "component").agg(
        F.count("*").alias("rows"), F.min("size").alias("size")
    )
    largest_group = F.expr("max(struct(rows, component)).component AS largest_group")
    shingle_stats = group_stats.groupBy("shingle").agg(
        largest_group, F.min("size").alias("smallest_size")
    )
    probe_entries = shuffle_hash_join(prefix_index, shingle_stats, "shingle").filter(
        "component != largest_group AND reach >= smallest_size"
    )
    join_condition = """a.shingle = b.shingle AND a.size <= b.reach AND b.size <= a.reach
                      AND (a.component = b.largest_group OR a.component < b.component)"""
    return (
        prefix_index.alias("a")
        .join(
            hide_partitioning(probe_entries).hint("merge").alias("b"),
            F.expr(join_condition),
        )
        .selectExpr(
            "a.doc_id AS a",
            "b.doc_id AS b",
            "a.component AS group_a",
            "b.component AS group_b",
        )
        .distinct()
    )


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes. A text with 1 to `width` words is one shingle."""
    hashes, word_counts = word_hashes(texts, SPLIT_AT_SPACES)
    starts = counts_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )
    rolling_hashes = mix64(rolling_hashes)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(rolling_hashes[start : start + count])
        for start, count in zip(starts, shingle_counts, strict=False)
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def _iter_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        offset = 0
        for texts in iter_text_blocks(batch["text"], block_rows=256):
            yield batch["doc_id"].slice(offset, len(texts)), shingle_sets(texts, width)
            offset += len(texts)


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, doc_shingles in _iter_shingle_sets(similarity.shingle_words, batches):
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        digests = [
            hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            for shingles in doc_shingles
        ]
        sketches = compute_sketches(
            np.concatenate(doc_shingles),
            sizes,
            similarity.bands * similarity.band_registers,
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": sizes,
                "digest": digests,
                "registers": [*map(bytes, sketches)],
            }
        )


def _shingle_set_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, doc_shingles in _iter_shingle_sets(width, batches):
        shingles = pa.array(
            [hashes.view(np.int64) for hashes in doc_shingles], pa.list_(pa.int64())
        )
        yield pa.record_batch({"doc_id": doc_ids, "shingles": shingles})
