"""Group near-duplicate embeddings by cosine similarity within spherical k-means cells.

Identical vectors are deduplicated first. Each distinct vector is assigned to its few nearest cells, so pairs that
straddle a cell boundary are still compared, and a pair is counted only in its first shared cell. Cells are split into
blocks. A task multiplies two blocks (a tile) and returns link counts and a spanning forest instead of the pairs.

A cell's core is the set of vectors within half the threshold angle of its centre. By the triangle inequality they are
all linked to each other, so links in a dense group of any size are counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.scalars import is_finite
from trackloom.kernels.arrow import to_matrix
from trackloom.llm.arrays import counts_to_offsets, counts_to_segment_ids, concat_ranges
from trackloom.llm.frames import shuffle_hash_join, uniform
from trackloom.llm.graph import connected_components, relabel
from trackloom.session import CheckpointFn, measured, scratch

# Maximum number of values in the centre matrix, and the approximate number of training samples per centre.
MAX_CENTRE_VALUES = 1 << 23
SAMPLE_PER_CELL = 32

_ITERATIONS = 4
_PRODUCT_BATCH_SIZE = 1 << 21


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.95, probes: int = 5, block_rows: int = 1024
) -> DataFrame:
    """Group similar embeddings, returning `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding)` row.

    Vectors are linked if their double-precision cosine similarity is at least `threshold` and they share one of their
    `probes` nearest cells. `component_id` is the smallest id in the connected component, and `kept` flags that vector.

    Null, empty and zero vectors, and those containing null or non-finite values, have no links. A vector with a null
    id also has no links; it is kept with a null component. Vectors of different dimensions are never linked. Duplicate
    rows count as links to each other. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1 or probes < 1 or block_rows < 1:
        raise ValueError(
            "threshold must lie between 0 and 1, and probes and block_rows must be positive"
        )
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    is_valid = f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    rows = rows.withColumn(
        "digest", F.expr(f"if({is_valid}, unhex(sha2(string(embedding), 256)), NULL)")
    )
    with scratch(vectors.sparkSession) as checkpoint:
        by_embedding = rows.filter("digest IS NOT NULL").groupBy("digest", "embedding")
        deduped = checkpoint(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        assigned = checkpoint(
            _assign_cells(
                deduped,
                fit_cell_centres(deduped, threshold, checkpoint),
                threshold,
                probes,
            )
        )
        tiles = _replicate_to_tiles(assigned, block_rows).groupBy(
            "cell", "width", "low", "high"
        )
        links = checkpoint(
            tiles.applyInArrow(
                _make_tile_comparator(threshold),
                "node bigint, links bigint, root bigint",
            )
        )

        # There is at most one core per cell, so this table is small enough to broadcast.
        cores = assigned.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("node").alias("root")
        )
        core_members = assigned.filter("core >= 0").join(F.broadcast(cores), "core")
        links = links.union(core_members.selectExpr("node", "total - copies", "root"))
        components = connected_components(
            links.selectExpr("node AS a", "root AS b"), checkpoint
        )

        nodes = shuffle_hash_join(
            deduped,
            links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        nodes = nodes.selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "node AS component_id",
        )
        result = shuffle_hash_join(
            rows,
            checkpoint(relabel(nodes, components, "component_id")),
            "digest",
            "left",
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return measured(result.withColumn("kept", F.expr("vec_id <=> component_id")))


def fit_cell_centres(
    vectors: DataFrame, threshold: float, checkpoint: CheckpointFn
) -> np.ndarray:
    """Fit about 2 * sqrt(n) unit-length centres to n distinct vectors `(node, embedding)`.

    Centres within the similarity threshold are merged to avoid splitting a dense group across many cells.
    """
    most_common = (
        vectors.groupBy(F.size("embedding").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        return np.ones((1, 1))
    dim, count = most_common
    num_cells = min(math.ceil(2 * math.sqrt(count)), max(MAX_CENTRE_VALUES // dim, 1))
    is_sampled = (F.size("embedding") == dim) & (
        uniform("node") < SAMPLE_PER_CELL * num_cells / count
    )
    sample = checkpoint(
        vectors.filter(is_sampled).select("node", "embedding").hint("rebalance")
    )
    seeds = sample.orderBy(uniform("node"), "embedding").limit(num_cells).toArrow()
    centres = _deduplicate_centres(
        _to_unit_vectors(seeds["embedding"].combine_chunks(), dim), threshold
    )
    for _ in range(_ITERATIONS):
        partial_sums = sample.mapInArrow(
            partial(_cell_sums, centres), "place bigint, part double"
        ).groupBy("place")
        totals = partial_sums.agg(F.sum("part").alias("total")).toArrow()
        # Give the previous centre a small weight so that an empty cell keeps its position.
        updated = centres * 1e-6
        updated.ravel()[totals["place"].to_numpy()] += totals["total"].to_numpy()
        centres = _deduplicate_centres(
            updated / np.linalg.norm(updated, axis=1, keepdims=True), threshold
        )
    return centres


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise the vectors, then truncate or zero-pad them to `dim` dimensions."""
    sizes = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    starts = counts_to_offsets(sizes)[:-1]
    row_idxs = counts_to_segment_ids(sizes)
    col_idxs = concat_ranges(0, sizes)
    values /= np.maximum.reduceat(np.abs(values), starts)[row_idxs]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idxs]
    matrix = np.zeros((len(embeddings), dim + 1))
    matrix[row_idxs, np.minimum(col_idxs, dim)] = values
    return matrix[:, :dim]


def _iter_centre_similarities(
    embeddings: pa.Array, centres: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unit vectors with their cosine similarities to all centres."""
    step = max(_PRODUCT_BATCH_SIZE // max(centres.shape), 1)
    for start in range(0, len(embeddings), step):
        unit_vectors = _to_unit_vectors(embeddings.slice(start, step), centres.shape[1])
        yield unit_vectors, unit_vectors @ centres.T


def _deduplicate_centres(centres: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centres whose cosine similarity to an earlier centre is at least `threshold`."""
    step = max(_PRODUCT_BATCH_SIZE // len(centres), 1)
    is_similar = (
        np.tril(centres[i : i + step] @ centres.T >= threshold, i - 1)
        for i in range(0, len(centres), step)
    )
    return centres[~np.concatenate([block.any(axis=1) for block in is_similar])]


def _cell_sums(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centres.shape)
    for batch in batches:
        for unit_vectors, cosines in _iter_centre_similarities(
            batch["embedding"], centres
        ):
            np.add.at(sums, cosines.argmax(axis=1), unit_vectors)
    flat_idxs = np.flatnonzero(sums)
    yield pa.record_batch({"place": flat_idxs, "part": sums.ravel()[flat_idxs]})


def _assign_cells(
    vectors: DataFrame, centres: np.ndarray, threshold: float, probes: int
) -> DataFrame:
    """Add each vector's nearest `cells` and its `core` (-1 if it is outside every core)."""
    core_threshold = math.sqrt((1 + threshold) / 2) + 1e-9
    probes = min(probes, len(centres))

    @F.arrow_udf("cells array<int>, core int")
    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        cells, cores = [], []
        for _, cosines in _iter_centre_similarities(embeddings, centres):
            cells.extend(
                np.argpartition(-cosines, probes - 1, axis=1)[:, :probes].astype(
                    np.int32
                )
            )
            cores.append(
                np.where(
                    cosines.max(axis=1) >= core_threshold, cosines.argmax(axis=1), -1
                ).astype(np.int32)
            )
        return pa.StructArray.from_arrays(
            [pa.array(cells), np.concatenate(cores)], ["cells", "core"]
        )

    core_expr = f"if(size(embedding) = {centres.shape[1]}, place.core, -1) AS core"
    assigned = vectors.withColumn("place", find_nearest_cells("embedding"))
    return assigned.selectExpr("node", "copies", "embedding", "place.cells", core_expr)


def _replicate_to_tiles(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each cell member to every tile `(low, high)` that includes its `block`.

    Blocks of a cell's largest core are numbered after the remaining (`loose`) blocks and are paired only with those.
    The broadcast layout table has one row per cell.
    """
    members = assigned.selectExpr(
        "*", "size(embedding) AS width", "explode(cells) AS cell"
    )
    largest_core = F.expr(
        "max(struct(if(core < 0, 0, count) AS rows, nullif(core, -1) AS core)) AS dense"
    )
    cell_sizes = (
        members.groupBy("cell", "core")
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("rows"), largest_core)
    )
    layout = cell_sizes.selectExpr(
        "cell",
        "dense.core AS dense_core",
        f"ceil((rows - dense.rows) / {block_rows}) AS loose",
        f"ceil(dense.rows / {block_rows}) AS dense",
    )
    members = members.join(F.broadcast(layout.filter("loose > 0")), "cell").selectExpr(
        "*",
        "if(core = dense_core, loose + pmod(xxhash64(node), dense), pmod(xxhash64(node), loose)) AS block",
        "explode(sequence(0, if(core = dense_core, loose, loose + dense) - 1)) AS other",
    )
    tile_keys = "least(block, other) AS low", "greatest(block, other) AS high"
    return members.selectExpr(*assigned.columns, "cell", "width", "block", *tile_keys)


def _make_tile_comparator(threshold: float):
    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        cell, dim, low, high = (field.as_py() for field in key)
        tile = tile.sort_by("node")
        nodes, copies, cores, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "core", "block")
        )
        unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks(), dim)
        cells = to_matrix(tile["cells"])
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if low == high else is_similar
        )
        a, b = left[rows], right[columns]

        should_count = (cores[a] < 0) | (cores[a] != cores[b])
        for left_cells in np.where(cells < cell, cells, -1).T:
            for right_cells in cells.T:
                should_count &= left_cells[a] != right_cells[b]
        a, b = a[should_count], b[should_count]
        degrees = np.bincount(
            np.append(a, b), copies[np.append(b, a)], len(nodes)
        ).astype(np.int64)
        return pa.table(
            {
                "node": nodes,
                "links": degrees,
                "root": nodes[_find_component_roots(a, b, len(nodes))],
            }
        ).filter(degrees > 0)

    return compare_tile


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component, given the edges `(a, b)`."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
