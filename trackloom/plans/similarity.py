"""Within-cluster cosine similarity for vectors read from text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.evaluation import repartition_small_input
from trackloom.operators.similarity import (
    score_all_pairs,
    find_most_similar,
    scale_features,
    find_similar_pairs,
)
from trackloom.schemas import EMBEDDING_WIDTH
from trackloom.session import checkpoint, meanwhile, resolve_output_folder
from trackloom.sources.csv_files import write_csv
from trackloom.sources.tables import load
from trackloom.sources.text_lines import (
    get_archived_lines,
    read_lines,
    get_rejected_lines,
    nullify_valid_line_text,
)
from trackloom.sources.vector_text import (
    first_vector_per_id,
    parse_vector_lines,
    extract_vector_rows,
)
from trackloom.sources.versions import write_table


def similarity_job(
    spark: SparkSession,
    input_pattern: str,
    output_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
    scale: str = "row",
    unique_pairs: bool = False,
) -> DataFrame:
    """Read vector files, score all pairs within each cluster, and write the results as headerless CSV shards.

    A cluster of n rows produces n^2 rows of `id,other_id,cluster_id,cosine_similarity`. If that is
    too large to store, use `cluster_top_similar` or `cluster_similar_pairs`.
    """
    lines = read_lines(spark, input_pattern)
    return score_vector_lines(
        lines, resolve_output_folder(spark, output_dir), width, scale, unique_pairs
    )


def score_vector_lines(
    lines: DataFrame,
    output: str,
    width: int = EMBEDDING_WIDTH,
    scale: str = "row",
    unique_pairs: bool = False,
) -> DataFrame:
    """Run the `similarity_job` logic on a DataFrame in the format returned by `read_lines`."""
    spark = lines.sparkSession
    parsed = checkpoint(nullify_valid_line_text(parse_vector_lines(lines, width)))
    with meanwhile(
        spark,
        lambda: write_table(
            get_rejected_lines(parsed), f"{output}/quarantine/vector_lines"
        ),
    ):
        pairs = score_all_pairs(
            scale_features(extract_vector_rows(parsed), width, scale),
            width,
            unique_pairs,
        )
        return write_csv(
            pairs, f"{output}/similarities", header=False, skip_empty=False
        )


def cluster_top_similar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find and write the `k` most similar other vectors in the same cluster for each row-scaled vector."""
    scaled = scale_features(
        _load_distinct_vectors(spark, data_dir), EMBEDDING_WIDTH, "row"
    )
    return write_table(
        find_most_similar(scaled, k),
        f"{resolve_output_folder(spark, output_dir)}/most_similar",
    )


def cluster_similar_pairs(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.99
) -> DataFrame:
    """Return the unique within-cluster pairs that meet `min_similarity` after column-wise scaling."""
    scaled = scale_features(
        checkpoint(_load_distinct_vectors(spark, data_dir)), EMBEDDING_WIDTH, "column"
    )
    return find_similar_pairs(scaled, min_similarity)


def _load_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = repartition_small_input(
        get_archived_lines(load(spark, data_dir, "vector_lines")),
        "file_name",
        "line_no",
    )
    return first_vector_per_id(parse_vector_lines(lines))
