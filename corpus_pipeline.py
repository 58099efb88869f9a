"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves the input columns. Null and empty texts,
null ids and extra columns pass through every filter, the second stage removes duplicate rows, and empty input
produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.llm.decontamination import drop_contaminated
from trackloom.llm.near_duplicates import drop_near_duplicates
from trackloom.llm.packing import pack
from trackloom.llm.queries import SEQUENCE_TOKENS, tokenize_documents
from trackloom.llm.repeats import cut_repeated_passages
from trackloom.llm.tables import held_out, load
from trackloom.llm.toxicity import drop_toxic, fit_toxicity
from trackloom.session import build_session, resolve_output_folder
from trackloom.sources.versions import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    train_labels = load(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(
        docs, fit_toxicity(load(spark, sf_dir, "documents"), train_labels)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages longer than 50 words and drop documents that become empty as a result."""
    return cut_repeated_passages(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk's token ids, `sequence_id` and `offset`."""
    return pack(tokenize_documents(docs), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet under the stage's name."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{stage_name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
