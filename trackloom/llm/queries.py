"""Queries that run each corpus operator on a full table from a data directory and return a report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.llm.capture_index import build_capture_index
from trackloom.llm.decontamination import mark_benchmark_items
from trackloom.llm.embedding_dedup import embedding_groups
from trackloom.llm.frames import shuffle_hash_join, row_key
from trackloom.llm.language import fit_languages, predict_languages
from trackloom.llm.license_texts import BASE_PHRASES
from trackloom.llm.licenses import license_spans, word_count
from trackloom.llm.near_duplicates import near_duplicate_groups
from trackloom.llm.packing import pack
from trackloom.llm.repeats import mark_repeats, remaining_bytes
from trackloom.llm.sharding import assign_shards
from trackloom.llm.tables import held_out, load
from trackloom.llm.tokens import tokenize_and_chunk
from trackloom.llm.toxicity import fit_toxicity, score_toxicity
from trackloom.llm.warc import read_archives, write_archives
from trackloom.session import resolve_output_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and index the captures by URL and time."""
    archive_dir = write_archives(
        load(spark, data_dir, "pages"),
        f"{resolve_output_folder(spark, output_dir)}/archives",
    )
    index = build_capture_index(read_archives(spark, archive_dir, payloads=False))
    report_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*report_columns, "url_key", "date", "part", "line")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence. `tokenizer_dir` defaults to the `TOKENIZER_DIR` env var."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_chunk(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and bin-pack their pieces to minimize the number of training sequences."""
    pieces = tokenize_documents(load(spark, data_dir, "documents"), tokenizer_dir)
    return pack(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one.

    The `law` column names this balancing guarantee. `grown_shard` is null because, with bounded loads, a row's shard
    depends on the other rows as well as on its key.
    """
    text_bytes_sql = "binary(coalesce(text, ''))"
    docs = load(spark, data_dir, "documents")
    doc_stats = docs.selectExpr(
        "doc_id",
        f"length({text_bytes_sql}) + 8L AS size",
        f"crc32({text_bytes_sql}) AS text_crc32",
        "'rows' AS law",
    )
    return assign_shards(doc_stats, "doc_id", shards).selectExpr(
        "*", "int(NULL) AS grown_shard"
    )


def deduplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group embeddings by cosine similarity and select one representative per group."""
    return embedding_groups(load(spark, data_dir, "embeddings"), threshold)


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents")
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 400, words: int = 50
) -> DataFrame:
    """Remove long duplicate substrings and report on the removed and retained bytes of each document.

    The last three columns describe repeated passages longer than `words` words, including those too short to remove.
    """
    text = F.coalesce("text", F.lit(""))
    span_bytes_sql = "aggregate({}, 0L, (total, span) -> total + span.end - span.start)"
    return mark_repeats(
        load(spark, data_dir, "documents").select("doc_id", "text"),
        min_length,
        words=words,
    ).select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.expr(span_bytes_sql.format("repeats")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(remaining_bytes(text, F.col("repeats")), 256).alias("kept_sha256"),
        F.expr("size(passages) > 0 AS has_passage"),
        F.size("passages").cast("bigint").alias("n_passages"),
        F.expr(span_bytes_sql.format("passages")).alias("n_passage_bytes"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it mentions or quotes.

    Match counts and positions cover base phrases only. `score` is the best match score, or 0 if nothing matches.
    """
    docs = load(spark, data_dir, "documents").select(row_key().alias("doc_id"), "text")
    base_filter_sql = f"FILTER (WHERE template < {len(BASE_PHRASES)})"
    match_stats = (
        license_spans(docs)
        .groupBy("doc_id")
        .agg(
            F.expr(f"count(*) {base_filter_sql} AS n_base"),
            F.expr(f"min(first_word) {base_filter_sql} AS first_word"),
            F.expr(f"max(first_word) {base_filter_sql} AS last_word"),
            F.expr(f"collect_set(label) {base_filter_sql} AS base_labels"),
            F.collect_set("label").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = docs.select("doc_id", word_count(F.col("text")).alias("n_words"))
    return shuffle_hash_join(word_counts, match_stats, "doc_id", "left").selectExpr(
        "doc_id.doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0) AS score",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.75 on five-word shingles, marking one per group as kept."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, error_rate: float = 0.1
) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and the minimum edit distance."""
    marked = mark_benchmark_items(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        error_rate,
    )
    return marked.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "array_join(matches.item_id, ',') AS items",
        "array_min(matches.edits) AS fewest_edits",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the held-out documents."""
    docs = load(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out()))
    return predict_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )
