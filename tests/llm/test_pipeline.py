"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from tests.llm.test_packing import assert_contiguous_offsets, reference_token_chunks
from tests.llm.test_toxicity import generate_comment
from trackloom.llm import queries
from trackloom.session import create_small_dataframe
from trackloom.sources.versions import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    passage = generate_text(1, 55)
    benchmark_text = generate_text(2, 25)
    clean = [(n, generate_comment(n, False)) for n in range(200)] + [
        (300, generate_text(3, 20_000)),
        *EDGE_CASE_ROWS[:-1],
    ]
    toxic = [(n, generate_comment(n, True)) for n in range(200, 260)]
    duplicates = [(400, clean[0][1]), (401, f"{clean[1][1]} too"), EDGE_CASE_ROWS[-1]]
    with_passage = [
        (500, f"{generate_text(4, 60)}:{passage}"),
        (501, f"{passage};{generate_text(5, 60)}"),
    ]
    without_passage = [
        (doc_id, text.replace(passage, "")) for doc_id, text in with_passage
    ]
    contaminated = [
        (600, f"{generate_text(6, 60)} {benchmark_text}"),
        (601, f"{benchmark_text} {generate_text(7, 60)}"),
    ]
    docs = make_documents_df(
        spark, clean + toxic + duplicates + with_passage + contaminated
    ).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, rows in {
        "labels": [(n, int(n >= 200)) for n in range(260)],
        "benchmark": [(1, benchmark_text)],
    }.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    expected = [
        duplicates + with_passage + contaminated,
        with_passage + contaminated,
        without_passage + contaminated,
        without_passage,
    ]
    for (name, _), remaining_rows in zip(
        corpus_pipeline.STAGES, expected, strict=False
    ):
        stage_df = read_table(spark, f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == docs.dtypes
        assert to_multiset(
            stage_df.filter("n_chars <=> length(text)")
            .select("doc_id", "text")
            .collect()
        ) == to_multiset(clean + remaining_rows)
    assert to_multiset(row[:5] for row in packed) == to_multiset(
        reference_token_chunks(clean + without_passage, 4096)
    )
    assert_contiguous_offsets(packed, 4096)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.archive_pages,
        queries.pack_documents,
        queries.shard_documents,
        queries.deduplicate_embeddings,
        queries.rate_toxicity,
        queries.remove_repeated_passages,
        queries.scan_licenses,
        queries.find_benchmark_leaks,
        queries.identify_languages,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
