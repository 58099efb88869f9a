"""Jobs that publish embeddings as a serving bundle, append to it, and generate recommendations from it.

Each vector is keyed by its listing's `src_pos`, which is stable as the catalog grows. The bundle's manifest
references the fitted model and the appended listings, so publishing the bundle commits all three atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trackloom.functions import vectors
from trackloom.operators.blocks import RowBlocks
from trackloom.operators.catalog import validate_delivery, resolve_seed_positions
from trackloom.operators.embedding_model import (
    BUNDLE_COLUMNS,
    EmbeddingModel,
    with_pca_embedding,
)
from trackloom.operators.encoding import Vocabulary
from trackloom.operators.joins import ROWS_PER_TASK, lookup_join
from trackloom.operators.keyed import top_per_key
from trackloom.operators.kmeans import fit_kmeans
from trackloom.operators.pca import PrincipalAxes
from trackloom.operators.recommendation import NEIGHBOURS, RECOMMENDATIONS, with_score
from trackloom.operators.scaling import fit_min_max
from trackloom.operators.search import repartition_by_cluster
from trackloom.plans.embeddings import CLUSTERS, complete_tracks
from trackloom.plans.features import prepare_model_inputs
from trackloom.plans.indexes import index_bundle, search_index
from trackloom.schemas import AUDIO_FEATURES, DEFAULT_SEED, TABLE_SCHEMAS
from trackloom.session import (
    checkpoint,
    run_concurrently,
    meanwhile,
    measured,
    resolve_output_folder,
    create_small_dataframe,
)
from trackloom.sources.catalog_csv import extract_catalog_rows, parse_catalog_lines
from trackloom.sources.tables import load
from trackloom.sources.text_lines import (
    read_lines,
    get_rejected_lines,
    nullify_valid_line_text,
)
from trackloom.sources.versions import publish, read_table, require_version, write_table


def serve_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build embeddings from the raw catalog and publish a full `track_vectors` snapshot to the output folder."""
    output = resolve_output_folder(spark, output_dir)
    catalog = load(spark, data_dir, "track_catalog")
    audio = vectors.columns(AUDIO_FEATURES)
    inputs, scaler, years = run_concurrently(
        spark,
        lambda: prepare_model_inputs(spark, data_dir, output_dir),
        lambda: fit_min_max(catalog, AUDIO_FEATURES),
        lambda: Vocabulary.fit(catalog, "year").listed(),
    )
    with complete_tracks(inputs, f"{output}/serving") as tracks, RowBlocks(
        tracks, "unique_id", audio, seed
    ) as blocks:
        axes = PrincipalAxes.fit_blocks(blocks, AUDIO_FEATURES)
        kmeans = fit_kmeans(blocks, [clusters], seed)[clusters]
    model_path = f"serving/fits/{uuid.uuid4().hex}"
    EmbeddingModel(scaler, years, axes, kmeans.means).write(
        spark, f"{output}/{model_path}"
    )
    bundle = with_pca_embedding(kmeans.assign(tracks, audio), axes).selectExpr(
        *BUNDLE_COLUMNS
    )
    return write_table(
        repartition_by_cluster(bundle),
        f"{output}/track_vectors",
        fit=model_path,
        added=[],
    )


def publish_embeddings(
    spark: SparkSession, embeddings_path: str, data_dir: str
) -> DataFrame:
    """Publish saved `build_pca_embeddings` output as `track_vectors` in `data_dir`, without a fitted model."""
    return write_table(
        read_table(spark, embeddings_path).selectExpr(*BUNDLE_COLUMNS),
        f"{data_dir}/track_vectors",
    )


def append_catalog_delivery(
    spark: SparkSession, input_pattern: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Embed new listings from CSV deliveries without refitting, and append them to the published bundle.

    `output_dir` must be the output folder of `serve_embeddings`. Accepted listings are logged to `added_listings`
    there; malformed lines and rejected rows are quarantined. `is_new` flags bundle rows added by any delivery.
    """
    return append_catalog_lines(
        read_lines(spark, input_pattern),
        data_dir,
        resolve_output_folder(spark, output_dir),
    )


def append_catalog_lines(lines: DataFrame, data_dir: str, output: str) -> DataFrame:
    """Run the `append_catalog_delivery` logic on a DataFrame in the format returned by `read_lines`."""
    spark = lines.sparkSession
    bundle = load(spark, output, "track_vectors")
    metadata = require_version(spark, f"{output}/track_vectors").notes
    if "fit" not in metadata:
        raise ValueError(
            f"the bundle in {output} has no fit; publish it with serve_embeddings"
        )
    model, parsed = run_concurrently(
        spark,
        lambda: EmbeddingModel.read(spark, f"{output}/{metadata['fit']}"),
        lambda: checkpoint(nullify_valid_line_text(parse_catalog_lines(lines))),
    )
    incoming = extract_catalog_rows(
        parsed, "struct(file_name, file_path, place) AS origin"
    )
    existing = load(spark, data_dir, "track_catalog").unionByName(
        read_appended_listings(spark, output)
    )
    validated = measured(validate_delivery(incoming, existing))
    if not len(model.centres):
        validated = validated.fillna({"reason": "empty_bundle"})
    run_concurrently(
        spark,
        lambda: write_table(
            get_rejected_lines(parsed), f"{output}/quarantine/catalog_lines"
        ),
        lambda: write_table(
            validated.filter("reason IS NOT NULL"), f"{output}/quarantine/listings"
        ),
    )
    accepted = validated.filter("reason IS NULL").select(existing.columns)
    if not accepted.isEmpty():
        version_path = publish(
            spark, accepted.write.format("parquet"), f"{output}/added_listings"
        )
        metadata["added"].append(version_path.removeprefix(f"{output}/"))
        bundle = write_table(
            bundle.union(repartition_by_cluster(model.embed(accepted))),
            f"{output}/track_vectors",
            **metadata,
        )
    new_flags = read_appended_listings(spark, output).selectExpr(
        "src_pos AS unique_id", "true AS is_new"
    )
    return bundle.join(new_flags, "unique_id", "left").fillna({"is_new": False})


def read_appended_listings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the catalog rows that deliveries have appended to the bundle published in `output_dir`."""
    paths = require_version(spark, f"{output_dir}/track_vectors").notes["added"]
    return spark.read.schema(TABLE_SCHEMAS["track_catalog"]).parquet(
        *(f"{output_dir}/{path}" for path in paths)
    )


def recommend_by_track_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    track_ids: list[str] | None = None,
) -> DataFrame:
    """Publish fresh embeddings and return the top ten recommendations per track id, with track and artist names.

    `track_ids` defaults to the ids in `recommend_requests`. An id whose listings were all dropped as duplicates
    resolves to the retained listing. Ids with no recommendations are written to a separate table with a reason.
    """
    output = resolve_output_folder(spark, output_dir)
    if track_ids is None:
        requests = load(spark, data_dir, "recommend_requests")
    else:
        requests = create_small_dataframe(
            spark, [(track_id,) for track_id in track_ids], "track_id string"
        )
    requested_ids = measured(requests.select("track_id").dropna().distinct())
    bundle = serve_embeddings(spark, data_dir, output).select("unique_id", "embedding")
    # `serve_embeddings` has just refreshed the feature table in the output folder.
    features = read_table(spark, f"{output}/features")
    details = features.selectExpr("src_pos AS unique_id", "track_id", "popularity")
    index_path = f"{output}/serving/fresh_index"
    with meanwhile(spark, lambda: index_bundle(bundle, index_path, details=details)):
        seeds = resolve_seed_positions(
            requested_ids, load(spark, data_dir, "track_catalog"), features
        )
        seeds = measured(seeds.toDF("query_track_id", "query_id"))
    queries = bundle.withColumnRenamed("unique_id", "query_id").join(
        seeds, "query_id", "left_semi"
    )
    hits = with_score(search_index(queries, index_path))

    candidates = lookup_join(
        seeds, hits.drop("rank"), "query_id", rows_per_task=ROWS_PER_TASK // NEIGHBOURS
    )
    candidates = candidates.filter(
        "unique_id != query_id AND track_id IS DISTINCT FROM query_track_id"
    )
    top_candidates = measured(
        top_per_key(
            candidates, ["query_track_id"], ["score", "unique_id"], RECOMMENDATIONS
        )
    )
    name_lookup = features.selectExpr(
        "src_pos AS unique_id", "track_name", "artist_name"
    )
    output_columns = (
        "track_id",
        "track_name",
        "artist_name",
        "distance",
        "popularity",
        "score",
    )
    recommendations = lookup_join(top_candidates, name_lookup, "unique_id").selectExpr(
        "query_track_id",
        "query_id AS seed_src_pos",
        "rank",
        "unique_id AS src_pos",
        *output_columns,
    )
    resolved = requested_ids.toDF("query_track_id").join(
        seeds, "query_track_id", "left"
    )
    unmatched = resolved.join(top_candidates, "query_track_id", "left_anti")
    reason = "if(query_id IS NULL, 'unknown_track', 'incomplete_or_alone') AS reason"
    write_table(
        unmatched.selectExpr("query_track_id", reason), f"{output}/unanswered_track_ids"
    )
    return write_table(recommendations, f"{output}/track_id_recommendations")
