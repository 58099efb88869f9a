"""Jobs that build the feature table, encode the catalog and compute cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.operators.encoding import Vocabulary
from trackloom.operators.features import (
    ModelInputs,
    compute_feature_table,
    build_model_inputs,
    standardise,
)
from trackloom.operators.search import get_top_k, find_seed
from trackloom.schemas import AUDIO_FEATURES, SCALED_COLUMNS
from trackloom.session import resolve_output_folder
from trackloom.sources.tables import compute_file_fingerprint, load, load_validated
from trackloom.sources.versions import reuse_or_write, write_table


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw catalog, assign sequential ids, scale the features and write the feature table.

    An existing table in `output_dir` is reused if it was built from the same catalog files.
    """
    catalog = load_validated(spark, data_dir, "track_catalog")
    path = f"{resolve_output_folder(spark, output_dir)}/features"
    if output_dir is None:
        return write_table(compute_feature_table(catalog), path)
    return reuse_or_write(
        spark,
        path,
        compute_file_fingerprint(catalog),
        lambda: compute_feature_table(catalog),
    )


def prepare_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None, numbered: bool = True
) -> ModelInputs:
    """Return the model input rows. Jobs with the same `output_dir` share the feature table stored there.

    Without an `output_dir` the table cannot be shared, so only the columns that models need are computed.
    """
    if output_dir is None:
        return build_model_inputs(load(spark, data_dir, "track_catalog"), numbered)
    return ModelInputs.of_table(prepare_features(spark, data_dir, output_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the deduplicated catalog's popularity, encoded year and audio features."""
    return standardise(load(spark, data_dir, "track_catalog"))


def one_hot_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each listing's genre and write the vocabulary."""
    listings = load(spark, data_dir, "track_catalog").select("src_pos", "genre")
    vocabulary = Vocabulary.fit(listings, "genre")
    write_table(
        vocabulary.to_frame(spark), f"{resolve_output_folder(spark, output_dir)}/genres"
    )
    return vocabulary.one_hot(listings, "genre_index", "one_hot")


def seed_cosine_scores(
    spark: SparkSession,
    data_dir: str,
    seed_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each track's cosine similarity to a seed, on audio features alone and with popularity and genre."""
    catalog = load(spark, data_dir, "track_catalog")
    tracks = prepare_model_inputs(spark, data_dir, output_dir).complete
    seed = _get_seed_values(tracks, seed_id)
    audio_vector = vectors.columns(AUDIO_FEATURES)
    seed_audio_vector = vectors.constants(seed[name] for name in AUDIO_FEATURES)
    # For similarity to the seed, the one-hot genre reduces to two dimensions: the seed's genre and any other genre.
    tracks = tracks.withColumn(
        "same_genre", F.coalesce(F.col("genre") == F.lit(seed["genre"]), F.lit(False))
    )
    metadata_vector = [
        "popularity",
        "double(same_genre)",
        "double(genre IS NOT NULL AND NOT same_genre)",
    ]
    seed_metadata_vector = vectors.constants(
        [seed["popularity"], seed["genre"] is not None, 0]
    )
    scores = tracks.selectExpr(
        "src_pos",
        "unique_id",
        f"{vectors.cosine(audio_vector, seed_audio_vector)} AS feature_cosine",
        f"{vectors.cosine(audio_vector + metadata_vector, seed_audio_vector + seed_metadata_vector)} AS genre_cosine",
    )
    return scores.join(catalog, "src_pos").select(
        "unique_id", "track_id", "feature_cosine", "genre_cosine"
    )


def topk_cosine(
    spark: SparkSession,
    data_dir: str,
    seed_id: int | None = None,
    k: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top k tracks by cosine similarity to a seed on all scaled features, including the seed itself."""
    catalog = load(spark, data_dir, "track_catalog")
    tracks = prepare_model_inputs(spark, data_dir, output_dir).complete
    seed = _get_seed_values(tracks, seed_id)
    cosine = vectors.cosine(
        vectors.columns(SCALED_COLUMNS),
        vectors.constants(seed[name] for name in SCALED_COLUMNS),
    )
    scored = tracks.selectExpr("src_pos", "unique_id", f"{cosine} AS similarity")
    top_k = get_top_k(scored, ["-similarity", "unique_id"], k).join(catalog, "src_pos")
    return top_k.select(
        "rank", "unique_id", "track_id", "track_name", "artist_name", "similarity"
    )


def _get_seed_values(tracks: DataFrame, seed_id: int | None) -> dict:
    """Return the seed row as a dict. Falls back to zeros for empty input, where there is nothing to score."""
    seed = find_seed(tracks, seed_id)
    return (
        seed.asDict() if seed else {"genre": None, **dict.fromkeys(SCALED_COLUMNS, 0.0)}
    )
