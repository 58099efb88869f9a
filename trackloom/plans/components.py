"""Jobs that run principal component analysis (PCA) on the catalog's scaled audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.catalog import first_listings
from trackloom.operators.entities import flatten_lookup_audio_features
from trackloom.operators.keyed import last_per_key
from trackloom.operators.pca import PrincipalAxes
from trackloom.operators.sampling import sample_fraction
from trackloom.operators.scaling import Scaler, nullify_non_finite, fit_min_max
from trackloom.plans.features import prepare_model_inputs
from trackloom.schemas import AUDIO_FEATURES, DEFAULT_SEED, EMBEDDING_COMPONENTS
from trackloom.session import checkpoint, run_concurrently, resolve_output_folder
from trackloom.sources.responses import parse_lookups
from trackloom.sources.tables import load
from trackloom.sources.versions import write_table


def pca_project(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project every complete track onto all principal components."""
    features_df = prepare_model_inputs(spark, data_dir, output_dir).complete
    projected_df = PrincipalAxes.fit(features_df, AUDIO_FEATURES).project(
        features_df, "components"
    )
    return projected_df.select("unique_id", "src_pos", "components")


def explained_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each component's variance, explained variance ratio, cumulative ratio and loadings."""
    features_df = prepare_model_inputs(
        spark, data_dir, output_dir, numbered=False
    ).complete
    axes_df = (
        PrincipalAxes.fit(features_df, AUDIO_FEATURES)
        .to_frame(spark)
        .filter("fitted_rows >= 2")
    )
    return axes_df.select(
        "component", "variance", "ratio", "cumulative_ratio", "loadings"
    )


def pca_sample_fit(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit PCA on a random sample of the complete tracks."""
    features_df = prepare_model_inputs(
        spark, data_dir, output_dir, numbered=False
    ).complete
    sample_df = sample_fraction(features_df, "src_pos", fraction, seed)
    axes_df = (
        PrincipalAxes.fit(sample_df, AUDIO_FEATURES)
        .to_frame(spark)
        .filter("fitted_rows >= 2")
    )
    return axes_df.selectExpr(
        "component", "fitted_rows AS sample_rows", "ratio", "loadings"
    )


def embed_fetched_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project fetched tracks into the catalog's PCA space, using its saved scaler and principal axes."""
    _, fetched_df = project_catalog_and_fetched_tracks(spark, data_dir, output_dir)
    listings_df = first_listings(
        load(spark, data_dir, "track_catalog"), fetched_df.select("track_id")
    )
    joined_df = fetched_df.join(listings_df, "track_id", "left")
    return joined_df.selectExpr(
        "track_id", "listings IS NOT NULL AS in_catalog", "components"
    )


def project_catalog_and_fetched_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> list[DataFrame]:
    """Return the complete catalog rows and complete fetched tracks, with leading `components` from the same PCA fit."""
    model_dir = resolve_output_folder(spark, output_dir)
    lookup_features_df = flatten_lookup_audio_features(
        parse_lookups(load(spark, data_dir, "lookup_responses"), "audio_features")
    )
    catalog_df = prepare_model_inputs(
        spark, data_dir, output_dir, numbered=False
    ).complete

    def fit_and_save_scaler() -> Scaler:
        fitted_scaler = fit_min_max(
            load(spark, data_dir, "track_catalog"), AUDIO_FEATURES
        )
        return Scaler.from_frame(
            write_table(fitted_scaler.to_frame(spark), f"{model_dir}/audio_scaling")
        )

    def fit_and_save_axes() -> PrincipalAxes:
        fitted_axes = PrincipalAxes.fit(catalog_df, AUDIO_FEATURES)
        return PrincipalAxes.from_frame(
            write_table(fitted_axes.to_frame(spark), f"{model_dir}/principal_axes")
        )

    axes, scaler, fetched_df = run_concurrently(
        spark,
        fit_and_save_axes,
        fit_and_save_scaler,
        lambda: checkpoint(
            nullify_non_finite(
                last_per_key(lookup_features_df, ["track_id"], ["revision"]),
                AUDIO_FEATURES,
            )
        ),
    )
    scaled_df = scaler.transform(fetched_df.dropna(subset=list(AUDIO_FEATURES)))
    return [
        axes.project(tracks_df, "components", EMBEDDING_COMPONENTS)
        for tracks_df in (catalog_df, scaled_df)
    ]
