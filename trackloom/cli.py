"""The command line: `python -m trackloom <job> --data-dir ... [--output-dir ...]`.

A job's options are the parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from trackloom.plans import (
    autoencoders,
    catalog,
    charts,
    clustering,
    components,
    embeddings,
    exports,
    features,
    indexes,
    ingest,
    recommendations,
    responses,
    samples,
    search,
    serving,
    similarity,
)
from trackloom.session import build_session
from trackloom.sources.versions import write_table
from trackloom.streaming.charts import stream_trending_chart
from trackloom.streaming.recommendations import stream_recommendations
from trackloom.streaming.tracks import (
    stream_artist_worklist,
    stream_encode_features,
    stream_track_upserts,
)

JOBS: tuple[Callable[..., DataFrame], ...] = (
    catalog.load_catalog_csv,
    catalog.describe_catalog,
    catalog.describe_catalog_approx,
    catalog.catalog_page,
    catalog.search_artist,
    catalog.lookup_track,
    catalog.duplicate_tracks,
    features.prepare_features,
    features.standard_scale,
    features.one_hot_genres,
    features.seed_cosine_scores,
    features.topk_cosine,
    samples.sample_fraction,
    samples.sample_per_cluster,
    samples.sample_with_replacement,
    responses.flatten_playlist,
    responses.flatten_tracks,
    responses.flatten_artists,
    responses.flatten_audio_features,
    responses.quarantine_responses,
    responses.lookup_outcomes,
    responses.artist_worklist,
    responses.missing_tracks,
    responses.resume_request_batches,
    ingest.ingest_playlist,
    ingest.ingest_track_details,
    ingest.ingest_artist_details,
    ingest.ingest_audio_features,
    ingest.backfill_missing_tracks,
    ingest.resolve_catalog_artists,
    charts.read_stored_charts,
    charts.update_trending_chart,
    charts.chart_movement,
    charts.chart_history,
    charts.chart_new_entries,
    charts.trending_board,
    exports.export_tracks_csv,
    exports.export_chart_csv,
    exports.export_artist_first_tracks,
    exports.export_embeddings_csv,
    exports.export_json_payloads,
    exports.export_ingest_payloads,
    components.pca_project,
    components.explained_variance,
    components.pca_sample_fit,
    components.embed_fetched_tracks,
    clustering.kmeans_k_sweep,
    clustering.kmeans_refine,
    clustering.cluster_inertia,
    clustering.silhouette_squared,
    clustering.silhouette_per_cluster_sample,
    clustering.silhouette_uniform_draws,
    clustering.cluster_profile,
    clustering.pca_cluster_quality,
    clustering.latent_cluster_quality,
    autoencoders.autoencoder_train,
    autoencoders.weighted_autoencoder_train,
    autoencoders.ensemble_train,
    autoencoders.autoencoder_continue_training,
    autoencoders.autoencoder_encode,
    autoencoders.ensemble_encode,
    autoencoders.reconstruction_loss,
    embeddings.build_pca_embeddings,
    embeddings.build_latent_embeddings,
    embeddings.build_ensemble_embeddings,
    serving.serve_embeddings,
    serving.publish_embeddings,
    serving.append_catalog_delivery,
    serving.recommend_by_track_id,
    indexes.index_vectors,
    indexes.search_vectors,
    indexes.search_latent_codes,
    indexes.search_fetched_tracks,
    search.build_vector_index,
    search.search_stored_index,
    search.search_vector_index,
    search.cluster_candidates,
    search.knn_batch,
    search.knn_within_cluster,
    search.cluster_search_recall,
    search.knn_approximate,
    recommendations.recommend,
    recommendations.recommend_batch,
    recommendations.recommend_all_tracks,
    recommendations.recommend_playable,
    recommendations.recommend_for_playlist,
    recommendations.catalog_to_recommendations,
    similarity.cluster_top_similar,
    similarity.cluster_similar_pairs,
    similarity.similarity_job,
    stream_trending_chart,
    stream_track_upserts,
    stream_artist_worklist,
    stream_recommendations,
    stream_encode_features,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    spark = build_session(options["master"])
    result_df = options["function"](
        spark, **_build_job_arguments(options["function"], options)
    )
    if options["save"]:
        write_table(result_df, options["save"])
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="trackloom", description="Music catalog and recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="publish the result as Parquet instead of showing it",
        )
    return parser


def _get_parameters(func: Callable) -> list[tuple[str, type, Any]]:
    """Return the name, type and default of each parameter except `spark`. `int | None` is treated as `int`."""
    hints = get_type_hints(func)
    return [
        (name, (get_args(hints[name]) or [hints[name]])[0], parameter.default)
        for name, parameter in inspect.signature(func).parameters.items()
        if name != "spark"
    ]


def _is_option_group(param_type: Any) -> bool:
    """Return whether the type is a named tuple, whose fields become separate options."""
    return inspect.isclass(param_type) and issubclass(param_type, tuple)


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, param_type, default in _get_parameters(func):
        flag = "--" + name.replace("_", "-")
        if param_type == list[str]:
            parser.add_argument(flag, nargs="+", default=default)
        elif _is_option_group(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is inspect.Parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            parser.add_argument(
                flag, type=param_type, default=default, help="default: %(default)s"
            )


def _build_job_arguments(func: Callable, options: dict[str, Any]) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_job_arguments(param_type, options))
            if _is_option_group(param_type)
            else options[name]
        )
        for name, param_type, _ in _get_parameters(func)
    }
