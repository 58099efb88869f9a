"""Jobs that export tables as CSV files and JSON payloads for downstream systems."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators import charts, entities
from trackloom.operators.catalog import first_track_per_artist
from trackloom.operators.keyed import last_per_key
from trackloom.operators.search import filter_valid_vectors
from trackloom.plans.charts import load_latest_chart_tracks, read_stored_charts
from trackloom.schemas import (
    ARTIST_COLUMNS,
    CHART_COLUMNS,
    EMBEDDING_COMPONENTS,
    TRACK_COLUMNS,
)
from trackloom.session import checkpoint, run_concurrently, resolve_output_folder
from trackloom.sources.csv_files import write_csv
from trackloom.sources.keyed_table import with_null_revision
from trackloom.sources.payloads import (
    PAYLOAD_ROWS,
    to_grouped_payloads,
    to_keyed_payloads,
    to_payloads,
    write_payloads,
)
from trackloom.sources.responses import parse_lookups, parse_playlists
from trackloom.sources.tables import load


def export_tracks_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the track table to CSV and return the data read back from it."""
    return write_csv(
        load(spark, data_dir, "stored_tracks"),
        f"{resolve_output_folder(spark, output_dir)}/tracks_csv",
    )


def export_chart_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each playlist's latest chart to CSV with track and artist names, and return the data read back."""
    chart = load_latest_chart_tracks(spark, data_dir).selectExpr(
        "playlist_id",
        "track_rank",
        "track_id",
        "track_name",
        "track_release_year AS release_year",
        "artist_id",
        "artist_name",
        "track_popularity AS popularity",
        "track_preview_url AS preview_url",
    )
    return write_csv(
        checkpoint(chart), f"{resolve_output_folder(spark, output_dir)}/charts_csv"
    )


def export_artist_first_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one track id per artist name to CSV, for use in looking up artist ids."""
    first_tracks = checkpoint(
        first_track_per_artist(load(spark, data_dir, "track_catalog"))
    )
    write_csv(
        first_tracks.select("track_id"),
        f"{resolve_output_folder(spark, output_dir)}/artist_first_tracks_csv",
    )
    return first_tracks


def export_embeddings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cluster_last: bool = False,
) -> DataFrame:
    """Write the valid embeddings to flat CSV at full precision and return the data read back."""
    flattened = flatten_embeddings(
        filter_valid_vectors(load(spark, data_dir, "track_vectors")), cluster_last
    )
    return write_csv(
        flattened, f"{resolve_output_folder(spark, output_dir)}/embeddings_csv"
    )


def export_json_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "stored_tracks",
    batch_size: int = PAYLOAD_ROWS,
) -> DataFrame:
    """Write `table` as upsert payloads for a remote database, using its first column as the key."""
    df = load(spark, data_dir, table)
    payloads = checkpoint(to_payloads(df, df.columns[0], batch_size))
    write_payloads(
        payloads, f"{resolve_output_folder(spark, output_dir)}/payloads/{table}"
    )
    return payloads


def export_ingest_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a collector run as upsert payloads for syncing a remote database.

    Tracks and artists are deduplicated to the latest update per key and batched. Each new chart is one payload,
    which includes the tracks that dropped off the chart.
    """
    output = resolve_output_folder(spark, output_dir)
    responses = load(spark, data_dir, "lookup_responses")
    playlists = checkpoint(parse_playlists(load(spark, data_dir, "playlist_responses")))
    fetched_tracks = entities.filter_playable(
        entities.flatten_lookup_tracks(parse_lookups(responses, "tracks"))
    )
    tracks = entities.flatten_playlist_tracks(playlists).unionByName(
        fetched_tracks, allowMissingColumns=True
    )
    rank_changes = charts.compute_latest_rank_changes(
        charts.extract_snapshots(playlists),
        with_null_revision(read_stored_charts(spark, data_dir)),
    )

    def build_upsert_payloads(
        updates: DataFrame, key: str, *value_columns: str
    ) -> DataFrame:
        latest = last_per_key(
            updates.select(key, *value_columns, "revision"), [key], ["revision"]
        ).drop("revision")
        return to_keyed_payloads(latest, key).selectExpr(
            "batch_no", "string(NULL) AS playlist_id", "ids", "payload"
        )

    builders = {
        "tracks": lambda: build_upsert_payloads(tracks, *TRACK_COLUMNS),
        "artists": lambda: build_upsert_payloads(
            entities.flatten_lookup_artists(parse_lookups(responses, "artists")),
            *ARTIST_COLUMNS,
        ),
        "trending": lambda: to_grouped_payloads(
            rank_changes.select(*CHART_COLUMNS), "playlist_id", "track_id"
        ),
    }

    def export_endpoint(endpoint: str) -> DataFrame:
        payloads = checkpoint(builders[endpoint]())
        write_payloads(payloads, f"{output}/payloads/{endpoint}")
        return payloads.select(F.lit(endpoint).alias("endpoint"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(export_endpoint, endpoint) for endpoint in builders)
        ),
    )


def flatten_embeddings(embeddings: DataFrame, cluster_last: bool = False) -> DataFrame:
    """Flatten embeddings to one column per dimension. `cluster_last` gives the layout the similarity job expects."""
    column_names = [
        *(f"feature_{index}" for index in range(EMBEDDING_COMPONENTS)),
        "year_encoded",
    ]
    value_exprs = [
        f"embedding[{index}] AS {name}" for index, name in enumerate(column_names)
    ]
    return embeddings.selectExpr(
        "unique_id",
        *([*value_exprs, "cluster"] if cluster_last else ["cluster", *value_exprs]),
    )
