"""Streaming job that incrementally updates the chart table.

The result of applying a playlist's snapshots in time order depends only on the latest two: tracks in either
get their rank movement between the two, and every other previously ranked track has left the chart. The job
therefore stores two snapshots per playlist as state and handles late snapshots without replaying history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.functions.movement import LABEL_STYLES
from trackloom.operators import charts
from trackloom.operators.joins import filter_by_keys
from trackloom.operators.keyed import last_per_key, top_per_key
from trackloom.plans.stores import open_chart_table
from trackloom.session import checkpoint
from trackloom.sources.keyed_table import REVISION_TYPE, KeyedTable
from trackloom.sources.responses import ID_ONLY_SCHEMA, parse_playlists
from trackloom.sources.tables import compute_file_fingerprint, load
from trackloom.sources.versions import reuse_or_write
from trackloom.streaming.landing import (
    AVAILABLE_NOW,
    TriggerSettings,
    read_landing_stream,
    run_stream,
)

_RECENT_SCHEMA = f"playlist_id string, snapshots array<struct<revision: {REVISION_TYPE}, ranks: map<string, int>>>"


def stream_trending_chart(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update the chart table from playlist snapshots, which may arrive out of order."""
    chart_table = open_chart_table(spark, data_dir, output_dir)
    state_table = KeyedTable.from_nothing(
        spark,
        f"{output_dir}/recent_snapshots",
        ["playlist_id"],
        _RECENT_SCHEMA,
        ordered=True,
    )
    initial_snapshots = charts.chart_rows_to_snapshots(chart_table.initial).orderBy(
        "playlist_id"
    )
    fingerprint = compute_file_fingerprint(load(spark, data_dir, "stored_charts"))
    stored_snapshots = reuse_or_write(
        spark,
        f"{output_dir}/serving/stored_charts",
        fingerprint,
        lambda: initial_snapshots,
    )
    snapshots = charts.extract_snapshots(
        parse_playlists(
            read_landing_stream(spark, landing_dir, "playlist_responses", pace),
            ID_ONLY_SCHEMA,
        )
    )
    run_stream(
        snapshots,
        lambda batch_df, _: apply_snapshots(
            batch_df, stored_snapshots, state_table, chart_table
        ),
        output_dir,
        "charts",
        pace,
    )
    return chart_table.read()


def apply_snapshots(
    batch_df: DataFrame,
    stored_snapshots: DataFrame,
    state_table: KeyedTable,
    chart_table: KeyedTable,
) -> None:
    """Merge a micro-batch of snapshots into the chart table. Idempotent under full or partial replay.

    `stored_snapshots` is treated as each playlist's oldest snapshot.
    """
    new_snapshots = checkpoint(batch_df)
    existing_snapshots = stored_snapshots.unionByName(
        state_table.read().selectExpr("playlist_id", "inline(snapshots)")
    )
    known_snapshots = filter_by_keys(
        existing_snapshots, new_snapshots, "playlist_id"
    ).unionByName(new_snapshots)
    latest_snapshots = top_per_key(
        known_snapshots.dropDuplicates(["playlist_id", "revision"]),
        ["playlist_id"],
        ["revision DESC"],
        2,
    )
    latest_expr, previous_expr = (
        f"any_value(struct(revision, ranks)) FILTER (WHERE rank = {rank})"
        for rank in (1, 2)
    )
    snapshot_pairs = checkpoint(
        latest_snapshots.groupBy("playlist_id").agg(
            F.expr(
                f"array_compact(array({latest_expr}, {previous_expr})) AS snapshots"
            ),
            F.expr("max(revision) AS revision"),
        )
    )
    movements = charts.compare_charts(
        snapshot_pairs.selectExpr(
            "*",
            "snapshots[0].ranks AS ranks",
            "get(snapshots, 1).ranks AS previous_ranks",
        )
    )
    # Mark every track in a known snapshot as having left the chart. A movement row, if any, takes precedence.
    chart_exits = known_snapshots.select(
        "playlist_id",
        "revision",
        F.explode(F.map_keys("ranks")).alias("track_id"),
        F.lit(LABEL_STYLES["numeric"].left).alias("status"),
    )
    updates = movements.unionByName(chart_exits, allowMissingColumns=True)
    chart_table.upsert(
        last_per_key(updates, chart_table.keys, ["revision", "isnotnull(track_rank)"])
    )
    state_table.upsert(snapshot_pairs)
