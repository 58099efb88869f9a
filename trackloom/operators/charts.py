"""Compute rank changes between chart snapshots.

A snapshot is a playlist response with at least one track. Its chart is stored in a single row, as a `ranks` map
from track id to best rank, so two charts can be compared without shuffling their tracks. A chart is never larger
than its source document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.functions.movement import movement_label
from trackloom.operators.keyed import first_per_key, last_per_key
from trackloom.operators.ordering import with_previous
from trackloom.schemas import CHART_COLUMNS

SNAPSHOT_ORDER = ("fetched_at", "response_id")


def extract_snapshots(responses: DataFrame) -> DataFrame:
    """Return `(playlist_id, revision, ranks)` for each parsed playlist response with at least one track."""
    valid_responses = responses.filter("reason IS NULL").selectExpr(
        "*", "entries.id AS ids"
    )
    return valid_responses.selectExpr(
        "playlist_id",
        "struct(fetched_at, 0 AS source, response_id, 0 AS position) AS revision",
        """map_from_entries(transform(
            array_distinct(array_compact(ids)), id -> struct(id, int(array_position(ids, id))))) AS ranks""",
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return each playlist's latest parsed response with at least one track."""
    valid_responses = responses.filter("reason IS NULL").select(
        "playlist_id", *SNAPSHOT_ORDER, "entries"
    )
    return last_per_key(valid_responses, ["playlist_id"], SNAPSHOT_ORDER)


def chart_rows_to_snapshots(chart_rows: DataFrame) -> DataFrame:
    """Aggregate the ranked rows of a chart table into one `(playlist_id, revision, ranks)` row per playlist."""
    return (
        chart_rows.filter("track_rank IS NOT NULL")
        .groupBy("playlist_id")
        .agg(
            F.expr("max(revision) AS revision"),
            F.expr(
                "map_from_entries(collect_list(struct(track_id, track_rank))) AS ranks"
            ),
        )
    )


def compare_charts(snapshot_pairs: DataFrame) -> DataFrame:
    """Return one row per track in `ranks` or `previous_ranks`. The latter is null if there is no earlier chart.

    Each rank change gets two labels: `status` in the numeric style, and `movement` in the chart style.
    """
    merged_ranks_expr = """map_zip_with(ranks, coalesce(previous_ranks, CAST(map() AS map<string, int>)),
        (track_id, track_rank, previous_rank) -> struct(track_rank, previous_rank))"""
    rank_changes = snapshot_pairs.selectExpr(
        "playlist_id",
        "revision",
        "previous_ranks IS NULL AS is_first_chart",
        f"explode({merged_ranks_expr}) AS (track_id, move)",
    ).selectExpr("* EXCEPT (move)", "move.*")

    def build_label(style: str) -> Column:
        return movement_label(
            F.col("track_rank"), F.col("previous_rank"), F.col("is_first_chart"), style
        )

    return rank_changes.withColumns(
        {"status": build_label("numeric"), "movement": build_label("chart")}
    ).drop("is_first_chart")


def compute_latest_rank_changes(
    snapshots: DataFrame, chart_rows: DataFrame
) -> DataFrame:
    """Compare each playlist's latest snapshot with a chart table, unless the table has that revision or a newer one."""
    stored = chart_rows_to_snapshots(chart_rows).selectExpr(
        "playlist_id", "revision AS seen", "ranks AS previous_ranks"
    )
    latest = last_per_key(snapshots, ["playlist_id"], ["revision"])
    return compare_charts(
        latest.join(stored, "playlist_id", "left").filter(
            "seen IS NULL OR revision > seen"
        )
    )


def compute_rank_change_history(snapshots: DataFrame) -> DataFrame:
    """Compare every snapshot with the previous snapshot of the same playlist."""
    deduplicated = snapshots.dropDuplicates(["revision"])
    return compare_charts(
        with_previous(
            deduplicated, "playlist_id", ["revision"], "ranks", "previous_ranks"
        )
    )


def find_new_entries(chart_tracks: DataFrame, chart_rows: DataFrame) -> DataFrame:
    """Return the best-ranked entry of each track that has no rank in the chart table.

    `is_return` flags re-entries: tracks stored in the table from an earlier chart of the same playlist.
    """
    join_keys = ["playlist_id", "track_id"]
    stored = chart_rows.select(*CHART_COLUMNS).selectExpr(
        *join_keys, "track_rank IS NULL AS had_left"
    )
    entries = first_per_key(chart_tracks, join_keys, ["track_rank"]).join(
        stored, join_keys, "left"
    )
    return entries.filter("had_left IS NOT FALSE").selectExpr(
        "* EXCEPT (had_left)", "had_left IS TRUE AS is_return"
    )
