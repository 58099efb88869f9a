"""Labels for a track's rank change between two charts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class MovementLabels(NamedTuple):
    """Labels for an increased rank number, a decreased rank number, and a track that left the chart."""

    grew: str
    shrank: str
    left: str


# "numeric" follows the rank number and is what the chart table stores: from 1 to 5 is "up".
# "chart" follows the usual music chart convention: from 1 to 5 is "down".
LABEL_STYLES = {
    "numeric": MovementLabels(grew="up", shrank="down", left="new"),
    "chart": MovementLabels(grew="down", shrank="up", left="dropped"),
}


def movement_label(
    rank: Column, previous_rank: Column, is_first_chart: Column, style: str
) -> Column:
    """Label a rank change using one of `LABEL_STYLES`. New entries are "new"; all first-chart rows are "still"."""
    if style not in LABEL_STYLES:
        raise ValueError(f"style must be one of {sorted(LABEL_STYLES)}, not {style!r}")
    labels = LABEL_STYLES[style]
    return (
        F.when(is_first_chart | (rank == previous_rank), "still")
        .when(rank > previous_rank, labels.grew)
        .when(rank < previous_rank, labels.shrank)
        .when(rank.isNull(), labels.left)
        .otherwise("new")
    )
