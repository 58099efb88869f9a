"""Build the feature table shared by all models."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackloom.operators.catalog import distinct_recordings
from trackloom.operators.encoding import Vocabulary
from trackloom.operators.ordering import with_position
from trackloom.operators.scaling import (
    ScaleParams,
    Scaler,
    nullify_non_finite,
    fit_min_max,
    fit_standard,
)
from trackloom.schemas import AUDIO_FEATURES, SCALED_COLUMNS
from trackloom.session import checkpoint, run_concurrently

FEATURE_TABLE_COLUMNS = (
    "unique_id",
    "src_pos",
    "artist_name",
    "track_name",
    "track_id",
    *SCALED_COLUMNS,
    "genre",
)

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in SCALED_COLUMNS)


class ModelInputs(NamedTuple):
    """Recordings split by whether all of their scaled columns are non-null."""

    complete: DataFrame
    incomplete: DataFrame

    @classmethod
    def of_table(cls, features_df: DataFrame) -> ModelInputs:
        """Build the same rows and columns as `build_model_inputs` from a stored feature table."""
        inputs_df = features_df.drop("artist_name", "track_name", "track_id")
        return cls(
            filter_complete_rows(inputs_df), inputs_df.filter(f"NOT ({_IS_COMPLETE})")
        )


def compute_feature_table(catalog_df: DataFrame) -> DataFrame:
    """Deduplicate to each recording's first listing, assign sequential ids and scale the features to [0, 1].

    Years are ordinal-encoded, which removes the gaps between them.
    Only source positions are sorted. The result is a join with the catalog and is best read only once.
    """
    pos_df = distinct_recordings(catalog_df).select("src_pos")
    ids_df, year_vocab, scaler = _deduplicate_and_fit(
        catalog_df, lambda: with_position(pos_df, ["src_pos"], "unique_id")
    )
    listings_df = year_vocab.encode(catalog_df, "year_encoded").join(ids_df, "src_pos")
    return scaler.transform(
        nullify_non_finite(
            listings_df.selectExpr(*FEATURE_TABLE_COLUMNS), AUDIO_FEATURES
        )
    )


def build_model_inputs(catalog_df: DataFrame, add_id: bool = True) -> ModelInputs:
    """Build the feature table without names or track ids, checkpointed for models that scan it repeatedly.

    Disabling `add_id` omits `unique_id` and avoids a sort. `src_pos` then identifies the rows, in the same order.
    """
    recordings_df = distinct_recordings(catalog_df).drop("group_size")
    deduped_df, year_vocab, scaler = _deduplicate_and_fit(
        catalog_df,
        lambda: (
            with_position(recordings_df, ["src_pos"], "unique_id")
            if add_id
            else checkpoint(recordings_df)
        ),
    )
    encoded_df = year_vocab.encode(deduped_df, "year_encoded")
    return ModelInputs(
        *map(scaler.transform, ModelInputs.of_table(encoded_df.drop("year")))
    )


def _deduplicate_and_fit(
    catalog_df: DataFrame, deduplicate: Callable[[], DataFrame]
) -> tuple[DataFrame, Vocabulary, Scaler]:
    """Fit the year vocabulary and min-max scaler concurrently with deduplication, as duplicates affect neither."""
    deduped_df, year_vocab, scaler = run_concurrently(
        catalog_df.sparkSession,
        deduplicate,
        lambda: Vocabulary.fit(catalog_df, "year"),
        lambda: fit_min_max(catalog_df, ("popularity", *AUDIO_FEATURES)),
    )
    return (
        deduped_df,
        year_vocab,
        Scaler(
            {
                **scaler.scales,
                "year_encoded": ScaleParams(0, max(year_vocab.size - 1, 0)),
            }
        ),
    )


def filter_complete_rows(features_df: DataFrame) -> DataFrame:
    """Keep rows with no nulls in the scaled columns, as the models require."""
    return features_df.filter(_IS_COMPLETE)


def standardise(catalog_df: DataFrame) -> DataFrame:
    """Return z-scores of each recording's attributes and features, plus its zero-based year code and musical key."""
    recordings_df, year_vocab = run_concurrently(
        catalog_df.sparkSession,
        lambda: checkpoint(distinct_recordings(catalog_df).drop("genre", "group_size")),
        lambda: Vocabulary.fit(catalog_df, "year"),
    )
    # The catalog stores an unknown key as -1, so adding one makes every key non-negative.
    encoded_df = year_vocab.encode(recordings_df, "year_encoded").selectExpr(
        "src_pos",
        "bigint(key) + 1 AS shifted_key",
        "year_encoded AS year_code",
        *SCALED_COLUMNS,
    )
    return fit_standard(encoded_df, SCALED_COLUMNS).transform(encoded_df)
