"""Jobs that load, profile and search the raw catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloom.operators.catalog import (
    duplicate_listings,
    first_listings,
    filter_by_artist,
)
from trackloom.operators.ordering import paginate
from trackloom.operators.summaries import describe, describe_approx
from trackloom.schemas import AUDIO_FEATURES
from trackloom.session import checkpoint, meanwhile, resolve_output_folder
from trackloom.sources.catalog_csv import extract_catalog_rows, parse_catalog_lines
from trackloom.sources.tables import load
from trackloom.sources.text_lines import (
    read_lines,
    get_rejected_lines,
    nullify_valid_line_text,
)
from trackloom.sources.versions import write_table

NUMERIC_COLUMNS = ("popularity", "year", *AUDIO_FEATURES)


def load_catalog_csv(
    spark: SparkSession, input_pattern: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest catalog CSV files, quarantine invalid lines and write the typed table."""
    return store_catalog_lines(
        read_lines(spark, input_pattern), resolve_output_folder(spark, output_dir)
    )


def store_catalog_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse the output of `read_lines`, quarantine invalid lines and write the catalog table."""
    spark = lines_df.sparkSession
    parsed_df = checkpoint(nullify_valid_line_text(parse_catalog_lines(lines_df)))
    with meanwhile(
        spark,
        lambda: write_table(
            get_rejected_lines(parsed_df), f"{output_dir}/quarantine/catalog_lines"
        ),
    ):
        return write_table(
            extract_catalog_rows(parsed_df), f"{output_dir}/track_catalog"
        )


def describe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the raw catalog, with exact quartiles."""
    return describe(load(spark, data_dir, "track_catalog"), NUMERIC_COLUMNS)


def describe_catalog_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw catalog in one scan, with approximate quartiles."""
    return describe_approx(load(spark, data_dir, "track_catalog"), NUMERIC_COLUMNS)


def catalog_page(
    spark: SparkSession, data_dir: str, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Number the listings in file order and paginate with `offset` and `limit`. Return all rows by default."""
    listings_df = load(spark, data_dir, "track_catalog").select(
        "src_pos", "artist_name", "track_name", "track_id"
    )
    return paginate(listings_df, ["src_pos"], limit, offset)


def search_artist(
    spark: SparkSession, data_dir: str, pattern: str = "zév(or|im)"
) -> DataFrame:
    """Find the listings whose artist name matches a case-insensitive regular expression."""
    matches_df = filter_by_artist(load(spark, data_dir, "track_catalog"), pattern)
    return matches_df.selectExpr(
        "src_pos",
        "artist_name",
        "track_name",
        "track_id",
        "popularity",
        "year",
        "genre",
    )


def lookup_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first listing for each requested track id. Unmatched ids are returned with `listings` set to 0."""
    requested_ids_df = (
        load(spark, data_dir, "recommend_requests")
        .select("track_id")
        .dropna()
        .distinct()
    )
    detail_columns = ("artist_name", "track_name", "genre", "popularity")
    matches_df = first_listings(
        load(spark, data_dir, "track_catalog"), requested_ids_df, detail_columns
    )
    return requested_ids_df.join(matches_df, "track_id", "left").fillna({"listings": 0})


def duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate listing to the one retained by deduplication, so that ids can be redirected."""
    return duplicate_listings(load(spark, data_dir, "track_catalog"))
