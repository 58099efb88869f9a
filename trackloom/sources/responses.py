"""Parse raw JSON responses from the catalog service with explicit schemas.

A parsed response has `entries`, its array of documents, and `reason`, the rejection reason, which is null
if the response yields data. The `body` is retained only for rejected responses, for the quarantine table.
"""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloom.operators.evaluation import (
    with_columns_evaluated_once,
    repartition_small_input,
)
from trackloom.operators.keyed import first_per_key

TRACK_SCHEMA = """struct<
    id: string, name: string, preview_url: string, popularity: int, external_urls: struct<web: string>,
    artists: array<struct<id: string, name: string>>,
    album: struct<images: array<struct<url: string>>, release_date: string>>"""
ARTIST_SCHEMA = """struct<
    id: string, name: string, popularity: int, followers: struct<total: bigint>,
    images: array<struct<url: string>>, external_urls: struct<web: string>>"""
FEATURES_SCHEMA = """struct<
    id: string, danceability: double, energy: double, key: int, loudness: double, mode: int,
    speechiness: double, acousticness: double, instrumentalness: double, liveness: double, valence: double,
    tempo: double, time_signature: int, duration_ms: bigint>"""

# Pruned schemas for jobs that need only a few fields. The parser skips the rest.
ID_ONLY_SCHEMA = "struct<id: string>"
TRACK_CREDITS_SCHEMA = """struct<
    id: string, name: string, preview_url: string, artists: array<struct<id: string, name: string>>>"""

ENDPOINT_ENTRY_SCHEMAS = {
    "tracks": TRACK_SCHEMA,
    "artists": ARTIST_SCHEMA,
    "audio_features": FEATURES_SCHEMA,
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def _parse_json_array(document_schema: str, *path: str) -> Column:
    """Parse the array at `path` in `body` into a struct with one field, `entries`. Return null for invalid JSON.

    `from_json` ignores text after the first value and cannot distinguish malformed JSON from a schema mismatch.
    The body is therefore wrapped as the first entry of a map, followed by a sentinel entry. Both keys are derived
    from the body's hash, and the parsed map must have exactly those keys. The parser also recovers from some
    errors; only then is the body reparsed as a syntax check. It must parse both as an object field's value and
    as the contents of an array, which is true only of a single JSON value.
    """
    body = F.col("body")

    def concat(*parts: str | Column) -> Column:
        return F.concat(*map(F.lit, parts))

    def parse_body(body_hash: Column) -> Column:
        def parses_to_marker(json_prefix: Column) -> Column:
            return (
                F.from_json(
                    concat(json_prefix, ',"marker":"', body_hash, '"}'),
                    "marker string",
                    _STRICT_JSON_OPTIONS,
                ).marker
                == body_hash
            )

        def extract_entries(wrapper: Column) -> Column:
            has_expected_keys = F.map_keys(wrapper["document"]) == F.array(
                concat("<", body_hash), concat(">", body_hash)
            )
            is_single_value = F.forall(
                F.array(concat('{"skipped":', body), concat('{"skipped":[', body, "]")),
                parses_to_marker,
            )
            entries = reduce(getitem, path, F.get(F.map_values(wrapper["document"]), 0))
            return F.when(
                F.nvl2(wrapper["faulty"], is_single_value, has_expected_keys),
                F.struct(entries.alias("entries")),
            )

        wrapped = concat(
            '{"document":{"<', body_hash, '":', body, ',">', body_hash, '":null}}'
        )
        parsed = F.from_json(
            wrapped,
            f"document map<string, {document_schema}>, faulty string",
            _STRICT_JSON_OPTIONS,
        )
        return F.transform(F.array(parsed), extract_entries)[0]

    return F.transform(F.array(F.xxhash64(body).cast("string")), parse_body)[0]


def _parse_lookup_entries(endpoint: str, entry_schema: str) -> Column:
    if endpoint == "audio_features":
        return _parse_json_array(f"array<{entry_schema}>")
    return _parse_json_array(f"struct<{endpoint}: array<{entry_schema}>>", endpoint)


def _parse_responses(responses: DataFrame, parsed_body: Column) -> DataFrame:
    parsed = with_columns_evaluated_once(
        repartition_small_input(responses, "response_id"),
        _listing=F.when(F.expr("http_status = 200"), parsed_body),
    )
    reason_expr = """CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status != 200 THEN 'http_error'
        WHEN _listing IS NULL THEN 'malformed'
        WHEN _listing.entries IS NULL THEN 'no_list'
        WHEN array_max(_listing.entries.id) IS NULL THEN 'empty'
    END AS reason"""
    return parsed.selectExpr("*", "_listing.entries", reason_expr).selectExpr(
        "* EXCEPT (_listing, body)", "if(reason IS NULL, NULL, body) AS body"
    )


def parse_playlists(
    responses: DataFrame, entry_schema: str = TRACK_SCHEMA
) -> DataFrame:
    """Parse playlist responses. `entries` holds the tracks in chart order, with nulls for empty positions."""
    document_schema = (
        f"struct<tracks: struct<items: array<struct<track: {entry_schema}>>>>"
    )
    return _parse_responses(
        responses, _parse_json_array(document_schema, "tracks", "items", "track")
    )


def parse_lookups(
    responses: DataFrame, endpoint: str, entry_schema: str | None = None
) -> DataFrame:
    """Parse the lookup responses of one endpoint."""
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint)
    return _parse_responses(
        endpoint_responses,
        _parse_lookup_entries(
            endpoint, entry_schema or ENDPOINT_ENTRY_SCHEMAS[endpoint]
        ),
    )


def parse_lookup_ids(responses: DataFrame) -> DataFrame:
    """Parse the lookup responses of all endpoints in one pass, reading only each entry's id."""
    parsed_bodies = [
        F.when(
            F.col("endpoint") == endpoint,
            _parse_lookup_entries(endpoint, ID_ONLY_SCHEMA),
        )
        for endpoint in ENDPOINT_ENTRY_SCHEMAS
    ]
    return _parse_responses(responses, F.coalesce(*parsed_bodies))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`. Select the needed columns first to reduce shuffle size."""
    return responses.dropDuplicates(["response_id"])


def get_rejected_responses(parsed: DataFrame, source: str) -> DataFrame:
    """Return the parsed responses that yield no data, as deduplicated rows for a quarantine table."""
    rejected = parsed.filter("reason IS NOT NULL").select(
        "response_id", "http_status", "reason", "body"
    )
    return deduplicate_responses(rejected).select(F.lit(source).alias("source"), "*")


def parse_stored_charts(envelopes: DataFrame) -> DataFrame:
    """Parse chart rows from the database's `{"items": [...]}` envelopes, keeping a duplicate track's best rank."""
    document_schema = "struct<items: array<struct<track_id: string, track_rank: int, status: string>>>"
    parsed = with_columns_evaluated_once(
        envelopes, _listing=_parse_json_array(document_schema, "items")
    )
    entries = parsed.selectExpr("playlist_id", "inline(_listing.entries)").filter(
        "track_id IS NOT NULL"
    )
    order_by = ["isnull(track_rank)", "track_rank", "isnull(status)", "status"]
    return first_per_key(entries, ["playlist_id", "track_id"], order_by)
