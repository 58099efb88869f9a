"""Immutable, versioned outputs.

Each write goes to a new numbered directory, such as `<path>/v00000001`, and is committed by writing its manifest.
An interrupted run therefore leaves the previous version readable and is safe to retry.
Only one writer per path is supported at a time. Old versions are retained until their owner deletes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from trackloom.sources.folders import Folder

MANIFEST = "_manifest.json"
_VERSION_GLOB = "v" + "[0-9]" * 8


class Version(NamedTuple):
    """A committed version of an output. `notes` holds the metadata from its manifest."""

    path: str
    notes: dict[str, Any]


def iter_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions of an output, newest first."""
    folder = Folder(spark, path)
    for version_name in folder.names_backwards(_VERSION_GLOB):
        if folder.holds(f"{version_name}/{MANIFEST}"):
            yield Version(
                f"{folder.path}/{version_name}",
                folder.read_json(f"{version_name}/{MANIFEST}"),
            )


def get_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    return next(iter_versions(spark, path), None)


def require_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version, raising `FileNotFoundError` if there is none."""
    version = get_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return version


def publish(
    spark: SparkSession, writer: DataFrameWriter, path: str, **metadata: Any
) -> str:
    """Write and commit the next version of `path` with a configured writer, and return that version's directory."""
    folder = Folder(spark, path)
    last_version_name = next(folder.names_backwards(_VERSION_GLOB), "v0")
    version_name = f"v{int(last_version_name[1:]) + 1:08d}"
    writer.mode("errorifexists").save(f"{folder.path}/{version_name}")
    folder.write_json(f"{version_name}/{MANIFEST}", metadata)
    return f"{folder.path}/{version_name}"


def write_table(df: DataFrame, path: str, **metadata: Any) -> DataFrame:
    """Publish `df` as Parquet and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, df.write.format("parquet"), path, **metadata)
    )


def write_unless_empty(df: DataFrame, path: str, **metadata: Any) -> None:
    """Publish `df` as Parquet unless it is empty."""
    if not df.isEmpty():
        publish(df.sparkSession, df.write.format("parquet"), path, **metadata)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a log as a new version, unless it is empty or the latest version has its `batch_id`."""
    version = get_latest_version(df.sparkSession, path)
    if version is None or version.notes["batch_id"] != batch_id:
        write_unless_empty(df, path, batch_id=batch_id)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed batches of a log without opening their manifests."""
    folder = Folder(spark, path)
    committed_versions = folder.holders(_VERSION_GLOB, MANIFEST)
    return spark.read.schema(schema).parquet(
        *(f"{folder.path}/{version_name}" for version_name in committed_versions)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table published by `write_table`."""
    return spark.read.parquet(require_version(spark, path).path)


def is_current(spark: SparkSession, path: str, fingerprint: str) -> bool:
    """Return whether the latest version at `path` records `fingerprint` as its source."""
    version = get_latest_version(spark, path)
    return version is not None and version.notes.get("source") == fingerprint


def reuse_or_write(
    spark: SparkSession, path: str, fingerprint: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at `path` if its source `fingerprint` matches; otherwise build and publish it."""
    return (
        read_table(spark, path)
        if is_current(spark, path, fingerprint)
        else write_table(build(), path, source=fingerprint)
    )
