"""Locate, load and fingerprint the input tables in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackloom.schemas import TABLE_SCHEMAS
from trackloom.sources.folders import Folder
from trackloom.sources.versions import get_latest_version


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of a table's latest published version, falling back to `<data_dir>/<table_name>.parquet`."""
    if version := get_latest_version(spark, f"{data_dir}/{table_name}"):
        return version.path
    if not Folder(spark, data_dir).holds(f"{table_name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {table_name}")
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        resolve_table_path(spark, data_dir, table_name)
    )


def load_validated(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, raising `ValueError` if a declared column is missing or has the wrong type."""
    df = spark.read.parquet(resolve_table_path(spark, data_dir, table_name))
    expected_schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"{table_name}: " + "; ".join(errors))
    return df.selectExpr(*expected_schema.names)


def compute_file_fingerprint(*tables: DataFrame) -> str:
    """Return a fingerprint that changes when a source file is added, removed or rewritten. Reads no data columns."""
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    file_hashes = reduce(
        DataFrame.union, (table.selectExpr(file_hash_expr) for table in tables)
    ).distinct()
    file_count, digest = file_hashes.selectExpr("count(*)", "bit_xor(stamp)").first()
    return f"{file_count}:{digest}"
