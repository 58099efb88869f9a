"""Round-trip CSV reading and writing: UTF-8, embedded quotes doubled, no trimming, null as an empty field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from trackloom.sources.versions import publish

DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read CSV files with an explicit schema. Empty strings become null, and malformed records raise an error."""
    # Only string columns can contain line breaks. Files without them skip multiLine mode and stay splittable.
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.schema(schema).options(**DIALECT)
    return reader.csv(
        path, header=header, multiLine=has_string_columns, mode="FAILFAST"
    )


def write_csv(
    df: DataFrame, path: str, header: bool = True, skip_empty: bool = True
) -> DataFrame:
    """Publish `df` as CSV shards and read them back. By default, an empty DataFrame is not written."""
    spark = df.sparkSession
    if skip_empty and df.isEmpty():
        return df
    # A record with a single unquoted empty field would be a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = df.write.format("csv").options(
        **DIALECT, header=header, nullValue=empty_value, emptyValue=empty_value
    )
    return read_csv(spark, publish(spark, writer, path), df.schema, header)
