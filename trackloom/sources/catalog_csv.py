"""Parsing of catalog deliveries: one CSV record per line, with the twenty catalog columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackloom.operators.evaluation import with_columns_evaluated_once
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.sources.csv_files import DIALECT
from trackloom.sources.text_lines import DECIMAL_PATTERN

# Spark's CSV parser accepts unclosed quotes and reads "1d" or "Inf" as numbers, so validate lines by regex first.
_TEXT_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_INTEGER_FIELD = r'(?:"(?:[+-]?[0-9]++)?"|(?:[+-]?[0-9]++)?+)'
_DOUBLE_FIELD = rf'(?:"(?:{DECIMAL_PATTERN}|NaN)?"|(?:{DECIMAL_PATTERN}|NaN)?+)'
_FIELD_PATTERNS = {
    "string": _TEXT_FIELD,
    "int": _INTEGER_FIELD,
    "bigint": _INTEGER_FIELD,
    "double": _DOUBLE_FIELD,
}


def _get_column_types() -> dict[str, str]:
    schema = StructType.fromDDL(TABLE_SCHEMAS["track_catalog"])
    return {field.name: field.dataType.simpleString() for field in schema}


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into a typed `record` and add a rejection `reason`, which is null for valid lines."""
    column_types = _get_column_types()
    record = F.from_csv(
        "line",
        TABLE_SCHEMAS["track_catalog"] + ", unparsed string",
        {**DIALECT, "columnNameOfCorruptRecord": "unparsed"},
    )
    csv_syntax_pattern = rf"\A{_TEXT_FIELD}(?:,{_TEXT_FIELD})*+\z"
    field_count_pattern = (
        rf"\A{_TEXT_FIELD}(?:,{_TEXT_FIELD}){{{len(column_types) - 1}}}\z"
    )
    schema_pattern = (
        r"\A"
        + ",".join(_FIELD_PATTERNS[dtype] for dtype in column_types.values())
        + r"\z"
    )
    abs_doubles = ", ".join(
        f"abs(record.{name})"
        for name, dtype in column_types.items()
        if dtype == "double"
    )
    value_error = F.expr(f"""CASE
        WHEN record.unparsed IS NOT NULL OR double('inf') IN ({abs_doubles}) THEN 'number_out_of_range'
        WHEN record.src_pos IS NULL THEN 'no_index'
    END""")
    line = F.col("line")
    reason = (
        F.when(line.rlike(schema_pattern), value_error)
        .when(line.rlike(field_count_pattern), "not_a_number")
        .when(line.rlike(csv_syntax_pattern), "wrong_field_count")
        .otherwise("broken_quotes")
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(lines, record=record), reason=reason
    )


def extract_catalog_rows(parsed: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select catalog columns (NaN replaced by null) and `extra_exprs` from valid `parse_catalog_lines` rows."""
    column_exprs = [
        (
            f"nanvl(record.{name}, NULL) AS {name}"
            if dtype == "double"
            else f"record.{name}"
        )
        for name, dtype in _get_column_types().items()
    ]
    return parsed.filter("reason IS NULL").selectExpr(*column_exprs, *extra_exprs)
