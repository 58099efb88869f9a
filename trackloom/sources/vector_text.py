"""Parse vector text files with lines of the form `id,feature,...,feature,cluster`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions import vectors
from trackloom.operators.evaluation import with_columns_evaluated_once
from trackloom.operators.keyed import first_per_key
from trackloom.schemas import EMBEDDING_WIDTH
from trackloom.sources.text_lines import DECIMAL_PATTERN


def _parse_integer_expr(text_expr: str, data_type: str) -> str:
    """Build SQL that parses "3", "3.0" or "3e0" as an integer, avoiding the precision loss of a double."""
    decimal_expr = f"try_cast({text_expr} AS decimal(38, 18))"
    return f"""CASE
        WHEN abs(double({text_expr})) BETWEEN 1 AND 1e19 AND {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {data_type})
        WHEN {text_expr} RLIKE '^[+-]?[0.]+([eE]|$)' THEN 0
    END"""


def parse_vector_lines(lines: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Parse each `line`, adding `id`, `cluster_id`, `features` and a rejection `reason` that is null if valid."""
    line_pattern = (
        rf"\A *+{DECIMAL_PATTERN} *+(?:, *+{DECIMAL_PATTERN} *+){{{width + 1}}}\z"
    )
    fields = F.when(
        F.col("line").rlike(line_pattern), F.expr("split(replace(line, ' '), ',')")
    )
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, _fields=fields),
        id=F.expr(_parse_integer_expr("_fields[0]", "bigint")),
        cluster_id=F.expr(_parse_integer_expr(f"_fields[{width + 1}]", "int")),
        features=F.expr(f"CAST(slice(_fields, 2, {width}) AS array<double>)"),
    )
    reason_expr = f"""CASE
        WHEN features IS NULL AND regexp_count(line, ',') != {width + 1} THEN 'wrong_field_count'
        WHEN features IS NULL THEN 'not_a_number'
        WHEN id IS NULL OR cluster_id IS NULL THEN 'bad_id_or_cluster'
        ELSE {vectors.vector_validation_error("features", width)}
    END AS reason"""
    return parsed.drop("_fields").selectExpr("*", reason_expr)


def extract_vector_rows(parsed: DataFrame) -> DataFrame:
    """Return `(id, cluster_id, features)` for every valid line, including duplicates."""
    return parsed.filter("reason IS NULL").select("id", "cluster_id", "features")


def first_vector_per_id(parsed: DataFrame) -> DataFrame:
    """Return `(id, cluster_id, features)` from each id's first valid line, by `file_name` and `line_no`."""
    valid_rows = parsed.filter("reason IS NULL").select(
        "id", "cluster_id", "features", "file_name", "line_no"
    )
    return first_per_key(valid_rows, ["id"], ["file_name", "line_no"]).drop(
        "file_name", "line_no"
    )
