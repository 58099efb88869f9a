"""SQL expression builders for identifiers, literals and scalar arithmetic."""

from __future__ import annotations

import json
from typing import Any


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format `value` as a double literal without losing precision."""
    return f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Format `value` as an escaped string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Spark applies variable substitution to "${...}", even inside quotes.
    return "'" + escaped.replace("${", "$\\{") + "'"


def collection_literal(value: Any, data_type: str) -> str:
    """Encode an array or map of any size as a single expression that the optimizer constant-folds."""
    return f"from_json({string(json.dumps(value))}, '{data_type}')"


def is_finite(expr: str) -> str:
    """Build a predicate that excludes infinities and NaN. Relies on Spark ordering NaN above infinity."""
    return f"abs(double({expr})) < double('inf')"


def finite_or_null(expr: str) -> str:
    """Cast to double, replacing NaN and infinities with null and negative zero with zero."""
    return f"if({is_finite(expr)}, double({expr}) + 0D, NULL)"


def rescale(expr: str, offset: float, scale: float) -> str:
    """Build `(expr - offset) / scale`. A scale of zero gives 0, and nulls are preserved."""
    if scale == 0:
        return f"if(isnull({expr}), NULL, 0D)"
    return f"({expr} - {number(offset)}) / {number(scale)}"


def seeded_hash(expr: str, seed: int) -> str:
    """Build a uniform 63-bit hash of the value and seed that is deterministic across task retries."""
    return f"shiftrightunsigned(xxhash64({int(seed)}L, {expr}), 1)"
