"""SQL expression builders for low-dimensional vectors.

A vector is a list of scalar expressions built from an array column, separate columns or constants,
so it can be sliced and concatenated like any list. The arithmetic is unrolled element by element
because Spark generates code for scalar arithmetic but interprets array lambdas.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from trackloom.functions.scalars import is_finite, number, quoted

Vector = Sequence[str]


def array_elements(column: str, dim: int) -> list[str]:
    """Return the first `dim` elements of an array column, cast to double."""
    return [f"double(get({column}, {index}))" for index in range(dim)]


def columns(names: Iterable[str]) -> list[str]:
    """Build a vector from separate numeric columns."""
    return [quoted(name) for name in names]


def constants(values: Iterable[float]) -> list[str]:
    """Build a vector of double literals."""
    return [number(value) for value in values]


def as_array(vector: Vector) -> str:
    """Combine the vector's elements into one array expression."""
    return f"array({', '.join(vector)})"


def dot(left: Vector, right: Vector) -> str:
    """Return SQL for the dot product."""
    return (
        "(" + " + ".join(f"{a} * {b}" for a, b in zip(left, right, strict=True)) + ")"
    )


def length(vector: Vector) -> str:
    """Return SQL for the Euclidean norm."""
    return f"sqrt{dot(vector, vector)}"


def squared_l2(left: Vector, right: Vector) -> str:
    """Return SQL for the squared Euclidean distance."""
    return (
        "("
        + " + ".join(
            f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
        )
        + ")"
    )


def cosine(left: Vector, right: Vector, norms: tuple[str, str] | None = None) -> str:
    """Return SQL for cosine similarity, 0 if either vector is zero. Pass `norms` to reuse precomputed columns."""
    left_norm, right_norm = norms or (length(left), length(right))
    return f"coalesce(try_divide({dot(left, right)}, {left_norm} * {right_norm}), 0D)"


def row_minmax(column: str, dim: int) -> list[str]:
    """Min-max scale each row's array to [0, 1]. A constant array becomes zeros."""
    low = f"array_min({column})"
    high = f"array_max({column})"
    return [
        f"coalesce(try_divide({value} - {low}, {high} - {low}), 0D)"
        for value in array_elements(column, dim)
    ]


def vector_validation_error(column: str, dim: int, data_type: str = "double") -> str:
    """Return SQL for a validation error code, null if the array has exactly `dim` values, all finite as `data_type`."""
    finite_checks = [
        is_finite(f"{data_type}(array_{bound}({column}))") for bound in ("min", "max")
    ]
    return f"""CASE
        WHEN {column} IS NULL THEN 'missing'
        WHEN size({column}) != {dim} THEN 'wrong_length'
        WHEN {" OR ".join(f"isnull({value})" for value in array_elements(column, dim))} THEN 'null_value'
        WHEN NOT ({" AND ".join(finite_checks)}) THEN 'not_finite'
    END"""
