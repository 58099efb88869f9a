"""Label encoding and one-hot encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from trackloom.functions.scalars import collection_literal, quoted
from trackloom.operators.joins import lookup_join
from trackloom.operators.ordering import with_position
from trackloom.session import create_small_dataframe

MAX_INLINE_VALUES = 1_024


@dataclass(frozen=True)
class Vocabulary:
    """The sorted distinct non-null values of a string or integer column. A value's code is its index.

    A small vocabulary is stored in `values` and applied as an inline expression. A larger one stays
    distributed in `table` and is applied with a join.
    """

    column: str
    data_type: str
    size: int
    values: Sequence[str | int] | None = None
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, max_inline: int = MAX_INLINE_VALUES
    ) -> Vocabulary:
        """Build a vocabulary from `column`. Integers sort numerically and strings by their UTF-8 bytes."""
        distinct_df = (
            df.select(column).filter(f"{quoted(column)} IS NOT NULL").distinct()
        )
        data_type = distinct_df.dtypes[0][1]
        values = [row[0] for row in distinct_df.orderBy(column).take(max_inline + 1)]
        if len(values) <= max_inline:
            return cls(column, data_type, len(values), values=values)
        codes_df = with_position(distinct_df, [column], "code").selectExpr(
            quoted(column), "int(code) AS code"
        )
        return cls(column, data_type, codes_df.count(), table=codes_df)

    @classmethod
    def of_names(
        cls, spark: SparkSession, column: str, names: Sequence[str]
    ) -> Vocabulary:
        """Build a vocabulary from distinct strings, preserving their order."""
        vocab = cls(column, "string", len(names), values=names)
        return (
            vocab
            if len(names) <= MAX_INLINE_VALUES
            else replace(vocab, table=vocab.to_frame(spark))
        )

    def listed(self) -> Sequence[str | int]:
        """Return the values in code order, for models or schemas that need one entry per value."""
        return (
            self.values
            if self.table is None
            else [row[0] for row in self.table.orderBy("code").collect()]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that maps each value to its `code`."""
        if self.table is not None:
            return self.table
        rows = [(value, code) for code, value in enumerate(self.values)]
        return create_small_dataframe(
            spark, rows, f"{quoted(self.column)} {self.data_type}, code int"
        )

    def encode(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's code as `output_column`. Null and unknown values are encoded as null."""
        if self.table is not None:
            codes_df = self.table.withColumnRenamed("code", output_column)
            return lookup_join(df, codes_df, self.column, "left").select(
                *df.columns, output_column
            )
        pos = f"array_position({collection_literal(self.values, f'array<{self.data_type}>')}, {quoted(self.column)})"
        return df.selectExpr(
            "*", f"int(nullif({pos}, 0) - 1) AS {quoted(output_column)}"
        )

    def one_hot(self, df: DataFrame, code_column: str, output_column: str) -> DataFrame:
        """Add each row's code as `code_column` and its one-hot array as `output_column`."""
        index = quoted(code_column)
        one_hot_expr = f"""if({index} IS NULL, array_repeat(0, {self.size}),
            concat(array_repeat(0, {index}), array(1), array_repeat(0, {self.size} - {index} - 1)))"""
        return self.encode(df, code_column).selectExpr(
            "*", f"{one_hot_expr} AS {quoted(output_column)}"
        )

    def indicator_columns(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add one 0/1 indicator column per value, named `<prefix><value>`."""
        indicators = [
            f"int(_code <=> {code}) AS {quoted(f'{prefix}{value}')}"
            for code, value in enumerate(self.listed())
        ]
        return self.encode(df, "_code").selectExpr("* EXCEPT (_code)", *indicators)
