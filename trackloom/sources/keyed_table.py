"""Upserts on plain Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators.keyed import last_per_key, upsert
from trackloom.session import checkpoint, estimated_bytes, create_small_dataframe
from trackloom.sources.versions import get_latest_version, write_table

# Row provenance. Fields are compared in this order, and the higher revision takes precedence.
REVISION_TYPE = (
    "struct<fetched_at: timestamp, source: int, response_id: bigint, position: int>"
)


def with_null_revision(df: DataFrame) -> DataFrame:
    """Add a null `revision` column, which ranks below any non-null revision."""
    return df.selectExpr("*", f"CAST(NULL AS {REVISION_TYPE}) AS revision")


class KeyedTable:
    """A merge-on-read table that keeps the entire row with the highest `revision` for each key.

    The table starts from `initial`, whose rows are replaced by any update. Because revisions are stored,
    late-arriving updates never overwrite newer rows, and upserts are idempotent. If revisions are equal,
    the last write wins.

    The first upsert writes a full base snapshot. Later upserts write deltas whose manifests list the
    versions they depend on. When the delta count would exceed `max_pending`, the deltas are compacted;
    the base is rewritten only once they reach `rewrite_share` of its size. If `ordered` is set, the base
    is sorted by key so that selective key filters can skip most of the data.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        initial: DataFrame,
        max_pending: int = 8,
        rewrite_share: float = 0.1,
        ordered: bool = False,
    ):
        self.path = path
        self.keys = list(keys)
        self.initial = with_null_revision(initial)
        self.max_pending = max_pending
        self.rewrite_share = rewrite_share
        self.ordered = ordered
        self._spark = initial.sparkSession

    @classmethod
    def from_nothing(
        cls,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        ordered: bool = False,
    ) -> KeyedTable:
        """Create a table with no initial rows."""
        return cls(
            path, keys, create_small_dataframe(spark, [], schema), ordered=ordered
        )

    def read(self, with_revision: bool = False) -> DataFrame:
        """Return the latest row for each key."""
        versions = self._part_names()
        df = self._combine(*map(self._open, versions)) if versions else self.initial
        return df if with_revision else df.drop("revision")

    def upsert(self, updates: DataFrame) -> None:
        """Upsert rows that have the table's columns and a `revision`. An empty batch is a no-op."""
        latest_updates = checkpoint(
            last_per_key(
                updates.selectExpr(*self.initial.columns), self.keys, ["revision"]
            )
        )
        if latest_updates.isEmpty():
            return
        versions = self._part_names()
        if not versions:
            self._write_whole(upsert(self.initial, latest_updates, self.keys))
        elif len(versions) <= self.max_pending:
            write_table(latest_updates, self.path, builds_on=versions)
        else:
            base, *deltas = map(self._open, versions)
            if sum(map(estimated_bytes, deltas)) < self.rewrite_share * estimated_bytes(
                base
            ):
                write_table(
                    self._newest(*deltas, latest_updates),
                    self.path,
                    builds_on=versions[:1],
                )
            else:
                self._write_whole(self._combine(base, *deltas, latest_updates))

    def _write_whole(self, df: DataFrame) -> None:
        write_table(
            df.orderBy(*self.keys) if self.ordered else df, self.path, builds_on=[]
        )

    def _part_names(self) -> list[str]:
        """Return the table's active version names: the base snapshot, then its deltas, oldest first."""
        version = get_latest_version(self._spark, self.path)
        return (
            [*version.notes["builds_on"], version.path.rpartition("/")[2]]
            if version
            else []
        )

    def _open(self, name: str) -> DataFrame:
        return self._spark.read.schema(self.initial.schema).parquet(
            f"{self.path}/{name}"
        )

    def _combine(self, base: DataFrame, *deltas: DataFrame) -> DataFrame:
        """Merge `deltas` into `base`, comparing revisions only for updated keys. Other rows are unchanged."""
        if not deltas:
            return base
        updated_keys = reduce(DataFrame.unionByName, deltas).select(self.keys)
        matched = base.filter("revision IS NOT NULL").join(
            updated_keys, self.keys, "left_semi"
        )
        unchanged = base.join(updated_keys, self.keys, "left_anti")
        return unchanged.unionByName(self._newest(matched, *deltas)).select(
            base.columns
        )

    def _newest(self, *parts: DataFrame) -> DataFrame:
        indexed = (
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
        )
        return last_per_key(
            reduce(DataFrame.unionByName, indexed), self.keys, ["revision", "_part"]
        ).drop("_part")
