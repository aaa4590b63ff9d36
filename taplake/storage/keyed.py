"""A merge-on-read table with one row per key, for frequent upserts that are small relative to the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.operators.joins import null_safe_join
from taplake.operators.rows import get_latest_per_key
from taplake.storage.table import Table

# Compact the versions once their total row count exceeds this multiple of the largest version's.
_MAX_GROWTH_FACTOR = 3


@dataclass(frozen=True)
class KeyedTable:
    """Stores each upsert as a `version=N` partition and reads the latest version of each key.

    `Table.upsert` would rewrite all rows on every call. This table compacts only when superseded rows
    accumulate or it reaches `most_versions`, so the cost of an upsert is proportional to its batch size.
    A row that matches the SQL predicate `deleted_if` is a tombstone for its key.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]
    most_versions: int = 200
    deleted_if: str = "false"

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to `keys`. Empty before the first upsert."""
        df = self._versions.read_or_empty()
        if keys is not None:
            df = null_safe_join(df, keys.select(*self.key), self.key, "left_semi")
        return (
            get_latest_per_key(df, self.key, ["version"])
            .drop("version")
            .filter(~F.expr(self.deleted_if))
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key. Idempotent, even when retried after a failure."""
        versions = self._versions
        sizes = versions.partition_sizes(versions.read_or_empty())
        if len(sizes) >= self.most_versions or sum(
            sizes.values()
        ) > _MAX_GROWTH_FACTOR * max(sizes.values(), default=0):
            # Older versions are truncated last, so the tombstones that mask their rows must survive this compaction.
            compacted = get_latest_per_key(versions.read(), self.key, ["version"])
            is_obsolete_tombstone = F.expr(self.deleted_if) & (
                F.col("version") == min(sizes)
            )
            versions.rewrite(
                compacted.filter(~is_obsolete_tombstone).withColumn(
                    "version", F.lit(max(sizes))
                )
            )
        versions.append(df.withColumn("version", F.lit(max(sizes, default=0) + 1)))

    @property
    def _versions(self) -> Table:
        return Table(
            self.spark,
            self.path,
            f"{self.columns}, version int",
            "version",
            rebalance=False,
        )
