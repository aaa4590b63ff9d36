"""Incrementally update current listing counts from each day's changes, without recounting the archive."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.operators.joins import null_safe_join
from taplake.plans.conform import get_current_listings
from taplake.plans.gold import count_breweries
from taplake.schemas import COUNT_SCHEMA, GOLD_KEYS, GROUP_SCHEMA
from taplake.storage.keyed import KeyedTable
from taplake.storage.paths import StoragePath
from taplake.storage.table import Table
from taplake.storage.workspace import discarding_steps, materialize

_LISTING_SCHEMA = f"id string, {GROUP_SCHEMA}, ingest_date date"
_LEDGER_SCHEMA = (
    f"{GROUP_SCHEMA}, count_before int, joined int, departed int, breweries_count int"
)


@dataclass(frozen=True)
class ListingCounts:
    """State tables in `folder` that track each listing's group and each group's listing count.

    Each day's count changes are first written to a ledger. Counts are then set from the ledger
    rather than incremented, so retrying a day after a failure cannot double-count. Each update
    writes only that day's listings and the groups that changed.
    """

    spark: SparkSession
    folder: str

    @property
    def listings(self) -> KeyedTable:
        """The group of each listing and the day it was last seen."""
        return KeyedTable(
            self.spark, f"{self.folder}/listings", _LISTING_SCHEMA, ["id"]
        )

    @property
    def counts(self) -> KeyedTable:
        """The number of listings in each non-empty group."""
        path = f"{self.folder}/counts"
        return KeyedTable(
            self.spark, path, COUNT_SCHEMA, GOLD_KEYS, deleted_if="breweries_count = 0"
        )

    def ledger(self, day: date) -> Table:
        """Return the ledger for `day`: `count_before`, `joined`, `departed` and `breweries_count` per changed group."""
        return Table(self.spark, f"{self.folder}/ledger/{day}", _LEDGER_SCHEMA)

    def initialise(self, bronze: DataFrame) -> None:
        """Run the initial load of listings and counts from the archive. Expects a new folder."""
        with discarding_steps(self.spark):
            listings = materialize(get_current_listings(bronze, GOLD_KEYS))
            self.listings.upsert(listings)
            self.counts.upsert(count_breweries(listings))

    def apply_day(self, bronze: DataFrame, day: date) -> DataFrame:
        """Apply the records for `day`, unless already applied, and return its ledger.

        After a failure, retry the same day before applying the next one.
        """
        ledger = self.ledger(day)
        applied_marker = StoragePath(self.spark, f"{ledger.path}/_APPLIED")
        if not applied_marker.exists():
            with discarding_steps(self.spark):
                updates = materialize(
                    self._newer_sightings(bronze.filter(F.col("ingest_date") == day))
                )
                if not ledger.is_finished():
                    ledger.overwrite(self._movements(updates))
                self.counts.upsert(ledger.read())
                self.listings.upsert(updates)
            applied_marker.write_text("")
        return ledger.read()

    def with_unchanged_groups(self, ledger: DataFrame) -> DataFrame:
        """Return the latest day's `ledger` with a zero-change row added for each unchanged group."""
        unchanged = null_safe_join(self.counts.read(), ledger, GOLD_KEYS, "left_anti")
        zero_change_columns = {
            "count_before": F.col("breweries_count"),
            "joined": F.lit(0),
            "departed": F.lit(0),
        }
        return ledger.unionByName(unchanged.withColumns(zero_change_columns))

    def _newer_sightings(self, records: DataFrame) -> DataFrame:
        """Return the listings in `records` that are new or no older than the stored row, with their `old_group`."""
        incoming = materialize(get_current_listings(records, GOLD_KEYS))
        existing = self.listings.read(incoming).select(
            "id",
            F.struct(*GOLD_KEYS).alias("old_group"),
            F.col("ingest_date").alias("stored_date"),
        )
        updates = incoming.join(existing, "id", "left")
        return updates.filter(
            F.col("stored_date").isNull()
            | (F.col("ingest_date") >= F.col("stored_date"))
        )

    def _movements(self, updates: DataFrame) -> DataFrame:
        changed = updates.filter(~F.col("old_group").eqNullSafe(F.struct(*GOLD_KEYS)))
        additions = changed.select(*GOLD_KEYS, F.lit(True).alias("joins"))
        removals = changed.filter(F.col("old_group").isNotNull()).select(
            "old_group.*", F.lit(False).alias("joins")
        )
        count_exprs = {
            "joined": F.count_if("joins"),
            "departed": F.count_if(~F.col("joins")),
        }
        deltas = additions.union(removals).groupBy(*GOLD_KEYS)
        deltas = materialize(
            deltas.agg(
                *(expr.cast("int").alias(name) for name, expr in count_exprs.items())
            )
        )
        prev_counts = self.counts.read(deltas).withColumnRenamed(
            "breweries_count", "count_before"
        )
        ledger = null_safe_join(deltas, prev_counts, GOLD_KEYS, "left").fillna(0)
        return ledger.withColumn(
            "breweries_count",
            F.col("count_before") + F.col("joined") - F.col("departed"),
        )
