"""The current table: one conformed row per listing, maintained by upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.operators.joins import lookup_join
from taplake.operators.rows import get_latest_per_key
from taplake.plans.conform import conform, get_current_listings
from taplake.quality.quarantine import FileReader
from taplake.quality.rules import FieldRule
from taplake.quality.validation import (
    validate_files,
    evaluate_runs,
    filter_passing_runs,
)
from taplake.schemas import CONFORMED_SCHEMA, LISTING_ATTRIBUTES, SILVER_FIELDS
from taplake.sources.json_files import parse_typed_records
from taplake.storage.table import Table
from taplake.storage.workspace import materialize


def current_table(spark: SparkSession, path: str) -> Table:
    """Return the current table at `path`. `record_id` is null for rows not loaded from the archive."""
    return Table(
        spark, path, f"{CONFORMED_SCHEMA}, ingest_date date, record_id long", "country"
    )


def delisted_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores rows deleted from the current table."""
    return Table(spark, path, f"{CONFORMED_SCHEMA}, last_seen date, days_seen long")


def rebuild_current(bronze: DataFrame, current: Table) -> None:
    """Overwrite the current table with each listing's most recent row in the archive."""
    current.overwrite(get_current_listings(bronze))


def get_validated_listings(
    runs: DataFrame, read_files: FileReader, rules: Sequence[FieldRule]
) -> DataFrame:
    """Return each listing's latest conformed record and ingest date from the landed runs that pass validation."""
    verdicts = materialize(evaluate_runs(runs, validate_files(read_files(runs), rules)))
    order_by = ["ingest_date", "file_id", "record_index"]
    valid_files = read_files(filter_passing_runs(runs, verdicts)).select(
        "ingest_date", "file_id", "content"
    )
    records = parse_typed_records(valid_files).filter(F.col("id").isNotNull())
    return conform(get_latest_per_key(records, ["id"], order_by)).select(
        *SILVER_FIELDS, "ingest_date"
    )


def merge_listings(listings: DataFrame, current: Table) -> DataFrame:
    """Upsert conformed listings into the current table by id, and return the `action` for each id written.

    A new id is `inserted`. A row with the same or a later ingest date is `updated` if any field differs,
    and `confirmed` otherwise. Older rows are ignored and nothing is deleted.
    """
    attributes = F.struct(*LISTING_ATTRIBUTES)
    existing = current.read().select(
        "id", attributes.alias("stored"), F.col("ingest_date").alias("stored_date")
    )
    is_new = F.col("stored_date").isNull()
    action = (
        F.when(is_new, "inserted")
        .when(attributes == F.col("stored"), "confirmed")
        .otherwise("updated")
    )
    changes = materialize(
        listings.join(existing, "id", "left")
        .filter(is_new | (F.col("ingest_date") >= F.col("stored_date")))
        .select(
            *SILVER_FIELDS,
            "ingest_date",
            F.lit(None).cast("bigint").alias("record_id"),
            action.alias("action"),
        )
    )
    current.upsert(changes, ["id"])
    return changes.select("id", "action")


def prune_delisted(
    bronze: DataFrame, current: Table, delisted: Table, lookback_snapshots: int = 2
) -> None:
    """Move listings absent from every feed's recent snapshots from `current` to `delisted`.

    Checking multiple snapshots prevents an incomplete or missing one from causing deletes. Rows are
    written to `delisted` before they are deleted, so a failure loses no data, and reruns are idempotent.
    """
    delisted_rows = materialize(
        current.read()
        .join(_find_delisted_ids(bronze, lookback_snapshots), "id")
        # Exclude rows upserted after their last archived date: they have since been relisted.
        .filter(F.col("ingest_date") <= F.array_max("days"))
        .withColumns(
            {
                "last_seen": F.col("ingest_date"),
                "days_seen": F.size("days").cast("bigint"),
            }
        )
    )
    delisted.append_unseen(delisted_rows, ["id", "last_seen"])
    current.delete(delisted_rows.select("country", "id"))


def _find_delisted_ids(bronze: DataFrame, lookback_snapshots: int) -> DataFrame:
    """Return the ids absent from every feed's recent snapshots, with the `days` on which they appeared."""
    recent_dates = F.slice(
        F.sort_array(F.collect_set("ingest_date"), asc=False), 1, lookback_snapshots
    )
    feed_cutoffs = bronze.groupBy("feed_id").agg(
        F.array_min(recent_dates).alias("recent_since")
    )
    listing_dates = bronze.groupBy("id", "feed_id").agg(
        F.collect_set("ingest_date").alias("days")
    )
    return (
        lookup_join(listing_dates, feed_cutoffs, ["feed_id"], ["id"])
        .withColumn("day", F.explode("days"))
        .groupBy("id")
        .agg(
            F.collect_set("day").alias("days"),
            F.bool_or(F.col("day") >= F.col("recent_since")).alias("is_served"),
        )
        .filter(~F.col("is_served"))
    )
