"""Layer jobs exposed as queries. Each runs on a dataset in a new working directory and returns its output."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.json_values import element_ids
from taplake.monitoring.task_monitor import TaskMonitor
from taplake.operators.joins import lookup_join, null_safe_join
from taplake.plans import archive, current, gold, history, ingestion
from taplake.plans.conform import build_silver_lineage, build_silver_rows
from taplake.plans.daily import DailyJob
from taplake.plans.incremental_gold import ListingCounts
from taplake.plans.retries import RetryJob, iter_retry_waves
from taplake.quality.quarantine import make_table_file_reader
from taplake.quality.rules import read_rules
from taplake.schemas import GOLD_SCHEMA, SILVER_FIELDS
from taplake.sources.dataset import (
    read_bronze,
    read_landing_files,
    read_table,
    unpack_landing_files,
)
from taplake.sources.extraction import Extraction
from taplake.sources.fetchers import create_recorded_source
from taplake.sources.json_files import filter_json_files, read_folder
from taplake.sources.landing import FEED_DAY_KEY, FILES_PER_TASK
from taplake.storage.table import Table
from taplake.storage.workspace import materialize, new_folder, pruning_steps


def brewery_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute the gold counts directly from the archive in a single query plan, without writing anything."""
    return gold.count_breweries(build_silver_rows(read_bronze(spark, dataset)))


def gold_catalog_lookup(
    spark: SparkSession,
    dataset: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Publish gold, refresh it and register it in a second database, reading each stage by name in a new session."""
    database = database or f"taplake_{uuid.uuid4().hex}"
    location = location or f"{new_folder(spark, 'catalog')}/gold"
    bronze = read_bronze(spark, dataset)
    table = gold.gold_table(spark, location, database)
    latest_date = bronze.agg(F.max("ingest_date")).first()[0]
    stage_results = []

    def capture_stage(stage: str, database_name: str) -> None:
        published = gold.read_published_gold(spark.newSession(), database_name)
        stage_results.append(
            materialize(published.select(F.lit(stage).alias("stage"), "*"), spark)
        )

    gold.publish_gold(
        build_silver_rows(bronze.filter(F.col("ingest_date") < latest_date)), table
    )
    capture_stage("published", database)
    gold.publish_gold(build_silver_rows(bronze), table)
    capture_stage("refreshed", database)
    reattached_table = gold.gold_table(spark, location, f"{database}_reattached")
    reattached_table.create_if_absent()
    capture_stage("reattached", reattached_table.database)
    return reduce(DataFrame.union, stage_results)


def landing_to_archive(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the landed files to a bronze archive as daily snapshots, and count each snapshot's records and ids."""
    run_feeds = read_table(spark, dataset, "landing_runs").select("run_id", "feed_id")
    files = read_table(spark, dataset, "landing_files").withColumnRenamed(
        "landed_at", "loaded_at"
    )
    table = archive.archive_table(spark, new_folder(spark, "archive"))
    archive.archive_files(
        lookup_join(
            files, run_feeds, ["run_id"], ["file_id"], rows_per_task=FILES_PER_TASK
        ),
        table,
    )
    count_exprs = F.count_distinct("record_id").alias("records"), F.count_distinct(
        "id"
    ).alias("listings")
    return table.read().groupBy(*FEED_DAY_KEY).agg(*count_exprs)


def bronze_union_by_name(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the archive and landed records to one table with a merged schema, and report column coverage."""
    files = filter_json_files(read_landing_files(spark, dataset))
    combined = archive.write_union_by_name(
        read_bronze(spark, dataset), files, new_folder(spark, "archive")
    )
    return archive.compute_column_coverage(combined.read())


def silver_row_lineage(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the silver rows for the full archive, with record and feed counts and first and last seen dates."""
    return build_silver_lineage(read_bronze(spark, dataset))


def silver_current(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the latest row per listing across all snapshots, partitioned by country."""
    return _build_current_table(spark, dataset).read()


@pruning_steps
def silver_upsert(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the validated landed records into the current table, and return each listing with its merge action."""
    table = _build_current_table(spark, dataset)
    listings = current.get_validated_listings(
        read_table(spark, dataset, "landing_runs"),
        make_table_file_reader(read_landing_files(spark, dataset)),
        read_rules(spark, dataset),
    )
    actions = current.merge_listings(listings, table)
    return (
        table.read()
        .drop("record_id")
        .join(actions, "id", "left")
        .fillna({"action": "kept"})
    )


@pruning_steps
def silver_prune_delisted(spark: SparkSession, dataset: str) -> DataFrame:
    """Delete listings that no longer appear in any feed from the current table, and return them."""
    delisted = current.delisted_table(spark, new_folder(spark, "delisted"))
    current.prune_delisted(
        read_bronze(spark, dataset), _build_current_table(spark, dataset), delisted
    )
    return delisted.read().select(
        "id", "name", "brewery_type", "country", "last_seen", "days_seen"
    )


def gold_daily_backfill(spark: SparkSession, dataset: str) -> DataFrame:
    """Backfill the gold counts for every archived day, with the day-over-day change."""
    table = gold.gold_history_table(spark, new_folder(spark, "gold-history"))
    gold.backfill_gold_history(read_bronze(spark, dataset), table)
    return table.read()


def gold_incremental_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Incrementally apply the archive's latest day to the counts from earlier days, and report changes per group."""
    bronze = read_bronze(spark, dataset)
    latest_date = bronze.agg(F.max("ingest_date")).first()[0]
    counts = ListingCounts(spark, new_folder(spark, "listing-counts"))
    counts.initialise(bronze.filter(F.col("ingest_date") < latest_date))
    return counts.with_unchanged_groups(counts.apply_day(bronze, latest_date))


def listing_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Write every version of each listing with its validity period (SCD Type 2)."""
    table = history.history_table(spark, new_folder(spark, "history"))
    table.overwrite(history.build_listing_versions(read_bronze(spark, dataset)))
    return table.read()


def snapshot_changes(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the listings added, removed or changed in each snapshot of a feed."""
    return history.diff_snapshots(read_bronze(spark, dataset))


def type_transitions(spark: SparkSession, dataset: str) -> DataFrame:
    """Count openings, closures and other brewery type changes by day and country."""
    return history.count_type_changes(read_bronze(spark, dataset))


def _build_current_table(spark: SparkSession, dataset: str) -> Table:
    table = current.current_table(spark, new_folder(spark, "current"))
    current.rebuild_current(read_bronze(spark, dataset), table)
    return table
