"""The gold table of brewery counts by type and location, and its daily history."""

import hashlib
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.times import load_timestamp
from taplake.monitoring.task_monitor import TaskMonitor
from taplake.plans.conform import conform
from taplake.schedule import GOLD_TASK
from taplake.schemas import COUNT_SCHEMA, GOLD_SCHEMA, GOLD_KEYS, SILVER_FIELDS
from taplake.storage.declared import DeclaredTable
from taplake.storage.table import Table

GOLD_TABLE_NAME = "brewery_type_location"


def gold_table(
    spark: SparkSession, path: str, database: str | None = None, **table_options
) -> DeclaredTable:
    """Return the gold table at `path`. `database` defaults to a name derived from a hash of the path."""
    database = database or f"taplake_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return DeclaredTable(
        spark, database, GOLD_TABLE_NAME, path, GOLD_SCHEMA, **table_options
    )


def count_breweries(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rows by brewery type, location and any `extra_keys`. Null keys form their own groups."""
    return df.groupBy(*extra_keys, *GOLD_KEYS).agg(
        F.count("*").cast("int").alias("breweries_count")
    )


def build_gold_rows(silver: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Aggregate silver rows into gold counts and add the load timestamp."""
    return count_breweries(silver).withColumn(
        "last_updated_gold", load_timestamp(loaded_at)
    )


def run_silver_to_gold(
    silver: Table,
    gold: DeclaredTable,
    monitor: TaskMonitor,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite gold from the silver table as a timed task. Fails if silver is missing or incomplete."""
    with monitor.task(GOLD_TASK):
        publish_gold(silver.read(), gold, loaded_at)


def publish_gold(
    silver: DataFrame, gold: DeclaredTable, loaded_at: datetime | None = None
) -> None:
    """Register gold in the session's catalog if needed, and overwrite it with the counts from `silver`."""
    gold.create_if_absent()
    gold.overwrite(build_gold_rows(silver, loaded_at))


def read_published_gold(spark: SparkSession, database: str) -> DataFrame:
    """Read the current gold table by name from any session sharing the catalog. Raises if it does not exist."""
    table_name = f"{database}.{GOLD_TABLE_NAME}"
    # A session caches the file listing of a table it has read, and another session may have overwritten those files.
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def gold_history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily gold counts, partitioned by ingest date."""
    return Table(
        spark,
        path,
        f"ingest_date date, {COUNT_SCHEMA}, count_change int",
        "ingest_date",
    )


def backfill_gold_history(
    bronze: DataFrame,
    history: Table,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Backfill daily counts from `start_date` to `end_date` inclusive, or for all dates by default.

    Each day is counted from its own records only. `count_change` is the difference from the previous
    calendar day, or null if that day is not in the archive. Only the backfilled partitions are replaced.
    """
    day = F.col("ingest_date")
    if start_date:
        bronze = bronze.filter(day >= start_date - timedelta(days=1))
    if end_date:
        bronze = bronze.filter(day <= end_date)
    counts = count_breweries(
        conform(bronze.select(day, *SILVER_FIELDS)).distinct(), "ingest_date"
    )

    # Each group has one row per day, so window partitions and the date set are bounded by the number of days.
    window = Window.partitionBy(*GOLD_KEYS).orderBy(day)
    archived_days = bronze.agg(F.collect_set(day)).scalar()
    prev_day = F.date_sub(day, 1)
    prev_count = F.when(
        F.lag(day).over(window) == prev_day, F.lag("breweries_count").over(window)
    ).otherwise(0)
    changes = counts.withColumn(
        "count_change", F.col("breweries_count") - prev_count
    ).withColumn(
        "count_change",
        F.when(F.array_contains(archived_days, prev_day), F.col("count_change")),
    )
    history.replace_partitions(
        changes.filter(day >= start_date) if start_date else changes
    )
