"""Query wrappers for the streaming jobs. Each replays a dataset in micro-batches and returns the final table."""

from pyspark.sql import DataFrame, SparkSession
from taplake.quality.rules import read_rules
from taplake.schemas import SILVER_FIELDS
from taplake.sources.dataset import read_table, unpack_landing_files
from taplake.sources.json_files import watch_folder
from taplake.storage.workspace import new_folder
from taplake.streaming import api_watch, layers
from taplake.streaming.alerts import ViolationAlerts
from taplake.streaming.replay import compute_batch_size, replayed_table


def stream_gold_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return gold counts computed incrementally from a stream of bronze records."""
    work_dir = new_folder(spark, "counts-stream")
    target_table = layers.counts_table(spark, f"{work_dir}/counts")
    with replayed_table(spark, dataset, "bronze_records", SILVER_FIELDS) as records_df:
        query = layers.start_counts_stream(
            records_df, target_table, f"{work_dir}/checkpoint"
        )
    query.awaitTermination()
    return target_table.read()


def stream_listing_state(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each listing's latest values and days seen, from late and out-of-order snapshots."""
    work_dir = new_folder(spark, "listing-stream")
    target_table = layers.listing_state_table(spark, f"{work_dir}/state")
    with replayed_table(
        spark, dataset, "bronze_records", layers.OBSERVATION_FIELDS
    ) as observations_df:
        query = layers.start_listing_stream(
            observations_df, target_table, f"{work_dir}/checkpoint"
        )
    query.awaitTermination()
    return target_table.read()


def stream_violation_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return hourly violation counts for a stream of landed files."""
    monitor = ViolationAlerts(spark, new_folder(spark, "alerts"))
    rules = read_rules(spark, dataset)
    with replayed_table(spark, dataset, "landing_files") as files_df:
        query = monitor.start(files_df, rules)
    query.awaitTermination()
    return monitor.alerts.read_or_empty().drop("landed_on")


def stream_api_health(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the API error rate and latency over 30-minute windows sliding every 10 minutes."""
    work_dir = new_folder(spark, "health-stream")
    target_table = api_watch.health_table(spark, f"{work_dir}/health")
    with replayed_table(
        spark, dataset, "api_pages", api_watch.HEALTH_FIELDS
    ) as responses_df:
        query = api_watch.start_health_stream(
            responses_df, target_table, f"{work_dir}/checkpoint"
        )
    query.awaitTermination()
    return target_table.read()


def stream_run_completeness(spark: SparkSession, dataset: str) -> DataFrame:
    """Report whether each run received all pages within two hours, from the metadata and page response streams."""
    tracker = api_watch.RunTracker(spark, new_folder(spark, "run-tracker"))
    with replayed_table(spark, dataset, "api_meta") as metadata_df, replayed_table(
        spark, dataset, "api_pages"
    ) as pages_df:
        query = tracker.start(metadata_df, pages_df)
    query.awaitTermination()
    return tracker.status.read().drop("ingest_date")
