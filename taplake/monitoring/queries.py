"""Queries on the timing log and record arrival times. Each takes a SparkSession and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from taplake.monitoring import durations, runs
from taplake.sources.dataset import read_bronze, read_table
from taplake.storage.workspace import pruning_steps


def task_duration_daily(spark: SparkSession, dataset: str) -> DataFrame:
    """Return execution counts and durations per task and day, with each task's share of the daily runtime."""
    return durations.daily_durations(_read_valid_entries(spark, dataset))


def approx_duration_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Return approximate p50, p90 and p99 durations per task and week."""
    return durations.weekly_percentiles(_read_valid_entries(spark, dataset))


def slow_task_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return executions that took over twice the median of the previous 14 for the same feed and task."""
    return durations.slow_executions(_read_valid_entries(spark, dataset))


@pruning_steps
def run_reconstruction(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconstruct pipeline runs from timing entries, with each run's duration, slowest task and completeness."""
    return runs.reconstruct_runs(_read_valid_entries(spark, dataset))


def missed_schedule_gaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the date ranges in which a feed's gold table was not refreshed."""
    return runs.gold_refresh_gaps(_read_valid_entries(spark, dataset))


def task_concurrency(spark: SparkSession, dataset: str) -> DataFrame:
    """Return peak task concurrency per hour, for worker capacity planning."""
    return runs.hourly_concurrency(_read_valid_entries(spark, dataset))


def load_freshness(spark: SparkSession, dataset: str) -> DataFrame:
    """Return daily bronze ingestion delays, which indicate when a day's data can be considered complete."""
    return runs.load_delays(read_bronze(spark, dataset))


def _read_valid_entries(spark: SparkSession, dataset: str) -> DataFrame:
    return durations.valid_entries(read_table(spark, dataset, "task_timings"))
