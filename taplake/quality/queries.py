"""Data quality queries. Each takes a Spark session and a dataset folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.monitoring.task_monitor import TaskMonitor
from taplake.plans.conform import build_silver_rows
from taplake.quality import (
    cleaning_audit,
    daily_checks,
    sketches,
    source_drift,
    validation,
)
from taplake.quality.quarantine import (
    Quarantine,
    accepted_records_table,
    make_table_file_reader,
    build_quarantine_report,
    validate_and_quarantine_runs,
    split_records,
)
from taplake.quality.remediation import reprocess_quarantined_records
from taplake.quality.rules import read_rules
from taplake.sources.dataset import read_bronze, read_landing_files, read_table
from taplake.storage.table import Table
from taplake.storage.workspace import new_folder, pruning_steps

log = logging.getLogger(__name__)


def ingestion_validation(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each landed run's record count, rule violations and verdict (0 passes, 1 and 2 fail)."""
    rules = read_rules(spark, dataset)
    checked_files = validation.validate_files(read_landing_files(spark, dataset), rules)
    return validation.evaluate_runs(
        read_table(spark, dataset, "landing_runs"), checked_files
    )


@pruning_steps
def record_quarantine(spark: SparkSession, dataset: str) -> DataFrame:
    """Split landed records into accepted and quarantine tables, and return each record's destination."""
    accepted_table, quarantine = _split_landed_records(spark, dataset)
    id_columns = ["file_id", "record_index", "id"]
    accepted = accepted_table.read().select(
        *id_columns, F.lit("accepted").alias("destination")
    )
    quarantined = quarantine.records.read().select(
        *id_columns, F.lit("quarantine").alias("destination"), "broken_fields"
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True)


@pruning_steps
def quarantine_repair(spark: SparkSession, dataset: str) -> DataFrame:
    """Repair quarantined records where the fix is unambiguous, and return each record's final destination."""
    accepted_table, quarantine = _split_landed_records(spark, dataset)
    repair_results = reprocess_quarantined_records(
        quarantine, accepted_table, read_rules(spark, dataset)
    )
    destination = (
        F.when(F.col("unmended_fields").isNull(), "accepted")
        .otherwise("quarantine")
        .alias("destination")
    )
    return repair_results.select(
        "file_id", "record_index", "broken_fields", "unmended_fields", destination
    )


def violation_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report every missing key, JSON type mismatch and malformed file, by file, record and key."""
    rules = read_rules(spark, dataset)
    files = read_landing_files(spark, dataset).select("file_id", "content")
    return validation.explode_violations(validation.validate_files(files, rules))


def records_per_file(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each landed file's record count, or the reason it is unreadable, with its run's total."""
    files = read_landing_files(spark, dataset).select(
        "file_id", "run_id", "file_name", "content"
    )
    return validation.count_records(files)


def file_size_histogram(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute a histogram of records per landed file to reveal small and partially filled files."""
    return validation.compute_size_histogram(read_landing_files(spark, dataset))


def schema_drift_by_day(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile the keys and JSON types received from the source each day, flagging unexpected ones."""
    return source_drift.profile_daily_key_types(
        read_landing_files(spark, dataset), read_table(spark, dataset, "field_rules")
    )


def pagination_overlap(spark: SparkSession, dataset: str) -> DataFrame:
    """Find listings duplicated within a run because of pagination drift."""
    return source_drift.find_duplicate_ids(read_table(spark, dataset, "api_pages"))


def business_rule_checks(spark: SparkSession, dataset: str) -> DataFrame:
    """Build a daily scorecard of six business rules on the raw records."""
    return daily_checks.build_rule_scorecard(read_bronze(spark, dataset))


def feed_volume_alerts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find feeds whose snapshot went missing, appeared, or changed in size by more than 30 percent day over day."""
    return daily_checks.detect_volume_anomalies(read_bronze(spark, dataset))


def null_rate_drift(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each field's daily null rate, flagging changes of more than five percentage points."""
    return daily_checks.compute_null_rates(read_bronze(spark, dataset))


def coordinate_parse_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Count missing, unparsable, clamped and valid coordinates per country, with their value ranges."""
    return cleaning_audit.count_coordinate_outcomes(read_bronze(spark, dataset))


def place_cleaning_collisions(spark: SparkSession, dataset: str) -> DataFrame:
    """Find place spellings that cleaning maps to the same value or to an empty string."""
    return cleaning_audit.find_cleaning_collisions(read_bronze(spark, dataset))


def place_accent_folding(spark: SparkSession, dataset: str) -> DataFrame:
    """Count listings per place using less lossy cleaning that folds accents and preserves non-Latin scripts."""
    return cleaning_audit.count_accent_folded_places(read_bronze(spark, dataset))


def state_province_mismatch(spark: SparkSession, dataset: str) -> DataFrame:
    """Find records that lose information when silver drops `state_province` as a duplicate of `state`."""
    return cleaning_audit.find_state_mismatches(read_bronze(spark, dataset))


def id_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Find ids with multiple versions in silver, and the fields that differ between versions."""
    return cleaning_audit.find_conflicting_ids(
        build_silver_rows(read_bronze(spark, dataset))
    )


def approx_distinct_profile(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate each field's daily cardinality to help choose keys and partition columns."""
    return sketches.estimate_distinct_values(read_bronze(spark, dataset))


def approx_listing_reach(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate daily and cumulative distinct listings per country from stored daily sketches."""
    sketch_table = sketches.reach_table(spark, new_folder(spark, "reach"))
    sketches.store_reach_sketches(read_bronze(spark, dataset), sketch_table)
    return sketches.estimate_listing_reach(sketch_table.read())


def approx_heavy_cities(spark: SparkSession, dataset: str) -> DataFrame:
    """Find places that account for roughly 1 percent or more of raw records, using bounded memory."""
    return sketches.find_frequent_places(read_bronze(spark, dataset))


def _split_landed_records(
    spark: SparkSession, dataset: str
) -> tuple[Table, Quarantine]:
    folder = new_folder(spark, "records")
    accepted_table = accepted_records_table(spark, f"{folder}/accepted")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    split_records(
        read_landing_files(spark, dataset),
        read_rules(spark, dataset),
        accepted_table,
        quarantine,
    )
    return accepted_table, quarantine
