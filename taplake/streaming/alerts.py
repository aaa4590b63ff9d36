"""Streaming validation of landed files, with hourly violation counts for ingestion monitoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taplake.functions.times import start_of_hour
from taplake.quality.rules import FieldRule
from taplake.quality.validation import (
    VIOLATION_SCHEMA,
    validate_files,
    explode_violations,
)
from taplake.storage.table import Table
from taplake.storage.workspace import materialize
from taplake.streaming.batches import for_each_batch

_HOUR_SCHEMA = "landed_on date, hour_start timestamp_ntz"


@dataclass(frozen=True)
class ViolationAlerts:
    """Maintains the quarantine table, hourly alerts table and stream checkpoint under `folder`."""

    spark: SparkSession
    folder: str

    @property
    def violations(self) -> Table:
        """Quarantine table of all violations, partitioned by file landing date."""
        schema = f"{_HOUR_SCHEMA}, file_id long, {VIOLATION_SCHEMA}"
        return Table(self.spark, f"{self.folder}/quarantine", schema, "landed_on")

    @property
    def alerts(self) -> Table:
        """Violation count, affected file count and lowest file ID per hour, issue and field."""
        schema = f"{_HOUR_SCHEMA}, issue string, field_name string, violations long, files long, first_file_id long"
        return Table(self.spark, f"{self.folder}/alerts", schema, "landed_on")

    def start(
        self,
        files_df: DataFrame,
        rules: Sequence[FieldRule],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start validating a stream of files (`file_id`, `landed_at`, `content`) against `rules`."""
        hour = start_of_hour(F.col("landed_at"))
        landed_df = files_df.select(
            hour.cast("date").alias("landed_on"),
            hour.alias("hour_start"),
            "file_id",
            "content",
        )
        violations_df = explode_violations(validate_files(landed_df, rules))
        return for_each_batch(
            violations_df, self._record, f"{self.folder}/checkpoint", trigger_interval
        )

    def _record(self, batch_df: DataFrame) -> None:
        """Quarantine a micro-batch of violations and recompute alerts for the affected date partitions."""
        batch_df = materialize(batch_df, self.spark)
        violations_table = self.violations
        violations_table.append_unseen(
            batch_df, ["landed_on", "file_id", "record_index", "field_name"]
        )
        affected_df = violations_table.read_partitions(
            violations_table.partition_sizes(batch_df)
        )
        self.alerts.replace_partitions(
            affected_df.groupBy("landed_on", "hour_start", "issue", "field_name").agg(
                F.count("*").alias("violations"),
                F.count_distinct("file_id").alias("files"),
                F.min("file_id").alias("first_file_id"),
            )
        )
