"""The metrics table and its two writers: task timing and timing log ingestion."""

import logging
import secrets
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.times import parse_clock_time
from taplake.storage.table import Table

log = logging.getLogger(__name__)

SUCCESS, FAILURE = "success", "failure"

_TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
_METRICS_SCHEMA = (
    "entry_id long, feed_id long, task_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "elapsed_time_seconds double, log_date date, log_hour int, status string, execution string"
)


def metrics_table(spark: SparkSession, path: str) -> Table:
    """Return the task metrics table, whose `log_date` and `log_hour` come from each task's end time."""
    return Table(spark, path, _METRICS_SCHEMA, "log_date")


def new_execution() -> str:
    """Generate a unique execution ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{secrets.token_hex(4)}"


def parse_timings(entries: DataFrame) -> DataFrame:
    """Parse the start and end times of a timing log. Invalid values become null."""
    return entries.withColumns(
        {name: parse_clock_time(F.col(name)) for name in ("start_time", "end_time")}
    )


def append_timings(entries: DataFrame, metrics: Table) -> None:
    """Append a batch of timing log entries, skipping duplicates. The log lists only completed tasks."""
    metrics.append_unseen(
        _to_metrics_records(entries.distinct(), SUCCESS, None), ["log_date", "entry_id"]
    )


@dataclass(frozen=True)
class TaskMonitor:
    """Records the task timings of one execution in a metrics table."""

    metrics: Table
    execution: str = field(default_factory=new_execution)

    @contextmanager
    def task(self, name: str) -> Iterator[None]:
        """Time the enclosed block and append a metrics record, whether it succeeds or raises."""
        started_at = datetime.now(UTC)
        timer_start = time.perf_counter()
        status = FAILURE
        try:
            yield
            status = SUCCESS
        finally:
            self._record(name, started_at, time.perf_counter() - timer_start, status)

    def finished_tasks(self) -> set[str]:
        """Return the names of the tasks that have succeeded in this execution."""
        if not self.metrics.exists():
            return set()
        records = self.metrics.read().filter(
            (F.col("execution") == self.execution) & (F.col("status") == SUCCESS)
        )
        return {
            row.task_name for row in records.select("task_name").distinct().collect()
        }

    def _record(
        self, name: str, started_at: datetime, elapsed_seconds: float, status: str
    ) -> None:
        log.info("Task %s ended in %s after %.1f s.", name, status, elapsed_seconds)
        # Tasks in this library process all feeds at once, so `feed_id` is null.
        entry = self.metrics.spark.range(1, numPartitions=1).select(
            F.lit(secrets.randbits(63)).cast("bigint").alias("entry_id"),
            F.lit(None).cast("bigint").alias("feed_id"),
            F.lit(name).alias("task_name"),
            F.lit(started_at.strftime(_TIMESTAMP_FORMAT)).alias("start_time"),
            F.lit(datetime.now(UTC).strftime(_TIMESTAMP_FORMAT)).alias("end_time"),
            F.lit(elapsed_seconds).alias("elapsed_time_seconds"),
        )
        replace(self.metrics, rebalance=False).append(
            _to_metrics_records(entry, status, self.execution)
        )


def _to_metrics_records(
    entries: DataFrame, status: str, execution: str | None
) -> DataFrame:
    return parse_timings(entries).withColumns(
        {
            "log_date": F.col("end_time").cast("date"),
            "log_hour": F.hour("end_time"),
            "status": F.lit(status),
            "execution": F.lit(execution).cast("string"),
        }
    )
