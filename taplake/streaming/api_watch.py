"""Streaming monitors for source API health and ingestion run progress."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taplake.functions.comparisons import floor_div
from taplake.operators.joins import lookup_join
from taplake.sources.paged_api import PAGE_KEY, validate_responses, is_ok, plan_pages
from taplake.storage.keyed import KeyedTable
from taplake.storage.table import Table
from taplake.storage.workspace import materialize
from taplake.streaming.batches import deduplicate_stream, for_each_batch

HTTP_TOO_MANY_REQUESTS = 429

# Response columns needed to compute API health metrics.
HEALTH_FIELDS = ("response_id", "fetched_at", "status_code", "elapsed_ms")

_HEALTH_SCHEMA = (
    "window_start timestamp_ntz, responses long, errors long, throttled long, error_rate double, "
    "mean_elapsed_ms double, max_elapsed_ms int"
)
_PLAN_SCHEMA = "run_id long, ingest_date date, pages_needed long"


def health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the windowed metrics table maintained by `start_health_stream`."""
    return KeyedTable(spark, path, _HEALTH_SCHEMA, ["window_start"])


def start_health_stream(
    responses_df: DataFrame,
    target_table: KeyedTable,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    window: str = "30 minutes",
    slide: str = "10 minutes",
) -> StreamingQuery:
    """Deduplicate responses and upsert error, throttling and latency metrics per sliding window."""
    deduplicated_df = deduplicate_stream(
        responses_df.select(*HEALTH_FIELDS), ["response_id"]
    )
    windowed_df = deduplicated_df.groupBy(
        F.window("fetched_at", window, slide)["start"].alias("window_start")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(~is_ok()).alias("errors"),
        F.count_if(F.col("status_code") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    metrics_df = windowed_df.withColumn(
        "error_rate", F.col("errors") / F.col("responses")
    )
    return for_each_batch(
        metrics_df, target_table.upsert, checkpoint_path, trigger_interval
    )


@dataclass(frozen=True)
class RunTracker:
    """Joins page responses to their run metadata, regardless of arrival order or lateness.

    Without a watermark, a stream-stream join would keep every response in state, with all of a run's
    responses in one task. Instead, both streams are reduced to compact events in a table, and each
    micro-batch recomputes status only for the affected runs. Events are partitioned into ranges of
    `runs_per_range` run IDs, so a late page for an old run reads only that run's partition.
    """

    spark: SparkSession
    folder: str
    deadline: timedelta = timedelta(hours=2)
    runs_per_range: int = 10_000

    @property
    def events(self) -> Table:
        """Event log of run plans (`pages_needed`) and valid page arrivals (`page`). Duplicates are harmless."""
        schema = f"{_PLAN_SCHEMA}, page int, happened_at timestamp_ntz, run_range long"
        return Table(self.spark, f"{self.folder}/events", schema, "run_range")

    @property
    def status(self) -> KeyedTable:
        """Status of each run with a known total: `incomplete` or, once complete, `on_time` or `late`."""
        schema = f"{_PLAN_SCHEMA}, pages_received long, completed_at timestamp_ntz, status string"
        return KeyedTable(
            self.spark, f"{self.folder}/status", schema, ["ingest_date", "run_id"]
        )

    def start(
        self,
        metadata_df: DataFrame,
        responses_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start tracking run status from the metadata and page response streams."""
        plans_df = (
            plan_pages(metadata_df)
            .filter(F.col("problem").isNull())
            .select(
                "run_id",
                "ingest_date",
                F.col("pages").alias("pages_needed"),
                F.col("requested_at").alias("happened_at"),
            )
        )
        valid_pages_df = validate_responses(responses_df).filter(
            F.col("records").isNotNull()
        )
        arrivals_df = valid_pages_df.select(
            *PAGE_KEY, F.col("fetched_at").alias("happened_at")
        )
        events_df = plans_df.unionByName(arrivals_df, allowMissingColumns=True)
        return for_each_batch(
            events_df, self._record, f"{self.folder}/checkpoint", trigger_interval
        )

    def _record(self, batch_df: DataFrame) -> None:
        run_range = floor_div(F.col("run_id"), self.runs_per_range)
        batch_df = materialize(
            batch_df.distinct().withColumn("run_range", run_range), self.spark
        )
        self.events.append(batch_df)
        partition_events_df = self.events.read_partitions(
            self.events.partition_sizes(batch_df)
        )
        run_events_df = lookup_join(
            partition_events_df,
            batch_df.select("run_id").distinct(),
            ["run_id"],
            ["page"],
            "left_semi",
        )
        self.status.upsert(self._assess(run_events_df))

    def _assess(self, events_df: DataFrame) -> DataFrame:
        pages_needed = F.col("pages_needed")
        pages_received = F.col("pages_received")
        completed_at = F.col("completed_at")
        plans_df = events_df.filter(pages_needed.isNotNull()).drop("page").distinct()
        plans_df = plans_df.withColumnRenamed("happened_at", "requested_at")
        # Plan events are included with a null page, so runs with no pages still appear in the result.
        arrivals_df = events_df.groupBy(*PAGE_KEY).agg(
            F.min("happened_at").alias("received_at")
        )
        page_received_at = F.when(
            F.col("page").between(1, pages_needed), F.col("received_at")
        )
        status = (
            F.when(completed_at.isNull(), "incomplete")
            .when(completed_at <= F.col("requested_at") + self.deadline, "on_time")
            .otherwise("late")
        )
        return (
            lookup_join(arrivals_df, plans_df, ["run_id"], ["page"])
            .groupBy(*plans_df.columns)
            .agg(
                F.count(page_received_at).alias("pages_received"),
                F.max(page_received_at).alias("last_receipt"),
            )
            .withColumn(
                "completed_at",
                F.when(
                    pages_received == pages_needed,
                    F.coalesce("last_receipt", "requested_at"),
                ),
            )
            .withColumn("status", status)
        )
