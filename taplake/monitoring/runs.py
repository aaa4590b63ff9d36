"""Pipeline run monitoring: run reconstruction, refresh gaps, task concurrency and load delays."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.comparisons import ceil_div
from taplake.functions.times import seconds_between, start_of_hour
from taplake.monitoring.durations import ELAPSED
from taplake.operators.ordering import running_totals, values_at_ranks, with_lookback
from taplake.schedule import DAILY_TASKS, DUE_TIME, GOLD_TASK, INGESTION_TASK
from taplake.storage.workspace import materialize

_HOUR = timedelta(hours=1)


def reconstruct_runs(
    entries: DataFrame, max_gap: timedelta = timedelta(minutes=20)
) -> DataFrame:
    """Sessionize each feed's entries into runs, with their time range, busy time, slowest task and completeness.

    Entries have no run id, so a new run starts at each ingestion task and after any gap longer than `max_gap`.
    """
    order_cols = ["start_time", "entry_id"]
    task = F.col("task_name")
    lagged_df = with_lookback(
        entries,
        ["feed_id"],
        order_cols,
        1,
        lambda window: {"previous_end": F.lag("end_time").over(window)},
    )
    is_same_run = (task != INGESTION_TASK) & (
        F.col("start_time") <= F.col("previous_end") + max_gap
    )
    return (
        running_totals(
            lagged_df,
            ["feed_id"],
            order_cols,
            {"run": F.when(is_same_run, 0).otherwise(1)},
        )
        .groupBy("feed_id", "run")
        .agg(
            F.min_by("entry_id", F.struct(*order_cols)).alias("first_entry_id"),
            F.min("start_time").alias("started_at"),
            F.max("end_time").alias("ended_at"),
            F.count("*").alias("tasks"),
            F.sum(ELAPSED).alias("busy_seconds"),
            F.min_by(task, F.struct(-F.col(ELAPSED), *order_cols)).alias(
                "slowest_task"
            ),
            F.least(*(F.bool_or(task == name) for name in DAILY_TASKS)).alias(
                "complete"
            ),
        )
        .select(
            "first_entry_id",
            "feed_id",
            "started_at",
            "ended_at",
            "tasks",
            "busy_seconds",
            "slowest_task",
            "complete",
        )
    )


def gold_refresh_gaps(entries: DataFrame) -> DataFrame:
    """Return each range of consecutive schedule days on which a feed's gold task did not finish.

    A schedule day starts at the run's due time, so a run that crosses midnight is attributed to a single day.
    """
    day = F.col("day")
    feed_days = materialize(
        entries.groupBy(
            "feed_id", (F.col("start_time") - DUE_TIME).cast("date").alias("day")
        ).agg(F.bool_or(F.col("task_name") == GOLD_TASK).alias("refreshed"))
    )
    period_start, period_end = (
        feed_days.agg(agg_func(day)).scalar() for agg_func in (F.min, F.max)
    )
    # Add a sentinel row per feed on the day after the period ends to close any ongoing gap.
    sentinels = (
        feed_days.select("feed_id")
        .distinct()
        .withColumn("day", F.date_add(period_end, 1))
    )
    boundaries = (
        feed_days.filter("refreshed").select("feed_id", day).unionByName(sentinels)
    )
    return (
        boundaries.withColumn(
            "previous_mark", F.lag(day).over(Window.partitionBy("feed_id").orderBy(day))
        )
        .select(
            "feed_id",
            F.coalesce(F.date_add("previous_mark", 1), period_start).alias("first_day"),
            F.date_sub(day, 1).alias("last_day"),
        )
        .withColumns(
            {
                "days": F.datediff("last_day", "first_day") + 1,
                "ongoing": F.col("last_day") == period_end,
            }
        )
        .filter(F.col("days") > 0)
    )


def hourly_concurrency(entries: DataFrame) -> DataFrame:
    """Return the task count, peak concurrency, earliest peak time and busy seconds for each clock hour.

    Entries are split at hour boundaries so the sweep line processes each hour independently. Start and
    end events are pre-aggregated per second, limiting each sweep to 3601 rows regardless of task count.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    hour = F.col("hour_start")
    hours = F.sequence(start_of_hour(start), end - timedelta(seconds=1), F.lit(_HOUR))
    events = F.array(
        F.struct(F.greatest(start, hour).alias("instant"), F.lit(1).alias("step")),
        F.struct(F.least(end, hour + _HOUR).alias("instant"), F.lit(-1).alias("step")),
    )
    deltas = (
        entries.filter(end > start)
        .withColumn("hour_start", F.explode(hours))
        .select(hour, F.inline(events))
        .groupBy(hour, "instant")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    return (
        deltas.withColumn(
            "running", F.sum("step").over(Window.partitionBy(hour).orderBy("instant"))
        )
        .groupBy(hour)
        .agg(
            F.sum("starts").alias("tasks"),
            F.max("running").alias("peak"),
            F.min_by("instant", F.struct(-F.col("running"), "instant")).alias(
                "peak_at"
            ),
            F.sum(-F.col("step") * seconds_between(hour, F.col("instant"))).alias(
                "busy_seconds"
            ),
        )
    )


def load_delays(
    bronze: DataFrame, allowed_delay: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return daily counts of late records and feeds, with the exact p95 and maximum delay past the due time."""
    due_at = F.col("ingest_date").cast("timestamp_ntz") + DUE_TIME
    delay = seconds_between(due_at, F.col("loaded_at")).alias("delay")
    records = bronze.select("record_id", "feed_id", "ingest_date", delay).distinct()
    is_late = F.col("delay") > int(allowed_delay.total_seconds())
    late_counts = records.groupBy("ingest_date").agg(
        F.count_if(is_late).alias("late_records"),
        F.count_distinct(F.when(is_late, F.col("feed_id"))).alias("late_feeds"),
    )
    ranks = {
        "p95_delay_seconds": lambda size: ceil_div(size * 95, 100),
        "max_delay_seconds": lambda size: size,
    }
    return (
        values_at_ranks(records, ["ingest_date"], "delay", ranks)
        .join(late_counts, "ingest_date")
        .select(
            "ingest_date",
            F.col("group_size").alias("records"),
            "late_records",
            "late_feeds",
            *ranks
        )
    )
