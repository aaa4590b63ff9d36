"""Task duration metrics: daily summaries, weekly percentiles and slow execution detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taplake.monitoring.task_monitor import parse_timings
from taplake.operators.ordering import (
    lower_middle,
    upper_middle,
    values_at_ranks,
    with_lookback,
)

ELAPSED = "elapsed_time_seconds"

# Limits the quantile sketch's rank error to 1/10,000 of the group size.
_SKETCH_ACCURACY = 10_000


def valid_entries(timing_log: DataFrame) -> DataFrame:
    """Return deduplicated timing log entries with valid start and end times."""
    return (
        parse_timings(timing_log).dropna(subset=["start_time", "end_time"]).distinct()
    )


def daily_durations(entries: DataFrame) -> DataFrame:
    """Aggregate durations by task and start date.

    Returns execution and feed counts, total, exact median and maximum duration, and share of the daily total.
    """
    group_keys = ["task_name", "start_date"]
    entries = entries.withColumn("start_date", F.col("start_time").cast("date"))
    median_bounds = values_at_ranks(
        entries, group_keys, ELAPSED, {"lower": lower_middle, "upper": upper_middle}
    )
    totals = entries.groupBy(*group_keys).agg(
        F.count_distinct("feed_id").alias("feeds"),
        F.sum(ELAPSED).alias("total_seconds"),
        F.max(ELAPSED).alias("max_seconds"),
    )
    daily_total_seconds = F.sum("total_seconds").over(Window.partitionBy("start_date"))
    return totals.join(median_bounds, group_keys).select(
        *group_keys,
        F.col("group_size").alias("executions"),
        "feeds",
        "total_seconds",
        ((F.col("lower") + F.col("upper")) / 2).alias("median_seconds"),
        "max_seconds",
        F.try_divide("total_seconds", daily_total_seconds).alias("share_of_day"),
    )


def weekly_percentiles(
    entries: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return execution counts and approximate duration percentiles per task and week (starting Monday)."""
    day = F.col("start_time").cast("date")
    estimates = F.percentile_approx(
        ELAPSED, [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    return entries.groupBy(
        "task_name", F.date_sub(day, F.weekday(day)).alias("week_start")
    ).agg(
        F.count("*").alias("executions"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def slow_executions(
    entries: DataFrame, lookback: int = 14, min_history: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return executions that took over `factor` times the trailing median for the same feed and task."""

    def collect_recent_durations(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": F.sort_array(
                F.collect_list(ELAPSED).over(window.rowsBetween(-lookback, -1))
            )
        }

    count = F.size("recent")
    baseline = F.col("baseline_seconds")
    lower, upper = (
        F.element_at("recent", rank(count).cast("int"))
        for rank in (lower_middle, upper_middle)
    )
    columns = ["entry_id", "feed_id", "task_name", "start_time", ELAPSED]
    partition_cols = ["feed_id", "task_name"]
    order_cols = ["start_time", "entry_id"]
    return (
        with_lookback(
            entries.select(*columns),
            partition_cols,
            order_cols,
            lookback,
            collect_recent_durations,
        )
        .select(
            *columns,
            F.when(count >= min_history, (lower + upper) / 2).alias("baseline_seconds"),
        )
        .filter((baseline > 0) & (F.col(ELAPSED) > factor * baseline))
        .withColumn("slowdown", F.col(ELAPSED) / baseline)
    )
