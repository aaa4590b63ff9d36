"""Task duration forecasting as the product of a per-feed baseline level, weekday seasonality and a trend.

The model is fitted in log space with medians and clipped residuals, making it robust to occasional
very slow executions. All components are Spark aggregates, so it scales with the number of feeds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.monitoring.durations import ELAPSED
from taplake.operators.joins import lookup_join
from taplake.storage.workspace import materialize

_SERIES_KEYS = ["feed_id", "task_name"]

# Clipping bound, in log space, for each execution's residual and for the combined calendar effect.
_MAX_EFFECT = 0.7


def hold_out_last_days(
    entries: DataFrame, days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Split entries into (train, holdout), holding out the `days` calendar days ending on the latest start date."""
    start_date = F.col("start_time").cast("date")
    is_recent = start_date > F.date_sub(entries.agg(F.max(start_date)).scalar(), days)
    return entries.filter(~is_recent), entries.filter(is_recent)


def forecast_durations(history: DataFrame, planned: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to `planned` executions, using only their feed, task and start date.

    Unseen feeds fall back to the task's median level, and unseen tasks to the global median level.
    """
    observed = history.filter(
        (F.col(ELAPSED) > 0) & (F.col(ELAPSED) < float("inf"))
    ).select(
        "entry_id",
        *_SERIES_KEYS,
        *_calendar_features(),
        F.log(ELAPSED).alias("log_seconds")
    )
    levels = materialize(
        observed.groupBy(*_SERIES_KEYS).agg(
            _median("log_seconds").alias("level"), F.avg("day").alias("level_day")
        )
    )
    day_offset = F.col("day") - F.col("level_day")
    residuals = lookup_join(observed, levels, _SERIES_KEYS, ["entry_id"]).withColumn(
        "residual", _clip_effect(F.col("log_seconds") - F.col("level"))
    )
    weekday_stats = materialize(
        residuals.groupBy("weekday").agg(
            F.avg("residual").alias("weekday_effect"),
            F.avg(day_offset).alias("weekday_days_on"),
            F.regr_sxy("residual", day_offset).alias("covariation"),
            F.regr_sxx("residual", day_offset).alias("variation"),
        )
    )
    trend_slope = weekday_stats.agg(
        F.try_divide(F.sum("covariation"), F.sum("variation"))
    ).scalar()
    task_levels = levels.groupBy("task_name").agg(_median("level").alias("task_level"))

    level = F.coalesce(
        "level", "task_level", levels.agg(_median("level")).scalar(), F.lit(0.0)
    )
    trend_effect = trend_slope * (day_offset - F.col("weekday_days_on"))
    calendar_effect = _clip_effect(
        F.coalesce("weekday_effect", F.lit(0.0)) + F.coalesce(trend_effect, F.lit(0.0))
    )
    features_df = planned.select("*", *_calendar_features())
    for lookup_df, join_keys in (
        (levels, _SERIES_KEYS),
        (task_levels, ["task_name"]),
        (weekday_stats, ["weekday"]),
    ):
        features_df = lookup_join(
            features_df, lookup_df, join_keys, planned.columns, "left"
        )
    return features_df.select(
        *planned.columns, F.exp(level + calendar_effect).alias("predicted_seconds")
    )


def _calendar_features() -> list[Column]:
    start_date = F.col("start_time").cast("date")
    return [
        F.unix_date(start_date).alias("day"),
        F.weekday(start_date).alias("weekday"),
    ]


def _median(col_name: str) -> Column:
    return F.percentile_approx(col_name, 0.5)


def _clip_effect(effect: Column) -> Column:
    return F.least(F.greatest(effect, F.lit(-_MAX_EFFECT)), F.lit(_MAX_EFFECT))
