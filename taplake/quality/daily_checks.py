"""Daily quality checks on the bronze archive: business rules, feed volumes and null rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.text import all_non_empty
from taplake.operators.rows import stack
from taplake.schemas import BREWERY_TYPES, SOURCE_FIELDS


def get_record_rules() -> dict[str, Column]:
    """Return the row-level business rules for raw records. A null result counts as a violation."""
    url = F.col("website_url")
    return {
        "id_present": all_non_empty("id"),
        "known_type": F.col("brewery_type").isin(*BREWERY_TYPES),
        "coordinates_paired": F.col("latitude").isNull() == F.col("longitude").isNull(),
        "street_matches": F.col("street").eqNullSafe(F.col("address_1")),
        "url_scheme": url.isNull() | url.rlike("(?i)^https?://"),
    }


def build_rule_scorecard(bronze: DataFrame, max_failure_percent: int = 1) -> DataFrame:
    """Return the `checked` and `failed` record counts and a `passed` flag per day and rule.

    In addition to `get_record_rules`, the `id_unique` rule requires ids to be unique within a feed's snapshot.
    """
    rules = get_record_rules()
    unique_key = ["ingest_date", "feed_id", "id"]
    # Project each record to flags first, so deduplicating redelivered records shuffles less data.
    violation_flags = bronze.select(
        "record_id",
        *unique_key,
        *(
            (~predicate.eqNullSafe(True)).alias(name)
            for name, predicate in rules.items()
        ),
    ).distinct()
    per_id = violation_flags.groupBy(*unique_key).agg(
        F.count("*").alias("records"), *(F.count_if(name).alias(name) for name in rules)
    )
    duplicate_count = F.when(
        F.col("id").isNotNull() & (F.col("records") > 1), F.col("records")
    ).otherwise(0)
    per_day = per_id.groupBy("ingest_date").agg(
        F.sum("records").alias("checked"),
        F.sum(duplicate_count).alias("id_unique"),
        *(F.sum(name).alias(name) for name in rules),
    )
    scores = {
        name: {"checked": F.col("checked"), "failed": F.col(name)}
        for name in ["id_unique", *rules]
    }
    return per_day.select("ingest_date", stack("rule_name", scores)).withColumn(
        "passed", F.col("failed") * 100 <= F.col("checked") * max_failure_percent
    )


def detect_volume_anomalies(
    bronze: DataFrame, max_change_percent: int = 30
) -> DataFrame:
    """Find days when a feed's record count differs from the previous calendar day's by more than `max_change_percent`.

    The `alert` is `missing`, `appeared`, `drop` or `surge`.
    """
    day = F.col("ingest_date")
    record_count = F.col("records")
    previous_count = F.col("previous_records")
    volumes = bronze.groupBy("feed_id", day).agg(
        F.count_distinct("record_id").alias("records")
    )
    previous_volumes = volumes.select(
        "feed_id",
        F.date_add(day, 1).alias("ingest_date"),
        record_count.alias("previous_records"),
    )
    first_day, last_day = (
        bronze.agg(agg_func(day)).scalar() for agg_func in (F.min, F.max)
    )
    alert = (
        F.when(record_count == 0, "missing")
        .when(previous_count == 0, "appeared")
        .when(record_count < previous_count, "drop")
        .otherwise("surge")
    )
    return (
        volumes.join(previous_volumes, ["feed_id", "ingest_date"], "full")
        .fillna(0, ["records", "previous_records"])
        .filter((day > first_day) & (day <= last_day))
        .filter(
            F.abs(record_count - previous_count) * 100
            > previous_count * max_change_percent
        )
        .withColumn("alert", alert)
    )


def compute_null_rates(bronze: DataFrame, max_drift_points: int = 5) -> DataFrame:
    """Compute the null rate per day and source field, flagging changes above `max_drift_points` percentage points."""
    null_flags = bronze.select(
        "record_id",
        "ingest_date",
        *(F.isnull(name).alias(name) for name in SOURCE_FIELDS),
    )
    per_day = (
        null_flags.distinct()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(name).alias(name) for name in SOURCE_FIELDS),
        )
    )
    per_field = per_day.select(
        "ingest_date",
        stack(
            "field_name",
            {
                name: {"records": F.col("records"), "null_count": F.col(name)}
                for name in SOURCE_FIELDS
            },
        ),
    )

    # Window partitions stay small: after aggregation, each field has only one row per day.
    field_window = Window.partitionBy("field_name").orderBy("ingest_date")
    null_rate = F.col("null_count") / F.col("records")
    # Compare rates by cross-multiplying, since floating-point error could misclassify a change exactly at the threshold.
    nulls, records = (
        F.col(name).cast("decimal(17,0)") for name in ("null_count", "records")
    )
    previous_nulls, previous_records = (
        F.lag(count).over(field_window) for count in (nulls, records)
    )
    has_drifted = (
        F.abs(nulls * previous_records - previous_nulls * records) * 100
        > records * previous_records * max_drift_points
    )
    return per_field.withColumns(
        {
            "null_rate": null_rate,
            "previous_rate": F.lag(null_rate).over(field_window),
            "drifted": has_drifted.eqNullSafe(True),
        }
    )
