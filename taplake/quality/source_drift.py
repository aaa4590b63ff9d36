"""Source drift detection: schema drift (new keys and types) and pagination drift within a run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.json_values import element_ids
from taplake.operators.joins import lookup_join
from taplake.sources.fetchers import get_latest_responses
from taplake.sources.json_files import count_key_types
from taplake.sources.paged_api import PAGE_KEY, is_ok
from taplake.storage.workspace import materialize


def profile_daily_key_types(files: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the record count, share of daily records, status and first-seen date per day, key and JSON type.

    The status is `expected`, `unexpected_type`, or `unknown_key` for a key without a rule.
    """
    counts = materialize(count_key_types(files.select("ingest_date", "content")))
    daily_totals = counts.filter(F.col("key").isNull()).select(
        "ingest_date", F.col("records").alias("day_records")
    )
    field_counts = counts.filter(F.col("key").isNotNull()).withColumnRenamed(
        "key", "field_name"
    )

    actual_type = F.col("json_type")
    status = (
        F.when(F.col("rule_type").isNull(), "unknown_key")
        .when(
            (actual_type == F.col("rule_type"))
            | (actual_type == "null") & F.col("allows_null"),
            "expected",
        )
        .otherwise("unexpected_type")
    )
    return (
        lookup_join(field_counts, daily_totals, ["ingest_date"], ["field_name"])
        .join(
            rules_df.withColumnRenamed("json_type", "rule_type"), "field_name", "left"
        )
        .select(
            "ingest_date",
            "field_name",
            "json_type",
            "records",
            (F.col("records") / F.col("day_records")).alias("share"),
            status.alias("status"),
            F.min("ingest_date")
            .over(Window.partitionBy("field_name", "json_type"))
            .alias("first_seen"),
        )
    )


def find_duplicate_ids(responses: DataFrame) -> DataFrame:
    """Find duplicate ids in each run's latest responses, with the first and last page they appear on.

    When the result set shifts between two requests, one listing is returned twice and another is skipped,
    so the record count still matches.
    """
    return (
        get_latest_responses(responses)
        .filter(is_ok())
        .select(*PAGE_KEY, F.explode(element_ids("body")).alias("id"))
        .filter(F.col("id").isNotNull())
        .groupBy("run_id", "id")
        .agg(
            F.count("*").alias("copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter(F.col("copies") > 1)
    )
