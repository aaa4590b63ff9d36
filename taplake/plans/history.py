"""Track listing changes between daily snapshots.

Every job here first deduplicates each listing to one row per day, so window partitions are bounded
by the number of days regardless of how often an id occurs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.comparisons import differing_fields
from taplake.operators.joins import ROWS_PER_TASK, lookup_join
from taplake.operators.sizes import get_target_parallelism
from taplake.plans.conform import RECENCY_ORDER, conform, get_latest_records
from taplake.schemas import CONFORMED_SCHEMA, LISTING_ATTRIBUTES, SILVER_FIELDS
from taplake.storage.table import Table
from taplake.storage.workspace import materialize

_HISTORY_SCHEMA = f"{CONFORMED_SCHEMA}, version int, valid_from date, valid_to date, is_current boolean"

# Rows are counted per hash bucket of their id, so the list of skewed buckets is small enough to broadcast at any scale.
_ID_BUCKETS = 2**20


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of listing versions, partitioned by `is_current`."""
    return Table(spark, path, _HISTORY_SCHEMA, "is_current", rebalance=False)


def build_listing_versions(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version whenever a listing's conformed fields change.

    A version is valid from its first day up to, but excluding, the first day of the next.
    """
    listing_window = Window.partitionBy("id").orderBy("ingest_date")
    attributes = F.struct(*LISTING_ATTRIBUTES)
    valid_to = F.lead("ingest_date").over(listing_window)
    return (
        conform(
            get_latest_records(
                _repartition_by_id(bronze), LISTING_ATTRIBUTES, per=["ingest_date"]
            )
        )
        .withColumn(
            "is_unchanged",
            attributes.eqNullSafe(F.lag(attributes).over(listing_window)),
        )
        .filter(~F.col("is_unchanged"))
        .select(
            *SILVER_FIELDS,
            F.row_number().over(listing_window).alias("version"),
            F.col("ingest_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def diff_snapshots(bronze: DataFrame) -> DataFrame:
    """Return the listings `added`, `removed` or `changed` between consecutive snapshots of each feed."""
    snapshot_key = ["feed_id", "ingest_date"]
    day = F.col("ingest_date")
    feed_window = Window.partitionBy("feed_id").orderBy(day)
    snapshot_dates = (
        bronze.select(*snapshot_key)
        .distinct()
        .withColumns(
            {
                "previous_snapshot": F.lag(day).over(feed_window),
                "next_snapshot": F.lead(day).over(feed_window),
            }
        )
    )

    listing_window = Window.partitionBy("feed_id", "id").orderBy(day)
    attributes = F.struct(*LISTING_ATTRIBUTES)
    prev_seen = F.col("previous_seen")
    next_seen = F.col("next_seen")
    differences = F.col("differences")
    listing_diffs = (
        conform(get_latest_records(bronze, LISTING_ATTRIBUTES, per=snapshot_key))
        .withColumn("before", F.lag(attributes).over(listing_window))
        .select(
            *snapshot_key,
            "id",
            F.lag(day).over(listing_window).alias("previous_seen"),
            F.lead(day).over(listing_window).alias("next_seen"),
            differing_fields(F.col("before"), attributes, LISTING_ATTRIBUTES).alias(
                "differences"
            ),
        )
    )
    # Most rows are unchanged and present on both adjacent days, so filter them out before the join.
    is_unchanged = (
        (differences == "")
        & prev_seen.eqNullSafe(F.date_sub(day, 1))
        & next_seen.eqNullSafe(F.date_add(day, 1))
    )
    candidates = lookup_join(
        materialize(listing_diffs.filter(~is_unchanged)),
        snapshot_dates,
        snapshot_key,
        ["id"],
    )

    prev_date = F.col("previous_snapshot")
    next_date = F.col("next_snapshot")
    null_fields = F.lit(None).cast("string")
    event_cases = [
        (
            prev_date.isNotNull() & ~prev_seen.eqNullSafe(prev_date),
            (day, prev_date, F.lit("added"), null_fields),
        ),
        (
            (prev_seen == prev_date) & (differences != ""),
            (day, prev_date, F.lit("changed"), differences),
        ),
        (
            next_date.isNotNull() & ~next_seen.eqNullSafe(next_date),
            (next_date, day, F.lit("removed"), null_fields),
        ),
    ]
    event_type = "struct<ingest_date:date,previous_date:date,change:string,changed_fields:string>"
    events = F.array(
        *(
            F.when(condition, F.struct(*values).cast(event_type))
            for condition, values in event_cases
        )
    )
    return (
        candidates.select("feed_id", "id", F.inline(events))
        .filter(F.col("change").isNotNull())
        .select(*snapshot_key, "id", "previous_date", "change", "changed_fields")
    )


def count_type_changes(bronze: DataFrame) -> DataFrame:
    """Count brewery type transitions, such as planning to micro, by day, country, `from_type` and `to_type`."""
    records_with_type = bronze.filter(F.col("brewery_type").isNotNull())
    changes = (
        get_latest_records(
            records_with_type, ["brewery_type", "country"], per=["ingest_date"]
        )
        .withColumn(
            "from_type",
            F.lag("brewery_type").over(Window.partitionBy("id").orderBy("ingest_date")),
        )
        .filter(F.col("from_type") != F.col("brewery_type"))
    )
    return (
        conform(changes)
        .groupBy(
            "ingest_date",
            "country",
            "from_type",
            F.col("brewery_type").alias("to_type"),
        )
        .agg(F.count("*").alias("listings"))
    )


def _repartition_by_id(bronze: DataFrame) -> DataFrame:
    """Repartition records by id so that downstream per-id windows need no further shuffle.

    To limit skew, buckets exceeding `ROWS_PER_TASK` are first deduplicated to the latest row per id and day.
    """
    records = bronze.filter(F.col("id").isNotNull()).select(
        *SILVER_FIELDS, *RECENCY_ORDER
    )
    bucketed = records.withColumn("slot", F.pmod(F.hash("id"), _ID_BUCKETS))
    hot_buckets = materialize(
        bucketed.groupBy("slot")
        .count()
        .filter(F.col("count") > ROWS_PER_TASK)
        .select("slot")
    )
    if not hot_buckets.isEmpty():
        skewed, unskewed = (
            bucketed.join(F.broadcast(hot_buckets), "slot", how)
            for how in ("left_semi", "left_anti")
        )
        records = unskewed.drop("slot").unionByName(
            get_latest_records(skewed, LISTING_ATTRIBUTES, per=["ingest_date"])
        )
    # Once sorted, a listing's near-identical daily rows compress to little more than one row. AQE would
    # mistake the small shuffle partitions for low row counts and coalesce them, so set the partition count explicitly.
    return records.sortWithinPartitions("id", "ingest_date").repartition(
        get_target_parallelism(bronze.sparkSession), "id"
    )
