"""Approximate profiling of the bronze archive using sketches, which need one scan and shuffle only bounded-size summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplake.functions.text import clean_country, clean_text
from taplake.operators.rows import stack
from taplake.schemas import SOURCE_FIELDS
from taplake.storage.table import Table

# 2^15 HyperLogLog registers give a standard error of 0.6 percent in at most 32 KB.
_LOG2_REGISTERS = 15


def estimate_distinct_values(bronze: DataFrame) -> DataFrame:
    """Return the exact `non_null` count and a `distinct_estimate` per day and source field."""
    field_metrics = {
        name: {
            "non_null": F.count(name),
            "distinct_estimate": F.hll_sketch_estimate(_build_hll_sketch(name)),
        }
        for name in SOURCE_FIELDS
    }
    return bronze.groupBy("ingest_date").agg(stack("field_name", field_metrics))


def reach_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores one HyperLogLog sketch of listing ids per country and day."""
    return Table(
        spark, path, "country string, ingest_date date, ids binary", "ingest_date"
    )


def store_reach_sketches(bronze: DataFrame, sketch_table: Table) -> None:
    """Build sketches for the days in `bronze` and overwrite only those days' partitions."""
    listings = bronze.filter(F.col("id").isNotNull()).withColumn(
        "country", clean_country("country")
    )
    sketch_table.replace_partitions(
        listings.groupBy("country", "ingest_date").agg(
            _build_hll_sketch("id").alias("ids")
        )
    )


def estimate_listing_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct listings per country using only the sketches."""
    cumulative_window = Window.partitionBy("country").orderBy("ingest_date")
    return sketches.select(
        "country",
        "ingest_date",
        F.hll_sketch_estimate("ids").alias("day_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
            "to_date_estimate"
        ),
    )


def find_frequent_places(bronze: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return every cleaned place whose fraction of rows is at least `min_support`, and none below half of that.

    The frequent-items sketch uses enough counters to keep its error well below a quarter of `min_support`,
    so the threshold can be set midway between the two bounds.
    """
    place = F.struct(
        clean_country("country").alias("country"),
        clean_text("state").alias("state"),
        clean_text("city").alias("city"),
    )
    top_k = round(2 / min_support)
    max_items_tracked = round(40 / min_support)
    summary = bronze.select(F.to_json(place).alias("place")).agg(
        F.call_function(
            "approx_top_k", F.col("place"), F.lit(top_k), F.lit(max_items_tracked)
        ).alias("top"),
        F.count("*").alias("total_rows"),
    )
    return (
        summary.select(F.inline("top").alias("place", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))
        .withColumn(
            "place", F.from_json("place", "country string, state string, city string")
        )
        .select("place.*", "estimated_rows", "total_rows")
    )


def _build_hll_sketch(column_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)), _LOG2_REGISTERS
    )
