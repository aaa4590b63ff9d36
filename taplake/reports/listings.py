"""Reports on the current listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.text import website_host
from taplake.operators.joins import null_safe_join
from taplake.schemas import PLACE_FIELDS


def find_shared_hosts(listings: DataFrame, min_listings: int = 3) -> DataFrame:
    """Return website hosts with at least `min_listings` listings, and their city, country and closed listing counts."""
    return (
        listings.withColumn("host", website_host("website_url"))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct(F.struct(*PLACE_FIELDS)).alias("cities"),
            F.count_distinct("country").alias("countries"),
            F.count_if(F.col("brewery_type") == "closed").alias("closed"),
        )
        .filter(F.col("listings") >= min_listings)
    )


def sample_per_country(
    listings: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a stratified sample of up to `sample_size` listings per country, each with its sampling `weight`.

    Listings are ordered by a hash of the seed and their id, so the sample is deterministic, and a listing
    is displaced only by a new one with a smaller hash.
    """
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)
    # Spark applies the row number limit in each task before the shuffle, so no task receives all of a large country.
    ranked = listings.withColumn(
        "draw", F.row_number().over(Window.partitionBy("country").orderBy(sample_hash))
    )
    country_counts = listings.groupBy("country").agg(
        F.count("*").alias("country_listings")
    )
    return null_safe_join(
        ranked.filter(F.col("draw") <= sample_size).drop("draw"),
        country_counts,
        ["country"],
    ).withColumn(
        "weight",
        F.col("country_listings") / F.least("country_listings", F.lit(sample_size)),
    )
