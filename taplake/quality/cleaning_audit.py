"""Audits of the conform step: which raw values it merges, blanks, drops or leaves in conflict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.comparisons import join_matching_names
from taplake.functions.coordinates import parse_coordinate
from taplake.functions.text import clean_country, clean_text, fold_accents
from taplake.operators.rows import stack
from taplake.schemas import COORDINATE_LIMITS, LISTING_ATTRIBUTES, PLACE_FIELDS


def count_coordinate_outcomes(bronze: DataFrame) -> DataFrame:
    """Count raw values per country, coordinate and parse `outcome`, with the range of values written to silver.

    The outcomes are `missing`, `unparsable`, `clamped`, `comma` (a decimal comma) and `plain`.
    """
    raw, value = F.col("raw"), F.col("value")
    is_clamped = F.abs(value) > F.col("limit")
    outcome = (
        F.when(raw.isNull(), "missing")
        .when(value.isNull(), "unparsable")
        .when(is_clamped, "clamped")
        .when(raw.contains(","), "comma")
        .otherwise("plain")
    )
    silver_value = F.when(is_clamped, 0.0).otherwise(value)
    coordinates = {
        name: {
            "raw": F.col(name),
            "value": parse_coordinate(name),
            "limit": F.lit(limit),
        }
        for name, limit in COORDINATE_LIMITS.items()
    }
    return (
        bronze.withColumn("country", clean_country("country"))
        .select("country", stack("field_name", coordinates))
        .groupBy("country", "field_name", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(silver_value).alias("min_value"),
            F.max(silver_value).alias("max_value"),
        )
    )


def find_cleaning_collisions(bronze: DataFrame) -> DataFrame:
    """Find cleaned place values that are empty or have multiple raw spellings, with the most frequent spelling."""
    spelling_counts = (
        bronze.select(
            stack(
                "field_name", {name: {"spelling": F.col(name)} for name in PLACE_FIELDS}
            )
        )
        .filter(F.col("spelling").isNotNull())
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("rows"))
    )
    return (
        spelling_counts.groupBy("field_name", clean_text("spelling").alias("cleaned"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("rows").alias("row_count"),
            F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias(
                "top_spelling"
            ),
            F.max("rows").alias("top_spelling_rows"),
        )
        .filter((F.col("spellings") > 1) | (F.col("cleaned") == ""))
    )


def count_accent_folded_places(bronze: DataFrame) -> DataFrame:
    """Count distinct `listings` and `raw_spellings` per place, folding the accented characters that default cleaning removes."""
    # Daily snapshots repeat each listing, so deduplicate before sending rows through Python.
    listing_places = bronze.select("id", *PLACE_FIELDS).distinct()
    folded = listing_places.select(
        "id",
        F.struct(*PLACE_FIELDS).alias("raw"),
        *(fold_accents(name).alias(name) for name in PLACE_FIELDS)
    )
    return folded.groupBy(*PLACE_FIELDS).agg(
        F.count_distinct("id").alias("listings"),
        F.count_distinct("raw").alias("raw_spellings"),
    )


def find_state_mismatches(bronze: DataFrame) -> DataFrame:
    """Find records where `state_province`, which silver drops as redundant, differs from `state`.

    The `kind` is `one_null`, `spelling` (equal after cleaning) or `different`.
    """
    state = F.col("state")
    province = F.col("state_province")
    kind = (
        F.when(state.isNull() | province.isNull(), "one_null")
        .when(clean_text(state) == clean_text(province), "spelling")
        .otherwise("different")
    )
    mismatches = bronze.filter(~state.eqNullSafe(province)).groupBy(
        "id", state, province
    )
    return mismatches.agg(kind.alias("kind"), F.count("*").alias("row_count"))


def find_conflicting_ids(silver: DataFrame) -> DataFrame:
    """Find ids with multiple silver rows, with their number of `versions` and `differing_fields`."""

    def has_conflicting_values(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    return (
        silver.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            join_matching_names(
                {name: has_conflicting_values(name) for name in LISTING_ATTRIBUTES}
            ).alias("differing_fields"),
        )
        .filter(F.col("versions") > 1)
    )
