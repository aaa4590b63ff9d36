"""Lazy transformations from raw records to silver rows and current listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.coordinates import parse_coordinate, zero_if_out_of_range
from taplake.functions.text import clean_country, clean_text
from taplake.operators.rows import get_latest_per_key
from taplake.schemas import COORDINATE_LIMITS, LISTING_ATTRIBUTES, SILVER_FIELDS

# Chronological sort order of a listing's rows. Load time is excluded, so late-arriving data never overrides newer rows.
RECENCY_ORDER = ("ingest_date", "record_id")

# Text fields to clean. `country` is handled separately.
_CLEANED_FIELDS = ("address_1", "address_2", "address_3", "street", "city", "state")


def conform(records: DataFrame) -> DataFrame:
    """Clean location and address fields, parse and range-check coordinates, and drop `state_province`.

    Accepts any subset of the source fields. Other columns pass through unchanged.
    """
    cleaned = records.select(
        *(
            _clean_field(name).alias(name)
            for name in records.columns
            if name != "state_province"
        )
    )
    # The range check references its input twice. A separate projection avoids parsing the value twice.
    limits = {
        axis: limit
        for axis, limit in COORDINATE_LIMITS.items()
        if axis in records.columns
    }
    return cleaned.withColumns(
        {
            axis: zero_if_out_of_range(F.col(axis), limit)
            for axis, limit in limits.items()
        }
    )


def build_silver_rows(records: DataFrame) -> DataFrame:
    """Conform and deduplicate records, keeping one row for each distinct version of an id."""
    return conform(records.select(*SILVER_FIELDS)).distinct()


def build_silver_lineage(bronze: DataFrame) -> DataFrame:
    """Return the silver rows with their record and feed counts, first and last seen dates, and first record id."""
    return (
        conform(bronze)
        .groupBy(*SILVER_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("feed_id").alias("feeds"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def get_latest_records(
    bronze: DataFrame, fields: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest raw row for each combination of non-null id and `per` columns.

    The result contains those key columns, `fields` and the `RECENCY_ORDER` columns.
    """
    columns = dict.fromkeys(["id", *per, *fields, *RECENCY_ORDER])
    return get_latest_per_key(
        bronze.filter(F.col("id").isNotNull()).select(*columns),
        ["id", *per],
        RECENCY_ORDER,
    )


def get_current_listings(
    bronze: DataFrame, fields: Sequence[str] = LISTING_ATTRIBUTES
) -> DataFrame:
    """Return the latest conformed row per listing. Pass only the needed `fields` to reduce scan and shuffle size."""
    return conform(get_latest_records(bronze, fields))


def _clean_field(name: str) -> Column:
    if name in COORDINATE_LIMITS:
        return parse_coordinate(name)
    if name == "country":
        return clean_country(name)
    return clean_text(name) if name in _CLEANED_FIELDS else F.col(name)
