"""Geospatial queries on the listings. Each takes a Spark session and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from taplake.functions.coordinates import has_coordinates
from taplake.geo import addresses, maps, repair
from taplake.operators.proximity import COORDINATES, nearest_neighbours
from taplake.plans.conform import (
    RECENCY_ORDER,
    get_current_listings,
    get_latest_records,
)
from taplake.schemas import PLACE_FIELDS
from taplake.sources.dataset import read_bronze
from taplake.storage.workspace import materialize, pruning_steps


@pruning_steps
def swapped_coordinates(spark: SparkSession, dataset: str) -> DataFrame:
    """Return listings whose latitude and longitude are swapped, with the corrected coordinates."""
    return repair.find_swapped_coordinates(read_bronze(spark, dataset))


@pruning_steps
def coordinate_backfill(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate a position from the city or state for each listing without usable coordinates."""
    return repair.backfill_positions(
        get_current_listings(read_bronze(spark, dataset), [*PLACE_FIELDS, *COORDINATES])
    )


def address_standardization(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each listing's house number, road, unit and postal code in its country's standard format."""
    return addresses.standardize_addresses(
        get_latest_records(read_bronze(spark, dataset), addresses.ADDRESS_FIELDS)
    )


def map_grid_density(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the listing count, mean position and most common type per grid cell of 8, 1 and 1/8 degrees."""
    return maps.grid_density(_located(spark, dataset, "brewery_type"))


@pruning_steps
def nearest_brewery(
    spark: SparkSession, dataset: str, limit_m: int = 50_000
) -> DataFrame:
    """Return each geocoded listing's nearest neighbour within `limit_m`, with the distance in metres."""
    return nearest_neighbours(materialize(_located(spark, dataset)), limit_m)


@pruning_steps
def brewery_districts(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster breweries within 500 metres of one another into districts, regardless of city name."""
    return maps.walkable_districts(materialize(_located(spark, dataset)))


@pruning_steps
def service_regions(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster the geocoded listings into 20 compact regions for cross-border planning."""
    return maps.compact_regions(materialize(_located(spark, dataset)))


def _located(spark: SparkSession, dataset: str, *fields: str) -> DataFrame:
    listings = get_current_listings(
        read_bronze(spark, dataset), [*COORDINATES, *fields]
    )
    return listings.filter(has_coordinates()).drop(*RECENCY_ORDER)
