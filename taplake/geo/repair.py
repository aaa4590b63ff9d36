"""Detect and backfill bad coordinates by comparing each listing with others in its city or state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.coordinates import has_coordinates, parse_coordinate
from taplake.functions.sphere import distance_metres, position
from taplake.functions.text import all_non_empty, empty_to_null
from taplake.operators.joins import lookup_join
from taplake.operators.ordering import lower_middle, values_at_ranks
from taplake.operators.rows import stack
from taplake.plans.conform import conform, get_latest_records
from taplake.schemas import COORDINATE_LIMITS, PLACE_FIELDS
from taplake.storage.workspace import materialize

_STATE_KEYS = ["country", "state"]


def median_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact `median_latitude`, `median_longitude` and point count (`support`) per group."""
    unpivoted = points.select(
        *keys,
        stack("axis", {axis: {"degrees": F.col(axis)} for axis in COORDINATE_LIMITS}),
    )
    medians = values_at_ranks(
        unpivoted, [*keys, "axis"], "degrees", {"median": lower_middle}
    )
    return medians.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"median_{axis}"
            )
            for axis in COORDINATE_LIMITS
        ),
        F.max("group_size").alias("support"),
    )


def find_swapped_coordinates(
    bronze: DataFrame, max_distance_km: float = 500.0, min_support: int = 5
) -> DataFrame:
    """Find listings that are within `max_distance_km` of their state's centre only after swapping coordinates.

    Coordinates are read before the range check, which would zero a swapped value beyond 90.
    """
    raw_coordinates = {
        f"given_{axis}": parse_coordinate(axis) for axis in COORDINATE_LIMITS
    }
    listings = conform(
        get_latest_records(bronze, [*_STATE_KEYS, *COORDINATE_LIMITS]).withColumns(
            raw_coordinates
        )
    )
    listings = materialize(
        listings.dropna(subset=_STATE_KEYS)
        .select("id", *_STATE_KEYS, *raw_coordinates)
        .toDF("id", *_STATE_KEYS, *COORDINATE_LIMITS)
    )

    latitude = F.col("latitude")
    longitude = F.col("longitude")
    state_centres = median_points(
        listings.filter(_is_valid_position(latitude, longitude)), _STATE_KEYS
    )

    def distance_km(lat: Column, lon: Column) -> Column:
        return (
            distance_metres(
                position(lat, lon), position("median_latitude", "median_longitude")
            )
            / 1000
        )

    def is_plausible(lat: Column, lon: Column) -> Column:
        return _is_valid_position(lat, lon) & (distance_km(lat, lon) <= max_distance_km)

    return (
        lookup_join(
            listings,
            state_centres.filter(F.col("support") >= min_support),
            _STATE_KEYS,
            ["id"],
        )
        .filter(is_plausible(longitude, latitude) & ~is_plausible(latitude, longitude))
        .select(
            "id",
            *_STATE_KEYS,
            longitude.alias("latitude"),
            latitude.alias("longitude"),
            distance_km(longitude, latitude).alias("distance_km"),
        )
    )


def backfill_positions(listings: DataFrame) -> DataFrame:
    """For each listing without coordinates, return its city's median position, falling back to its state's.

    `basis` is the level used (`city`, `state` or `none`), and `support` is the number of contributing listings.
    """
    listings = materialize(listings.select("id", *PLACE_FIELDS, *COORDINATE_LIMITS))
    geocoded = listings.filter(has_coordinates() & all_non_empty(*_STATE_KEYS))
    # Each point contributes to its city and to a state-level rollup, keyed by a null city.
    city_keys = F.array_distinct(F.array(empty_to_null("city"), F.lit(None)))
    medians = materialize(
        median_points(geocoded.withColumn("city", F.explode(city_keys)), PLACE_FIELDS)
    )

    def build_estimate(basis: str) -> Column:
        coordinates = (
            F.col(f"median_{axis}").alias(axis) for axis in COORDINATE_LIMITS
        )
        return F.struct(F.lit(basis).alias("basis"), *coordinates, "support").alias(
            f"by_{basis}"
        )

    cities = medians.filter(F.col("city").isNotNull()).select(
        *PLACE_FIELDS, build_estimate("city")
    )
    states = medians.filter(F.col("city").isNull()).select(
        *_STATE_KEYS, build_estimate("state")
    )
    ungeocoded = listings.filter(~has_coordinates()).select("id", *PLACE_FIELDS)
    estimated = lookup_join(
        lookup_join(ungeocoded, cities, PLACE_FIELDS, ["id"], "left"),
        states,
        _STATE_KEYS,
        ["id"],
        "left",
    )
    return (
        estimated.withColumn("best", F.coalesce("by_city", "by_state"))
        .select("id", "best.*")
        .fillna({"basis": "none", "support": 0})
    )


def _is_valid_position(latitude: Column, longitude: Column) -> Column:
    in_range = (F.abs(latitude) <= COORDINATE_LIMITS["latitude"]) & (
        F.abs(longitude) <= COORDINATE_LIMITS["longitude"]
    )
    return (in_range & (latitude != 0) & (longitude != 0)).eqNullSafe(True)
