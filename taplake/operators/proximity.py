"""Geospatial distance joins, implemented as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    distance_metres,
    grid_cell,
    position,
    z_order,
)
from taplake.operators.joins import lookup_join, salted_join
from taplake.storage.workspace import materialize

COORDINATES = ("latitude", "longitude")
_MIN_CELL_SIZE_M = 4.0
_CELL_GROWTH_FACTOR = 4


def join_within_radius(
    queries: DataFrame, targets: DataFrame, cell_sizes_m: Sequence[float]
) -> DataFrame:
    """Join each query point (`position`, `radius_m`) to the targets (`target_position`) within its radius.

    `cell_sizes_m` must be ascending. Each query uses the finest grid whose cells are no smaller than
    its radius. The cost stays linear as long as few queries on the same grid share a cell; a cell
    may contain any number of targets. Adds `distance_m`.
    """
    radius = F.col("radius_m")
    cell_size = F.coalesce(
        *(F.when(radius <= size_m, size_m) for size_m in cell_sizes_m),
        F.lit(cell_sizes_m[-1]),
    )
    query_cells = queries.withColumn("_side", cell_size)
    for axis in AXES:
        centre = F.col("position")[axis] * EARTH_RADIUS_M
        low, high = (
            F.floor(bound / F.col("_side"))
            for bound in (centre - radius, centre + radius)
        )
        query_cells = query_cells.withColumn(
            f"_{axis}", F.explode(F.sequence(low, high))
        )
    query_cells = query_cells.select(
        *queries.columns, F.xxhash64("_side", "_x", "_y", "_z").alias("_cell")
    )

    target_cells = targets.withColumn(
        "_side", F.explode(F.lit(list(cell_sizes_m)))
    ).select(
        *targets.columns,
        F.xxhash64("_side", grid_cell(F.col("target_position"), F.col("_side"))).alias(
            "_cell"
        ),
    )
    # Hint a sort-merge join: the optimizer ignores the rows added by explode and might broadcast either side.
    return (
        salted_join(
            target_cells, query_cells.hint("merge"), ["_cell"], ["target_position"]
        )
        .withColumn(
            "distance_m", distance_metres(F.col("position"), F.col("target_position"))
        )
        .filter(F.col("distance_m") <= radius)
        .drop("_cell")
    )


def nearest_neighbours(points: DataFrame, max_distance_m: int) -> DataFrame:
    """For each point (`id`, `latitude`, `longitude`), find `nearest_id` and `distance_m` within `max_distance_m`.

    Distances are rounded to whole metres and ties go to the smallest ID. Co-located points share
    one search. Each location's search radius is bounded by the distance to a known neighbour, so
    dense areas use small cells and the number of comparisons per location stays bounded.
    """
    locations = materialize(
        points.groupBy(*COORDINATES)
        .agg(F.min("id").alias("spot_id"), F.count("*").alias("points"))
        .withColumn("position", position(*COORDINATES))
    )
    cell_sizes_m = [_MIN_CELL_SIZE_M]
    while cell_sizes_m[-1] <= max_distance_m:
        cell_sizes_m.append(cell_sizes_m[-1] * _CELL_GROWTH_FACTOR)

    targets = locations.select(
        F.col("spot_id").alias("nearest_id"), F.col("position").alias("target_position")
    )
    nearby_matches = (
        join_within_radius(
            _with_search_radius(locations, max_distance_m), targets, cell_sizes_m
        )
        .select(
            "spot_id",
            F.floor(F.col("distance_m") + 0.5).alias("distance_m"),
            "nearest_id",
        )
        .filter(
            (F.col("spot_id") != F.col("nearest_id"))
            & (F.col("distance_m") <= max_distance_m)
        )
    )
    point_locations = materialize(
        lookup_join(
            points, locations.select(*COORDINATES, "spot_id"), COORDINATES, ["id"]
        ).select("id", "spot_id")
    )
    is_min_id = F.col("id") == F.col("spot_id")
    zero_distance = F.lit(0).cast("bigint").alias("distance_m")
    colocated = point_locations.filter(~is_min_id).select(
        "spot_id", zero_distance, F.col("id").alias("nearest_id")
    )

    # Co-located points reuse the best match of the one with the smallest ID, unless it is itself a better match.
    best_matches = (
        nearby_matches.unionByName(colocated)
        .groupBy("spot_id")
        .agg(F.min(F.struct("distance_m", "nearest_id")).alias("best"))
    )
    min_id_match = F.when(
        ~is_min_id, F.struct(zero_distance, F.col("spot_id").alias("nearest_id"))
    )
    return (
        lookup_join(point_locations, best_matches, ["spot_id"], ["id"], "left")
        .withColumn("best", F.least("best", min_id_match))
        .select("id", "best.nearest_id", "best.distance_m")
    )


def _with_search_radius(locations: DataFrame, max_distance_m: int) -> DataFrame:
    """Bound each location's search radius by the distance to its neighbours on the Z-order curve."""
    z_order_window = Window.partitionBy("slice").orderBy("z_order")
    ordered = (
        locations.withColumn("z_order", z_order(F.col("latitude"), F.col("longitude")))
        .repartitionByRange("z_order")
        .withColumn("slice", F.spark_partition_id())
        .withColumns(
            {
                "previous": F.lag("position").over(z_order_window),
                "next": F.lead("position").over(z_order_window),
            }
        )
    )
    neighbour_distances = [
        F.when(
            F.col(neighbour).isNotNull(),
            distance_metres(F.col("position"), F.col(neighbour)),
        )
        for neighbour in ("previous", "next")
    ]
    upper_bound = F.least(
        *neighbour_distances,
        F.when(F.col("points") > 1, 0.0),
        F.lit(float(max_distance_m)),
    )
    # Add one metre to include every candidate that ties with the bound after rounding to whole metres.
    return ordered.select("spot_id", "position", (upper_bound + 1).alias("radius_m"))
