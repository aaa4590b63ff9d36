"""Exact density-based clustering (DBSCAN) on a grid, based on Gan and Tao, SIGMOD 2015.

Cells are small enough that all points in a cell are neighbours. A *full* cell has at least
`min_points` points, so they are all core points of one cluster and are treated as one *group*. A
*thin* cell has fewer, and each distinct location in it is its own group. Full cells with many
locations are dense (`_CROWDED`); all other cells are sparse. Only locations in sparse cells run a
radius search. Dense cells are tested for connectivity using bounding boxes, which avoids an
all-pairs comparison in dense areas.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.sphere import (
    AXES,
    arc_metres,
    distance_metres,
    grid_cell,
    position,
)
from taplake.operators.components import connected_components
from taplake.operators.joins import lookup_join
from taplake.operators.proximity import COORDINATES, join_within_radius
from taplake.storage.workspace import materialize

_THIN, _FULL, _CROWDED = range(3)

_BOX_SPLIT = 4

# Boxes with this side length are below the precision of the positions and are treated as single points.
_SMALLEST_BOX_M = 1e-9


def density_clusters(
    points: DataFrame, radius_m: float, min_points: int, sparse_limit: int = 12
) -> DataFrame:
    """Cluster points (`id`, `latitude`, `longitude`) and return `id`, `role` and `cluster_id`.

    A point with at least `min_points` points within `radius_m`, itself included, is `core`. Neighbouring
    core points form a cluster, identified by its smallest core ID. A non-core point within the radius of
    a core point is `border` and takes the smallest neighbouring cluster ID. The rest are noise (`alone`).
    """
    cell_size_m = 0.999 * radius_m / math.sqrt(3)
    locations = _assign_grid_cells(
        points.dropna(subset=COORDINATES), cell_size_m, min_points, sparse_limit
    )
    neighbours = _find_sparse_neighbours(locations, radius_m, min_points)

    # Each location in a thin cell is listed as its own neighbour.
    kind = F.col("kind")
    is_core = F.col("is_core")
    is_self = F.col("group_id") == F.col("contact_id")
    thin_cores = locations.filter(kind == _THIN).join(
        neighbours.filter(is_core & is_self), "group_id", "left_semi"
    )
    core_locations = locations.filter(kind != _THIN).unionByName(thin_cores)
    cores = materialize(
        core_locations.groupBy("group_id", "cell_id").agg(
            F.min("first_id").alias("core_id")
        )
    )

    # A group can have only a few neighbouring groups, so this join has no hot keys.
    core_neighbours = materialize(
        neighbours.filter(F.when(is_core, F.col("leads")).otherwise(~is_self))
        .select("group_id", "cell_id", "is_core", "contact_id", "contact_cell_id")
        .join(
            cores.select(F.col("group_id").alias("contact_id")),
            "contact_id",
            "left_semi",
        )
        .drop("contact_id")
    )
    links = (
        core_neighbours.filter(is_core)
        .select("cell_id", "contact_cell_id")
        .toDF("source", "target")
    )
    links = reduce(
        DataFrame.unionByName,
        _find_dense_cell_links(
            locations.filter(kind == _CROWDED), radius_m, cell_size_m
        ),
        links,
    )
    clusters = _assign_cell_clusters(cores, links)

    borders = core_neighbours.filter(~is_core).select(
        "group_id", "contact_cell_id", F.lit("border")
    )
    members = cores.select("group_id", "cell_id", F.lit("core").alias("role")).union(
        borders
    )
    memberships = (
        lookup_join(members, clusters, ["cell_id"], ["group_id"])
        .groupBy("group_id", "role")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    labels = lookup_join(
        locations.select(*COORDINATES, "group_id"),
        memberships,
        ["group_id"],
        COORDINATES,
    )
    labelled = lookup_join(points, labels.drop("group_id"), COORDINATES, ["id"], "left")
    return labelled.select(
        "id", F.coalesce("role", F.lit("alone")).alias("role"), "cluster_id"
    )


def _assign_grid_cells(
    points: DataFrame, cell_size_m: float, min_points: int, sparse_limit: int
) -> DataFrame:
    """Return each distinct location with its count (`points`), smallest ID (`first_id`) and cell `kind`.

    Cells and groups get surrogate keys when materialized, so their pairs need not carry point IDs.
    """
    locations = (
        points.groupBy(*COORDINATES)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("points"))
        .withColumn("cell", grid_cell(position(*COORDINATES), cell_size_m))
    )
    kind = (
        F.when(F.sum("points") < min_points, _THIN)
        .when(F.count("*") <= sparse_limit, _FULL)
        .otherwise(_CROWDED)
    )
    surrogate_key = F.monotonically_increasing_id()
    cells = materialize(
        locations.groupBy("cell")
        .agg(kind.alias("kind"))
        .withColumn("cell_id", surrogate_key)
    )
    group_id = F.when(F.col("kind") == _THIN, -1 - surrogate_key).otherwise(
        F.col("cell_id")
    )
    assigned = lookup_join(locations, cells, ["cell"], COORDINATES).withColumn(
        "group_id", group_id
    )
    return materialize(assigned.drop("cell")).withColumn(
        "position", position(*COORDINATES)
    )


def _find_sparse_neighbours(
    locations: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """For each group in a sparse cell, find its neighbouring groups and whether it `is_core`.

    Of two neighbouring cells, `leads` marks the one with the lower `kind`, with ties broken by `cell_id`.
    Only that cell needs to emit the link, so a full cell keeps only the pairs where `leads` is true.
    """
    group_cols = ["group_id", "cell_id", "kind"]
    queries = locations.filter(F.col("kind") != _CROWDED).select(
        *group_cols, "position", F.lit(radius_m).alias("radius_m")
    )
    targets = locations.select(*group_cols, "position", "points").toDF(
        "contact_id", "contact_cell_id", "contact_kind", "target_position", "points"
    )
    is_thin = F.col("kind") == _THIN
    neighbour_count = F.sum("points").over(Window.partitionBy("group_id"))
    return materialize(
        join_within_radius(queries, targets, [3.0 * radius_m])
        .withColumn(
            "leads",
            F.struct("kind", "cell_id") < F.struct("contact_kind", "contact_cell_id"),
        )
        .filter(is_thin | F.col("leads"))
        .groupBy(*group_cols, "contact_id", "contact_cell_id", "leads")
        .agg(F.sum("points").alias("points"))
        .withColumn("is_core", ~is_thin | (neighbour_count >= min_points))
        .drop("kind", "points")
    )


def _find_dense_cell_links(
    locations: DataFrame, radius_m: float, cell_size_m: float
) -> list[DataFrame]:
    """Find the pairs of dense cells (`source`, `target`) whose closest locations are within the radius.

    A pair of boxes confirms a link if their sample locations are neighbours, and is pruned if the
    boxes are farther apart than the radius. Unresolved pairs are split into smaller boxes.
    """
    if locations.isEmpty():
        return []
    representatives = locations.groupBy("cell_id").agg(
        F.min("position").alias("position")
    )
    representatives = representatives.select(
        "cell_id", grid_cell(F.col("position"), cell_size_m), "position"
    )
    search_radius_m = 3.0 * radius_m
    pairs = join_within_radius(
        representatives.toDF("source", "source_box", "position").withColumn(
            "radius_m", F.lit(search_radius_m)
        ),
        representatives.toDF("target", "target_box", "target_position"),
        [2 * search_radius_m],
    ).filter(F.col("source") < F.col("target"))

    links = []
    parent_size_m = cell_size_m
    box_size_m = cell_size_m
    while True:
        pairs = materialize(
            _refine_box_pairs(
                pairs, _build_boxes(locations, parent_size_m, box_size_m), radius_m
            )
        )
        links.append(pairs.filter("linked").select("source", "target").distinct())
        pairs = pairs.join(links[-1], ["source", "target"], "left_anti")
        if box_size_m < _SMALLEST_BOX_M or pairs.isEmpty():
            return links
        parent_size_m = box_size_m
        box_size_m = box_size_m / _BOX_SPLIT


def _build_boxes(
    locations: DataFrame, parent_size_m: float, box_size_m: float
) -> DataFrame:
    """Return the non-empty cubes of side `box_size_m`, each with its parent, bounding box and a sample location."""
    point = F.col("position")
    return locations.groupBy(
        grid_cell(point, parent_size_m).alias("parent"),
        grid_cell(point, box_size_m).alias("box"),
    ).agg(
        F.struct(
            F.struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
            F.struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
            F.min(point).alias("sample"),
        ).alias("extent")
    )


def _refine_box_pairs(pairs: DataFrame, boxes: DataFrame, radius_m: float) -> DataFrame:
    """Expand each pair of boxes into pairs of child boxes, keeping those at most `radius_m` apart."""
    pairs = pairs.select("source", "target", "source_box", "target_box")
    for endpoint in ("source", "target"):
        child_boxes = boxes.toDF("parent", f"{endpoint}_box", f"{endpoint}_extent")
        pairs = (
            pairs.withColumnRenamed(f"{endpoint}_box", "parent")
            .join(child_boxes, "parent")
            .drop("parent")
        )
    source = F.col("source_extent")
    target = F.col("target_extent")
    is_linked = distance_metres(source["sample"], target["sample"]) <= radius_m
    return pairs.filter(_gap_metres(source, target) <= radius_m).select(
        "source", "target", "source_box", "target_box", is_linked.alias("linked")
    )


def _gap_metres(box_a: Column, box_b: Column) -> Column:
    dx, dy, dz = (
        F.greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
    return arc_metres(dx * dx + dy * dy + dz * dz)


def _assign_cell_clusters(cores: DataFrame, links: DataFrame) -> DataFrame:
    """Label each cell containing a core point with the smallest core ID in its connected component."""
    cells = materialize(
        cores.groupBy("cell_id")
        .agg(F.min("core_id").alias("core_id"))
        .join(
            connected_components(links).withColumnRenamed("node", "cell_id"),
            "cell_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "cell_id"))
    )
    cluster_ids = cells.groupBy("component").agg(F.min("core_id").alias("cluster_id"))
    return lookup_join(cells, cluster_ids, ["component"], ["cell_id"]).select(
        "cell_id", "cluster_id"
    )
