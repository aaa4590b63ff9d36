"""Spatial aggregation and clustering of geolocated listings for maps and planning: grid cells, districts and regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.operators.density import density_clusters
from taplake.operators.joins import lookup_join
from taplake.operators.kmeans import spherical_kmeans
from taplake.storage.workspace import materialize


def grid_density(
    listings_df: DataFrame, cell_degrees: Sequence[float] = (8.0, 1.0, 0.125)
) -> DataFrame:
    """Compute the listing count, mean position and most frequent brewery type per zoom level and non-empty cell."""
    cell_keys = ["cell_degrees", "cell_y", "cell_x"]
    listing_count = F.col("listings")
    cell_indexes = {
        index_col: F.floor(F.col(coordinate_col) / F.col("cell_degrees")).cast("int")
        for index_col, coordinate_col in (
            ("cell_y", "latitude"),
            ("cell_x", "longitude"),
        )
    }
    type_totals_df = (
        listings_df.withColumn("cell_degrees", F.explode(F.lit(list(cell_degrees))))
        .withColumns(cell_indexes)
        .groupBy(*cell_keys, "brewery_type")
        .agg(
            F.count("*").alias("listings"),
            F.sum("latitude").alias("north"),
            F.sum("longitude").alias("east"),
        )
    )
    type_sort_key = F.when(
        F.col("brewery_type").isNotNull(), F.struct(-listing_count, "brewery_type")
    )
    return type_totals_df.groupBy(*cell_keys).agg(
        F.sum(listing_count).alias("listings"),
        (F.sum("north") / F.sum(listing_count)).alias("mean_latitude"),
        (F.sum("east") / F.sum(listing_count)).alias("mean_longitude"),
        F.min(type_sort_key)["brewery_type"].alias("top_type"),
    )


def walkable_districts(
    listings_df: DataFrame, radius_m: float = 500.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster listings by density, assigning a `role` (`core`, `border` or `alone`), `district_id` and `district_size`."""
    clustered_df = density_clusters(
        listings_df, radius_m, min_points=min_neighbours + 1
    )
    assignments_df = materialize(
        clustered_df.withColumnRenamed("cluster_id", "district_id")
    )
    district_sizes_df = (
        assignments_df.dropna(subset="district_id")
        .groupBy("district_id")
        .agg(F.count("*").alias("district_size"))
    )
    return lookup_join(
        assignments_df, district_sizes_df, ["district_id"], ["id"], "left"
    )


def compact_regions(listings_df: DataFrame, num_regions: int = 20) -> DataFrame:
    """Run spherical k-means and return each listing's `region_id`, region centroid and `distance_km` to the centroid."""
    x, y, z = (F.col("centre")[axis] for axis in "xyz")
    return spherical_kmeans(listings_df, num_regions).select(
        "id",
        F.col("cluster").alias("region_id"),
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("centre_latitude"),
        F.degrees(F.atan2(y, x)).alias("centre_longitude"),
        (F.col("distance_m") / 1000).alias("distance_km"),
    )
