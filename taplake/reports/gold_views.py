"""Rankings, rollups and pivots of the gold counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.text import all_non_empty
from taplake.operators.joins import lookup_join
from taplake.operators.ordering import running_totals
from taplake.schemas import BREWERY_TYPES, GOLD_KEYS, PLACE_FIELDS
from taplake.storage.workspace import materialize

COUNT_COLUMN = "breweries_count"
ROLLUP_LEVELS = ("total", *PLACE_FIELDS)


def get_largest_groups(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` largest groups, indexed from 0, with `total_breweries` across all groups."""
    top_groups = gold.orderBy(*_count_desc_order()).limit(limit)
    return top_groups.select(
        (F.row_number().over(Window.orderBy(*_count_desc_order())) - 1).alias(
            "row_index"
        ),
        *GOLD_KEYS,
        COUNT_COLUMN,
        gold.agg(F.sum(COUNT_COLUMN)).scalar().alias("total_breweries"),
    )


def rank_groups(gold: DataFrame) -> DataFrame:
    """Rank all groups by descending count, adding `row_index`, `count_rank` and `running_total`."""
    numbered = running_totals(
        gold,
        [],
        _count_desc_order(),
        {"position": F.lit(1), "running_total": F.col(COUNT_COLUMN)},
    )
    return lookup_join(
        numbered, _rank_by_size(gold, [], COUNT_COLUMN), [COUNT_COLUMN], ["position"]
    ).select(
        (F.col("position") - 1).alias("row_index"),
        *GOLD_KEYS,
        COUNT_COLUMN,
        F.col("rank").alias("count_rank"),
        "running_total",
    )


def export_ranking(gold: DataFrame, path: str) -> DataFrame:
    """Write the `rank_groups` result to Parquet, globally sorted in file name order, and read it back."""
    ranking = rank_groups(gold)
    ranking.orderBy("row_index").write.mode("overwrite").parquet(path)
    return gold.sparkSession.read.schema(ranking.schema).parquet(path)


def rollup_by_location(gold: DataFrame) -> DataFrame:
    """Count breweries and distinct types per city, state, country and overall, with each row's share of its parent."""
    depth = len(PLACE_FIELDS) - F.bit_count(F.grouping_id())
    groups = materialize(
        gold.rollup(*PLACE_FIELDS).agg(
            depth.alias("depth"),
            F.sum(COUNT_COLUMN).alias("breweries"),
            F.count_distinct("brewery_type").alias("types"),
        )
    )

    def location_path(num_levels: Column) -> Column:
        return F.slice(F.array(*PLACE_FIELDS), 1, num_levels)

    depth = F.col("depth")
    children = groups.withColumn("parent", F.when(depth > 0, location_path(depth - 1)))
    parents = groups.filter(depth < len(PLACE_FIELDS)).select(
        location_path(depth).alias("parent"), F.col("breweries").alias("whole")
    )
    return lookup_join(children, parents, ["parent"], PLACE_FIELDS, "left").select(
        F.lit(list(ROLLUP_LEVELS))[depth].alias("level"),
        *PLACE_FIELDS,
        "breweries",
        "types",
        (F.col("breweries") / F.col("whole")).alias("share_of_parent"),
    )


def pivot_by_type(gold: DataFrame) -> DataFrame:
    """Pivot the counts per country and state into one column per known brewery type, plus `other` and `total`."""
    brewery_type = F.col("brewery_type")

    def sum_breweries_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(COUNT_COLUMN)).otherwise(0))

    return gold.groupBy("country", "state").agg(
        *(sum_breweries_if(brewery_type == name).alias(name) for name in BREWERY_TYPES),
        sum_breweries_if(
            brewery_type.isNull() | ~brewery_type.isin(*BREWERY_TYPES)
        ).alias("other"),
        F.sum(COUNT_COLUMN).alias("total"),
    )


def get_top_cities(gold: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return each country's cities up to `max_rank` by brewery count, including ties, with their country share."""
    cities = (
        gold.filter(all_non_empty("country", "city"))
        .groupBy(*PLACE_FIELDS)
        .agg(F.sum(COUNT_COLUMN).alias("breweries"))
    )
    ranks = _rank_by_size(cities, ["country"], "breweries").filter(
        F.col("rank") <= max_rank
    )
    return lookup_join(cities, ranks, ["country", "breweries"], PLACE_FIELDS).select(
        *PLACE_FIELDS,
        "breweries",
        F.col("rank").cast("int").alias("city_rank"),
        (F.col("breweries") / F.col("group_total")).alias("country_share"),
    )


def _count_desc_order() -> list[Column]:
    return [
        F.desc(COUNT_COLUMN),
        *(F.asc_nulls_last(name) for name in (*PLACE_FIELDS, "brewery_type")),
    ]


def _rank_by_size(df: DataFrame, keys: list[str], size_column: str) -> DataFrame:
    """Return the descending `rank` of each distinct size within its group, and the `group_total` of sizes.

    The window runs over a histogram of sizes rather than the rows. Sizes that sum to n have fewer than
    sqrt(2n) distinct values, so it holds about a million rows even for a group of a trillion listings.
    """
    histogram = df.groupBy(*keys, size_column).count()
    window = Window.partitionBy(*keys)
    rank = F.sum("count").over(window.orderBy(F.desc(size_column))) - F.col("count") + 1
    total = F.sum(F.col("count") * F.col(size_column)).over(window)
    return histogram.select(
        *keys, size_column, rank.alias("rank"), total.alias("group_total")
    )
