"""Report queries. Each takes a session and a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from taplake.plans.conform import RECENCY_ORDER, get_current_listings
from taplake.plans.queries import brewery_counts
from taplake.reports import gold_views, listings
from taplake.schemas import GOLD_KEYS
from taplake.sources.dataset import read_bronze
from taplake.storage.workspace import materialize, new_folder, pruning_steps


def gold_top_ten(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ten largest gold groups with the total brewery count."""
    return gold_views.get_largest_groups(_materialize_counts(spark, dataset))


@pruning_steps
def gold_ranked_export(spark: SparkSession, dataset: str) -> DataFrame:
    """Export all gold groups as sorted files, largest first, with ranks and a running total."""
    return gold_views.export_ranking(
        _materialize_counts(spark, dataset), new_folder(spark, "ranking")
    )


def gold_location_rollup(spark: SparkSession, dataset: str) -> DataFrame:
    """Roll up the gold counts by city, state, country and grand total, for drill-down."""
    return gold_views.rollup_by_location(brewery_counts(spark, dataset))


def type_mix_by_state(spark: SparkSession, dataset: str) -> DataFrame:
    """Pivot the gold counts to one row per state and one column per brewery type."""
    return gold_views.pivot_by_type(brewery_counts(spark, dataset))


def top_cities_per_country(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each country's top five cities by brewery count, including ties."""
    return gold_views.get_top_cities(_materialize_counts(spark, dataset))


def website_chains(spark: SparkSession, dataset: str) -> DataFrame:
    """Find chains with three or more locations, identified by a shared website host."""
    return listings.find_shared_hosts(
        get_current_listings(read_bronze(spark, dataset), [*GOLD_KEYS, "website_url"])
    )


def review_sample(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a deterministic sample of up to 20 listings per country for manual review, with sampling weights."""
    current = get_current_listings(
        read_bronze(spark, dataset), ["name", "brewery_type", "country"]
    )
    return listings.sample_per_country(materialize(current.drop(*RECENCY_ORDER)))


def _materialize_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Materialize the gold counts for views that scan them more than once."""
    return materialize(brewery_counts(spark, dataset))
