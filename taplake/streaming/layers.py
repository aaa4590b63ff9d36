"""Streaming jobs that maintain the silver table, gold counts and latest state of each listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taplake.functions.comparisons import row_digest
from taplake.plans.conform import RECENCY_ORDER, conform
from taplake.plans.gold import count_breweries
from taplake.plans.silver import add_to_silver
from taplake.schemas import COUNT_SCHEMA, GOLD_KEYS, SILVER_FIELDS
from taplake.sources.json_files import parse_typed_records
from taplake.storage.keyed import KeyedTable
from taplake.storage.table import Table
from taplake.streaming.batches import deduplicate_stream, for_each_batch

_STATE_FIELDS = ("name", "brewery_type", "country")
_STATE_SCHEMA = "id string, name string, brewery_type string, country string, first_seen date, last_seen date, days_seen long"

# Bronze columns needed to derive a listing's state.
OBSERVATION_FIELDS = ("id", *_STATE_FIELDS, *RECENCY_ORDER)


def start_silver_stream(
    files_df: DataFrame,
    silver_table: Table,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append new conformed records from a file stream (e.g. from `watch_folder`) to silver.

    Records are deduplicated against the silver table itself, so the stream is stateless and also
    accounts for rows written by batch jobs. Each micro-batch reads only the digests of existing rows.
    """

    def append_batch(batch_df: DataFrame) -> None:
        add_to_silver(parse_typed_records(batch_df), silver_table)

    return for_each_batch(
        files_df.select("content"), append_batch, checkpoint_path, trigger_interval
    )


def counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the gold counts table maintained by `start_counts_stream`."""
    return KeyedTable(spark, path, COUNT_SCHEMA, GOLD_KEYS)


def start_counts_stream(
    bronze_df: DataFrame,
    target_table: KeyedTable,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count a stream's distinct conformed records by type and location, and upsert the changed counts."""
    # Keep a digest of each record in the state store instead of all 15 fields.
    records_df = conform(bronze_df.select(*SILVER_FIELDS)).select(
        *GOLD_KEYS, row_digest(SILVER_FIELDS).alias("digest")
    )
    return for_each_batch(
        count_breweries(deduplicate_stream(records_df, ["digest"])),
        target_table.upsert,
        checkpoint_path,
        trigger_interval,
    )


def listing_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the listing state table maintained by `start_listing_stream`."""
    return KeyedTable(spark, path, _STATE_SCHEMA, ["id"])


def start_listing_stream(
    bronze_df: DataFrame,
    target_table: KeyedTable,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each listing's latest values, first and last seen dates, and number of days seen.

    The aggregates are order-independent, so a late snapshot adds its date but never overwrites
    newer values. The state per listing is one row plus its set of ingest dates.
    """
    observations_df = conform(
        bronze_df.filter(F.col("id").isNotNull()).select(*OBSERVATION_FIELDS)
    )
    aggregated_df = observations_df.groupBy("id").agg(
        F.max_by(F.struct(*_STATE_FIELDS), F.struct(*RECENCY_ORDER)).alias("latest"),
        F.collect_set("ingest_date").alias("days"),
    )
    listings_df = aggregated_df.select(
        "id",
        "latest.*",
        F.array_min("days").alias("first_seen"),
        F.array_max("days").alias("last_seen"),
        F.size("days").cast("bigint").alias("days_seen"),
    )
    return for_each_batch(
        listings_df, target_table.upsert, checkpoint_path, trigger_interval
    )
