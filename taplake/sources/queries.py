"""Queries over the API and the landed files. Each takes a Spark session and a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.sources import json_files
from taplake.sources.dataset import read_landing_files, read_table, unpack_landing_files
from taplake.sources.extraction import Extraction
from taplake.sources.fetchers import (
    count_attempts,
    create_recorded_source,
    responses_in_order,
)
from taplake.sources.paged_api import PAGE_KEY, plan_pages
from taplake.storage.workspace import new_folder, pruning_steps


def page_plan(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each run's record total and page count, or the reason its metadata response is invalid."""
    plans = plan_pages(read_table(spark, dataset, "api_meta"))
    return plans.select("run_id", "problem", "total", "pages", "last_page_records")


def response_guard(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the pages that cause a run to fail, with the failure reason and attempt count."""
    attempts = count_attempts(read_table(spark, dataset, "api_pages"))
    return (
        create_recorded_source(spark, dataset)
        .bad_pages()
        .join(attempts, PAGE_KEY, "left")
        .fillna(0, ["attempts"])
    )


def paged_source_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the records of all successful runs directly from the API, with their page and index."""
    return _run_extraction(spark, dataset).records()


def extraction_failures(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the failed runs with their feed, ingest date, failure reason and page counts."""
    failed_runs = (
        _run_extraction(spark, dataset).runs().filter(F.col("problem").isNotNull())
    )
    return failed_runs.select(
        "run_id", "feed_id", "ingest_date", "problem", "pages", "pages_stored"
    )


@pruning_steps
def extraction_resume(spark: SparkSession, dataset: str, starts: int = 3) -> DataFrame:
    """Run an extraction `starts` times, fetching only missing pages each time, and report each run's progress."""
    source = create_recorded_source(spark, dataset, responses_in_order)
    folder = new_folder(spark, "extraction")
    for _ in range(starts):
        Extraction(source, folder).fetch_lacking_pages()
    planned_runs = Extraction(source, folder).runs().filter(F.col("total").isNotNull())
    return planned_runs.select(
        "run_id",
        F.col("pages").alias("pages_needed"),
        "pages_stored",
        "requests",
        "records",
        F.isnull("problem").alias("complete"),
    )


def landing_typed_read(spark: SparkSession, dataset: str) -> DataFrame:
    """Read a folder of landed files using the declared schema. A malformed file yields a row of nulls."""
    files = json_files.read_folder(spark, unpack_landing_files(spark, dataset))
    file_id = F.regexp_extract("path", r"(-?\d+)\.json$", 1).cast("bigint")
    return json_files.parse_typed_records(
        files.select(file_id.alias("file_id"), "content")
    ).drop("record_index")


def landing_raw_records(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each landed record as a JSON string, with its source file and index for lineage."""
    files = read_landing_files(spark, dataset).select("file_id", "file_name", "content")
    return json_files.parse_records_with_lineage(files).select(
        "file_id",
        "record_index",
        "file_name",
        "key_count",
        "null_keys",
        "id",
        "record_json",
    )


def landing_inferred_schema(spark: SparkSession, dataset: str) -> DataFrame:
    """Infer the schema of the landed `.json` files: their keys, types and how often each key is populated."""
    return json_files.infer_columns(
        json_files.filter_json_files(read_landing_files(spark, dataset))
    )


def _run_extraction(spark: SparkSession, dataset: str) -> Extraction:
    extraction = Extraction(
        create_recorded_source(spark, dataset), new_folder(spark, "extraction")
    )
    extraction.fetch_lacking_pages()
    return extraction
