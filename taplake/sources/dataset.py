"""Dataset readers. A dataset is a folder with one Parquet file or folder per input table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.operators.sizes import repartition_small_scan
from taplake.schemas import SOURCE_DDL
from taplake.storage.named_files import write_named_files
from taplake.storage.workspace import new_folder

TABLE_SCHEMAS = {
    # The metadata response of each run. Its body declares the feed's total record count.
    "api_meta": "run_id long, feed_id long, ingest_date date, requested_at timestamp_ntz, status_code int, body string",
    # The page responses of those runs. Later attempts have higher ids, and rows with the same id are duplicates.
    "api_pages": (
        "response_id long, run_id long, page int, fetched_at timestamp_ntz, elapsed_ms int, "
        "status_code int, body string"
    ),
    # Landed runs awaiting validation.
    "landing_runs": "run_id long, feed_id long, ingest_date date, expected_total long",
    # The files of those runs, each with its full content.
    "landing_files": (
        "file_id long, run_id long, ingest_date date, landed_at timestamp_ntz, file_name string, content string"
    ),
    # The required fields of every landed record.
    "field_rules": "field_name string, json_type string, allows_null boolean",
    # The archive of daily snapshots, neither validated nor cleaned. Rows with the same id are duplicates.
    "bronze_records": f"record_id long, feed_id long, ingest_date date, loaded_at timestamp_ntz, {SOURCE_DDL}",
    # One entry per finished task, with its timestamps as strings. Rows with the same id are duplicates.
    "task_timings": (
        "entry_id long, feed_id long, task_name string, start_time string, end_time string, elapsed_time_seconds double"
    ),
    # Manual review decisions on whether two listings are the same business.
    "duplicate_reviews": "review_id long, left_id string, right_id string, reviewed_at timestamp_ntz, is_same boolean",
}


def table_path(dataset: str, table_name: str) -> str:
    """Return the path of a dataset table's file or folder."""
    return f"{dataset}/{table_name}.parquet"


def read_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(dataset, table_name)
    )


def read_bronze(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the archive of raw daily snapshots, neither validated nor cleaned."""
    return read_table(spark, dataset, "bronze_records")


def read_landing_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the landed files, one per row, repartitioned across all cores because parsing costs more than the scan."""
    return repartition_small_scan(
        read_table(spark, dataset, "landing_files"), "file_id"
    )


def unpack_landing_files(spark: SparkSession, dataset: str) -> str:
    """Write the landed files into a new folder as `<ingest_date>/<file_id>.json`, and return the folder."""
    folder = new_folder(spark, "landing")
    relative_path = F.format_string(
        "%s/%d.json", F.col("ingest_date").cast("string"), "file_id"
    )
    write_named_files(
        read_landing_files(spark, dataset).withColumn("relative_path", relative_path),
        folder,
    )
    return folder
