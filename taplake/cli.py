"""Run lakehouse jobs and built-in queries from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from taplake.catalog import all_queries
from taplake.monitoring.durations import daily_durations
from taplake.monitoring.task_monitor import SUCCESS, TaskMonitor, new_execution
from taplake.plans.archive import archive_files, archive_table
from taplake.plans.daily import DailyJob
from taplake.plans.gold import (
    backfill_gold_history,
    gold_history_table,
    run_silver_to_gold,
)
from taplake.plans.ingestion import run_ingestion
from taplake.plans.lakehouse import Lakehouse
from taplake.plans.retries import ESCALATED, RetryJob, iter_retry_waves
from taplake.plans.silver import compact, run_bronze_to_silver
from taplake.quality.folders import check_folders
from taplake.quality.layers import layer_views, preview_layers, profile_layers
from taplake.quality.quarantine import (
    accepted_records_table,
    validate_and_quarantine_runs,
    split_records,
)
from taplake.quality.remediation import reprocess_quarantined_records
from taplake.quality.rules import DEFAULT_RULES, FieldRule, load_rules
from taplake.quality.validation import compute_size_histogram, validate_folder
from taplake.reports.gold_views import get_largest_groups
from taplake.session import create_session
from taplake.sources.extraction import Extraction
from taplake.sources.fetchers import create_live_source, create_recorded_source
from taplake.sources.json_files import (
    read_all_files,
    read_folder,
    read_inferred,
    parse_typed_records,
    watch_folder,
)
from taplake.sources.paged_api import DEFAULT_PAGE_SIZE, PagedSource
from taplake.storage.paths import require_disjoint_paths
from taplake.storage.workspace import discarding_steps, new_folder
from taplake.streaming.layers import start_silver_stream

# Exit code returned when data fails validation.
VALIDATION_FAILED = 3

_FEED_COLUMNS = "feed_id long, url string"

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("taplake").setLevel(logging.INFO)
    spark = spark or create_session(master=options.master)
    with discarding_steps(spark):
        return options.command(spark, options) or 0


def _cmd_daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Extract, land, validate, build silver and publish gold."""
    source = _build_source(spark, options)
    lake = _lake(spark, options)
    rules = _resolve_rules(spark, options)
    job_flags = {"append": options.append, "revalidate": options.revalidate}
    job = DailyJob(
        source,
        lake,
        rules,
        options.execution,
        options.day,
        options.attempts,
        **job_flags,
    )
    return 0 if job.run() else VALIDATION_FAILED


def _cmd_retry(spark: SparkSession, options: argparse.Namespace) -> int:
    """Retry feeds until they pass validation and load them into silver; write escalation messages for the rest."""
    job = RetryJob(
        _lake(spark, options),
        _resolve_rules(spark, options),
        options.execution,
        options.attempts,
    )
    live_sources = (_build_source(spark, options) for _ in range(options.tries))
    job.run(
        iter_retry_waves(_build_source(spark, options))
        if options.recorded
        else live_sources
    )
    outcomes_df = job.outcomes()
    outcomes_df.groupBy("outcome").count().show()
    if outcomes_df.filter(outcomes_df.outcome == ESCALATED).isEmpty():
        return 0
    print(
        "The messages for the ingestion team are in", job.lake.quarantine.messages.path
    )
    return VALIDATION_FAILED


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest API data into the landing zone."""
    lake = _lake(spark, options)
    extraction = Extraction(
        _build_source(spark, options), lake.execution_folder(options.execution)
    )
    run_ingestion(
        extraction,
        lake.landing,
        TaskMonitor(lake.metrics, options.execution),
        options.attempts,
    )


def _cmd_validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate landed runs, then quarantine and show those that fail."""
    lake = _lake(spark, options)
    runs_df = lake.landing.landed_runs(options.day)
    results_df = validate_and_quarantine_runs(
        runs_df,
        lake.landing.remaining_files_of,
        _resolve_rules(spark, options),
        lake.quarantine,
    )
    failed_df = results_df.filter("verdict > 0")
    failed_df.show()
    return 0 if failed_df.isEmpty() else VALIDATION_FAILED


def _cmd_check_folder(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate a directory of JSON array files against an expected record count and the rules; write all violations."""
    result_df, violations_df = validate_folder(
        spark, options.folder, options.expected_total, _resolve_rules(spark, options)
    )
    compute_size_histogram(read_all_files(spark, options.folder)).orderBy(
        "files", ascending=False
    ).show()
    report_dir = options.report or new_folder(spark, "violations")
    violations_df = violations_df.orderBy("path", "record_index", "field_name")
    violations_df.write.csv(report_dir, header=True)
    violations_df.show(truncate=False)
    print("All violations are in", report_dir)
    result_df.show()
    return VALIDATION_FAILED if result_df.first().verdict else 0


def _cmd_check_folders(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate multiple directories, each against its own expected record count, and write all violations."""
    expected_totals_df = spark.read.csv(
        options.totals, "folder string, expected_total long", mode="FAILFAST"
    )
    failed_df = check_folders(
        options.root, expected_totals_df, options.report, _resolve_rules(spark, options)
    ).filter("verdict > 0")
    failed_df.orderBy(F.desc("report_rows"), "folder", "file_name").show(truncate=False)
    print("All violations are in", options.report)
    return 0 if failed_df.isEmpty() else VALIDATION_FAILED


def _cmd_salvage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy valid and repairable records from quarantined runs into a separate table."""
    quarantine = _lake(spark, options).quarantine
    rules = _resolve_rules(spark, options)
    files_df = (
        quarantine.files.read_partitions(options.day)
        if options.day
        else quarantine.files.read()
    )
    accepted_table = accepted_records_table(spark, options.output)
    split_records(files_df, rules, accepted_table, quarantine)
    reprocess_quarantined_records(quarantine, accepted_table, rules).groupBy(
        "unmended_fields"
    ).count().show(truncate=False)


def _cmd_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write landed days to a dataset's bronze archive, the input to most built-in queries."""
    landing = _lake(spark, options).landing
    now = F.lit(datetime.now(UTC).isoformat()).cast("timestamp_ntz")
    files_df = landing.files_of(landing.landed_runs(options.day)).withColumn(
        "loaded_at", now
    )
    archive_files(files_df, archive_table(spark, options.dataset))


def _cmd_silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver from every file in the landing zone, regardless of validation status."""
    lake = _lake(spark, options)
    run_bronze_to_silver(
        read_folder(spark, lake.landing.folder), lake.silver, TaskMonitor(lake.metrics)
    )


def _cmd_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite gold from the stored silver table."""
    lake = _lake(spark, options)
    run_silver_to_gold(lake.silver, lake.gold, TaskMonitor(lake.metrics))


def _cmd_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream files into silver as they arrive in the landing zone."""
    lake = _lake(spark, options)
    stream_df = watch_folder(spark, lake.landing.folder)
    checkpoint_dir = f"{lake.operations}/silver_stream"
    start_silver_stream(
        stream_df, lake.silver, checkpoint_dir, options.every
    ).awaitTermination()


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the silver table."""
    print("Compacted countries:", compact(_lake(spark, options).silver))


def _cmd_inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show each layer's schema, first rows and column profile, plus the largest gold groups."""
    lake = _lake(spark, options)
    lake.gold.create_if_absent()
    layers = layer_views(
        parse_typed_records(read_folder(spark, lake.landing.folder)),
        lake.silver.read(),
        lake.gold.read(),
    )
    if options.infer:
        layers["bronze"] = read_inferred(spark, lake.landing.folder)
    print(preview_layers(layers))
    profile_layers(layers).show(sum(len(df.columns) for df in layers.values()))
    get_largest_groups(lake.gold.read()).show()


def _cmd_timings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show daily durations of successful tasks, most recent first."""
    metrics_df = _lake(spark, options).metrics.read()
    durations_df = daily_durations(
        metrics_df.filter(metrics_df.status == SUCCESS)
    ).drop("feeds")
    durations_df.orderBy(durations_df.start_date.desc(), "task_name").show(
        truncate=False
    )


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill gold counts for each archived day in a date range, overwriting only those days."""
    require_disjoint_paths(spark, options.archive, options.history)
    history_table = gold_history_table(spark, options.history)
    backfill_gold_history(
        spark.read.parquet(options.archive),
        history_table,
        options.first_day,
        options.last_day,
    )


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a dataset directory and show or write the result."""
    result_df = all_queries()[options.name](spark, options.dataset)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse.at(
        spark,
        options.root,
        options.landing,
        options.silver,
        options.gold,
        options.database,
        options.format,
    )


def _build_source(spark: SparkSession, options: argparse.Namespace) -> PagedSource:
    if options.recorded:
        return create_recorded_source(
            spark, options.recorded, page_size=options.page_size
        )
    if options.feeds:
        feeds_df = spark.read.csv(options.feeds, _FEED_COLUMNS, mode="FAILFAST")
    else:
        feeds_df = spark.createDataFrame([(1, options.url)], _FEED_COLUMNS)
    return create_live_source(feeds_df, options.page_size, options.connections)


def _resolve_rules(
    spark: SparkSession, options: argparse.Namespace
) -> Sequence[FieldRule]:
    return (
        load_rules(spark.read.parquet(options.rules))
        if options.rules
        else DEFAULT_RULES
    )


def _lake_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("root", help="folder of the lakehouse")
    for layer in ("landing", "silver", "gold"):
        parser.add_argument(
            f"--{layer}", help=f"location of this layer, if not ROOT/{layer}"
        )
    parser.add_argument("--database", help="catalog database of the gold table")
    parser.add_argument(
        "--format",
        choices=["parquet", "orc"],
        default="parquet",
        help="format of silver and gold",
    )
    return parser


def _source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="endpoint of a single live feed")
    source_group.add_argument(
        "--feeds", help="CSV file with one line `feed_id,url` per live feed"
    )
    source_group.add_argument(
        "--recorded",
        metavar="DATASET",
        help="folder with the tables api_meta and api_pages",
    )
    parser.add_argument(
        "--page-size", type=int, default=DEFAULT_PAGE_SIZE, help="records per page"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="most live requests at a time"
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=1,
        help="most requests for a page that keeps failing",
    )
    parser.add_argument(
        "--execution",
        default=new_execution(),
        help="label; give it again to resume after a stop",
    )
    return parser


def _rule_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--rules", help="Parquet table of field rules, in place of the built-in ones"
    )
    return parser


def _day_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="take only these landed days",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="taplake", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    lake_opts = _lake_options()
    source_opts = _source_options()
    rule_opts = _rule_options()
    day_opts = _day_options()
    daily_parser = add_command(
        "daily", _cmd_daily, lake_opts, source_opts, rule_opts, day_opts
    )
    daily_parser.add_argument(
        "--append",
        action="store_true",
        help="add new rows to silver instead of rebuilding it",
    )
    daily_parser.add_argument(
        "--revalidate",
        action="store_true",
        help="also check the runs that have passed before",
    )
    retry_parser = add_command("retry", _cmd_retry, lake_opts, source_opts, rule_opts)
    retry_parser.add_argument(
        "--tries",
        type=int,
        default=3,
        help="most pulls of a live feed; a recording brings its own",
    )
    add_command("ingest", _cmd_ingest, lake_opts, source_opts)
    add_command("validate", _cmd_validate, lake_opts, rule_opts, day_opts)
    add_command("salvage", _cmd_salvage, lake_opts, rule_opts, day_opts).add_argument(
        "output", help="location of the salvaged records"
    )
    add_command("archive", _cmd_archive, lake_opts, day_opts).add_argument(
        "dataset", help="folder that holds the archive"
    )
    add_command("silver", _cmd_silver, lake_opts)
    add_command("gold", _cmd_gold, lake_opts)
    add_command("watch", _cmd_watch, lake_opts).add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    add_command("compact", _cmd_compact, lake_opts)
    add_command("inspect", _cmd_inspect, lake_opts).add_argument(
        "--infer", action="store_true", help="infer the columns of bronze"
    )
    add_command("timings", _cmd_timings, lake_opts)

    check_folder_parser = add_command("check-folder", _cmd_check_folder, rule_opts)
    check_folder_parser.add_argument("folder", help="folder of JSON array files")
    check_folder_parser.add_argument(
        "expected_total", type=int, help="number of records that the source declared"
    )
    check_folder_parser.add_argument(
        "--report",
        help="new folder for the violations, as CSV; by default a work folder",
    )

    check_folders_parser = add_command("check-folders", _cmd_check_folders, rule_opts)
    check_folders_parser.add_argument(
        "root", help="folder that holds the folders to check"
    )
    check_folders_parser.add_argument(
        "totals",
        help="CSV file with one line `folder,expected_total` per folder, relative to ROOT",
    )
    check_folders_parser.add_argument(
        "report", help="new folder for the violations, as Parquet"
    )

    backfill_parser = add_command("backfill", _cmd_backfill)
    backfill_parser.add_argument("archive", help="Parquet table of bronze records")
    backfill_parser.add_argument("history", help="location of the gold history table")
    backfill_parser.add_argument("--first-day", type=date.fromisoformat)
    backfill_parser.add_argument("--last-day", type=date.fromisoformat)

    query_parser = add_command("query", _cmd_query)
    queries = all_queries()
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument("dataset", help="folder with one Parquet table per input")
    query_parser.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
