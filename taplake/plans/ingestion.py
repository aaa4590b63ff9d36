"""Ingest data from the paginated API into JSON files in the landing folder."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.comparisons import floor_div, ceil_div
from taplake.functions.json_values import slice_json_array, without_brackets
from taplake.monitoring.task_monitor import TaskMonitor
from taplake.operators.rows import get_latest_per_key
from taplake.schedule import INGESTION_TASK
from taplake.sources.extraction import Extraction
from taplake.sources.landing import FEED_DAY_KEY, LandingZone
from taplake.storage.workspace import materialize

log = logging.getLogger(__name__)

RECORDS_PER_FILE = 1000
_RECORD_SEPARATOR = ",\n"

# Runs are split into blocks of consecutive pages to distribute large runs across many tasks.
PAGES_PER_BLOCK = 200
_BLOCK_KEY = ["run_id", "block"]


def run_ingestion(
    extraction: Extraction,
    landing: LandingZone,
    monitor: TaskMonitor,
    max_attempts: int = 1,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Fetch pages and land the latest complete run per feed and day as a timed task.

    Each page is requested up to `max_attempts` times. Runs with pages still missing are logged and not landed.
    """
    with monitor.task(INGESTION_TASK):
        runs = land_complete_runs(extraction, landing, max_attempts, records_per_file)
        failed_runs = runs.filter(F.col("problem").isNotNull())
        landing.failed_runs.append_unseen(failed_runs, ["ingest_date", "run_id"])
        if failure_count := failed_runs.count():
            log.warning(
                "%d runs landed nothing; %s says why.",
                failure_count,
                landing.failed_runs.path,
            )


def land_complete_runs(
    extraction: Extraction,
    landing: LandingZone,
    max_attempts: int = 1,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Fetch pages and land the latest complete run per slot, unless a newer one has landed. Return all runs."""
    for _ in range(max_attempts):
        extraction.fetch_lacking_pages()
    runs = materialize(extraction.runs())
    latest_runs = get_latest_per_key(
        runs.filter(F.col("problem").isNull()), landing.slot, ["run_id"]
    ).select(
        "run_id",
        *FEED_DAY_KEY,
        F.col("total").alias("expected_total"),
        ceil_div(F.col("records"), records_per_file).alias("parts"),
    )
    runs_to_land = materialize(landing.not_overtaken(latest_runs))
    landing.store(
        runs_to_land,
        _build_file_chunks(extraction.pages(), runs_to_land, records_per_file),
    )
    return runs


def split_into_files(
    pages: DataFrame, runs: DataFrame, records_per_file: int
) -> DataFrame:
    """Split the pages of `runs` into files of up to `records_per_file` records.

    Return one chunk per block and file (`part`). Most chunks are complete files.
    """
    page_start = F.col("page_start")
    record_count = F.col("records")
    part = F.col("part")
    file_start = (part - 1) * records_per_file
    file_end = F.least(part * records_per_file, "run_records")
    page_slice = F.struct(
        "page",
        "body",
        "records",
        F.greatest(file_start - page_start, F.lit(0)).alias("start"),
        F.least(file_end - page_start, record_count).alias("stop"),
    )
    page_parts = F.sequence(
        floor_div(page_start, records_per_file) + 1,
        ceil_div(page_start + record_count, records_per_file),
    )
    opens_file = F.col("opens_file")
    closes_file = F.col("closes_file")
    prefix = F.when(opens_file, "[").otherwise(_RECORD_SEPARATOR)
    suffix = F.when(closes_file, "]\n").otherwise("")
    return (
        _add_page_offsets(pages, runs)
        .withColumn("part", F.explode(page_parts))
        .groupBy(*_BLOCK_KEY, *FEED_DAY_KEY, part)
        .agg(
            F.sort_array(F.collect_list(page_slice)).alias("shares"),
            F.bool_or(page_start <= file_start).alias("opens_file"),
            F.bool_or(page_start + record_count >= file_end).alias("closes_file"),
        )
        .select(
            "run_id",
            *FEED_DAY_KEY,
            part,
            F.col("block").alias("position"),
            F.concat(prefix, _concat_page_records(F.col("shares")), suffix).alias(
                "content"
            ),
            (opens_file & closes_file).alias("is_whole"),
        )
    )


def _build_file_chunks(
    pages: DataFrame, runs: DataFrame, records_per_file: int
) -> DataFrame:
    """Build chunks like `split_into_files`, but skip the shuffle for single-page snapshots that fit in one file."""
    is_whole_file = F.col("snapshot_date").isNotNull() & F.col("records").between(
        1, records_per_file
    )
    # Snapshots superseded by a newer run must not land. Filtering them out requires the join with `runs`.
    if (
        not pages.filter(is_whole_file)
        .select("run_id")
        .exceptAll(runs.select("run_id"))
        .isEmpty()
    ):
        return split_into_files(pages, runs, records_per_file)
    whole_files = pages.filter(is_whole_file).select(
        "run_id",
        "feed_id",
        F.col("snapshot_date").alias("ingest_date"),
        F.lit(1).alias("part"),
        F.lit(1).alias("position"),
        F.concat(F.lit("["), without_brackets(F.col("body")), F.lit("]\n")).alias(
            "content"
        ),
        F.lit(True).alias("is_whole"),
    )
    return split_into_files(
        pages.filter(~is_whole_file), runs, records_per_file
    ).unionByName(whole_files)


def _add_page_offsets(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the non-empty pages of `runs` with their record offset (`page_start`) and run total (`run_records`).

    Pages may not be full, so offsets come from a running total. Block totals are computed without
    the page bodies, so the bodies are shuffled only once, by block.
    """
    row_count = F.col("records")
    pages = (
        pages.drop(*FEED_DAY_KEY)
        .filter(row_count > 0)
        .withColumn("block", ceil_div(F.col("page"), PAGES_PER_BLOCK))
    )
    run_window = Window.partitionBy("run_id")
    block_offsets = (
        pages.groupBy(*_BLOCK_KEY)
        .agg(F.sum(row_count).alias("records"))
        .join(runs, "run_id")
        .select(
            *_BLOCK_KEY,
            *FEED_DAY_KEY,
            (F.sum(row_count).over(run_window.orderBy("block")) - row_count).alias(
                "block_start"
            ),
            F.sum(row_count).over(run_window).alias("run_records"),
        )
    )
    offset_in_block = (
        F.sum(row_count).over(Window.partitionBy(*_BLOCK_KEY).orderBy("page"))
        - row_count
    )
    joined_pages = pages.join(block_offsets.hint("shuffle_hash"), _BLOCK_KEY)
    return joined_pages.withColumn("page_start", F.col("block_start") + offset_in_block)


def _concat_page_records(page_slices: Column) -> Column:
    """Concatenate the records of consecutive pages. Only the first and last can span files and need slicing."""
    page_count = F.size(page_slices)
    first, last = (
        slice_json_array(
            page_slice["body"],
            page_slice["records"],
            page_slice["start"],
            page_slice["stop"],
        )
        for page_slice in (
            page_slices[0],
            F.when(page_count > 1, page_slices[page_count - 1]),
        )
    )
    middle_bodies = F.slice(
        page_slices["body"], 2, F.greatest(page_count - 2, F.lit(0))
    )
    return F.concat_ws(
        _RECORD_SEPARATOR, first, F.transform(middle_bodies, without_brackets), last
    )
