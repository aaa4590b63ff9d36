"""Resumable extraction of a source's pages into storage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.functions.json_values import (
    parse_array_as_structs,
    restore_number_fields,
    escape_numbers,
)
from taplake.operators.joins import lookup_join
from taplake.operators.rows import get_latest_per_key
from taplake.schemas import SOURCE_SCHEMA
from taplake.sources.landing import FEED_DAY_KEY
from taplake.sources.paged_api import (
    MAX_PAGE_NUMBER,
    PAGE_KEY,
    TOO_MANY_PAGES,
    PagedSource,
    explode_planned_pages,
)
from taplake.storage.table import Table

# Pages are large, so a task processes far fewer of them than ordinary rows.
_PAGES_PER_TASK = 1000

_PLAN_SCHEMA = "run_id long, feed_id long, ingest_date date, problem string, total long, pages long"
_RESPONSE_SCHEMA = "run_id long, page int, attempt long, reason string, records int, body string, feed_id long, snapshot_date date"


@dataclass(frozen=True)
class Extraction:
    """An extraction of a source's runs into `folder`.

    All state is stored in that folder: an extraction that is given the same folder again
    resumes from the plans and pages already there.
    """

    source: PagedSource
    folder: str

    @property
    def plans(self) -> Table:
        """The page plan of each run, persisted on the first fetch so that its total cannot change later."""
        return Table(
            self.source.metadata.sparkSession, f"{self.folder}/plans", _PLAN_SCHEMA
        )

    @property
    def responses(self) -> Table:
        """One row per request: `records` and `body` on success, or the failure `reason`."""
        return Table(
            self.source.metadata.sparkSession,
            f"{self.folder}/responses",
            _RESPONSE_SCHEMA,
        )

    def fetch_lacking_pages(self) -> None:
        """Send one request for each planned page that is not stored yet. A failed page does not block the others."""
        if not self.plans.is_finished():
            self.plans.overwrite(self.source.plan())
        is_success = F.col("reason").isNull()
        attempts = (
            self.responses.read_or_empty()
            .groupBy(*PAGE_KEY)
            .agg(F.count("*").alias("tries"), F.bool_or(is_success).alias("is_stored"))
        )
        plans = self.plans.read()
        missing_pages = (
            explode_planned_pages(plans)
            .join(attempts, PAGE_KEY, "left")
            .filter(~F.col("is_stored").eqNullSafe(True))
            .join(_find_single_page_snapshots(plans), PAGE_KEY, "left")
            .select(
                *PAGE_KEY,
                "feed_id",
                "snapshot_date",
                (F.coalesce("tries", F.lit(0)) + 1).alias("attempt"),
            )
        )
        new_responses = self.source.request(missing_pages).withColumn(
            "body", F.when(is_success, F.col("body"))
        )
        self.responses.append(new_responses, keep_finished_tasks=True)

    def runs(self) -> DataFrame:
        """Return each run's plan with its `requests`, `pages_stored` and `records` counts.

        `problem` is null for a complete run, `bad_pages` if pages are still missing, and
        `too_many_pages` if the page count exceeds `MAX_PAGE_NUMBER`, in which case none are requested.
        """
        progress = (
            self.responses.read()
            .groupBy("run_id")
            .agg(
                F.count("*").alias("requests"),
                F.count("records").alias("pages_stored"),
                F.sum("records").alias("records"),
            )
        )
        runs = (
            self.plans.read()
            .join(progress, "run_id", "left")
            .fillna(0, progress.columns)
        )
        page_count = F.col("pages")
        page_problem = F.when(page_count > MAX_PAGE_NUMBER, TOO_MANY_PAGES).when(
            F.col("pages_stored") < page_count, "bad_pages"
        )
        return runs.withColumn("problem", F.coalesce("problem", page_problem))

    def pages(self) -> DataFrame:
        """Return `run_id`, `page`, `records`, `body` and `feed_id` of the stored pages, even for incomplete runs.

        `snapshot_date` is the ingest date for the only page of a feed's latest run of that day, and null otherwise.
        """
        return (
            self.responses.read()
            .filter(F.col("reason").isNull())
            .drop("attempt", "reason")
        )

    def records(self, schema: StructType = SOURCE_SCHEMA) -> DataFrame:
        """Return every array element of the complete runs: `run_id`, `page`, `record_index` and the `schema` fields."""
        complete_runs = self.runs().filter(F.col("problem").isNull()).select("run_id")
        pages = lookup_join(
            self.pages(),
            complete_runs,
            ["run_id"],
            ["page"],
            rows_per_task=_PAGES_PER_TASK,
        )
        elements = F.posexplode(
            parse_array_as_structs(escape_numbers(F.col("body"), schema), schema)
        )
        records = pages.select(*PAGE_KEY, elements.alias("record_index", "record"))
        return records.select(*PAGE_KEY, "record_index", "record.*").withColumns(
            restore_number_fields(schema)
        )


def _find_single_page_snapshots(plans: DataFrame) -> DataFrame:
    """Return `run_id`, `page` and `snapshot_date` of the latest run per feed and day, if it has exactly one page."""
    runs = get_latest_per_key(plans, FEED_DAY_KEY, ["run_id"]).filter(
        F.col("pages") == 1
    )
    return runs.select(
        "run_id",
        F.col("pages").cast("int").alias("page"),
        F.col("ingest_date").alias("snapshot_date"),
    )
