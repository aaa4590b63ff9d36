"""A Spark source for a paginated JSON API.

Each *run* extracts a full snapshot of one feed. Its metadata response reports the total record count,
which determines the pages to request. Plans, requests and responses are all DataFrames, so any
number of feeds and pages can be fetched and validated in parallel.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from taplake.functions.comparisons import ceil_div
from taplake.functions.json_values import array_length, document_type, parse_json_strict
from taplake.operators.rows import explode_sequence, with_column_evaluated_once

HTTP_OK = 200
DEFAULT_PAGE_SIZE = 100

# The columns that identify a page.
PAGE_KEY = ["run_id", "page"]

# Page numbers are 32-bit. A run that exceeds this limit cannot succeed, so none of its pages are requested.
MAX_PAGE_NUMBER = 2**31 - 1
TOO_MANY_PAGES = "too_many_pages"

# Takes requests (`run_id`, `feed_id`, `page`, `page_size`, `attempt`) and adds an `answered` flag
# and the response's `status_code` and `body` to each. Other columns pass through.
PageFetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PagedSource:
    """A set of runs and the fetcher used to request their pages.

    `metadata` contains each run's `run_id`, `feed_id` and `ingest_date`, plus the `status_code` and
    `body` of its metadata response.
    """

    metadata: DataFrame
    fetch: PageFetcher
    page_size: int = DEFAULT_PAGE_SIZE

    def plan(self) -> DataFrame:
        """Return the page plan for each run."""
        return plan_pages(self.metadata, self.page_size)

    def request(self, pages: DataFrame) -> DataFrame:
        """Fetch `pages` (`run_id`, `feed_id`, `page`, `attempt`) and validate the responses."""
        responses = validate_responses(
            self.fetch(pages.withColumn("page_size", F.lit(self.page_size)))
        )
        return responses.withColumn(
            "reason",
            F.when(F.col("answered"), F.col("reason")).otherwise("no_response"),
        )

    def bad_pages(self) -> DataFrame:
        """Request each planned page once and return the failed pages with their `reason`.

        A run that exceeds `MAX_PAGE_NUMBER` is reported once, as `too_many_pages` with a null page.
        """
        plans = self.plan()
        responses = self.request(
            explode_planned_pages(plans).withColumn("attempt", F.lit(1))
        )
        failed_pages = responses.filter(F.col("reason").isNotNull()).select(
            *PAGE_KEY, "reason", "status_code"
        )
        oversized_runs = plans.filter(F.col("pages") > MAX_PAGE_NUMBER).select(
            "run_id", F.lit(TOO_MANY_PAGES).alias("reason")
        )
        return failed_pages.unionByName(oversized_runs, allowMissingColumns=True)


def plan_pages(metadata: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Replace the `status_code` and `body` of each metadata response with a page plan.

    Adds `total`, `pages` and `last_page_records`, or sets `problem` to `bad_status`, `bad_body`,
    `missing_total` or `bad_total`. A valid total is a non-negative integer or a string of digits.
    """
    document = F.col("_document")
    total = F.col("total")
    raw_total = document["total"]
    total_str = F.when(
        F.schema_of_variant(raw_total).isin("BIGINT", "STRING"),
        raw_total.cast("string"),
    )
    parsed_total = F.when(total_str.rlike(r"^[0-9]+\z"), total_str.try_cast("bigint"))
    failure_reason = (
        F.when(~is_ok(), "bad_status")
        .when(document.isNull(), "bad_body")
        .when(raw_total.isNull() | F.is_variant_null(raw_total), "missing_total")
        .when(total.isNull(), "bad_total")
    )
    return (
        with_column_evaluated_once(
            metadata,
            "_document",
            parse_json_strict("body", StructType().add("total", VariantType())),
        )
        .withColumn("total", F.when(is_ok(), parsed_total))
        .select(
            *(name for name in metadata.columns if name not in ("status_code", "body")),
            failure_reason.alias("problem"),
            total,
            ceil_div(total, page_size).alias("pages"),
            F.when(total == 0, 0)
            .otherwise((total - 1) % page_size + 1)
            .cast("int")
            .alias("last_page_records"),
        )
    )


def explode_planned_pages(plans: DataFrame) -> DataFrame:
    """Return `run_id`, `feed_id` and `page` for each planned page, skipping runs that exceed `MAX_PAGE_NUMBER`."""
    runs = plans.filter(F.col("pages") <= MAX_PAGE_NUMBER).select(
        "run_id", "feed_id", "pages"
    )
    return explode_sequence(runs, "page", F.col("pages"), "run_id").select(
        "run_id", "feed_id", F.col("page").cast("int")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the record count (`records`) for valid responses and a failure `reason` for invalid ones.

    A response is valid if its status is 200 and its body is a single JSON array of any length. The
    possible reasons are `bad_status`, `invalid_json` and `not_array`.
    """
    failure_reason = (
        F.when(F.col("records").isNotNull(), None)
        .when(~is_ok(), "bad_status")
        .when(document_type("body").isNull(), "invalid_json")
        .otherwise("not_array")
    )
    return with_column_evaluated_once(
        responses, "records", F.when(is_ok(), array_length("body"))
    ).withColumn("reason", failure_reason)


def is_ok() -> Column:
    """Return whether `status_code` is 200. The comparison is null-safe because timeouts have no status code."""
    return F.col("status_code").eqNullSafe(HTTP_OK)
