"""Page fetchers for `PagedSource`: live over HTTP, or replayed from a log of recorded responses.

A log has `response_id`, `run_id`, `page`, `status_code` and `body`. Later attempts at a page have
higher ids, and rows with the same id are duplicates.
"""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from taplake.operators.joins import lookup_join
from taplake.operators.ordering import running_totals
from taplake.operators.rows import get_latest_per_key
from taplake.sources.dataset import read_table
from taplake.sources.paged_api import (
    DEFAULT_PAGE_SIZE,
    PAGE_KEY,
    PagedSource,
    PageFetcher,
)

# Takes a URL and returns the status code and the body, both None if no response was received.
HttpGet = Callable[[str], tuple[int | None, str | None]]

_MAX_BUFFERED_RESPONSES = 100
_TIMEOUT_SECONDS = 30

# A live run's id is its start time in epoch seconds followed by this many digits for the feed id.
_FEED_ID_DIGITS = 9


def get_latest_responses(log: DataFrame) -> DataFrame:
    """Return the latest recorded response for each page."""
    return get_latest_per_key(log, PAGE_KEY, ["response_id"])


def count_attempts(log: DataFrame) -> DataFrame:
    """Count the recorded `attempts` for each page."""
    return log.groupBy(*PAGE_KEY).agg(F.count_distinct("response_id").alias("attempts"))


def latest_responses(log: DataFrame) -> PageFetcher:
    """Return a fetcher that replays the page's latest recorded response for every request."""
    return lambda requests: _join_responses(
        requests, get_latest_responses(log), PAGE_KEY
    )


def responses_in_order(log: DataFrame) -> PageFetcher:
    """Return a fetcher that replays a page's nth response for its nth request. Extra requests get no response."""
    attempts = running_totals(
        log.select(*PAGE_KEY, "response_id").distinct(),
        PAGE_KEY,
        ["response_id"],
        {"attempt": F.lit(1)},
    )
    request_key = [*PAGE_KEY, "attempt"]

    def fetch(requests: DataFrame) -> DataFrame:
        # Resolving the requested response ids first keeps all other bodies out of the shuffle.
        requested_ids = attempts.join(requests, request_key, "left_semi").select(
            "response_id", "attempt"
        )
        responses = get_latest_per_key(
            log.join(requested_ids, "response_id"), request_key, ["response_id"]
        )
        return _join_responses(requests, responses, request_key)

    return fetch


def create_recorded_source(
    spark: SparkSession,
    dataset: str,
    fetcher_factory: Callable[[DataFrame], PageFetcher] = latest_responses,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> PagedSource:
    """Create a source that replays the API responses recorded in a dataset's `api_meta` and `api_pages`."""
    metadata = read_table(spark, dataset, "api_meta")
    log = read_table(spark, dataset, "api_pages")
    return PagedSource(metadata, fetcher_factory(log), page_size)


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send one GET request. Failures are returned rather than raised, so that they fail only their own run."""
    try:
        with urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


def create_live_source(
    feeds: DataFrame,
    page_size: int = DEFAULT_PAGE_SIZE,
    connections: int = 8,
    get: HttpGet = http_get,
    started_at: datetime | None = None,
) -> PagedSource:
    """Create an HTTP source with one run per row of `feeds` (`feed_id` below one billion, `url`).

    The total comes from `<url>/meta` and the pages from `<url>?page=P&per_page=N`. The executors
    send the requests, at most `connections` at a time.
    """
    started_at = started_at or datetime.now(UTC)
    runs = feeds.select(
        (F.col("feed_id") + int(started_at.timestamp()) * 10**_FEED_ID_DIGITS).alias(
            "run_id"
        ),
        "feed_id",
        F.lit(started_at.date()).alias("ingest_date"),
        F.concat("url", F.lit("/meta")).alias("url"),
    )

    def fetch(requests: DataFrame) -> DataFrame:
        requests_with_url = lookup_join(
            requests, feeds.select("feed_id", "url"), ["feed_id"], ["page"]
        )
        url = F.format_string("%s?page=%d&per_page=%d", "url", "page", "page_size")
        responses = _fetch_urls(
            requests_with_url.withColumn("url", url), connections, get
        )
        return responses.withColumn("answered", F.isnotnull("status_code"))

    return PagedSource(_fetch_urls(runs, connections, get), fetch, page_size)


def _join_responses(
    requests: DataFrame, responses: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join requests to their responses on `join_keys`, flagging matches as `answered`."""
    responses = responses.select(
        *join_keys, F.lit(True).alias("answered"), "status_code", "body"
    )
    # Force a sort-merge join: bodies compress so well that their file size would look small enough to broadcast.
    return requests.join(responses.hint("merge"), list(join_keys), "left").fillna(
        {"answered": False}
    )


def _fetch_urls(requests: DataFrame, connections: int, get: HttpGet) -> DataFrame:
    """Fetch each row's `url` and replace it with the response's `status_code` and `body`."""

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                chunk = batch.iloc[start : start + _MAX_BUFFERED_RESPONSES]
                statuses, bodies = zip(*map(get, chunk["url"]))
                yield chunk.assign(
                    status_code=pd.array(statuses, dtype="Int32"), body=bodies
                )

    response_fields = [
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
    ]
    schema = StructType([*requests.schema, *response_fields])
    return (
        requests.repartition(connections, "url")
        .mapInPandas(fetch_batches, schema)
        .drop("url")
    )
