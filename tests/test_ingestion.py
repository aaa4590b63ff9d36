"""Tests for ingestion from the paginated API into the landing folder. All feeds, URLs and records are synthetic."""

import io
import json
import time
import urllib.error
import urllib.request
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.types import StructType
from taplake.sources.extraction import Extraction
from taplake.sources.fetchers import http_get, create_live_source
from taplake.sources.json_files import read_folder, parse_typed_records
from taplake.sources.paged_api import plan_pages
from tests.support import to_json_array, day, make_df, make_recorded_api, collect_tuples


def page(*ids):
    return to_json_array(*({"id": listing_id} for listing_id in ids))


def test_plan_pages_derives_pagination_from_total(spark):
    plans_by_total = {
        0: (0, 0),
        1: (1, 1),
        100: (1, 100),
        101: (2, 1),
        250: (3, 50),
        2**63 - 1: (92233720368547759, 7),
    }
    responses = [(200, f'{{"total": {total}}}') for total in [*plans_by_total, 2**63]]
    metadata_df = make_df(spark, "status_code int, body string", responses)
    expected = [(None, total, *plan) for total, plan in plans_by_total.items()]
    assert collect_tuples(plan_pages(metadata_df)) == [
        *expected,
        ("bad_total", None, None, None),
    ]


def test_bad_pages_reports_run_with_too_many_pages(spark):
    source = make_recorded_api(
        spark, (1, 7, day(1), 999_999_999_999, [page("a")]), (2, 8, day(1), 1, [None])
    )
    assert collect_tuples(source.bad_pages()) == [
        (1, None, "too_many_pages", None),
        (2, 1, "bad_status", None),
    ]


def test_resume_requests_only_missing_pages(spark, tmp_path):
    failing_source = make_recorded_api(
        spark, (1, 7, day(1), 5, [page("a", "b"), None, page("e")])
    )
    recovered_source = make_recorded_api(
        spark, (1, 7, day(1), 99, [None, page("c", "d"), None])
    )
    for source in (failing_source, recovered_source, recovered_source):
        extraction = Extraction(source, str(tmp_path))
        extraction.fetch_lacking_pages()
    assert collect_tuples(extraction.responses.read(), "page", "attempt", "body") == [
        (1, 1, page("a", "b")),
        (2, 1, None),
        (2, 2, page("c", "d")),
        (3, 1, page("e")),
    ]
    progress = collect_tuples(
        extraction.runs(),
        "run_id",
        "pages",
        "pages_stored",
        "requests",
        "records",
        "problem",
    )
    assert progress == [(1, 3, 3, 4, 5, None)]


def test_json_numbers_keep_raw_text_as_strings_and_value_as_doubles(spark, tmp_path):
    source = make_recorded_api(
        spark, (1, 7, day(1), 2, ['[{"id": 12345678.9, "latitude": 1.50e1}, 2.5]'])
    )
    extraction = Extraction(source, str(tmp_path))
    extraction.fetch_lacking_pages()
    assert collect_tuples(extraction.records(), "id", "latitude") == [
        (None, None),
        ("12345678.9", "1.50e1"),
    ]
    assert collect_tuples(
        extraction.records(StructType().add("latitude", "double")), "latitude"
    ) == [(None,), (15.0,)]


def test_pages_from_completed_tasks_persist_after_job_failure(spark, tmp_path):
    responses_dir = tmp_path / "responses"

    def fake_get(url):
        return 200, '{"total": 20}' if url.endswith("/meta") else "[{}]"

    def fail_on_first_page(url):
        if "page=1&" not in url:
            return fake_get(url)
        deadline = time.monotonic() + 60
        while not any(responses_dir.glob("part-*")) and time.monotonic() < deadline:
            time.sleep(0.1)
        raise InterruptedError

    feeds_df = make_df(spark, "feed_id long, url string", [(1, "https://feed.example")])
    with pytest.raises(Exception, match="InterruptedError"):
        Extraction(
            create_live_source(feeds_df, 1, 2, fail_on_first_page), str(tmp_path)
        ).fetch_lacking_pages()
    resumed = Extraction(create_live_source(feeds_df, 1, 2, fake_get), str(tmp_path))
    assert 0 < resumed.pages().count() < 20
    resumed.fetch_lacking_pages()
    assert collect_tuples(resumed.runs(), "requests", "pages_stored", "problem") == [
        (20, 20, None)
    ]


def test_live_source_sends_each_request_once(spark, tmp_path):
    request_log_path = str(tmp_path / "requests")

    def fake_get(url):
        with open(request_log_path, "a") as log_file:
            log_file.write(f"{url}\n")
        parsed_url = urlsplit(url)
        if parsed_url.netloc == "down.example":
            return None, None
        if parsed_url.path.endswith("/meta"):
            return 200, '{"total": "5"}'
        page_number, page_size = (
            int(parse_qs(parsed_url.query)[name][0]) for name in ("page", "per_page")
        )
        return 200, json.dumps(
            [
                {"id": letter}
                for letter in "abcde"[
                    (page_number - 1) * page_size : page_number * page_size
                ]
            ]
        )

    feeds_df = make_df(
        spark,
        "feed_id long, url string",
        [(1, "https://up.example/list"), (2, "https://down.example")],
    )
    extraction = Extraction(
        create_live_source(feeds_df, page_size=3, connections=2, get=fake_get),
        str(tmp_path / "pages"),
    )
    extraction.fetch_lacking_pages()
    expected = [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (2, 0, "d"), (2, 1, "e")]
    assert (
        collect_tuples(extraction.records(), "page", "record_index", "id") == expected
    )
    assert sorted(Path(request_log_path).read_text().split()) == [
        "https://down.example/meta",
        "https://up.example/list/meta",
        "https://up.example/list?page=1&per_page=3",
        "https://up.example/list?page=2&per_page=3",
    ]


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (
            urllib.request.addinfourl(io.BytesIO('["é"]'.encode()), {}, "", 200),
            (200, '["é"]'),
        ),
        (urllib.error.HTTPError("", 429, "slow down", {}, None), (429, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_failures_are_returned_rather_than_raised(monkeypatch, outcome, expected):
    def fake_urlopen(*_args, **_kwargs):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://feed.example") == expected
