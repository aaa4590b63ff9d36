"""Tests for retrying failed feeds and escalating those that never succeed."""

from dataclasses import replace
from pathlib import Path

import pytest

from taplake.cli import VALIDATION_FAILED, main
from taplake.plans.retries import iter_retry_waves
from tests.support import to_json_array, day, record, make_recorded_api, write_dataset


def good(run_id, feed_id):
    return run_id, feed_id, day(1), 1, [to_json_array(record(f"good{run_id}"))]


def make_timed_out_run(run_id, feed_id):
    return run_id, feed_id, day(1), 1, [None]


def make_run_with_null_name(run_id, feed_id):
    return (
        run_id,
        feed_id,
        day(1),
        1,
        [to_json_array(record(f"bad{run_id}", name=None))],
    )


def test_many_attempts_are_batched_into_few_retry_waves(spark):
    source = make_recorded_api(
        spark, *(make_timed_out_run(run_id, 1) for run_id in range(40))
    )
    assert [wave.metadata.count() for wave in iter_retry_waves(source)] == [
        1,
        1,
        1,
        1,
        4,
        8,
        16,
        8,
    ]


def test_retry_command_fails_only_when_feed_is_escalated(spark, tmp_path):
    failed_run = dict(run_id=1, feed_id=1, ingest_date=day(1), status_code=503)
    for name, runs, exit_code in (
        ("idle", [], 0),
        ("refused", [failed_run], VALIDATION_FAILED),
    ):
        dataset = write_dataset(tmp_path / name, api_meta=runs)
        assert (
            main(["retry", f"{tmp_path}/{name}-lake", "--recorded", dataset], spark)
            == exit_code
        )
