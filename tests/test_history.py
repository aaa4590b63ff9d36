"""Tests for listing history shuffle volume and edge cases. The records are synthetic."""

import hashlib

import pytest

from taplake.plans.history import build_listing_versions
from taplake.sources.dataset import read_bronze
from tests.support import (
    day,
    record,
    get_shuffle_metrics,
    make_snapshots,
    make_table_df,
    collect_tuples,
    write_dataset,
)


def test_records_are_shuffled_once_and_unchanged_snapshots_add_few_bytes(
    spark, tmp_path
):
    digests = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(2000)]
    listings = [record(digest[:32], name=digest[32:]) for digest in digests]

    def measure_shuffle_bytes(num_days: int) -> list[int]:
        dataset = write_dataset(
            tmp_path / str(num_days),
            bronze_records=make_snapshots(*[listings] * num_days),
        )
        return get_shuffle_metrics(
            build_listing_versions(read_bronze(spark, dataset)),
            "name",
            "shuffleBytesWritten",
        )

    (one_day_bytes,), (six_day_bytes,) = measure_shuffle_bytes(
        1
    ), measure_shuffle_bytes(6)
    assert six_day_bytes < 2 * one_day_bytes


def test_hot_key_is_pre_aggregated_before_shuffle(spark, many_tasks):
    snapshots_df = make_table_df(
        spark,
        "bronze_records",
        make_snapshots([record("a")], [record("a", name="Renamed")]),
    )
    bronze_df = (
        spark.range(30_000)
        .toDF("record_id")
        .crossJoin(snapshots_df.drop("record_id").hint("broadcast"))
    )
    versions_df = build_listing_versions(bronze_df)
    assert (
        max(get_shuffle_metrics(versions_df, "name"))
        <= 2 * bronze_df.rdd.getNumPartitions()
    )
    assert collect_tuples(versions_df, "version", "name") == [
        (1, "Brewery a"),
        (2, "Renamed"),
    ]


@pytest.mark.parametrize("rows_per_task", [3, 1000])
def test_versions_handle_nulls_duplicates_and_superseded_rows_regardless_of_skew(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr("taplake.plans.history.ROWS_PER_TASK", rows_per_task)
    first_snapshot = [record("a"), record("", name=None), record(None)]
    second_snapshot = [
        record("a", name="Overruled"),
        record("a"),
        record("", name=None),
    ]
    rows = make_snapshots(
        first_snapshot, second_snapshot, [record("a", name=None), record("", name="")]
    )
    undated_row = dict(record("b"), record_id=1)
    versions_df = build_listing_versions(
        make_table_df(spark, "bronze_records", [*rows, rows[0], undated_row])
    )
    assert collect_tuples(
        versions_df, "id", "version", "name", "valid_from", "valid_to", "is_current"
    ) == [
        ("", 1, None, day(1), day(3), False),
        ("", 2, "", day(3), None, True),
        ("a", 1, "Brewery a", day(1), day(3), False),
        ("a", 2, None, day(3), None, True),
        ("b", 1, "Brewery b", None, None, True),
    ]
