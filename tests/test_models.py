"""Tests for the ML models: accuracy on held-out rows and behaviour with little or no training data."""

import math
import statistics
from datetime import timedelta

import pytest

from taplake.models import queries
from taplake.models.suspect_records import score_records
from taplake.monitoring.durations import valid_entries
from taplake.sources.dataset import read_table
from taplake.sql_specs import load_spec
from tests.support import (
    record,
    make_snapshots,
    run_sql_as_dicts,
    make_table_df,
    collect_tuples,
    write_dataset,
)


def test_type_classifier_beats_majority_class_baseline_on_test_split(spark, sample):
    rows = queries.type_classifier(spark, sample).collect()
    assert sorted(row.id for row in rows) == sorted(
        row["id"] for row in run_sql_as_dicts(sample, load_spec("silver_current"))
    )
    train_labels = [row.label for row in rows if row.split == "train"]
    assert {row.predicted_type for row in rows} <= set(train_labels)
    assert all(0 <= row.confidence <= 1 for row in rows)

    majority_class = statistics.mode(train_labels)
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = statistics.mean(row.label == row.predicted_type for row in test_rows)
    assert (
        accuracy
        >= statistics.mean(row.label == majority_class for row in test_rows) + 0.15
    )


@pytest.mark.parametrize(
    "listings, prediction",
    [
        ([record("a0", brewery_type="bar"), record("b5", brewery_type="other")], None),
        (
            [
                record("a0", brewery_type="bar"),
                record("b5", name=None),
                record("c5", name="x", phone="1"),
            ],
            "micro",
        ),
    ],
)
def test_type_classifier_handles_minimal_training_data(
    spark, tmp_path, listings, prediction
):
    rows = queries.type_classifier(
        spark, write_dataset(tmp_path, bronze_records=make_snapshots(listings))
    ).collect()
    assert [row.predicted_type for row in rows] == [prediction] * len(listings)


def test_type_classifier_learns_from_name_seen_once(spark, tmp_path):
    majority_listings = [record(f"{i}a", name=f"Plain {i}") for i in range(5)]
    listings = [
        *majority_listings,
        record("b", name="Rare Cellar", brewery_type="bar"),
        record("c0", name="Rare Cellar"),
    ]
    predictions_df = queries.type_classifier(
        spark, write_dataset(tmp_path, bronze_records=make_snapshots(listings))
    )
    assert collect_tuples(
        predictions_df.filter("split = 'test'"), "predicted_type"
    ) == [("bar",)]


def test_duration_forecast_beats_per_task_median_baseline(spark, sample):
    entries = run_sql_as_dicts(sample, load_spec("valid_timings"))
    first_test_day = max(entry["start_time"] for entry in entries).date() - timedelta(
        days=6
    )
    train_entries = [
        entry for entry in entries if entry["start_time"].date() < first_test_day
    ]
    medians = {
        task: statistics.median(
            entry["elapsed_time_seconds"]
            for entry in train_entries
            if entry["task_name"] == task
        )
        for task in {entry["task_name"] for entry in train_entries}
    }
    rows = queries.task_duration_forecast(spark, sample).collect()
    assert len(rows) == len(entries) - len(train_entries)
    median_abs_error = statistics.median(
        abs(row.actual_seconds - row.predicted_seconds) for row in rows
    )
    assert median_abs_error <= 0.7 * statistics.median(
        abs(row.actual_seconds - medians[row.task_name]) for row in rows
    )


def test_anomalous_records_rank_first_with_reasons(spark):
    def make_listing(index, **overrides):
        return record(
            f"{index:04x}",
            **{
                "latitude": "41.5",
                "longitude": "-95.5",
                "phone": "5550100123",
                **overrides,
            },
        )

    # The last two records are deliberate anomalies.
    anomalies = [
        make_listing(500, latitude="-95.5", longitude="41.5", name="x" * 3000),
        make_listing(501, phone="0000000000"),
    ]
    bronze_df = make_table_df(
        spark,
        "bronze_records",
        make_snapshots([*map(make_listing, range(200)), *anomalies], anomalies),
    )
    ranked = collect_tuples(
        score_records(bronze_df), "suspect_rank", "id", "reasons", "score"
    )
    assert [row[0] for row in ranked] == list(range(1, 203))
    assert [row[1:3] for row in ranked[:2]] == [
        ("01f4", "name_length,position"),
        ("01f5", "phone_digits"),
    ]
    assert {row[2:] for row in ranked[2:]} == {(None, 0.0)}
