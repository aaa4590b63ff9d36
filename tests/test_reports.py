"""Tests for report, audit and estimate behaviour that comparison with the SQL specs cannot cover."""

import bisect
import logging
import unicodedata
from datetime import date

import pyarrow.parquet as pq
import pytest

from taplake.geo.addresses import ADDRESS_FIELDS, standardize_addresses
from taplake.geo.queries import address_standardization
from taplake.monitoring.queries import approx_duration_quantiles
from taplake.plans.queries import brewery_counts
from taplake.quality.daily_checks import compute_null_rates, detect_volume_anomalies
from taplake.reports.gold_views import export_ranking
from taplake.sql_specs import load_spec
from tests.support import (
    day,
    make_df,
    record,
    make_snapshots,
    run_sql_as_dicts,
    make_table_df,
    collect_tuples,
)


def approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2)


def test_change_exactly_at_threshold_does_not_alert(spark):
    def make_snapshot(size, null_name_count):
        return [
            record(str(i), name=None if i < null_name_count else "x")
            for i in range(size)
        ]

    bronze_df = make_table_df(
        spark,
        "bronze_records",
        make_snapshots(
            make_snapshot(100, 15), make_snapshot(70, 14), make_snapshot(92, 24)
        ),
    )
    assert collect_tuples(
        compute_null_rates(bronze_df).filter("drifted"), "ingest_date", "field_name"
    ) == [(day(3), "name")]
    assert collect_tuples(
        detect_volume_anomalies(bronze_df), "ingest_date", "alert"
    ) == [(day(3), "surge")]


def test_addresses_are_parsed_and_formatted_by_country(spark):
    # These addresses are synthetic.
    cases = [
        (
            ("12 MAIN ST., Ste 4b.", None, "12345", "A"),
            ("12", "Main Street", "Suite 4B", "12345"),
        ),
        (
            ("7-9\xa0 st. anne rd #02-11", None, "12-346", "A"),
            ("7-9", "St. Anne Road", "Unit 02-11", "12346"),
        ),
        (
            ("1 Unity Ave, 12347-0001", "Apt. 3", None, "A"),
            ("1", "Unity Avenue", "Apartment 3", "12347-0001"),
        ),
        (
            ("Highway 9", "c/o Mill Estate", " 12348", "A"),
            (None, "Highway 9", None, "12348"),
        ),
        (
            ("Hauptstraße 5a", "--", "12-345", "B"),
            ("5A", "Hauptstraße", None, "12-345"),
        ),
        (("Marktweg 2", None, "54-321", "B"), ("2", "Marktweg", None, "54-321")),
        (("3 Am Fluss", None, "99999", "B"), ("3", "Am Fluss", None, "99-999")),
        ((None, None, "--", None), (None, None, None, None)),
        (
            ("40 N. Oak Ave SW", "PO Box 7", "12349", "A"),
            ("40", "North Oak Avenue Southwest", "PO Box 7", "12349"),
        ),
        (("5 E St", None, "12349", "A"), ("5", "E Street", None, "12349")),
    ]
    input_columns = ("address_1", "address_2", "postal_code", "country")
    schema = ", ".join(f"{name} string" for name in ("id", *ADDRESS_FIELDS))
    addresses_df = make_df(
        spark,
        schema,
        [
            {"id": str(i), **dict(zip(input_columns, inputs))}
            for i, (inputs, _) in enumerate(cases)
        ],
    )
    standardized = collect_tuples(standardize_addresses(addresses_df))
    assert [row[2:6] for row in standardized] == [expected for _, expected in cases]
    assert [standardized[i][6] for i in (0, 6, 7)] == [
        "12 Main Street, Suite 4B, 12345",
        "Am Fluss 3, 99-999",
        None,
    ]


def test_standardization_preserves_all_address_components(spark):
    # These addresses are synthetic.
    cases = {
        ("12 Main St", "Building 2", "Suite 5"): "12 Main Street, Building 2, Suite 5",
        (
            "12 Main St, Bldg 2, Suite 5",
            "Ste. 5",
            None,
        ): "12 Main Street, Building 2, Suite 5",
        ("Suite 5, 12 Main St", None, None): "12 Main Street, Suite 5",
        (
            "12 Main St",
            "old mill, unit b",
            "rear door",
        ): "12 Main Street, Unit B, Old Mill, Rear Door",
        ("Hauptstr. 5", None, None): "5 Hauptstraße",
        ("HAUPTSTRASSE 5", None, None): "5 Hauptstraße",
        ("Hauptstraße 5", None, None): "5 Hauptstraße",
    }
    schema = ", ".join(f"{name} string" for name in ("id", *ADDRESS_FIELDS))
    addresses_df = make_df(
        spark, schema, [(str(i), *lines) for i, lines in enumerate(cases)]
    )
    assert [
        row[1]
        for row in collect_tuples(
            standardize_addresses(addresses_df), "id", "standard_address"
        )
    ] == list(cases.values())


def test_address_standardization_covers_all_sample_listings(spark, sample):
    listings_by_id = {
        row["id"]: row for row in run_sql_as_dicts(sample, load_spec("silver_current"))
    }
    addresses = address_standardization(spark, sample).collect()
    assert sorted(row.id for row in addresses) == sorted(listings_by_id)
    for row in addresses:
        address_line = listings_by_id[row.id]["address_1"]
        if address_line and address_line[0].isdigit():
            assert row.house_number == address_line.split()[0] and not any(
                c.isdigit() for c in row.road
            )
