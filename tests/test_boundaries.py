"""Boundary tests with hand-computed results for the history, monitoring, geospatial and reporting queries."""

import math
from datetime import datetime, timedelta

import pytest

from taplake.catalog import all_queries
from tests.support import (
    assert_same_rows,
    day,
    record,
    make_snapshots,
    collect_tuples,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_dataset(tmp_path, **tables)
    )


def make_timestamp(day_number: int, time: str) -> datetime:
    return datetime.fromisoformat(f"{day(day_number)} {time}")


def timings(*entries: tuple) -> list[dict]:
    """Build task timing rows from (feed ID, task name, start time, seconds) tuples, with entry IDs starting at 0."""
    return [
        dict(
            entry_id=entry_id,
            feed_id=feed_id,
            task_name=task_name,
            start_time=str(start),
            end_time=str(start + timedelta(seconds=int(seconds))),
            elapsed_time_seconds=float(seconds),
        )
        for entry_id, (feed_id, task_name, start, seconds) in enumerate(entries)
    ]


def make_geo_record(listing_id: str, latitude, longitude, **fields) -> dict:
    return record(
        listing_id,
        latitude=latitude and str(latitude),
        longitude=longitude and str(longitude),
        **fields,
    )


def test_history_versions_reverted_values_but_ignores_gaps_and_formatting(run):
    daily_records = [
        [record("a")],
        [],
        [record("a", city=" SAMPLETON!")],
        [record("a", city="Other")],
        [record("a")],
    ]
    history_df = run("listing_history", bronze_records=make_snapshots(*daily_records))
    assert collect_tuples(
        history_df, "version", "city", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "sampleton", day(1), day(4), False),
        (2, "other", day(4), day(5), False),
        (3, "sampleton", day(5), None, True),
    ]


def test_snapshot_is_compared_with_previous_snapshot_of_same_feed(run):
    day1_records = [record("same"), record("changed"), record("removed")]
    day3_records = [
        record("same", name="Overruled"),
        record("same"),
        record("changed", phone="1", city="X"),
        record("added"),
    ]
    bronze = make_snapshots(day1_records, [], day3_records) + make_snapshots(
        [], [record("removed")], feed_id=2
    )
    assert collect_tuples(run("snapshot_changes", bronze_records=bronze)) == [
        (1, day(3), "added", day(1), "added", None),
        (1, day(3), "changed", day(1), "changed", "city,phone"),
        (1, day(3), "removed", day(1), "removed", None),
    ]


def test_type_transitions_skip_null_types_and_use_later_country(run):
    versions = [
        ("micro", "Old"),
        (None, "Old"),
        ("closed", "!!"),
        ("micro", "New"),
        ("Micro", "New"),
    ]
    bronze = make_snapshots(
        *(
            [record("a", brewery_type=brewery_type, country=country)]
            for brewery_type, country in versions
        )
    )
    assert collect_tuples(run("type_transitions", bronze_records=bronze)) == [
        (day(3), None, "micro", "closed", 1),
        (day(4), "new", "closed", "micro", 1),
        (day(5), "new", "micro", "Micro", 1),
    ]


def test_delay_of_exactly_one_day_is_not_late(run):
    delays = [-0.5] * 18 + [86_400.9, 86_401, -0.5]
    bronze = [
        dict(
            row,
            loaded_at=make_timestamp(row["ingest_date"].day, "18:10:00")
            + timedelta(seconds=delay),
        )
        for row, delay in zip(make_snapshots([{}] * 20, [{}]), delays)
    ]
    freshness = collect_tuples(run("load_freshness", bronze_records=bronze * 2))
    assert freshness == [(day(1), 20, 1, 1, 86_400, 86_401), (day(2), 1, 0, 0, -1, -1)]


def test_swapped_coordinates_requires_five_valid_points_per_state(run):
    def make_state_records(state: str, n_points: int) -> list[dict]:
        valid_records = [
            make_geo_record(f"{state}{i}", 40, -100, state=state)
            for i in range(n_points)
        ]
        return [
            *valid_records,
            make_geo_record(f"{state} near", -100, 44, state=state),
            make_geo_record(f"{state} far", -100, 44.5, state=state),
        ]

    swapped_df = run(
        "swapped_coordinates",
        bronze_records=make_snapshots(
            make_state_records("five", 5) + make_state_records("four", 4)
        ),
    )
    assert_same_rows(
        swapped_df.collect(),
        [("five near", "examplia", "five", 44.0, -100.0, 6371 * math.radians(4))],
    )


def test_coordinate_backfill_uses_lower_median_of_city_with_state_fallback(run):
    with_coords = [
        make_geo_record("a", 1, 40),
        make_geo_record("b", 2, 30),
        make_geo_record("c", 3, 50, city="!!"),
    ]
    to_backfill = [
        make_geo_record("city", 91, 5),
        make_geo_record("state", None, None, city="!!"),
        make_geo_record("none", None, 1, state=None),
    ]
    assert collect_tuples(
        run(
            "coordinate_backfill",
            bronze_records=make_snapshots(with_coords + to_backfill),
        )
    ) == [
        ("city", "city", 1.0, 30.0, 2),
        ("none", "none", None, None, 0),
        ("state", "state", 2.0, 40.0, 3),
    ]


def test_rollup_distinguishes_null_city_from_subtotal(run):
    listings = [
        record("a"),
        record("b", brewery_type="Micro"),
        record("c"),
        record("d", city=None, brewery_type=None),
    ]
    assert collect_tuples(
        run("gold_location_rollup", bronze_records=make_snapshots(listings, listings))
    ) == [
        ("city", "examplia", "north", None, 1, 0, 0.25),
        ("city", "examplia", "north", "sampleton", 3, 2, 0.75),
        ("country", "examplia", None, None, 4, 2, 1.0),
        ("state", "examplia", "north", None, 4, 2, 1.0),
        ("total", None, None, None, 4, 2, None),
    ]


def test_top_cities_includes_ties_at_rank_five(run):
    city_counts = {"a": 5, "b": 4, "c": 3, "d": 3, "e": 2, "f": 2, "g": 1, "": 9}
    listings = [
        record(f"{city}{i}", city=city)
        for city, count in city_counts.items()
        for i in range(count)
    ]
    ranked_df = run("top_cities_per_country", bronze_records=make_snapshots(listings))
    assert collect_tuples(ranked_df, "city", "city_rank", "country_share") == [
        ("a", 1, 0.25),
        ("b", 2, 0.2),
        ("c", 3, 0.15),
        ("d", 3, 0.15),
        ("e", 5, 0.1),
        ("f", 5, 0.1),
    ]
