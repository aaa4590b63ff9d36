"""Tests for how the silver and gold maintenance jobs update persisted tables."""

import pytest
from taplake.plans import archive, current, gold
from taplake.plans.conform import get_current_listings
from taplake.plans.incremental_gold import ListingCounts
from taplake.storage.keyed import KeyedTable
from tests.support import (
    to_json_array,
    list_data_files,
    day,
    make_df,
    record,
    make_snapshots,
    make_table_df,
    collect_tuples,
)


@pytest.fixture
def bronze(spark):
    return lambda *snapshots: make_table_df(
        spark, "bronze_records", make_snapshots(*snapshots)
    )


def test_backfill_overwrites_only_requested_dates(spark, bronze, tmp_path):
    history_table = gold.gold_history_table(spark, str(tmp_path / "history"))
    one_record = [record("a")]
    three_records = [record(key) for key in "abc"]
    gold.backfill_gold_history(
        bronze(one_record, one_record, one_record), history_table
    )
    gold.backfill_gold_history(
        bronze(one_record, three_records, three_records), history_table, day(2), day(2)
    )
    counts = collect_tuples(
        history_table.read(), "ingest_date", "breweries_count", "count_change"
    )
    assert counts == [(day(1), 1, None), (day(2), 3, 2), (day(3), 1, 0)]


def test_merge_is_idempotent_and_removes_moved_row_from_old_partition(
    spark, bronze, tmp_path
):
    table = current.current_table(spark, str(tmp_path / "current"))
    current.rebuild_current(
        bronze([record("a", country="Old"), record("b"), record("c")]), table
    )
    listings_df = get_current_listings(
        bronze([], [record("a"), record("b"), record("d")])
    ).drop("record_id")
    assert collect_tuples(current.merge_listings(listings_df, table)) == [
        ("a", "updated"),
        ("b", "confirmed"),
        ("d", "inserted"),
    ]
    merged_rows = collect_tuples(table.read())
    assert {
        row.action for row in current.merge_listings(listings_df, table).collect()
    } == {"confirmed"}
    assert collect_tuples(table.read()) == merged_rows and len(merged_rows) == 4
    assert not list_data_files(f"{table.path}/country=old")


def test_pruning_moves_each_delisted_row_once(spark, bronze, tmp_path):
    bronze_df = bronze(
        [record("gone"), record("missed once")],
        [record("missed once")],
        [record("new")],
    )
    current_table = current.current_table(spark, str(tmp_path / "current"))
    delisted_table = current.delisted_table(spark, str(tmp_path / "delisted"))
    current.rebuild_current(bronze_df, current_table)
    for _ in range(2):
        current.prune_delisted(bronze_df, current_table, delisted_table)
        assert collect_tuples(current_table.read(), "id") == [
            ("missed once",),
            ("new",),
        ]
        assert collect_tuples(
            delisted_table.read(), "id", "last_seen", "days_seen"
        ) == [("gone", day(1), 1)]


def test_incremental_counts_are_correct_after_failure_and_replay(
    spark, bronze, tmp_path, monkeypatch
):
    def upsert_then_fail(*args, original_upsert=KeyedTable.upsert):
        original_upsert(*args)
        raise InterruptedError

    bronze_df = bronze(
        [record("a", city="Old"), record("b")],
        [record("a"), record("c")],
        [record("d")],
    )
    listing_counts = ListingCounts(spark, str(tmp_path))
    listing_counts.initialise(bronze_df.filter(bronze_df.ingest_date == day(1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        listing_counts.apply_day(bronze_df, day(2))
    for day_number in (2, 3, 2):
        ledger_df = listing_counts.apply_day(bronze_df, day(day_number))
    assert collect_tuples(ledger_df, "city", "count_before", "joined", "departed") == [
        ("old", 1, 0, 1),
        ("sampleton", 1, 2, 0),
    ]
    assert collect_tuples(listing_counts.counts.read(), "city", "breweries_count") == [
        ("sampleton", 4)
    ]


def test_incremental_update_writes_only_changed_rows(spark, bronze, tmp_path):
    bronze_df = bronze(
        [record(str(i), city=f"c{i}") for i in range(50)], [record("7", city="c8")]
    )
    listing_counts = ListingCounts(spark, str(tmp_path))
    listing_counts.initialise(bronze_df.filter(bronze_df.ingest_date == day(1)))
    files_before = list_data_files(tmp_path)
    listing_counts.apply_day(bronze_df, day(2))
    assert files_before < list_data_files(tmp_path)
    new_files = (
        list_data_files(table.path) - files_before
        for table in (
            listing_counts.listings,
            listing_counts.counts,
            listing_counts.ledger(day(2)),
        )
    )
    assert [spark.read.parquet(*map(str, files)).count() for files in new_files] == [
        1,
        2,
        2,
    ]


def test_schema_evolution_adds_column_for_each_new_key(spark, bronze, tmp_path):
    edge_case_keys = [
        "brewery-type",
        "a.b `c`",
        "ID",
        "Zip",
        "zip",
        "record_side",
        "",
        "ID~4944",
        "straße",
    ]
    new_fields = {
        key: f"value of {key}"
        for key in [*edge_case_keys, *(f"k{i}" for i in range(600))]
    }
    files_df = make_df(
        spark,
        "content string",
        [(to_json_array({"id": "b", "tags": [1, 2], **new_fields}, {"void": None}),)],
    )
    combined_table = archive.write_union_by_name(
        bronze([record("a")]), files_df, str(tmp_path / "all")
    )

    stored_df = spark.read.parquet(combined_table.path)
    assert {"brewery-type", "a.b `c`", "k599", "void", "ID~4944"} <= set(
        stored_df.columns
    )
    landed_row = stored_df.filter("id = 'b'").drop("record_side").first().asDict()
    values = {
        archive.column_key(name): value for name, value in landed_row.items() if value
    }
    assert values == {"id": "b", "tags": "[1,2]", **new_fields}
    coverage = collect_tuples(
        archive.compute_column_coverage(combined_table.read()).filter(
            "is_new AND landed_non_null = 1"
        )
    )
    assert coverage == [(key, True, 0, 1, 3) for key in sorted(["tags", *new_fields])]


def test_rejects_schema_exceeding_max_columns(spark, bronze, tmp_path):
    files_df = make_df(
        spark,
        "content string",
        [(to_json_array(dict.fromkeys(map(str, range(archive.MAX_COLUMNS)))),)],
    )
    with pytest.raises(ValueError, match="too many for one table"):
        archive.write_union_by_name(bronze([]), files_df, str(tmp_path / "all"))


def test_archived_record_ids_are_stable_across_reruns_and_late_files(
    spark, many_tasks, tmp_path
):
    schema = "ingest_date date, feed_id long, file_id long, content string, loaded_at timestamp_ntz"
    landed_files = [
        (day(2), 1, 7, '[{"id": "f"}]'),
        (day(1), 2, 6, '{"id": "e"}'),
        (day(1), 1, 5, "["),
        (day(1), 1, 4, ""),
        (day(1), 1, 3, to_json_array(*map(record, "abc"))),
    ]
    files_df = make_df(spark, schema, landed_files)
    table = archive.archive_table(spark, str(tmp_path))
    archive.archive_files(files_df, table)
    initial_rows = collect_tuples(table.read(), "record_id", "id")
    assert list(dict(initial_rows).values()) == ["a", "b", "c", None, "e", "f"]

    archive.archive_files(
        files_df.filter(files_df.ingest_date == day(1)).repartition(3), table
    )
    assert collect_tuples(table.read(), "record_id", "id") == initial_rows

    archive.archive_files(
        make_df(spark, schema, [*landed_files[2:], (day(1), 1, 1, '[{"id": "late"}]')]),
        table,
    )
    (_, late_id), *remaining_rows = collect_tuples(table.read(), "record_id", "id")
    assert (late_id, remaining_rows) == ("late", initial_rows)
