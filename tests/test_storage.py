"""Tests for tables, keyed tables and work directories, with a focus on the state left after a failure."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from taplake.operators.joins import null_safe_join
from taplake.storage.keyed import KeyedTable
from taplake.storage.named_files import read_named_files, write_named_files
from taplake.storage.table import SchemaMismatchError, Table, TableNotReadyError
from taplake.storage.workspace import (
    discarding_steps,
    materialize,
    pruning_steps,
    shared_folder,
)
from tests.support import list_data_files, make_df, collect_tuples

SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("country", StringType())
    .add("name", StringType())
)
ROWS = [
    ("1", "042", "a"),
    ("2", None, "b"),
    ("3", "new land", None),
    ("4", "new land", "d"),
]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path / "table"), SCHEMA, "country")
    partitioned_table.overwrite(make_df(spark, SCHEMA, ROWS))
    return partitioned_table


def test_partition_values_round_trip(table):
    assert collect_tuples(table.read()) == ROWS
    assert collect_tuples(table.read_partitions(["042", None, "nowhere"])) == ROWS[:2]


def test_missing_or_incomplete_table_raises_not_ready(spark, table, tmp_path):
    with pytest.raises(TableNotReadyError):
        Table(spark, str(tmp_path / "missing"), SCHEMA).read()
    (tmp_path / "table" / "_SUCCESS").unlink()
    with pytest.raises(TableNotReadyError):
        table.read()
    with pytest.raises(TableNotReadyError):
        table.append(make_df(spark, SCHEMA, ROWS))


def test_overwrite_rejects_schema_mismatch_before_writing(spark, table):
    with pytest.raises(SchemaMismatchError):
        table.overwrite(make_df(spark, SCHEMA, ROWS).withColumn("id", F.lit(1)))
    assert collect_tuples(table.read()) == ROWS


def test_append_unseen_treats_nulls_as_equal(spark, table):
    table.append_unseen(
        make_df(spark, SCHEMA, [*ROWS, ("5", None, None)]), SCHEMA.names
    )
    assert collect_tuples(table.read()) == [*ROWS, ("5", None, None)]


def test_upsert_moves_row_without_rewriting_unaffected_partitions(spark, table):
    unaffected_files = list_data_files(f"{table.path}/country=042")
    table.upsert(make_df(spark, SCHEMA, [("4", None, "moved")]), ["id"])
    assert collect_tuples(table.read()) == [*ROWS[:3], ("4", None, "moved")]
    assert list_data_files(f"{table.path}/country=042") == unaffected_files
    assert not list_data_files(f"{table.path}.staging")


def test_upsert_can_empty_partition_and_delete_can_empty_table(spark, table):
    unaffected_files = list_data_files(f"{table.path}/country=new land")
    table.upsert(make_df(spark, SCHEMA, [("1", "42", "a")]), ["id"])
    assert collect_tuples(table.read()) == [("1", "42", "a"), *ROWS[1:]]
    assert list_data_files(f"{table.path}/country=new land") == unaffected_files
    table.delete(make_df(spark, SCHEMA, ROWS).select("id"))
    assert table.read().isEmpty()


def inject_write_failure(df):
    """Return a DataFrame that raises an error inside its write task."""
    return df.withColumn(
        "name",
        F.when(F.col("id") == "4", F.raise_error("disk full")).otherwise(F.col("name")),
    )


@pytest.mark.parametrize("partition_by", ["country", None])
def test_overwrite_task_failure_leaves_table_unchanged(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by, rebalance=False)
    df = materialize(make_df(spark, SCHEMA, ROWS))
    table.overwrite(df)
    initial_files = list_data_files(table.path)
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(inject_write_failure(df))
    assert (
        collect_tuples(table.read()) == ROWS
        and list_data_files(table.path) == initial_files
    )

    table.overwrite(table.read().filter("id = '3'"))
    assert collect_tuples(table.read()) == [ROWS[2]]


@pytest.mark.parametrize("partition_by", ["country", None])
def test_empty_table_stays_readable_after_failed_overwrite(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by, rebalance=False)
    table.create_if_absent()
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(inject_write_failure(materialize(make_df(spark, SCHEMA, ROWS))))
    assert table.read().isEmpty()


def test_upsert_writes_partitions_without_staging(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("4", "new land", "renamed")]), ["id"])
    assert not Path(f"{table.path}.staging").exists()


def test_append_unseen_deduplicates_by_digest_or_falls_back_to_columns(
    spark, table, tmp_path, monkeypatch
):
    def spy_on_join(left, right, key, how):
        join_keys.append(sorted(key))
        return null_safe_join(left, right, key, how)

    join_keys = []
    incoming_rows = [*ROWS, ("3", "new land", "")]
    monkeypatch.setattr("taplake.storage.table.null_safe_join", spy_on_join)
    digest_table = Table(
        spark, str(tmp_path / "digests"), SCHEMA, "country", digest_of=SCHEMA.names
    )
    digest_table.overwrite(make_df(spark, SCHEMA, ROWS))
    for target_table in (digest_table, replace(table, digest_of=SCHEMA.names)):
        target_table.append_unseen(make_df(spark, SCHEMA, incoming_rows), SCHEMA.names)
        assert collect_tuples(target_table.read()) == collect_tuples(
            make_df(spark, SCHEMA, incoming_rows)
        )
    assert join_keys == [["_digest", "country"]] * 2 + [sorted(SCHEMA.names)] * 2


def test_rewrite_task_failure_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(inject_write_failure(table.read()))
    assert collect_tuples(table.read()) == ROWS


def test_next_operation_recovers_compaction_interrupted_during_publish(
    spark, table, monkeypatch
):
    def delete_partition_and_fail(*_):
        for path in list_data_files(f"{table.path}/country=new land"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_replace", delete_partition_and_fail)
        table.repack(["new land"])
    files_after_failure = list_data_files(table.path)
    assert collect_tuples(table.read()) == ROWS
    assert list_data_files(table.path) == files_after_failure

    table.delete(make_df(spark, "id string", [("2",)]))
    assert collect_tuples(spark.read.parquet(table.path), "id", "name") == [
        ("1", "a"),
        ("3", None),
        ("4", "d"),
    ]

    table.overwrite(make_df(spark, SCHEMA, ROWS[:1]))
    assert collect_tuples(table.read()) == ROWS[:1]


def test_keyed_table_appends_only_changes_and_recovers_from_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    def replace_and_fail(*args, original_replace=Table._replace):
        original_replace(*args)
        raise InterruptedError

    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA.toDDL(), ["id"], most_versions=2
    )
    assert keyed_table.read().isEmpty()
    keyed_table.upsert(make_df(spark, SCHEMA, ROWS))
    initial_files = list_data_files(keyed_table.path)
    keyed_table.upsert(make_df(spark, SCHEMA, [("4", None, None), ("5", None, "old")]))
    assert initial_files < list_data_files(keyed_table.path)

    last_change_df = make_df(spark, SCHEMA, [("5", None, "new")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_replace", replace_and_fail)
        keyed_table.upsert(last_change_df)
    keyed_table.upsert(last_change_df)
    assert collect_tuples(keyed_table.read()) == [
        *ROWS[:3],
        ("4", None, None),
        ("5", None, "new"),
    ]
    assert spark.read.parquet(keyed_table.path).count() == 6


def test_deleted_key_stays_deleted_and_is_purged_by_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path / "keyed"),
        SCHEMA.toDDL(),
        ["id"],
        2,
        deleted_if="name <=> 'gone'",
    )
    keyed_table.upsert(make_df(spark, SCHEMA, ROWS))
    for change in [("4", None, "gone"), ROWS[0], ROWS[0]]:
        keyed_table.upsert(make_df(spark, SCHEMA, [change]))
        assert collect_tuples(keyed_table.read()) == ROWS[:3]
    assert spark.read.parquet(keyed_table.path).filter("id = '4'").isEmpty()


def test_named_files_round_trip(spark, tmp_path):
    folder = tmp_path / "ä 100%"
    contents = [("a/one.json", "[\r\n🍺]"), ("empty.gz", "")]
    write_named_files(
        make_df(spark, "relative_path string, content string", contents), str(folder)
    )
    assert sorted(path.name for path in folder.rglob("*")) == [
        "a",
        "empty.gz",
        "one.json",
    ]

    paths_df = make_df(
        spark, "relative_path string", [("a/one.json",), ("empty.gz",), ("lost",)]
    )
    assert collect_tuples(read_named_files(paths_df, str(folder))) == [
        *contents,
        ("lost", None),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_discarding_steps_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with discarding_steps(spark):
        assert materialize(outer_df) is outer_df
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert not any(Path(urlsplit(uri).path).exists() for uri in scoped_files)
    assert outer_df.count() == 3


def test_pruning_steps_keeps_only_tables_referenced_by_result(spark):
    @pruning_steps
    def run_job():
        steps.append(materialize(spark.range(3)))
        steps.extend(
            materialize(steps[0].filter(condition))
            for condition in ("id < 2", "id = 2")
        )
        return steps[1].withColumn("other", steps[2].scalar())

    steps = []
    assert collect_tuples(run_job()) == [(0, 2), (1, 2)]
    assert [Path(urlsplit(step.inputFiles()[0]).path).exists() for step in steps] == [
        False,
        True,
        True,
    ]


def test_shared_folder_falls_back_to_env_var_then_warehouse_in_local_mode(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/warehouse"}, sparkContext=context
    )
    monkeypatch.setenv("TAPLAKE_WORK_DIR", "/scratch")
    assert shared_folder(session) == "/scratch"
    monkeypatch.delenv("TAPLAKE_WORK_DIR")
    assert shared_folder(session) == "/warehouse/work"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
