"""Tests for reading the published gold table through the catalog from other Spark sessions."""

import pytest
from pyspark.errors import AnalysisException

from taplake.plans.gold import gold_table, publish_gold, read_published_gold
from taplake.plans.queries import gold_catalog_lookup
from taplake.schemas import GOLD_SCHEMA, SOURCE_SCHEMA
from tests.support import make_df, record, make_snapshots, collect_tuples, write_dataset


def test_catalog_lookup_reads_each_stage_from_given_database(spark, tmp_path):
    snapshots = make_snapshots(
        [record("a", city=""), record("b", city=None)],
        [record("a", city=""), record("c", city="")],
    )
    dataset = write_dataset(tmp_path / "dataset", bronze_records=snapshots)
    result_df = gold_catalog_lookup(spark, dataset, "sales", f"{tmp_path}/gold")
    assert ", ".join(map(" ".join, result_df.dtypes)) == f"stage string, {GOLD_SCHEMA}"
    assert collect_tuples(
        result_df.filter("stage = 'published'"), "city", "breweries_count"
    ) == [(None, 1), ("", 1)]
    assert collect_tuples(
        result_df.filter("stage = 'refreshed'"), "city", "breweries_count"
    ) == [(None, 1), ("", 2)]
    assert spark.newSession().table("sales.brewery_type_location").count() == 2


def test_reader_session_sees_fresh_data_after_overwrite(spark, tmp_path):
    table = gold_table(spark, f"{tmp_path}/gold")
    reader_session = spark.newSession()
    for count in (1, 2):
        publish_gold(make_df(spark, SOURCE_SCHEMA, [record("a")] * count), table)
        assert collect_tuples(
            read_published_gold(reader_session, table.database), "breweries_count"
        ) == [(count,)]


def test_read_published_gold_raises_when_table_is_missing(spark):
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        read_published_gold(spark.newSession(), "default")
