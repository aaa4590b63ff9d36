"""Tests for deduplication by key, hash sampling and filtering by ID."""

import pytest
from pyspark.sql import functions as F

from taplake.llm.tables import hash_sample, filter_by_ids, deduplicate_by_key
from tests.support import make_df, collect_tuples


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_deduplicate_keeps_row_with_max_text_per_id(spark, settings, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, None, None),
        (2, None, None),
        (3, "c"),
        (None, "d"),
    ]
    df = make_df(spark, "doc_id long, text string, row string", rows)
    assert collect_tuples(deduplicate_by_key(df)) == [
        (1, "b", "y"),
        (2, None, None),
        (3, "c", None),
    ]


@pytest.mark.parametrize("size", [0, 7, 6000])
def test_hash_sample_selects_rows_with_smallest_hashes(spark, size):
    df = spark.range(5000)
    expected_df = df.orderBy(F.shiftrightunsigned(F.xxhash64("id", F.lit(0)), 1)).limit(
        size
    )
    assert collect_tuples(hash_sample(df.repartition(3), "id", size)) == collect_tuples(
        expected_df
    )


@pytest.mark.parametrize(
    "bound, join", [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_filter_by_ids_broadcasts_only_up_to_threshold(
    documents, monkeypatch, capsys, bound, join
):
    monkeypatch.setattr("taplake.llm.tables._MOST_BROADCAST_IDS", bound)
    docs = documents({1: "a", 2: "b", 3: "c"}).select("text", "doc_id")
    filtered_df = filter_by_ids(docs, docs.filter("doc_id > 1"), "left_anti")
    filtered_df.explain()
    assert join in capsys.readouterr().out and collect_tuples(filtered_df) == [("a", 1)]
