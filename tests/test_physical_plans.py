"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from taplake.catalog import all_queries
from taplake.plans.ingestion import split_into_files
from tests.support import day, make_df

QUERIES = all_queries()


def test_split_into_files_does_not_shuffle_page_bodies_after_join(spark, capsys):
    pages_df = make_df(
        spark, "run_id long, page int, records int, body string", [(1, 1, 1, "[{}]")]
    )
    runs_df = make_df(
        spark, "run_id long, feed_id long, ingest_date date", [(1, 1, day(1))]
    )
    split_into_files(pages_df, runs_df, 1000).explain()
    plan_after_join, join_node, _ = capsys.readouterr().out.partition(
        "ShuffledHashJoin"
    )
    assert join_node and "Exchange" not in plan_after_join
