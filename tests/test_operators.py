"""Tests comparing the generic operators with brute-force results on skewed inputs split across many tasks."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from taplake.operators.components import connected_components
from taplake.operators.joins import lookup_join, null_safe_join, salted_join
from taplake.operators.ordering import (
    lower_middle,
    running_totals,
    upper_middle,
    values_at_ranks,
    with_lookback,
)
from taplake.operators.rows import get_latest_per_key
from taplake.storage.workspace import materialize
from tests.support import make_df, find_connected_components, collect_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], weights=[30, 10, *[1] * 8], k=900)
    rows = [
        (key, step, rng.randrange(-5, 200))
        for step, key in enumerate([*keys, "single"])
    ]
    return make_df(spark, "key string, step long, amount long", rows)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_tasks, skewed, how):
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("hot", "x"), ("hot", "y"), (None, "z"), ("a", "a"), ("no", "no")],
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], ["step"], how, rows_per_task=25)
    assert collect_tuples(salted_df) == collect_tuples(
        null_safe_join(skewed, lookup_df, ["key"], how)
    )


def test_lookup_join_salts_hot_key_when_it_cannot_broadcast(many_tasks, skewed):
    joined_df = lookup_join(
        skewed, skewed.groupBy("key").count(), ["key"], ["step"], rows_per_task=10
    )
    partition_ids = [
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_salted_join_splits_every_hot_key_across_partitions(spark, many_tasks):
    hot_keys_df = spark.range(1500 * 40).withColumn("key", F.col("id") % 1500)
    joined_df = salted_join(
        hot_keys_df,
        hot_keys_df.groupBy("key").count(),
        ["key"],
        ["id"],
        rows_per_task=2,
    )
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert partition_counts_df.filter("count > 1").count() == 1500


def test_lookup_join_reuses_materialized_table_after_column_rename(many_tasks, skewed):
    materialized_df = materialize(skewed.groupBy("key").count())
    assert set(materialized_df.inputFiles()) <= set(
        lookup_join(
            skewed, materialized_df.toDF("key", "n"), ["key"], ["step"]
        ).inputFiles()
    )


def test_lookup_join_avoids_shuffle_for_small_lookup_table(spark, skewed):
    joined_df = lookup_join(
        skewed,
        make_df(spark, "key string, label string", [(None, "z")]),
        ["key"],
        ["step"],
    )
    assert (
        "hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert joined_df.count() == skewed.filter("key IS NULL").count()


def test_get_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "key string, step int, value string",
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
    )
    assert collect_tuples(get_latest_per_key(df, ["key"], ["step"])) == [
        (None, 1, "x"),
        ("a", 2, None),
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_accumulate_across_partitions(many_tasks, skewed, keys):
    order_by = [F.desc("amount"), "step"]
    expected_df = skewed.withColumn(
        "total", F.sum("amount").over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert collect_tuples(
        running_totals(skewed, keys, order_by, {"total": F.col("amount")})
    ) == collect_tuples(expected_df)


def test_lookback_includes_rows_from_previous_block(many_tasks, skewed):
    def build_window_columns(window):
        return {
            "recent": F.sum("amount").over(window.rowsBetween(-5, -1)),
            "previous": F.lag("step").over(window),
        }

    expected_df = skewed.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("step"))
    )
    assert collect_tuples(
        with_lookback(skewed, ["key"], ["step"], 5, build_window_columns, block_rows=7)
    ) == collect_tuples(expected_df)


def test_values_at_ranks_are_exact(many_tasks, skewed):
    amounts_by_key = {}
    for key, _, amount in skewed.collect():
        amounts_by_key.setdefault(key, []).append(amount)
    medians_df = values_at_ranks(
        skewed, ["key"], "amount", {"low": lower_middle, "high": upper_middle}
    )
    assert {row.key: row[1:] for row in medians_df.collect()} == {
        key: (
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in amounts_by_key.items()
    }


@pytest.mark.parametrize("remnant_edges", [20, 100_000])
def test_connected_components_on_chain_star_and_random_edges(spark, remnant_edges):
    rng = random.Random(2)
    chain_edges = list(itertools.pairwise(range(300)))
    star_edges = [(leaf, 1000) for leaf in range(1001, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5]]
    edges_df = make_df(
        spark, "source long, target long", [*edges, (5000, 5000), (1, None)]
    )

    labels = dict(connected_components(edges_df, remnant_edges).collect())
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(labels, labels.items()) == expected
    assert len(set(labels.values())) == len(set(expected.values()))
