"""Running totals, lookback windows and exact quantiles for groups too large for one task.

A window partitioned by a key sorts each group in one task. Here the rows are evenly range
partitioned instead, so a large group spans many partitions, and only per-partition subtotals
are exchanged between them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taplake.functions.comparisons import floor_div, ceil_div
from taplake.operators.joins import null_safe_join
from taplake.storage.workspace import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group for each of `amounts`, ordered by `order_by` and including the current row."""
    with_totals = _running_and_group_totals(df, keys, order_by, amounts)
    return with_totals.select(*df.columns, *amounts)


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = 10_000,
) -> DataFrame:
    """Add window columns that read at most `lookback_rows` preceding rows in their group.

    `build_columns` receives the ordered window. Each group is split into blocks, and the last
    `lookback_rows` rows of each block are replicated into the next one.
    """
    block_rows = max(block_rows, lookback_rows)
    primary_block = floor_div(F.col("_position"), block_rows)
    overlap_block = floor_div(F.col("_position") + lookback_rows, block_rows)
    window_cols = build_columns(
        Window.partitionBy(*keys, "_block").orderBy("_position")
    )
    return (
        running_totals(df, keys, order_by, {"_position": F.lit(1)})
        .withColumn("_block", F.explode(F.sequence(primary_block, overlap_block)))
        .withColumns(dict(window_cols))
        .filter(F.col("_block") == primary_block)
        .drop("_position", "_block")
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's `group_size` and the exact values at the given ranks.

    Each function in `ranks` maps the group size to a 1-based rank in ascending order.
    """
    frequencies = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    ranked = _running_and_group_totals(
        frequencies, keys, [value_col], {"_rank": F.col("_rows")}
    )
    size = F.col("_overall__rank")
    last_rank = F.col("_rank")
    first_rank = last_rank - F.col("_rows") + 1
    agg_exprs = (
        F.max(
            F.when(rank_fn(size).between(first_rank, last_rank), F.col(value_col))
        ).alias(name)
        for name, rank_fn in ranks.items()
    )
    return ranked.groupBy(*keys).agg(F.max(size).alias("group_size"), *agg_exprs)


def lower_middle(size: Column) -> Column:
    """Return the rank of the median, or of the lower median when `size` is even."""
    return ceil_div(size, 2)


def upper_middle(size: Column) -> Column:
    """Return the rank of the median, or of the upper median when `size` is even."""
    return floor_div(size, 2) + 1


def _running_and_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each name in `amounts`, add the running total `<name>` and the group total `_overall_<name>`."""
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys or [F.lit(True)])
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_slice",
            *keys,
            F.count("*").over(group_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"_overall_{name}")
                for name in amounts
            ),
        )
        .filter(F.col("_slices") > 1)
    )

    partition_window = Window.partitionBy("_slice", *keys)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name, amount in amounts.items():
        totals[name] = F.coalesce(f"_before_{name}", F.lit(0)) + F.sum(amount).over(
            running_window
        )
        totals[f"_overall_{name}"] = F.coalesce(
            f"_overall_{name}", F.sum(amount).over(partition_window)
        )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    return null_safe_join(
        partitioned, F.broadcast(offsets), ["_slice", *keys], "left"
    ).withColumns(totals)
