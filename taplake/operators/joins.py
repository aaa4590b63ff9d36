"""Equi-joins in which null keys match, and in which a hot key never ends up in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.functions.comparisons import ceil_div
from taplake.operators.sizes import fits_broadcast, is_unfiltered_scan
from taplake.storage.workspace import materialize

ROWS_PER_TASK = 50_000

# Shares grow beyond `rows_per_task` rather than become more than this, which bounds the list of hot keys.
_MAX_SALT_BUCKETS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner or left join on columns of equal name, nulls equal. The keys appear once."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Give each row of `many` the row of `few` with its key, however unevenly the keys are spread.

    `few` is broadcast if its size is within the session's broadcast threshold, so that `many` is
    not shuffled at all. Beyond that size the join is a `salted_join`.
    """
    if not fits_broadcast(few) and not is_unfiltered_scan(few):
        # The estimate for a filtered or grouped side is far too high. Once stored, its size is known.
        few = materialize(few)
    if fits_broadcast(few):
        return null_safe_join(many, F.broadcast(few), keys, how)
    return salted_join(many, few, keys, spread_by, how, rows_per_task)


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """`null_safe_join` for a left side in which one key may hold a large share of the rows.

    Adaptive execution cannot split a skewed join whose other side is an aggregate on the same
    key, which is how group figures are joined back to their rows. Here the rows of a hot key are
    dealt out by a hash of `spread_by`, and the key's rows of `few` are copied to each share. Every
    key with more rows than a share is split. The keys are counted once, when this is called, and
    without hot keys the join is a plain one.
    """
    crowded = materialize(
        many.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > rows_per_task)
    )
    crowded_rows = crowded.agg(F.sum("_rows")).first()[0]
    if not crowded_rows:
        return null_safe_join(many, few, keys, how)
    share = max(rows_per_task, crowded_rows // _MAX_SALT_BUCKETS)
    hot = crowded.filter(F.col("_rows") > share).select(
        *keys, ceil_div(F.col("_rows"), share).alias("_shares")
    )
    hot = F.broadcast(hot)
    shares = F.coalesce("_shares", F.lit(1))
    dealt = null_safe_join(many, hot, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), shares)
    )
    copied = null_safe_join(few, hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), shares - 1))
    )
    return null_safe_join(
        dealt.drop("_shares"), copied.drop("_shares"), [*keys, "_salt"], how
    ).drop("_salt")
