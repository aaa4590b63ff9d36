"""Helpers for deduplicating, exploding, reshaping and profiling rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEQUENCE_BLOCK_SIZE = 1000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key.

    Spark applies the row number limit within each task before the shuffle (a partial
    WindowGroupLimit), so even a hot key shuffles only one row per task.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_recency", F.row_number().over(latest_first))
        .filter("_recency = 1")
        .drop("_recency")
    )


def explode_sequence(df: DataFrame, name: str, stop: Column, key: str) -> DataFrame:
    """Repeat each row with the numbers from 1 to `stop`, inclusive, in the column `name`.

    Long sequences are repartitioned by the row's unique `key` and by block, so no task builds a whole one.
    """
    start = F.col("_block_start")
    block = F.sequence(start, F.least(start + _SEQUENCE_BLOCK_SIZE - 1, stop))
    return (
        df.filter(stop > 0)
        .withColumn(
            "_block_start",
            F.explode(F.sequence(F.lit(1), stop, F.lit(_SEQUENCE_BLOCK_SIZE))),
        )
        .repartition(key, start)
        .select(*df.columns, F.explode(block).alias(name))
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a projected expression into every filter on it, but not a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def stack(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per entry of `rows`: its name in `label_col`, then its columns."""
    structs = (
        F.struct(
            F.lit(name).alias(label_col),
            *(value.alias(column) for column, value in columns.items()),
        )
        for name, columns in rows.items()
    )
    return F.inline(F.array(*structs))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's `column_name`, `data_type` and `non_null` count, plus `row_count`, in one pass."""
    # Reference columns by position, since inferred names can contain dots and other special characters.
    indexed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    counts = indexed.agg(
        F.array(*map(F.count, indexed.columns)).alias("non_nulls"),
        F.count("*").alias("row_count"),
    )
    profiles = {
        name: {"data_type": F.lit(data_type), "non_null": F.col("non_nulls")[index]}
        for index, (name, data_type) in enumerate(df.dtypes)
    }
    return counts.select(stack("column_name", profiles), "row_count")
