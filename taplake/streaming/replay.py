"""Replay stored tables as streams to run streaming jobs over historical data."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taplake.operators.sizes import get_target_parallelism
from taplake.session import changed_setting
from taplake.sources.dataset import read_table, table_path
from taplake.storage.workspace import new_folder

REPLAY_BATCHES = 3
_TARGET_ROWS_PER_TASK = 10_000


@contextmanager
def replayed_table(
    spark: SparkSession, dataset: str, name: str, columns: Sequence[str] = ("*",)
) -> Iterator[DataFrame]:
    """Yield the selected columns of a dataset table as a stream. A table with enough files is read in place.

    For queries started inside the block, the number of state partitions is capped by table size.
    Adaptive query execution cannot coalesce them, and each adds a commit per micro-batch.
    """
    df = read_table(spark, dataset, name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        stream_df = replay(df.select(*columns))
    else:
        stream_df = _stream_folder(
            spark, table_path(dataset, name), df.schema, REPLAY_BATCHES
        ).select(*columns)
    with changed_setting(
        spark,
        "spark.sql.shuffle.partitions",
        _compute_num_tasks(spark, compute_batch_size(df.count())),
    ):
        yield stream_df


def replay(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Stream `df` in about `num_batches` micro-batches from a Parquet copy split into enough files."""
    spark = df.sparkSession
    path = new_folder(df.sparkSession, "replay")
    rows_per_batch = compute_batch_size(df.count(), num_batches)
    df.write.option(
        "maxRecordsPerFile",
        compute_batch_size(rows_per_batch, _compute_num_tasks(spark, rows_per_batch)),
    ).parquet(path)
    return _stream_folder(spark, path, df.schema, num_batches)


def compute_batch_size(num_items: int, num_batches: int = REPLAY_BATCHES) -> int:
    """Return the smallest positive batch size that fits `num_items` into at most `num_batches` batches."""
    return max(1, math.ceil(num_items / num_batches))


def _stream_folder(
    spark: SparkSession, path: str, schema: StructType, num_batches: int
) -> DataFrame:
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", compute_batch_size(num_files, num_batches))
        .parquet(path)
    )


def _compute_num_tasks(spark: SparkSession, num_rows: int) -> int:
    return min(
        math.ceil(num_rows / _TARGET_ROWS_PER_TASK), get_target_parallelism(spark)
    )
