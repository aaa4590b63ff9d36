"""Tests for task sizing on synthetic, skewed input: a few large files among many small ones."""

import pytest
from pyspark.sql import functions as F

from taplake.operators.sizes import coalesce_small_splits
from taplake.sources.json_files import read_folder
from taplake.sources.queries import landing_typed_read
from tests.support import to_json_array, day, record, write_dataset

SPLIT_BYTES = 2**20
FILE_CONTENTS = [
    to_json_array(record(str(index), name="x" * (200_000 if index < 24 else 1)))
    for index in range(200)
]


@pytest.fixture(autouse=True)
def small_splits(settings):
    settings({"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)})


@pytest.fixture
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("unequal")
    for index, content in enumerate(FILE_CONTENTS):
        (path / f"{index}.json").write_text(content)
    return str(path)


def collect_task_loads(df, column: str) -> list:
    sizes_df = df.select(
        F.spark_partition_id().alias("task"), F.octet_length(column).alias("size")
    )
    return (
        sizes_df.groupBy("task")
        .agg(F.count("*").alias("files"), F.sum("size").alias("size"))
        .collect()
    )


def assert_few_bounded_tasks(loads: list):
    assert sum(load.files for load in loads) == len(FILE_CONTENTS)
    assert max(load.size for load in loads) <= SPLIT_BYTES
    assert len(loads) <= 12


def test_read_folder_partitions_by_byte_size(spark, folder):
    assert_few_bounded_tasks(collect_task_loads(read_folder(spark, folder), "content"))


def test_splits_are_coalesced_only_for_small_scans(spark, folder):
    df = spark.read.load(folder, "binaryFile")
    assert (
        len(collect_task_loads(coalesce_small_splits(df), "content"))
        == spark.sparkContext.defaultParallelism
    )
    assert (
        max(
            load.size
            for load in collect_task_loads(
                coalesce_small_splits(df, 2 * SPLIT_BYTES), "content"
            )
        )
        <= SPLIT_BYTES
    )


def test_landing_typed_read_partitions_by_byte_size(spark, tmp_path):
    files = [
        dict(file_id=index, ingest_date=day(1), content=content)
        for index, content in enumerate(FILE_CONTENTS)
    ]
    records_df = landing_typed_read(spark, write_dataset(tmp_path, landing_files=files))
    assert_few_bounded_tasks(
        collect_task_loads(
            records_df.filter(F.col("id") == F.col("file_id").cast("string")), "name"
        )
    )
