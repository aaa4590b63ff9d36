"""Test extendible hash sharding against a reference implementation that splits one bucket at a time."""

import random

import pytest
from pyspark.sql import functions as F

from taplake.llm.sharding import assign_shards, shard_directory, write_shards
from tests.support import list_data_files, collect_tuples


def split(entries: list[tuple[str, int]], limit: int, prefix: str = "") -> list[tuple]:
    """Recursively split (hash bits, bytes) entries and return (shard ID, depth, bytes, document count) per shard."""
    entries = [entry for entry in entries if entry[0].startswith(prefix)]
    total_bytes = sum(size for _, size in entries)
    if total_bytes > limit and len(entries) > 1:
        return split(entries, limit, prefix + "0") + split(entries, limit, prefix + "1")
    return (
        [(int("1" + prefix, 2), len(prefix), total_bytes, len(entries))]
        if entries
        else []
    )


@pytest.fixture
def texts():
    rng = random.Random(1)
    return {
        **{doc_id: "é" * rng.randrange(100) for doc_id in range(300)},
        -1: None,
        -2: "x" * 5000,
        -3: "x" * 5000,
    }


@pytest.mark.parametrize("bits_per_pass", [4, 10])
def test_only_oversized_buckets_split(documents, many_tasks, texts, bits_per_pass):
    hashed = (
        documents(texts)
        .select(F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"), "text")
        .collect()
    )
    expected = split(
        [(bits, len((text or "").encode())) for bits, text in hashed], limit=1000
    )
    shards = collect_tuples(
        shard_directory(documents(texts), 1000, bits_per_pass).drop("slot").distinct()
    )
    assert shards == sorted(expected)
    assert [shard[2:] for shard in shards if shard[2] > 1000] == [(5000, 1)] * 2


def test_shard_at_exact_size_limit_is_not_split(documents):
    assert collect_tuples(
        assign_shards(documents({1: "abc", 2: "éé"}), 7), "shard_id"
    ) == [(1,), (1,)]


def test_insert_reassigns_only_documents_in_overflowing_shard(documents, texts):
    before = dict(
        collect_tuples(assign_shards(documents(texts), 1000), "doc_id", "shard_id")
    )
    after = dict(
        collect_tuples(
            assign_shards(documents({**texts, 777: "x" * 990}), 1000),
            "doc_id",
            "shard_id",
        )
    )
    moved_ids = {doc_id for doc_id in before if after[doc_id] != before[doc_id]}
    assert len({before[doc_id] for doc_id in moved_ids}) == 1
    assert all(
        bin(after[doc_id]).startswith(bin(before[doc_id])) for doc_id in moved_ids
    )


def test_writes_one_file_per_shard_and_preserves_documents(
    documents, many_tasks, texts, tmp_path
):
    sharded_df = write_shards(documents(texts), str(tmp_path / "shards"), 4000)
    assert dict(collect_tuples(sharded_df, "doc_id", "text")) == texts
    partition_dirs = sorted(path.parent.name for path in list_data_files(tmp_path))
    assert partition_dirs == sorted(
        {f"shard_id={row.shard_id}" for row in sharded_df.collect()}
    )
