"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose id hashes share its bit prefix. An oversized bucket splits on the
next bit without affecting other buckets, so as the corpus grows, only documents in overflowing
shards are reassigned. A bucket id is a leading 1 bit followed by the prefix: the whole corpus is
bucket 1, and bucket `n` splits into `2n` and `2n + 1`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.llm.tables import deduplicate_by_key
from taplake.operators.joins import lookup_join
from taplake.storage.workspace import discarding_steps, materialize, pruning_steps

_HASH_BITS = 62


@pruning_steps
def shard_directory(
    docs: DataFrame, shard_bytes: int, bits_per_pass: int = 10
) -> DataFrame:
    """Build the directory that maps hash prefixes to shards of at most `shard_bytes` of UTF-8 text.

    Returns one row per occupied `slot` (a hash prefix at the global depth) with the `shard_id`, its
    local `depth`, and the shard's `n_bytes` and `n_documents`. The limit is inclusive. A document
    larger than the limit gets its own shard, which is the only case where a shard exceeds it.
    Null and empty texts count as zero bytes. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    doc_sizes = materialize(
        deduplicate_by_key(docs.select("doc_id", "text")).select(
            _leaf_bucket().alias("key"), size.alias("size")
        )
    )
    shards = materialize(
        _split_oversized_buckets(doc_sizes, shard_bytes, bits_per_pass)
    )
    depths = shards.select(F.collect_set("depth")).first()[0] or [0]
    slots = doc_sizes.select(
        _ancestor_bucket(F.col("key"), _HASH_BITS - max(depths)).alias("slot")
    ).distinct()
    buckets = F.array(
        *(_ancestor_bucket(F.col("slot"), max(depths) - depth) for depth in depths)
    )
    return materialize(
        slots.withColumn("shard_id", F.explode(buckets)).join(shards, "shard_id")
    )


def assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Add each document's `shard_id` from the `shard_directory`, replacing any existing column of that name."""
    docs = deduplicate_by_key(docs.drop("shard_id"))
    directory = shard_directory(docs, shard_bytes)
    global_depth = directory.select(F.max("depth")).first()[0] or 0
    slot = _ancestor_bucket(_leaf_bucket(), _HASH_BITS - global_depth)
    docs_with_slot = docs.select(
        "doc_id", F.struct("*").alias("row"), slot.alias("slot")
    )
    return lookup_join(
        docs_with_slot, directory.select("slot", "shard_id"), ["slot"], ["doc_id"]
    ).select("row.*", "shard_id")


def write_shards(docs: DataFrame, output_dir: str, shard_bytes: int) -> DataFrame:
    """Write one Parquet file per shard, partitioned as `shard_id=N/`, and return a DataFrame over the output.

    `output_dir` must not exist. Documents within a shard are sorted by id hash, which interleaves
    sources deterministically.
    """
    with discarding_steps(docs.sparkSession):
        sharded_docs = assign_shards(docs, shard_bytes)
        sorted_docs = sharded_docs.repartition("shard_id").sortWithinPartitions(
            "shard_id", _leaf_bucket()
        )
        sorted_docs.write.mode("errorifexists").partitionBy("shard_id").parquet(
            output_dir
        )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(output_dir)


def _leaf_bucket() -> Column:
    """Return a document's bucket id at maximum depth: a leading 1 bit followed by the hash bits of its id."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - _HASH_BITS
    )
    return hash_bits.bitwiseOR(F.lit(1 << _HASH_BITS))


def _ancestor_bucket(bucket: Column, levels: Column | int) -> Column:
    return F.call_function("shiftright", bucket, F.lit(levels))


def _split_oversized_buckets(
    doc_sizes: DataFrame, shard_bytes: int, bits_per_pass: int
) -> DataFrame:
    """Split buckets until they fit in `shard_bytes` or cannot be split further, and return the final buckets.

    Each pass scans only the documents in oversized buckets and aggregates several split levels at once.
    """
    sum_exprs = (
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_documents").alias("n_documents"),
    )
    needs_split = (
        (F.col("n_bytes") > shard_bytes)
        & (F.col("n_documents") > 1)
        & (F.col("depth") < _HASH_BITS)
    )
    pending_docs = doc_sizes.select(
        "key", F.col("size").alias("n_bytes"), F.lit(1).alias("n_documents")
    )
    shards, depth = [], 0
    while True:
        end_depth = min(depth + bits_per_pass, _HASH_BITS)
        pending_docs = pending_docs.withColumn(
            "cell", _ancestor_bucket(F.col("key"), _HASH_BITS - end_depth)
        )
        buckets = materialize(
            pending_docs.groupBy("cell")
            .agg(*sum_exprs)
            .withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(end_depth))))
            .groupBy(
                _ancestor_bucket(F.col("cell"), end_depth - F.col("depth")).alias(
                    "shard_id"
                ),
                "depth",
            )
            .agg(*sum_exprs)
        )
        child_ids = F.explode(F.array(F.col("shard_id") * 2, F.col("shard_id") * 2 + 1))
        candidate_ids = (
            buckets.filter(needs_split)
            .select(child_ids)
            .union(buckets.filter("depth = 0").select("shard_id"))
        )
        shards.append(
            buckets.filter(~needs_split).join(
                candidate_ids.toDF("shard_id"), "shard_id", "left_semi"
            )
        )
        oversized = buckets.filter(needs_split & (F.col("depth") == end_depth)).select(
            F.col("shard_id").alias("cell")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, shards)
        pending_docs = materialize(pending_docs.join(oversized, "cell", "left_semi"))
        depth = end_depth
