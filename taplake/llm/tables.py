"""Helpers for reading, deduplicating, sampling and filtering the corpus tables.

documents     doc_id, text, and optionally lang, source and n_chars
labels        doc_id and the binary (0 or 1) labels quality and toxic, for a subset of the documents
benchmark     item_id and text of the evaluation items that must be excluded from the training data
embeddings    vec_id and embedding
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.operators.rows import get_latest_per_key
from taplake.operators.sizes import fits_broadcast, repartition_small_scan
from taplake.sources.dataset import table_path
from taplake.storage.workspace import materialize, materialize_and_release

# About 60 MB as a hash table. Larger id lists use a shuffle join instead of a broadcast.
_MOST_BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read one of a dataset's Parquet tables."""
    return spark.read.parquet(table_path(dataset, table_name))


def read_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Read a dataset's documents, partitioned across all cores because text processing costs more than the scan."""
    return repartition_small_scan(
        read_corpus_table(spark, dataset, "documents"), "doc_id"
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `content_col` for each key.

    The key column is checked for duplicates first. If few keys are duplicated, only their rows are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    n_keys, n_distinct_keys = df.select(F.count(key), F.count_distinct(key)).first()
    if n_keys == n_distinct_keys:
        return df
    duplicate_keys = materialize(
        df.groupBy(key).agg(F.count("*").alias("rows")).filter("rows > 1").select(key)
    )
    candidate_rows = df.select(key, content_col, F.struct("*").alias("row"))
    unique_rows = candidate_rows.limit(0)
    if fits_broadcast(duplicate_keys):
        unique_rows, candidate_rows = (
            candidate_rows.join(F.broadcast(duplicate_keys), key, how)
            for how in ("left_anti", "left_semi")
        )
    deduped_rows = get_latest_per_key(
        candidate_rows.withColumn("lot", F.xxhash64(F.to_json("row"))),
        [key],
        [content_col, "lot"],
    )
    return unique_rows.select("row.*").union(deduped_rows.select("row.*"))


def hash_sample(df: DataFrame, key: str, sample_size: int, seed: int = 0) -> DataFrame:
    """Return the `sample_size` rows whose unique `key` has the smallest hash. Reproducible on any cluster."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 1)
    # Prefilter with a generous margin. Otherwise every task would send a full sample to the final merge task.
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2**63).orderBy(key_hash).limit(sample_size)


def document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by id. Null ids are dropped and null texts become empty strings."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep the rows whose `doc_id` is in (`left_semi`) or not in (`left_anti`) `ids`, preserving the schema."""
    ids = materialize_and_release(ids.select("doc_id"))
    ids = ids.hint(
        "broadcast" if ids.count() <= _MOST_BROADCAST_IDS else "shuffle_hash"
    )
    return docs.alias("docs").join(
        ids.alias("ids"), F.col("docs.doc_id") == F.col("ids.doc_id"), how
    )


def exclude_documents(docs: DataFrame, rejected_ids: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those listed in `rejected_ids`."""
    return filter_by_ids(deduplicate_by_key(docs), rejected_ids, "left_anti")
