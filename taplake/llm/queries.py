"""Queries that run the corpus operators on a dataset's full tables and return results that are easy to audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.llm.decontamination import find_contamination
from taplake.llm.licenses import FAMILY_PHRASES, NOTICES, scan_licenses
from taplake.llm.near_duplicates import similarity_groups
from taplake.llm.neighbours import build_index
from taplake.llm.packing import tokenize_and_chunk, pack_chunks
from taplake.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from taplake.llm.repeats import repeated_spans, remove_spans
from taplake.llm.sharding import write_shards
from taplake.llm.tables import document_texts, read_corpus_table, read_documents
from taplake.llm.tokenizing import tokenizer_file
from taplake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from taplake.llm.training import is_held_out
from taplake.storage.workspace import new_folder, pruning_steps

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SHARD_BYTES = 16 * 2**20


def training_labels(spark: SparkSession, dataset: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` (aliased to `label`), excluding held-out documents."""
    labels = read_corpus_table(spark, dataset, "labels")
    return labels.filter(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_col).alias("label")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents with the training tokenizer, adding a CRC-32 of each chunk's token ids."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_file(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_pieces(spark: SparkSession, dataset: str) -> DataFrame:
    """Pack document chunks into sequences of up to 4096 tokens and return each chunk's placement."""
    return pack_chunks(
        training_pieces(read_documents(spark, dataset)).drop("token_ids")
    )


def toxicity_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a lexicon fitted without the 20% holdout set."""
    docs = read_documents(spark, dataset)
    model = fit_toxicity(docs, training_labels(spark, dataset, "toxic"))
    return _select_predictions(
        model.score(docs), TOXICITY_THRESHOLD, "n_hits", "n_quoted"
    )


def quality_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's probability of being high quality, using rules fitted without the 20% holdout set."""
    docs = read_documents(spark, dataset)
    rules = fit_quality(docs, training_labels(spark, dataset, "quality"))
    return _select_predictions(score_quality(docs, rules), QUALITY_THRESHOLD)


def sharded_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the documents as shards of up to 16 MiB of text and return a manifest of the written documents."""
    shards = write_shards(
        read_corpus_table(spark, dataset, "documents"),
        new_folder(spark, "shards"),
        SHARD_BYTES,
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shards.select(
        "doc_id",
        "shard_id",
        F.substr(F.bin("shard_id"), F.lit(2)).alias("hash_prefix"),
        F.length(text).cast("long").alias("n_bytes"),
        F.crc32(text).alias("text_crc32"),
    )


def license_findings(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the positions of licence family phrases and the labels of all notices in each document."""
    scanned = scan_licenses(read_documents(spark, dataset), FAMILY_PHRASES + NOTICES)
    notices = F.col("notices")
    family_matches = F.filter(
        notices, lambda notice: notice["template"] < len(FAMILY_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        _join_labels(family_matches["label"]).alias("base_labels"),
        _join_labels(notices["label"]).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, dataset: str) -> DataFrame:
    """Report each document's number of words covered by benchmark 10-grams, with a hash of the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, dataset), read_corpus_table(spark, dataset, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


@pruning_steps
def nearest_embeddings(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector id, with enough candidates for a measured recall of 0.97."""
    index = build_index(read_corpus_table(spark, dataset, "embeddings"))
    queries = index.entries.filter(F.col("vec_id") % 100 == 0)
    return index.search(
        queries, k=10, candidates=index.candidates_for_recall(0.97, k=10)
    ).drop("passed")


def near_duplicate_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents whose 4-word shingle sets have at least 85% Jaccard similarity."""
    return similarity_groups(
        read_documents(spark, dataset), shingle_words=4, percent=85
    )


def repeated_bytes(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the bytes removed per document as duplicates of earlier 100-byte windows, and hash the remaining text."""
    texts = document_texts(read_documents(spark, dataset))
    spans = F.coalesce("spans", F.array())
    removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return texts.join(repeated_spans(texts), "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans(F.col("text"), spans), 256).alias("kept_sha256"),
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    held_out = is_held_out(F.col("doc_id"))
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols
    )


def _join_labels(labels: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))
