"""Preprocess raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory with the labels and
benchmark tables, and processes the full output of the previous stage. All stages except the last
preserve their input columns. Every stage drops rows with a null `doc_id`, treats rows with the same
`doc_id` as one document, passes other nulls through, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.llm.decontamination import drop_contaminated
from taplake.llm.near_duplicates import drop_near_duplicates
from taplake.llm.packing import assemble_sequences, pack_chunks
from taplake.llm.queries import training_labels, training_pieces
from taplake.llm.repeats import remove_repeats
from taplake.llm.tables import read_corpus_table, read_documents
from taplake.llm.toxicity import drop_toxic, fit_toxicity
from taplake.session import create_session
from taplake.storage.paths import StoragePath
from taplake.storage.workspace import discarding_steps, new_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = "2m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Spark defaults to 64 MB, and the JVM and each Python worker hold several off-heap copies of a batch.
    """
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the dataset's labelled documents."""
    configure_arrow_batch_size(spark)
    return drop_toxic(
        docs,
        fit_toxicity(
            read_documents(spark, sf_dir), training_labels(spark, sf_dir, "toxic")
        ),
    )


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping the first per group and all blank documents."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any 100-byte substring, drop fully duplicated documents, and update `n_chars`."""
    configure_arrow_batch_size(spark)
    deduplicated_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def filter_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of up to 4096 tokens."""
    configure_arrow_batch_size(spark)
    packed_df = pack_chunks(training_pieces(docs))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("ngram_jaccard_join", filter_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", filter_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with discarding_steps(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir)
        if previous_dir:
            StoragePath(spark, previous_dir).remove()
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline on a dataset and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    options = parser.parse_args()
    spark = create_session("corpus-pipeline", options.master)
    assemble_sequences(run(spark, options.dataset)).write.parquet(options.output)


if __name__ == "__main__":
    main()
