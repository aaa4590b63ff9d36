"""Detect benchmark contamination with a prefix-filtered set join, using only built-in Spark SQL functions.

Each window of a benchmark item is a set of word shingles with their positions. A matching passage
can miss only a bounded number of them, so it must contain one of the window's rarest few. Only these
prefix shingles are joined with the corpus. The corpus is never shuffled: the windows are broadcast,
in several chunks if the benchmark is large, and each chunk requires two scans.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.comparisons import floor_div
from taplake.llm.tables import document_texts, exclude_documents
from taplake.llm.words import explode_words, split_words_column
from taplake.storage.workspace import materialize, pruning_steps

_SHINGLE_WORDS = 2

# Overhead per array element in a broadcast row, in addition to its payload.
_ELEMENT_OVERHEAD_BYTES = 16


@pruning_steps
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    changed_words: int = 0,
    broadcast_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return each document's `n_words`, `hit_words` (zero-based positions) and matching `item_ids`.

    A window is `window_words` consecutive words of a `benchmark` item (`item_id`, `text`), or the
    whole item if it is shorter. It matches wherever a document contains its words in order with up to
    `changed_words` substitutions, capped so that at least one shingle always stays intact. Every word
    in a match counts as a hit. Item ids are distinct strings in ascending order.

    Null and empty texts have no words in either input. Duplicate items count once, and an item
    with a null id produces hits but is omitted from `item_ids`. Documents with a null id are
    dropped, and the rest are deduplicated by id.
    """
    texts = document_texts(docs)
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, changed_words)
    )
    strings = F.concat("window", "item_ids")
    row_bytes = (
        F.octet_length(F.concat_ws("", strings))
        + F.size(strings) * _ELEMENT_OVERHEAD_BYTES
    )
    total_bytes, widths = windows.select(
        F.sum(row_bytes * F.col("prefix")), F.collect_set("width")
    ).first()
    n_chunks = max(1, math.ceil((total_bytes or 0) / broadcast_bytes))

    shingles = _corpus_shingles(texts, sorted(widths) or [_SHINGLE_WORDS])
    chunk_id = F.pmod(F.xxhash64("window"), F.lit(n_chunks))
    chunk_matches = (
        _find_occurrences(shingles, windows.filter(chunk_id == i), window_words)
        for i in range(n_chunks)
    )
    doc_matches = (
        reduce(DataFrame.union, chunk_matches)
        .groupBy("doc_id", "n_words")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_ids").alias("item_ids"),
        )
    )
    hit_words = F.transform(
        "spans", lambda span: F.sequence(span["first"], span["last"])
    )
    return doc_matches.select(
        "doc_id",
        "n_words",
        F.sort_array(F.array_distinct(F.flatten(hit_words))).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
    )


@pruning_steps
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents with any `find_contamination` hit, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, window_words).filter(
            F.size("hit_words") > 0
        ),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, changed_words: int
) -> DataFrame:
    """Return each distinct `window` with its `item_ids`, shingle `width`, allowed `changes` and `prefix` length."""
    items = benchmark.select(
        F.col("item_id").cast("string"), split_words_column("text").alias("words")
    ).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    # A substitution alters every shingle containing that word, and one must stay intact as the join key.
    max_changes = F.least(
        F.lit(changed_words),
        floor_div(F.size("window") - F.col("width"), _SHINGLE_WORDS),
    )
    return (
        items.withColumn("start", F.explode(starts))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("window")
        )
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.least(F.size("window"), F.lit(_SHINGLE_WORDS)))
        .withColumn("changes", max_changes)
        .withColumn("prefix", F.col("changes") * F.col("width") + 1)
    )


def _hash_shingle(words_column: str, position: Column, width: Column) -> Column:
    """Hash the `width` words starting at `position`."""
    return F.xxhash64(
        *(
            F.when(width > i, F.get(words_column, position + i))
            for i in range(_SHINGLE_WORDS)
        )
    )


def _corpus_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    hashes = [
        _hash_shingle("words", F.col("position"), F.lit(width)) for width in widths
    ]
    return explode_words(texts).withColumn(
        "shingle", F.explode(F.array(*hashes)) if hashes[1:] else hashes[0]
    )


def _select_prefix_shingles(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's shingles with the lowest corpus frequency, along with their `offset` in the window."""
    offsets = F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width")))
    window_shingles = windows.withColumn("offset", offsets)
    window_shingles = window_shingles.withColumn(
        "shingle", _hash_shingle("window", F.col("offset"), F.col("width"))
    )
    counts = (
        shingles.join(
            F.broadcast(window_shingles.select("shingle").distinct()), "shingle"
        )
        .groupBy("shingle")
        .count()
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = window_shingles.join(counts, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    prefix_shingles = ranked.filter("rank <= prefix AND count IS NOT NULL")
    return materialize(
        prefix_shingles.select(
            F.col("shingle").alias("sought"), "offset", "window", "changes", "item_ids"
        )
    )


def _find_occurrences(
    shingles: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the `span` and `item_ids` of each match, with at least one row per document."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    n_words = F.size("words")
    in_bounds = (length <= n_words) & (start >= 0) & (start + length <= n_words)
    n_matching_words = sum(
        F.coalesce(
            (F.get("words", start + i) == F.get("window", i)).cast("int"), F.lit(0)
        )
        for i in range(window_words)
    )
    join_condition = (
        (F.col("shingle") == F.col("sought"))
        & in_bounds
        & (n_matching_words >= length - F.col("changes"))
    )
    is_match = F.col("sought").isNotNull()
    span = F.struct(start.alias("first"), (start + length - 1).alias("last"))
    return (
        shingles.join(
            F.broadcast(_select_prefix_shingles(shingles, windows)),
            join_condition,
            "left",
        )
        .filter(is_match | (F.col("position") == 0))
        .select(
            "doc_id",
            n_words.cast("long").alias("n_words"),
            F.when(is_match, span).alias("span"),
            "item_ids",
        )
    )
