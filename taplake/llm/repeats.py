"""Exact substring deduplication, using suffix sorting over a prefix-free parse of the corpus.

Suffixes that begin with the same window have the same closing trigger, so the global suffix sort
decomposes into one sort per trigger, and these run in parallel:

1. Sort phrases by their trigger and context fingerprints. Later occurrences of a context are full
   duplicates, and a trigger with a single context needs no further comparison. Duplicates therefore
   cost one narrow row per phrase, however repetitive the corpus is.
2. Fetch the distinct contexts of the remaining triggers and sort their suffixes using the suffix
   arrays of their dictionary and parse. Equal windows end up adjacent.
3. Both sorts are range-partitioned, so a skewed trigger is spread over many tasks. Its contexts are
   ordered by the flanking bytes, so few windows can recur in another batch. Those are compared last.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.llm.prefix_free import (
    common_prefix_lengths,
    fingerprints,
    to_padded_matrix,
    parse_phrases,
    sort_suffixes,
    trigger_width,
)
from taplake.llm.tables import document_texts, deduplicate_by_key
from taplake.llm.texts import Columns, Texts, map_batches
from taplake.operators.joins import lookup_join
from taplake.storage.workspace import materialize_and_release, pruning_steps

REPEAT_BYTES = 100

# A trigger with at most this many contexts rarely crosses a batch boundary, so their sort order has little effect.
_SMALL_CONTEXT_COUNT = 50

_PHRASE_SCHEMA = "trigger long, context long, doc_id long, start int, end int, lead int"
_SCREENED_SCHEMA = "doc_id long, start int, end int, lead int"
_COMPARED_SCHEMA = "doc_id long, start int, end int, trigger long, window long"


@pruning_steps
def repeated_spans(docs: DataFrame, min_bytes: int = REPEAT_BYTES) -> DataFrame:
    """Find the byte spans covered by substrings of length `min_bytes` that also occur earlier in the corpus.

    Occurrences are ordered by document id, then by offset. They may overlap but never cross
    document boundaries. Returns `doc_id` and `spans` for each document with repeats, where `spans`
    holds maximal (`start`, `end`) ranges of UTF-8 bytes in ascending order. Null, empty and shorter
    texts have no spans. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    width = trigger_width(min_bytes)
    texts = document_texts(docs)
    phrases = map_batches(
        texts,
        partial(_parse_batch, window=min_bytes),
        _PHRASE_SCHEMA,
        "text",
        slice_bytes=2**19,
    )
    phrases = _range_partition_and_sort(
        phrases, "trigger", "context", "doc_id", "start"
    )
    screened = materialize_and_release(
        map_batches(phrases, _screen_duplicate_contexts, _SCREENED_SCHEMA)
    )

    contexts = _fetch_contexts(texts, screened.filter(F.col("lead").isNotNull()), width)
    contexts = _range_partition_and_sort(
        _with_flanks(materialize_and_release(contexts), width),
        "trigger",
        "flank",
        "doc_id",
        "start",
    )
    compared = materialize_and_release(
        map_batches(
            contexts, partial(_compare_contexts, window=min_bytes), _COMPARED_SCHEMA
        )
    )

    # Each window contributes at most one candidate row per batch.
    window_spec = Window.partitionBy("trigger", "window").orderBy("doc_id", "start")
    ranked_candidates = compared.filter(F.col("window").isNotNull()).withColumn(
        "turn", F.row_number().over(window_spec)
    )
    duplicate_contexts, in_batch_repeats, cross_batch_repeats = (
        df.select("doc_id", "start", "end")
        for df in (
            screened.filter("lead IS NULL"),
            compared.filter("window IS NULL"),
            ranked_candidates.filter("turn > 1"),
        )
    )
    return materialize_and_release(
        _maximal_spans(
            duplicate_contexts.union(in_batch_repeats).union(cross_batch_repeats)
        )
    )


def remove_repeats(docs: DataFrame, min_bytes: int = REPEAT_BYTES) -> DataFrame:
    """Remove the `repeated_spans` from each document's text, preserving all other columns.

    Partially covered characters are also removed, so texts remain valid UTF-8. Documents that
    consist entirely of repeats are dropped. Null and empty texts are left unchanged.
    """
    docs = deduplicate_by_key(docs)
    docs_with_spans = docs.select("doc_id", F.struct("*").alias("row")).join(
        repeated_spans(docs, min_bytes), "doc_id", "left"
    )
    text, spans = F.col("row")["text"], F.col("spans")
    is_fully_repeated = spans[0]["end"] - spans[0]["start"] == F.octet_length(text)
    cleaned_text = F.when(spans.isNull(), text).otherwise(
        remove_spans(text, spans, whole_characters=True).cast("string")
    )
    retained_docs = docs_with_spans.filter(spans.isNull() | ~is_fully_repeated)
    return retained_docs.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of `text` outside `spans`. With `whole_characters`, also drop partially covered characters."""

    def concat_gaps(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            is_boundary = [
                ~F.substring(data, offset + step * n + 1, 1).between(b"\x80", b"\xbf")
                for n in range(3)
            ]
            return offset + step * F.when(is_boundary[0], 0).when(
                is_boundary[1], 1
            ).when(is_boundary[2], 2).otherwise(3)

        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = align_to_char_boundary(start, 1)
                end = align_to_char_boundary(end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.concat_ws("", F.zip_with(starts, ends, extract_gap)).cast("binary")

    # Bind the text to a lambda argument so it is cast once rather than once per gap.
    return F.transform(F.array(text.cast("binary")), concat_gaps)[0]


def _range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _parse_batch(batch: pa.RecordBatch, window: int) -> Columns:
    texts = Texts.of(batch["text"])
    width = trigger_width(window)
    phrases = parse_phrases(texts, window)
    return {
        "trigger": fingerprints(
            texts.data, phrases.trigger, phrases.trigger + width, width
        ),
        "context": fingerprints(
            texts.data, phrases.start, phrases.end, 2 * window - width
        ),
        "doc_id": batch["doc_id"].to_numpy()[phrases.text],
        "start": phrases.start - texts.offsets[phrases.text],
        "end": phrases.end - texts.offsets[phrases.text],
        "lead": phrases.trigger - phrases.start,
    }


def _screen_duplicate_contexts(batch: pa.RecordBatch) -> Columns:
    """Given sorted phrases, return the spans of duplicate contexts (null `lead`) and the contexts still to compare."""
    trigger, context, doc_id, start, end, lead = (
        column.to_numpy() for column in batch.columns
    )
    same_trigger = np.concatenate([[False], trigger[1:] == trigger[:-1]])
    is_duplicate = same_trigger & (context == np.roll(context, 1))
    group = np.cumsum(~same_trigger) - 1
    needs_comparison = np.bincount(group[~is_duplicate]) > 1
    needs_comparison[[0, -1]] = True
    is_pending = needs_comparison[group] & ~is_duplicate
    spans = _merge_spans(doc_id[is_duplicate], start[is_duplicate], end[is_duplicate])
    return _concat_spans_and_rows(
        spans,
        {
            "doc_id": doc_id[is_pending],
            "start": start[is_pending],
            "end": end[is_pending],
            "lead": lead[is_pending],
        },
    )


def _fetch_contexts(texts: DataFrame, locations: DataFrame, width: int) -> DataFrame:
    """Extract the context bytes at `locations` and hash each context's trigger."""
    locations_by_doc = locations.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "lead")).alias("places")
    )

    def extract_contexts(data: Column) -> Column:
        return F.transform(
            "places",
            lambda loc: loc.withField(
                "context", data.substr(loc.start + 1, loc.end - loc.start)
            ),
        )

    contexts = F.transform(F.array(F.col("text").cast("binary")), extract_contexts)[0]
    fetched = texts.join(locations_by_doc, "doc_id").select(
        "doc_id", F.inline(contexts)
    )
    trigger = F.xxhash64(F.substring("context", F.col("lead") + 1, width))
    return fetched.select(
        trigger.alias("trigger"), "doc_id", "start", "lead", "context"
    )


def _with_flanks(contexts: DataFrame, width: int) -> DataFrame:
    """Add the `flank` sort key, which defaults to the bytes after the trigger.

    Frequent triggers whose preceding bytes have much higher cardinality use those bytes in reverse
    instead, and are flagged as `backwards`.
    """
    before = F.substr("context", F.lit(1), F.col("lead"))
    after = F.substr("context", F.col("lead") + width + 1)
    should_reverse = F.approx_count_distinct(before, 0.2) > 2 * F.approx_count_distinct(
        after, 0.2
    )
    trigger_directions = contexts.groupBy("trigger").agg(
        should_reverse.alias("backwards"), F.count("*").alias("contexts")
    )
    trigger_directions = trigger_directions.filter(
        F.col("backwards") & (F.col("contexts") > _SMALL_CONTEXT_COUNT)
    ).drop("contexts")
    flank = F.when(F.col("backwards"), F.unhex(F.reverse(F.hex(before)))).otherwise(
        after
    )
    return lookup_join(
        contexts, trigger_directions, ["trigger"], ["doc_id", "start"], "left"
    ).withColumn("flank", flank)


def _compare_contexts(batch: pa.RecordBatch, window: int) -> Columns:
    """Given sorted contexts, return the repeated spans (null `window`) and the windows to compare across batches."""
    corpus_order = np.lexsort((batch["start"].to_numpy(), batch["doc_id"].to_numpy()))
    prefix_lengths, batch = _boundary_prefix_lengths(batch, window)[
        corpus_order
    ], batch.take(corpus_order)
    trigger, doc_id, start, lead = (
        batch[name].to_numpy() for name in ("trigger", "doc_id", "start", "lead")
    )
    contexts = Texts.of(batch["context"])
    suffixes = sort_suffixes(contexts, lead, window)

    # Contexts are indexed in corpus order, so a window's first occurrence has the smallest index.
    earliest = np.minimum.reduceat(
        suffixes.context, np.flatnonzero(~suffixes.same_window)
    )
    is_repeat = suffixes.context != earliest[np.cumsum(~suffixes.same_window) - 1]
    doc_id = doc_id[suffixes.context]
    start = start[suffixes.context] + suffixes.offset
    spans = _merge_spans(doc_id[is_repeat], start[is_repeat], start[is_repeat] + window)

    backwards = (
        batch["backwards"].is_valid().to_numpy(zero_copy_only=False)[suffixes.context]
    )
    bytes_before_trigger = lead[suffixes.context] - suffixes.offset
    flank_overlap = np.where(
        backwards,
        bytes_before_trigger,
        window - trigger_width(window) - bytes_before_trigger,
    )
    is_pending = ~is_repeat & (flank_overlap <= prefix_lengths[suffixes.context])
    batch_offsets = (contexts.offsets[suffixes.context] + suffixes.offset)[is_pending]
    candidates = {
        "doc_id": doc_id[is_pending],
        "start": start[is_pending],
        "end": start[is_pending] + window,
        "trigger": trigger[suffixes.context[is_pending]],
        "window": fingerprints(
            contexts.data, batch_offsets, batch_offsets + window, window
        ),
    }
    return _concat_spans_and_rows(spans, candidates)


def _boundary_prefix_lengths(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return each flank's longest common prefix length with the first or last flank of the batch.

    A boundary row with a different trigger counts as -1. Contexts are sorted by flank, so the
    result is an upper bound on the prefix shared with any context in another batch.
    """
    trigger = batch["trigger"].to_numpy()
    raw_flanks = Texts.of(batch["flank"])
    flanks = to_padded_matrix(
        raw_flanks.data,
        raw_flanks.offsets[:-1],
        np.diff(raw_flanks.offsets),
        window - trigger_width(window),
    )
    prefix_lengths = (
        np.where(
            trigger == trigger[edge], common_prefix_lengths(flanks, flanks[edge]), -1
        )
        for edge in (0, -1)
    )
    return np.maximum(*prefix_lengths)


def _merge_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Columns:
    """Merge overlapping or adjacent spans within a batch to reduce shuffle size."""
    unique_ids, doc_indices = np.unique(doc_id, return_inverse=True)
    starts = np.sort((doc_indices << 32) + start)
    ends = np.sort((doc_indices << 32) + end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return {
        "doc_id": unique_ids[starts >> 32],
        "start": starts % 2**32,
        "end": ends % 2**32,
    }


def _concat_spans_and_rows(spans: Columns, rows: Columns) -> Columns:
    """Append `rows` to `spans`, filling the columns missing from `spans` with nulls."""
    table = pa.concat_tables(
        [pa.table(spans), pa.table(rows)], promote_options="permissive"
    )
    return {name: table[name].combine_chunks() for name in table.column_names}


def _maximal_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if(F.col("start") > F.col("reached")).over(doc_window)
    return (
        spans.withColumn("reached", prev_max_end)
        .withColumn("run", run_id)
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
