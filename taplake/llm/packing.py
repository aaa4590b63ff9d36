"""Pack documents into training sequences using hierarchical residual best fit.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full sequences are finalized. The rest are promoted up a merge tree, where each
node repacks the residual sequences of several groups as indivisible items, until one group remains.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.functions.comparisons import floor_div
from taplake.llm.tables import document_texts
from taplake.llm.texts import (
    Columns,
    Texts,
    arrow_schema,
    lengths_to_bounds,
    map_batches,
    concat_ranges,
)
from taplake.llm.tokenizing import Encoder
from taplake.operators.sizes import coalesce_small_splits
from taplake.storage.workspace import materialize

SEQUENCE_TOKENS = 4096

# Token ids are stored as bytes: unsigned 32-bit integers, little-endian.
TOKEN_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, group long, sequence_id long, offset long, final boolean"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document), `length`
    and `token_ids` (bytes of `TOKEN_TYPE`). Null or empty text produces one chunk containing only
    `end_id`. Rows with a null id are dropped, and documents are deduplicated by id.
    """
    encoder = Encoder(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder.encode(Texts.of(batch["text"]))
        ids = np.insert(ids, bounds[1:], end_id).astype(TOKEN_TYPE, copy=False)
        doc_lengths = np.diff(bounds) + 1
        chunk_counts = -(-doc_lengths // capacity)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(
            np.repeat(doc_lengths, chunk_counts) - chunk_indices * capacity, capacity
        )
        byte_offsets = lengths_to_bounds(lengths) * TOKEN_TYPE.itemsize
        tokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(lengths),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "token_ids": tokens,
        }

    # Use fewer, larger tasks so the encoder encounters fewer unseen words overall.
    return map_batches(
        coalesce_small_splits(document_texts(docs)),
        chunk_batch,
        _CHUNK_SCHEMA,
        "text",
        slice_bytes=6 * 2**20,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    nearly_full: float = 0.995,
    group_pieces: int = 25_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, overwriting those columns if present.

    `chunks` must be unique on (`doc_id`, `piece`), and a `length` outside 1 to `capacity` is an
    error. Only those three input columns are carried through the packing rounds. Sequences have no
    gaps and contain at most `capacity` tokens. Ties are broken by smallest id, so the result is
    independent of row order and partitioning. Tasks are limited to roughly `group_pieces` chunks:
    each group promotes its least full sequences, up to its share of the parent's limit, and
    finalizes the rest.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree must merge at least two groups.")
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(chunks.count() / group_pieces))
    pending = chunks.select(
        "doc_id",
        "piece",
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)).alias("group"),
        F.lit(None).cast("long").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    rounds, first_node_id = [], 0
    while True:
        max_promoted_chunks = group_pieces // fan_in if n_groups > 1 else 0
        rounds.append(
            materialize(
                _pack_groups(
                    pending,
                    first_node_id,
                    capacity,
                    nearly_full * capacity,
                    max_promoted_chunks,
                )
            )
        )
        if n_groups == 1:
            break
        pending = (
            rounds[-1]
            .filter(~F.col("final"))
            .withColumn("group", floor_div(F.col("group"), fan_in))
        )
        first_node_id = first_node_id + n_groups
        n_groups = math.ceil(n_groups / fan_in)
    placements = (
        reduce(DataFrame.union, rounds)
        .filter("final")
        .select("doc_id", "piece", "sequence_id", "offset")
    )
    return chunks.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `token_ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    chunks = F.col("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            chunks["doc_id"].alias("doc_ids"),
            chunks["offset"].alias("offsets"),
            F.aggregate(
                chunks["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin it fits in. Return each item's bin and offset."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_groups(
    pending: DataFrame,
    first_node_id: int,
    capacity: int,
    fill_threshold: float,
    max_promoted_chunks: int,
) -> DataFrame:
    """Pack one level of the merge tree. Chunks already in the same sequence are treated as one item."""
    schema = arrow_schema(_PLACEMENT_SCHEMA)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
        if group["sequence_id"].null_count:
            item_ids = np.arange(len(group))
        else:
            _, item_ids = np.unique(
                group["sequence_id"].to_numpy(), return_inverse=True
            )
        bins, offsets = (
            values[item_ids]
            for values in best_fit_decreasing(np.bincount(item_ids, lengths), capacity)
        )

        bin_loads = np.bincount(bins, lengths)
        order = np.argsort(bin_loads, kind="stable")
        promoted_bins = order[
            (bin_loads[order] < fill_threshold)
            & (np.cumsum(np.bincount(bins)[order]) <= max_promoted_chunks)
        ]
        node_id = first_node_id + group["group"][0].as_py()
        placements = {
            **{name: group[name] for name in ("doc_id", "piece", "length", "group")},
            "sequence_id": (node_id << 32) + bins,
            "offset": offsets + group["offset"].to_numpy(),
            "final": ~np.isin(bins, promoted_bins),
        }
        return pa.table(placements).cast(schema)

    return pending.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
