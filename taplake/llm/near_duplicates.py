"""Group near-duplicate documents with an exact Jaccard similarity join on PartEnum signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose required signatures are all unique cannot match and are pruned.
3. Required signatures are reselected for the rest, rarest first, which filters out those from
   boilerplate. Sets connected by these signatures form a candidate cluster.
4. Clusters are split into blocks of bounded size, and a task verifies the pairs from two blocks that
   share a signature. Candidate pairs are never materialized as rows, and already connected pairs are skipped.

A large cluster is first compared with just one of its blocks, which connects a group of near-duplicates
in linear time. Only the sets left outside its largest component are then compared with all others.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from taplake.functions.comparisons import ceil_div
from taplake.llm.partenum import PartEnum, shingle_sets
from taplake.llm.tables import document_texts, filter_by_ids, exclude_documents
from taplake.llm.texts import Columns, Texts, arrow_schema, map_batches
from taplake.llm.tiles import LINK_SCHEMA, decode_shingle_sets, find_verified_links
from taplake.operators.components import connected_components
from taplake.operators.joins import lookup_join
from taplake.storage.workspace import (
    materialize,
    materialize_and_release,
    pruning_steps,
)

BLOCK_SHINGLES = 250_000

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, n_signatures long, signatures array<long>"

# Each set's weight is at least the block size divided by this value, which bounds the sets per block.
_MAX_SETS_PER_BLOCK = 1000


@pruning_steps
def similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least `percent`
    (inclusive). There are no false negatives, and shingles are compared by 64-bit hash. A text shorter
    than one shingle counts as a single shingle. Null and blank texts have an empty set and are never
    linked. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    scheme = PartEnum(percent)
    sketches, representatives, signed = _compute_document_signatures(
        docs, shingle_words, scheme
    )
    components = _verified_components(signed, scheme, block_shingles)

    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labels = lookup_join(components, min_ids, ["component"], ["node"])
    digest_labels = representatives.join(labels, "node", "left").select(
        "set_digest", F.coalesce("smallest", "node").alias("label")
    )
    labelled = lookup_join(sketches, digest_labels, ["set_digest"], ["doc_id"], "left")
    return materialize(
        labelled.select(
            "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
        )
    )


@pruning_steps
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each of the `similarity_groups`, preserving all columns."""
    return exclude_documents(
        docs,
        similarity_groups(docs, shingle_words, percent).filter(
            "doc_id != component_id"
        ),
    )


@pruning_steps
def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the links underlying `similarity_groups`: `left_id` (the smaller), `right_id` and exact `similarity`.

    Among documents with identical sets, the smallest id is paired with each of the others and represents
    them in all other pairs. Every link between distinct sets is returned, so unlike `similarity_groups`
    the output grows quadratically with the size of a near-duplicate group.
    """
    scheme = PartEnum(percent)
    sketches, representatives, signed = _compute_document_signatures(
        docs, shingle_words, scheme
    )
    members = _assign_clusters(signed, block_shingles).withColumn("probe", F.lit(True))
    links = _probe_links(members, signed, scheme, block_shingles, only_spanning=False)
    exact_matches = lookup_join(
        sketches,
        representatives.select("set_digest", "node"),
        ["set_digest"],
        ["doc_id"],
    )
    return materialize(
        links.union(
            exact_matches.filter("node != doc_id").select("node", "doc_id", F.lit(1.0))
        )
    )


def _compute_document_signatures(
    docs: DataFrame, shingle_words: int, scheme: PartEnum
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document sketches, the representative `node` of each distinct set, and the candidate sets."""
    texts = document_texts(docs)
    sketches = materialize(
        map_batches(
            texts, partial(_sketch_batch, scheme, shingle_words), _SKETCH_SCHEMA, "text"
        )
    )
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_signatures")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    candidate_texts = filter_by_ids(
        texts, _filter_by_shared_signature(sketches, representatives), "left_semi"
    )
    sets = map_batches(
        candidate_texts,
        partial(_shingle_batch, shingle_words),
        "doc_id long, shingles binary",
        "text",
    )
    return sketches, representatives, _with_rarest_signatures(sets, scheme)


def _sketch_batch(
    scheme: PartEnum, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    sets = shingle_sets(Texts.of(batch["text"]), shingle_words)
    selected = (
        [band.values[scheme.necessary(band)] for band in scheme.signatures(shingles)]
        for shingles in sets
    )
    signatures = list(map(_concat_arrays, selected))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": list(map(len, sets)),
        "set_digest": list(map(xxh3_128_digest, sets)),
        "n_signatures": list(map(len, signatures)),
        "signatures": signatures,
    }


def _shingle_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(Texts.of(batch["text"]), shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "shingles": [shingles.tobytes() for shingles in sets],
    }


def _concat_arrays(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *parts], axis=None)


def _filter_by_shared_signature(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the representatives that share a signature with a document other than their exact duplicates.

    A representative is excluded if it is the smallest id for all its signatures and none of them occurs
    more often than its `copies` count. Comparing these counts avoids a skewed join on a hot signature.
    """
    postings = sketches.select("doc_id", F.explode("signatures").alias("signature"))
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("node")
    )
    node_stats = signature_stats.groupBy("node").agg(
        F.count("*").alias("n_signatures"), F.max("holders").alias("copies")
    )
    candidates = representatives.filter("n_signatures > 0").join(
        node_stats, ["node", "n_signatures", "copies"], "left_anti"
    )
    return candidates.select(F.col("node").alias("doc_id"))


@pruning_steps
def _with_rarest_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Add `n_shingles` and the required `signatures`, selected rarest first and limited to those another set shares."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        band_values = (
            [band.values for band in scheme.signatures(shingles)]
            for shingles in decode_shingle_sets(batch)
        )
        return {
            "doc_id": batch["doc_id"],
            "signatures": list(map(_concat_arrays, band_values)),
        }

    def select_rarest(shingles: np.ndarray, shared: pa.ListScalar) -> np.ndarray:
        signatures, doc_counts = (field.to_numpy() for field in shared.values.flatten())
        selected = []
        for band in scheme.signatures(shingles):
            indices = signatures.searchsorted(band.values).clip(max=len(signatures) - 1)
            frequencies = np.where(
                signatures[indices] == band.values, doc_counts[indices], 1
            )
            selected.append(
                band.values[scheme.necessary(band, frequencies) & (frequencies > 1)]
            )
        return _concat_arrays(selected)

    def select_signatures(batch: pa.RecordBatch) -> Columns:
        decoded_sets = decode_shingle_sets(batch)
        return {
            "doc_id": batch["doc_id"],
            "shingles": batch["shingles"],
            "n_shingles": list(map(len, decoded_sets)),
            "signatures": list(map(select_rarest, decoded_sets, batch["shared"])),
        }

    sets = materialize_and_release(sets)
    signed = materialize(
        map_batches(
            sets, compute_signatures, "doc_id long, signatures array<long>", "shingles"
        )
    )
    postings = signed.select("doc_id", F.explode("signatures").alias("signature"))
    # Both join sides are materialized, so adaptive query execution can split a hot signature's skewed partition.
    shared_counts = materialize_and_release(
        postings.groupBy("signature").count().filter("count > 1")
    )
    sorted_signatures = F.sort_array(F.collect_list(F.struct("signature", "count")))
    shared = (
        postings.join(shared_counts, "signature")
        .groupBy("doc_id")
        .agg(sorted_signatures.alias("shared"))
    )
    schema = "doc_id long, shingles binary, n_shingles long, signatures array<long>"
    selected = map_batches(
        sets.join(shared, "doc_id"), select_signatures, schema, "shingles"
    )
    return materialize_and_release(selected.filter(F.size("signatures") > 0))


def _assign_clusters(signed: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a `cluster` and a block-sizing `weight` to each set that shares a signature."""
    postings = signed.select("doc_id", F.explode("signatures").alias("signature"))
    min_ids = materialize(
        postings.groupBy("signature").agg(F.min("doc_id").alias("source"))
    )
    star_edges = postings.join(min_ids, "signature").select(
        "source", F.col("doc_id").alias("target")
    )
    clusters = connected_components(star_edges).toDF("doc_id", "cluster")
    weight = F.greatest("n_shingles", F.lit(block_shingles // _MAX_SETS_PER_BLOCK))
    return materialize(
        clusters.join(signed, "doc_id").select(
            "doc_id", "cluster", weight.alias("weight")
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(
            F.col("left_id").alias("source"), F.col("right_id").alias("target")
        )
    )


def _verified_components(
    signed: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Return the `node` and `component` of each set with at least one verified match."""
    members = _assign_clusters(signed, block_shingles)
    block_counts = members.groupBy("cluster").agg(
        ceil_div(F.sum("weight"), block_shingles).alias("blocks")
    )
    in_first_block = F.pmod(F.xxhash64("doc_id", "cluster"), "blocks") == 0
    members = lookup_join(members, block_counts, ["cluster"], ["doc_id"]).withColumn(
        "probe", in_first_block
    )
    links = materialize(_probe_links(members, signed, scheme, block_shingles))
    components = _find_components(links)

    remaining = members.filter(~F.col("probe")).join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    remaining = materialize(
        remaining.withColumn("component", F.coalesce("component", "doc_id"))
    )
    if remaining.isEmpty():
        return components
    sizes = remaining.groupBy("cluster", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = sizes.groupBy("cluster").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main")
    )
    remaining = lookup_join(remaining, largest, ["cluster"], ["doc_id"]).withColumn(
        "probe", F.col("component") != F.col("main")
    )
    extra_links = materialize(_probe_links(remaining, signed, scheme, block_shingles))
    return (
        components
        if extra_links.isEmpty()
        else _find_components(links.union(extra_links))
    )


def _probe_links(
    members: DataFrame,
    signed: DataFrame,
    scheme: PartEnum,
    block_shingles: int,
    only_spanning: bool = True,
) -> DataFrame:
    """Return links that connect each member flagged as `probe` to all similar members of its cluster."""
    is_probe = F.col("probe")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    block_counts = members.groupBy("cluster").agg(
        ceil_div(
            F.sum(F.when(is_probe, F.col("weight")).otherwise(0)), block_shingles
        ).alias("probe_blocks"),
        ceil_div(
            F.sum(F.when(~is_probe, F.col("weight")).otherwise(0)), block_shingles
        ).alias("other_blocks"),
    )
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_probe, F.pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(id_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1,
    )
    tiles = (
        lookup_join(
            members, block_counts.filter(probe_blocks > 0), ["cluster"], ["doc_id"]
        )
        .join(signed, "doc_id")
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("cluster", "low", "high", "block", "doc_id", "shingles", "signatures")
    )
    schema = arrow_schema(LINK_SCHEMA)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(find_verified_links(tile, scheme, only_spanning)), schema
        )

    return tiles.groupBy("cluster", "low", "high").applyInArrow(
        verify_tile, LINK_SCHEMA
    )
