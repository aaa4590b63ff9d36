"""Test that sequence packing preserves every token, leaves no gaps and wastes little capacity."""

import math
import random

import numpy as np
import pytest

from taplake.llm.packing import (
    TOKEN_TYPE,
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_chunk,
    pack_chunks,
)
from taplake.llm.tokenizing import tokenizer_file
from tests.llm.brute_force import get_sequence_lengths, token_ids
from tests.support import make_df, collect_tuples

TOKENIZER = "word_bpe_49k.json"


def make_pieces(spark, lengths):
    return make_df(
        spark,
        "doc_id long, piece int, length long",
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )


def test_best_fit_picks_fullest_bin_that_fits():
    bins, offsets = best_fit_decreasing(np.array([1, 5, 8, 4, 2]), capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1, 0], [9, 0, 0, 5, 8])


def test_splits_only_documents_exceeding_capacity(documents):
    texts = {1: None, 2: "a " * 7, 3: "a " * 8, 4: "a " * 15}
    chunks_df = tokenize_and_chunk(
        documents(texts), tokenizer_file(TOKENIZER), end_id=1, capacity=8
    )
    expected = [
        (1, 0, 0, 1),
        (2, 0, 0, 8),
        (3, 0, 0, 8),
        (3, 1, 8, 1),
        (4, 0, 0, 8),
        (4, 1, 8, 8),
    ]
    assert collect_tuples(chunks_df, "doc_id", "piece", "start", "length") == expected


def test_documents_round_trip_through_packed_sequences(documents, prose):
    texts = {doc_id: prose(doc_id % 45) for doc_id in range(120)}
    chunks_df = tokenize_and_chunk(
        documents(texts), tokenizer_file(TOKENIZER), end_id=1, capacity=64
    )
    packed_df = pack_chunks(chunks_df, capacity=64, group_pieces=60, fan_in=2)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = {doc_id: [] for doc_id in texts}
    for chunk in packed_df.orderBy("piece").collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
        restored[chunk.doc_id] += np.frombuffer(sequence.token_ids, TOKEN_TYPE)[
            chunk.offset :
        ][: chunk.length].tolist()
    assert restored == {
        doc_id: [*ids, 1] for doc_id, ids in token_ids(texts, TOKENIZER).items()
    }


def test_underfilled_sequences_are_merged_hierarchically(spark):
    chunks_df = make_pieces(spark, [100] * 800)
    merged = get_sequence_lengths(
        pack_chunks(chunks_df, capacity=1000, group_pieces=50, fan_in=4).collect()
    )
    local_only = get_sequence_lengths(
        pack_chunks(
            chunks_df, capacity=1000, nearly_full=0, group_pieces=50, fan_in=4
        ).collect()
    )
    assert len(merged) <= 81 < len(local_only)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, many_tasks):
    rng = random.Random(1)
    lengths = [min(512, math.ceil(rng.lognormvariate(4, 1))) for _ in range(3000)]
    packed_df = pack_chunks(make_pieces(spark, lengths), capacity=512, group_pieces=500)
    seq_lengths = get_sequence_lengths(packed_df.collect())
    assert (
        max(seq_lengths) <= 512
        and sum(seq_lengths) == sum(lengths)
        and len(seq_lengths) <= 1.005 * sum(lengths) / 512
    )
    assert collect_tuples(
        pack_chunks(
            make_pieces(spark, lengths).repartition(5), capacity=512, group_pieces=500
        )
    ) == collect_tuples(packed_df)


@pytest.mark.parametrize("length", [None, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 10 tokens"):
        pack_chunks(make_pieces(spark, [3, length]), capacity=10)
