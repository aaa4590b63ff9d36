"""Tests comparing multi-index nearest neighbour search with brute force."""

import math

import numpy as np
import pytest

from taplake.llm.neighbours import Codebooks, build_index, measure_recall
from tests.llm.brute_force import nearest
from tests.support import assert_same_rows, make_df, collect_tuples

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


@pytest.fixture
def embeddings(spark):
    return lambda rows: make_df(
        spark, "vec_id long, embedding array<float>, cell string, score string", rows
    )


@pytest.fixture
def clustered():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 9)) * 3
    return dict(
        enumerate(
            (
                centroids[rng.integers(30, size=3000)] + rng.normal(size=(3000, 9))
            ).tolist()
        )
    )


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(2)
    first_codebook = rng.normal(size=(5, 2))
    second_codebook = rng.normal(size=(7, 1))
    vector = rng.normal(size=3)
    summed_distances = ((first_codebook - vector[:2]) ** 2).sum(axis=1)[:, None] + (
        (second_codebook - vector[2:]) ** 2
    ).sum(axis=1)
    assert (
        list(Codebooks(first_codebook, second_codebook).nearest_cells(vector))
        == np.argsort(summed_distances, axis=None).tolist()
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(embeddings, clustered):
    vectors = clustered | dict.fromkeys(range(0, 3000, 3), clustered[0])
    index = build_index(embeddings(vectors.items()), sample_rows=500)
    result_df = index.search(
        index.entries.filter("vec_id < 30"), k=5, block_entries=200, block_queries=12
    )
    assert_same_rows(
        collect_tuples(result_df, *RESULT_COLUMNS), nearest(vectors, list(range(30)), 5)
    )


def test_calibrated_candidate_count_is_small_and_achieves_high_recall(
    embeddings, clustered
):
    index = build_index(embeddings(clustered.items()))
    num_candidates = index.candidates_for_recall(0.97, k=10)
    queries_df = index.entries.filter("vec_id < 200")
    assert num_candidates < len(clustered) / 10
    assert (
        0.93
        <= measure_recall(
            index.search(queries_df, 10, num_candidates), index.search(queries_df, 10)
        )
        < 1
    )


def test_excludes_invalid_vectors(embeddings):
    valid_rows = [(1, [1, 0]), (2, [1, 1]), (2, [0, 1]), (3, [1, -1]), (3, [1, -1])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    embeddings_df = embeddings(
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1, 0])]
    )
    assert collect_tuples(
        build_index(embeddings_df).search(embeddings_df, k=10, candidates=1),
        *RESULT_COLUMNS
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 2.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_neighbours_with_too_few_vectors(embeddings, rows):
    index = build_index(embeddings(rows))
    assert (
        index.search(embeddings(rows), 3, index.candidates_for_recall(0.9, 3)).collect()
        == []
    )
