"""Tests comparing the signature-based similarity join with a brute-force all-pairs search."""

import random
from itertools import combinations

import numpy as np
import pytest

from taplake.llm import near_duplicates
from taplake.llm.near_duplicates import similar_pairs, similarity_groups
from taplake.llm.partenum import PartEnum
from tests.llm import brute_force
from tests.support import collect_tuples


@pytest.mark.parametrize(
    "percent, parts, skipped_parts", [(85, 3, 1), (80, 3, 1), (50, 5, 2), (90, 1, 0)]
)
def test_sets_at_threshold_share_a_necessary_signature(percent, parts, skipped_parts):
    scheme = PartEnum(percent, parts, skipped_parts)
    rng = np.random.default_rng(1)

    def get_necessary_signatures(shingles: np.ndarray, levels: int) -> set[int]:
        bands = scheme.signatures(np.sort(shingles))
        return {
            value
            for band in bands
            for value in band.values[scheme.necessary(band, band.values % levels)]
        }

    for trial in range(1500):
        union = rng.integers(2**64, size=10 + trial % 90, dtype=np.uint64)
        num_differences = len(union) * (100 - percent) // 100
        num_right_only = rng.integers(num_differences + 1)
        left = union[num_right_only:]
        right = union[: len(union) - num_differences + num_right_only]
        assert get_necessary_signatures(left, 1) & get_necessary_signatures(
            right, 1
        ) and get_necessary_signatures(left, 5) & get_necessary_signatures(right, 5)


def test_finds_expected_groups_in_known_examples(documents):
    words = [f"w{number}" for number in range(30)]
    texts = {
        9: " ".join(words[:23]),
        5: " ".join(words[:20]),
        7: " ".join(words[:26]).upper(),
        8: " ".join(words[7:]),
        11: "One\ttwo",
        12: " one\r\ntwo ",
        13: "one two.",
        14: "É",
        15: "é",
        16: " \n",
        17: " \n",
        18: None,
    }
    # Documents 9 and 5 share exactly 17 of 20 shingles; 7 is connected to 5 only transitively, through 9.
    groups = [(5, 17, 5), (7, 23, 5), (8, 20, 8), (9, 20, 5), (11, 1, 11), (12, 1, 11)]
    singletons = [
        (13, 1, 13),
        (14, 1, 14),
        (15, 1, 15),
        (16, 0, 16),
        (17, 0, 17),
        (18, 0, 18),
    ]
    assert (
        collect_tuples(similarity_groups(documents(texts), shingle_words=4, percent=85))
        == groups + singletons
    )


@pytest.mark.parametrize(
    "shingle_words, percent, block_shingles", [(4, 85, 1500), (5, 80, 250_000)]
)
def test_duplicates_chains_and_borderline_texts_match_brute_force(
    documents, prose, shingle_words, percent, block_shingles
):
    rng = random.Random(2)

    def apply_random_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = prose(
                rng.randrange(3)
            ).split()
        return " ".join(words)

    base_text, edit_chain = prose(90), [prose(120)]
    variant_text = apply_random_edits(base_text, 3)
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2))
    originals = [prose(rng.randrange(8, 200)) for _ in range(40)]
    texts = [
        *(apply_random_edits(base_text, rng.randrange(4)) for _ in range(150)),
        *(apply_random_edits(variant_text, 1) for _ in range(25)),
        *(
            apply_random_edits(text, num_edits)
            for text in originals
            for num_edits in (0, 1, 3)
        ),
        *edit_chain,
    ]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = similarity_groups(
        documents(corpus), shingle_words, percent, block_shingles
    )
    assert collect_tuples(groups_df) == brute_force.find_similarity_groups(
        corpus, shingle_words, percent
    )


def test_join_returns_each_similar_pair_of_distinct_texts_once(documents, prose):
    words = prose(160).split()
    texts = {start: " ".join(words[start : start + 100]) for start in range(60)}
    shingle_sets = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in texts.items()
    }
    expected = [
        (left_id, right_id, similarity)
        for left_id, right_id in combinations(shingle_sets, 2)
        if (
            similarity := len(shingle_sets[left_id] & shingle_sets[right_id])
            / len(shingle_sets[left_id] | shingle_sets[right_id])
        )
        >= 0.8
    ]
    pairs_df = similar_pairs(
        documents({**texts, 70: texts[3], 71: None, 72: None}), block_shingles=1500
    )
    assert collect_tuples(pairs_df) == sorted([*expected, (3, 70, 1.0)])


def test_shared_boilerplate_produces_no_candidates(documents, prose, monkeypatch):
    candidate_counts = []
    original_verify = near_duplicates._verified_components

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_components", count_and_verify)
    boilerplate = prose(120)
    similarity_groups(
        documents({doc_id: f"{boilerplate} {prose(80)}" for doc_id in range(300)}),
        4,
        85,
    )
    assert candidate_counts == [0]
