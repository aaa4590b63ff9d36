"""Tests comparing the prefix-filtered join with a brute-force n-gram lookup."""

import random

import pytest

from taplake.llm.decontamination import find_contamination
from taplake.llm.words import split_words, split_words_column
from tests.llm.brute_force import contamination, plain_words
from tests.support import make_df, collect_tuples

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


@pytest.fixture
def benchmark(spark):
    return lambda items: make_df(spark, "item_id long, text string", items)


def test_word_splitting_matches_reference_for_ascii_and_unicode(documents):
    text = "x".join(map(chr, [*range(0x250), 0x2003, 0x3000, 0x1F37A]))
    assert (
        documents({1: text}).select(split_words_column("text")).first()[0]
        == split_words(text)
        == plain_words(text)
    )


def test_finds_expected_matches_in_known_examples(documents, benchmark):
    texts = {
        1: f"zero {BENCHMARK_ITEM.upper()}",
        2: BENCHMARK_ITEM.replace("one", "won").replace("eleven", "elven"),
        3: "Short, item! short\nitem short",
        4: "ÉTÉ",
    }
    items = [
        (9, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (3, "short item"),
        (None, "zero"),
        (4, "été"),
        (5, "..."),
        (6, None),
    ]
    assert collect_tuples(find_contamination(documents(texts), benchmark(items))) == [
        (1, 12, list(range(12)), ["10", "9"]),
        (2, 11, [], []),
        (3, 5, [0, 1, 2, 3], ["3"]),
        (4, 1, [], []),
    ]


@pytest.mark.parametrize("broadcast_bytes", [2000, 2**20])
def test_texts_with_only_common_words_match_brute_force(
    documents, benchmark, many_tasks, broadcast_bytes
):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randrange(60)))
        for doc_id in range(150)
    } | {150: "x a x"}
    items = [
        *enumerate(
            " ".join(rng.choices("abc", k=rng.randrange(4, 12))) for _ in range(12)
        ),
        (12, "x"),
    ]
    result_df = find_contamination(
        documents(texts),
        benchmark(items),
        window_words=6,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_tuples(result_df) == contamination(texts, items, 6)


def test_tolerates_word_substitutions_at_any_position(documents, benchmark):
    words = BENCHMARK_ITEM.split()[:10]
    position_sets = [
        {first, second, third}
        for first in range(10)
        for second in range(10)
        for third in (first, 9)
    ]
    texts = [
        " ".join(
            "x" if position in positions else word
            for position, word in enumerate(words)
        )
        for positions in position_sets
    ]
    result_df = find_contamination(
        documents(dict(enumerate(texts))),
        benchmark([(1, " ".join(words))]),
        changed_words=2,
    )
    assert [
        bool(hit_words)
        for _, hit_words in collect_tuples(result_df, "doc_id", "hit_words")
    ] == [len(positions) <= 2 for positions in position_sets]


def test_empty_benchmark_produces_no_matches(documents, benchmark):
    assert collect_tuples(
        find_contamination(documents({1: BENCHMARK_ITEM, 2: None}), benchmark([]))
    ) == [(1, 11, [], []), (2, 0, [], [])]
