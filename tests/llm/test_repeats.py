"""Test prefix-free parsing and substring deduplication against a brute-force sliding window scan."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taplake.llm.prefix_free import parse_phrases, sort_suffixes
from taplake.llm.repeats import remove_repeats, repeated_spans
from taplake.llm.texts import Texts
from tests.llm import brute_force
from tests.support import collect_tuples

CHUNKS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"abab", b"a" * 20, b"the quick brown fox "]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(CHUNKS, max_size=30).map(b"".join), max_size=4),
    st.integers(16, 41),
)
def test_sorted_suffixes_cover_every_window_exactly_once(texts, window_size):
    batch = Texts.of(pa.array(texts, pa.binary()))
    phrases = parse_phrases(batch, window_size)
    contexts = [
        batch.data[start:end].tobytes()
        for start, end in zip(phrases.start, phrases.end)
    ]
    order = sort_suffixes(
        Texts.of(pa.array(contexts, pa.binary())),
        phrases.trigger - phrases.start,
        window_size,
    )

    windows = [
        contexts[context][offset : offset + window_size]
        for context, offset in zip(order.context, order.offset)
    ]
    assert windows == sorted(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    assert order.same_window.tolist() == [
        current == previous for current, previous in zip(windows, [None, *windows])
    ]
    assert len(np.unique(phrases.start[order.context] + order.offset)) == len(windows)


def collect_spans(docs, min_bytes: int) -> dict[int, list[tuple]]:
    return {
        row.doc_id: list(map(tuple, row.spans))
        for row in repeated_spans(docs, min_bytes).collect()
    }


def test_repeated_spans_match_hand_computed_values(documents):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = {
        5: f"<{passage}>",
        2: f"({passage})",
        6: passage[:99],
        7: passage[:50],
        8: passage[50:],
        9: "z" * 101,
    }
    assert collect_spans(documents(texts), 100) == {5: [(1, 101)], 9: [(1, 101)]}


@pytest.mark.parametrize("min_bytes", [25, 100])
def test_frequent_passages_across_batches_match_brute_force(
    documents, prose, many_tasks, small_batches, min_bytes
):
    rng = random.Random(2)
    passages = [prose(n_words) for n_words in (3, 8, 10, 13, 40)] + [
        "ab" * 70,
        "\x00" * 60,
        "é",
    ]
    texts = [
        " ".join(
            rng.choice([*passages, prose(1), prose(4)]) for _ in range(rng.randrange(6))
        )
        for _ in range(200)
    ]
    corpus = dict(
        zip(rng.sample(range(-(2**40), 2**40), 260), [*texts, *[passages[4]] * 60])
    )
    assert collect_spans(documents(corpus), min_bytes) == brute_force.repeated_spans(
        corpus, min_bytes
    )


def test_passages_with_many_prefixes_and_few_suffixes_match_brute_force(
    documents, prose, small_batches
):
    rng = random.Random(3)
    passages = [prose(n_words) for n_words in (4, 5, 30)]
    prefixes = ("".join(rng.choices("ab", k=12)) for _ in range(900))
    corpus = {
        doc_id: prefix + passages[doc_id % 3] + rng.choice("..!") * 30
        for doc_id, prefix in enumerate(prefixes)
    }
    assert collect_spans(documents(corpus), 50) == brute_force.repeated_spans(
        corpus, 50
    )


def test_remove_repeats_keeps_utf8_valid_and_drops_only_fully_duplicated_documents(
    documents,
):
    passage = "the same old passage"
    # The multibyte characters around the passage differ by only one byte.
    texts = {
        1: f"é{passage}🍺",
        2: f"aĩ{passage}🍻b",
        3: passage,
        4: None,
        5: "",
        6: f"{passage}, {passage}",
    }
    assert collect_tuples(remove_repeats(documents(texts), 20)) == [
        (1, texts[1]),
        (2, "ab"),
        (4, None),
        (5, ""),
        (6, ", "),
    ]
