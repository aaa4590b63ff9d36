"""Test that incremental token totals match a full recount, even when batches are replayed."""

import pytest

from taplake.llm.token_counts import (
    TokenTotals,
    count_tokens,
    deletion_deltas,
    inserted,
    update_deltas,
)
from taplake.llm.tokenizing import tokenizer_file
from taplake.storage.paths import StoragePath
from tests.llm.brute_force import token_ids
from tests.support import make_df, collect_tuples

FIRST_BATCH = [
    ("web", "en", "v1", 10),
    ("web", "en", "v1", 10),
    ("web", None, "v1", None),
    (None, "de", "v2", 7),
]
EXPECTED_AFTER_FIRST_BATCH = [
    (None, "de", "v2", 1, 7),
    ("web", None, "v1", 1, 0),
    ("web", "en", "v1", 2, 20),
]


@pytest.fixture
def counts(spark):
    return lambda rows: make_df(
        spark, "source string, lang string, tokenizer string, n_tokens long", rows
    )


@pytest.fixture
def totals(spark, counts, tmp_path):
    token_totals = TokenTotals(spark, str(tmp_path))
    assert token_totals.read().isEmpty() and token_totals.commit(
        "first", inserted(counts(FIRST_BATCH))
    )
    return token_totals


def test_counts_tokens_per_document_and_tokenizer(spark, prose):
    texts = {1: prose(300), 2: None, 3: " ", 4: "Ünï 🍺\n"}
    docs = make_df(
        spark, "doc_id long, text string, source string, lang string", texts.items()
    )
    tokenizer_names = ["word_bpe_49k.json", "byte_bpe_50k.json"]
    counts_df = count_tokens(
        docs, {name: tokenizer_file(name) for name in tokenizer_names}
    )
    expected = [
        (doc_id, name, len(ids))
        for name in tokenizer_names
        for doc_id, ids in token_ids(texts, name).items()
    ]
    assert collect_tuples(counts_df, "doc_id", "tokenizer", "n_tokens") == sorted(
        expected
    )


def test_update_and_delete_commits_are_idempotent(totals, counts):
    batches = {
        "revision": update_deltas(
            counts(FIRST_BATCH[:1]), counts([("web", "fr", "v1", 4)])
        ),
        "deletion": deletion_deltas(counts(FIRST_BATCH[2:])),
        "nothing": inserted(counts([])),
    }
    assert [
        totals.commit(batch_id, batches[batch_id]) for batch_id in [*batches, *batches]
    ] == [True] * 3 + [False] * 3
    assert collect_tuples(totals.read()) == [
        ("web", "en", "v1", 1, 10),
        ("web", "fr", "v1", 1, 4),
    ]
    assert totals.batches() == ["first", *batches]
    assert (
        collect_tuples(totals.read(after_batch="first")) == EXPECTED_AFTER_FIRST_BATCH
    )


def test_interrupted_commit_leaves_totals_unchanged_and_can_be_retried(
    totals, counts, monkeypatch
):
    def write_empty_marker_and_fail(
        marker, _text, original_write=StoragePath.write_text
    ):
        original_write(marker, "")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "write_text", write_empty_marker_and_fail)
        totals.commit("second", deletion_deltas(counts(FIRST_BATCH[:3])))
    assert collect_tuples(totals.read()) == EXPECTED_AFTER_FIRST_BATCH
    assert totals.commit("second", deletion_deltas(counts(FIRST_BATCH[:3])))
    assert collect_tuples(totals.read()) == EXPECTED_AFTER_FIRST_BATCH[:1]


def test_rejects_batch_that_makes_totals_negative(totals, counts):
    with pytest.raises(ValueError, match="never added"):
        totals.commit("second", deletion_deltas(counts([("web", "en", "v1", 21)])))
    assert collect_tuples(
        totals.read()
    ) == EXPECTED_AFTER_FIRST_BATCH and totals.batches() == ["first"]


def test_rollup_distinguishes_subtotals_from_null_groups(totals):
    assert collect_tuples(
        totals.rollup().filter("tokenizer = 'v1'"),
        "level",
        "source",
        "lang",
        "n_documents",
        "n_tokens",
    ) == [
        ("lang", None, None, 1, 0),
        ("lang", None, "en", 2, 20),
        ("source", "web", None, 3, 20),
        ("source_lang", "web", None, 1, 0),
        ("source_lang", "web", "en", 2, 20),
        ("total", None, None, 3, 20),
    ]
