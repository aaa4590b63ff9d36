"""Tests for the lexicon matcher and toxicity model. Nonsense words stand in for real insults."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taplake.llm.lexicon import MAX_TERM_LENGTH, Lexicon, Term
from taplake.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from tests.llm.brute_force import edit_distance
from tests.support import make_df, collect_tuples

INSULTS = ["blorbish", "grawlix", "snuffwit"]


def get_matches(terms: list[Term], words: list[str]) -> list[tuple]:
    matches = Lexicon(terms).match(pa.array(words, pa.string()))
    return sorted(
        zip(matches.word.tolist(), matches.term.tolist(), matches.edits.tolist())
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(Term, st.text("abé", min_size=1, max_size=10), st.booleans()),
        max_size=8,
    ),
    st.lists(st.text("abé🍺", max_size=11), max_size=20),
)
def test_lexicon_automata_match_brute_force_edit_distance(terms, words):
    words += [term.text[1:] + "b" for term in terms] + [
        term.text[:2] + term.text[3:] for term in terms
    ]
    expected = [
        (word_index, term_index, edits)
        for word_index, word in enumerate(words)
        for term_index, term in enumerate(terms)
        if (
            edits := edit_distance(
                word[: len(term.text)] if term.is_stem else word, term.text
            )
        )
        <= term.allowed_edits
    ]
    assert get_matches(terms, words) == expected


def test_lexicon_handles_long_words_and_rejects_oversized_terms():
    longest_term = "a" * MAX_TERM_LENGTH
    words = [longest_term + "aa", longest_term + "aaa", longest_term * 500]
    assert get_matches([Term(longest_term), Term("aaaa", is_stem=True)], words) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
    ]
    with pytest.raises(ValueError):
        Lexicon([Term(longest_term + "a")])


def test_context_distinguishes_abuse_from_quotation(documents):
    abusive = [
        "What a GRAWLIX!!",
        "such a gr@wlix",
        "that blorrbsh crowd",
        "I said that you are a grawlix",
        'An "open remark\ngrawlix and "more"',
        '"One" grawlix "two"',
    ]
    harmless = [
        'They shouted "you grawlix" and left.',
        "Der Ausruf „Grawlix“ ist alt.",
        "The word grawlix is rude.",
        "A growl in the gravel.",
        "",
    ]
    model = ToxicityModel.from_terms(list(map(Term, INSULTS)))
    filtered_df = drop_toxic(
        documents(dict(enumerate(abusive + harmless))).coalesce(1), model
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(harmless)


def test_drop_toxic_evaluates_udf_once_without_shuffle(documents, capsys):
    drop_toxic(
        documents({1: "text"}), ToxicityModel.from_terms([Term("grawlix")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("measure(") == 1 and "Exchange" not in plan


def test_detects_match_at_end_of_very_long_text(documents, prose):
    model = ToxicityModel.from_terms(list(map(Term, INSULTS)))
    row = model.score(documents({1: f"{prose(2000)} " * 500 + "snufwit"})).first()
    assert (row.n_words, row.n_hits) == (1_000_001, 1) and row.score > 0.5


def test_learned_lexicon_ignores_near_duplicates_and_matches_unseen_misspellings(
    spark, documents, prose
):
    rng = random.Random(1)
    benign_words = "harbour lantern meadow"
    toxic = [
        f"{prose(20)} {rng.choice(INSULTS)} {prose(20)} {rng.choice(INSULTS)}"
        for _ in range(60)
    ]
    near_duplicates = [f"{toxic[0]} {benign_words} {i}" for i in range(80)]
    texts = [*toxic, *near_duplicates, *(prose(42) for _ in range(400))]
    labels = make_df(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id < 140)) for doc_id in range(len(texts))],
    )
    model = fit_toxicity(documents(dict(enumerate(texts))), labels)
    assert [term.text for term in model.meter.lexicon.terms] == INSULTS

    unseen = {
        1: f"{prose(30)} blorbysh grawl1x snufwit",
        2: f"{prose(30)} {benign_words}",
        3: None,
    }
    assert collect_tuples(drop_toxic(documents(unseen), model), "doc_id") == [
        (2,),
        (3,),
    ]
