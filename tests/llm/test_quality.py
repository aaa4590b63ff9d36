"""Tests for text statistics, the rule ensemble and shared classifier training utilities."""

import numpy as np
import pytest

from taplake.llm.quality import STATISTICS, score_quality, text_statistics
from taplake.llm.rule_ensemble import RuleEnsemble, fit_rules
from taplake.llm.training import LogisticModel, fit_logistic, labelled_sample, sigmoid
from tests.support import make_df, collect_tuples


def test_text_statistics_match_hand_computed_values(documents):
    texts = {1: "Go go go 42 ###\nStop here.\r\nStop here.", 2: None, 3: "here. " * 250}
    rows = (
        text_statistics(documents(texts).coalesce(1))
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
    )
    assert rows[0].asDict() == pytest.approx(
        dict(
            n_words=9,
            mean_word_bytes=29 / 9,
            words_per_line=3,
            symbol_share=3 / 38,
            digit_share=2 / 38,
            capital_share=3 / 38,
            punctuation_per_word=2 / 9,
            short_word_share=5 / 9,
            non_word_share=2 / 9,
            distinct_word_share=6 / 9,
            top_word_share=2 / 9,
            stutter_share=1 / 9,
            distinct_line_share=2 / 3,
            closed_line_share=2 / 3,
        )
    )
    assert rows[1] == (0,) * len(STATISTICS)
    assert (rows[2].distinct_word_share, rows[2].stutter_share) == (3 / 250, 249 / 250)


def test_text_without_words_scores_zero(documents):
    scored_df = score_quality(
        documents({1: None, 2: " \n", 3: "word"}),
        RuleEnsemble((), LogisticModel(0.0, ())),
    )
    assert collect_tuples(scored_df, "doc_id", "score") == [
        (1, 0.0),
        (2, 0.0),
        (3, 0.5),
    ]


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2000, 8))
    labels = (
        rng.random(2000) < sigmoid(2 * features[:, 0] - features[:, 1] + 0.5)
    ).astype(int)
    model = fit_logistic(features, labels, lasso=60)
    residuals = labels - sigmoid(model.intercept + features @ model.weights)
    assert np.flatnonzero(model.weights).tolist() == [0, 1]
    assert [residuals.sum(), *residuals @ features[:, :2]] == pytest.approx(
        [0, 60, -60], abs=0.1
    )
    assert abs(residuals @ features[:, 2:]).max() <= 60


def test_sparse_rule_ensemble_predicts_conjunction_on_held_out_rows(spark):
    features = np.random.default_rng(2).random((4000, 4))
    labels = (
        (features[:, 0] > 0.6) & (features[:, 1] <= 0.3) | (features[:, 2] > 0.9)
    ).astype(int)
    ensemble = fit_rules(features[:3000], labels[:3000], ("a", "b", "c", "d"), lasso=2)
    held_out_df = make_df(
        spark,
        "a double, b double, c double, d double",
        map(tuple, features[3000:].tolist()),
    )
    predicted = [
        row[0] for row in held_out_df.select(ensemble.probability() >= 0.5).collect()
    ]
    assert np.mean(predicted == labels[3000:]) > 0.98
    assert len(ensemble.rules) < 40 and max(map(len, ensemble.rules)) > 1
    assert all(" if " in line for line in ensemble.describe())


def test_labelled_sample_respects_limit_and_skips_invalid_or_unmatched_labels(
    spark, documents
):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (6, 1),
        (99, 1),
        (None, 0),
    ]
    labels = make_df(spark, "doc_id long, label int", label_rows)
    docs = documents(dict.fromkeys(range(8)))
    assert collect_tuples(labelled_sample(docs, labels, 10)) == [
        (1, "", 1),
        (5, "", 0),
        (6, "", 1),
    ]
    assert labelled_sample(docs, labels, 2).count() == 2
