"""Shared training utilities for document classifiers: holdout split, labelled sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.llm.tables import document_texts, hash_sample
from taplake.storage.workspace import materialize

_FOLDS = 5
_NEWTON_STEPS = 30
_SWEEPS = 50
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model whose log-odds are `intercept` plus the weighted sum of the features."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: list[Column]) -> Column:
        """Return the predicted probability as a column expression, given one feature column per weight."""
        terms = [
            F.lit(self.intercept),
            *(
                value * weight
                for value, weight in zip(features, self.weights, strict=True)
            ),
        ]
        # Sum pairwise to keep the expression tree shallow.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + F.exp(-terms[0]))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, based on the CRC-32 of its id as a string."""
    return F.crc32(doc_id.cast("string").cast("binary")) % _FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `sample_rows` labelled documents, sampled by id hash.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, repeated labels are
    deduplicated, and documents with conflicting labels are dropped.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled_labels = hash_sample(
        label_bounds.filter("label = highest"), "doc_id", sample_rows
    )
    lookup = F.broadcast(
        materialize(sampled_labels.select("doc_id", F.col("label").cast("int")))
    )
    return document_texts(
        docs.select("doc_id", "text").join(lookup, "doc_id", "left_semi")
    ).join(lookup, "doc_id")


def sample_matrix(
    sample: DataFrame, feature_cols: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample to the driver as a feature matrix and label vector, ordered by `doc_id`."""
    table = sample.select("doc_id", "label", *feature_cols).toArrow().sort_by("doc_id")
    return (
        np.column_stack([table[name].to_numpy() for name in feature_cols]),
        table["label"].to_numpy(),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float = 0.0, ridge: float = 0.0
) -> LogisticModel:
    """Minimise total log loss with L1 and L2 penalties, using Newton steps solved by coordinate descent.

    If either class is missing, the model predicts the smoothed base rate (1/3 for empty input).
    """
    n_samples, n_features = features.shape
    n_positives = labels.sum()
    weights = np.zeros(n_features + 1)
    weights[0] = np.log((n_positives + 0.5) / (n_samples - n_positives + 1))
    if 0 < n_positives < n_samples:
        design = np.hstack(
            [np.ones((n_samples, 1), np.float32), features], dtype=np.float32
        )
        penalty_mask = np.arange(n_features + 1) > 0
        weights = _coordinate_descent(
            design, labels, weights, lasso * penalty_mask, ridge * penalty_mask
        )
    return LogisticModel(float(weights[0]), tuple(weights[1:].tolist()))


def _coordinate_descent(
    design: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    lasso: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = (design @ coefs.astype(np.float32)).astype(np.float64)
        return (
            (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            + lasso @ abs(coefs)
            + ridge @ coefs**2 / 2
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights.astype(np.float32))
        gradient = (
            design.T @ (probabilities - labels).astype(np.float32) + ridge * weights
        )
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + np.diag(ridge + _TOLERANCE)
        new_weights = weights.copy()
        for _ in range(_SWEEPS):
            for j, hessian_jj in enumerate(hessian.diagonal()):
                rho = new_weights[j] * hessian_jj - gradient[j]
                delta = (
                    np.sign(rho) * max(abs(rho) - lasso[j], 0) / hessian_jj
                    - new_weights[j]
                )
                if delta:
                    new_weights[j] += delta
                    gradient += hessian[j] * delta
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(new_weights)) > prev_loss and abs(
            new_weights - weights
        ).max() > _TOLERANCE:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if prev_loss - new_loss < _TOLERANCE * prev_loss:
            break
    return weights
