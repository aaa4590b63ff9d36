"""Quality scoring with interpretable rules over text statistics that apply to any space-delimited language."""

from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.rule_ensemble import RuleEnsemble, fit_rules
from taplake.llm.tables import document_texts
from taplake.llm.texts import (
    WHITE_SPACE,
    Columns,
    Runs,
    Texts,
    byte_class,
    count_per_segment,
    measure_text,
    segment_indices,
)
from taplake.llm.training import labelled_sample, sample_matrix
from taplake.storage.workspace import discarding_steps

QUALITY_THRESHOLD = 0.3

STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "words_per_line",
    "symbol_share",
    "digit_share",
    "capital_share",
    "punctuation_per_word",
    "short_word_share",
    "non_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_line_share",
    "closed_line_share",
)

_IS_WORD_BYTE = ~byte_class(WHITE_SPACE)
_IS_LETTER = byte_class(ascii_letters.encode() + bytes(range(0x80, 0x100)))
_IS_SENTENCE_END = byte_class(b'.!?"')
_SHORT_WORD_BYTES = 3

# Count distinct words per segment of this many words, since long texts naturally repeat words.
_SEGMENT_WORDS = 100

# The character classes to count, and a lookup table from byte value to class id.
_CHAR_CLASSES = (
    b"#$%&*+/<=>@[\\]^_`{|}~",
    digits.encode(),
    ascii_uppercase.encode(),
    b".,;:!?",
)
_CHAR_CLASS_BY_BYTE = sum(
    byte_class(chars) * class_id
    for class_id, chars in enumerate(_CHAR_CLASSES, start=1)
).astype(np.uint8)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of each document. All statistics are 0 for null or empty text."""
    return _with_statistics(document_texts(docs))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000
) -> RuleEnsemble:
    """Fit rules on at most `sample_rows` labelled documents; `labels` has `doc_id` and `label` (1 for high quality).

    Unless both classes are present, the model predicts the smoothed base rate for every text.
    """
    with discarding_steps(docs.sparkSession):
        sample = _with_statistics(labelled_sample(docs, labels, sample_rows))
        return fit_rules(*sample_matrix(sample, STATISTICS), STATISTICS)


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Return each document's statistics and a `score` from 0 to 1, based only on its text.

    Null or blank text scores 0. Rows with a null id are dropped, and documents are deduplicated by id.
    """
    return text_statistics(docs).withColumn(
        "score", F.when(F.col("n_words") > 0, rules.probability()).otherwise(0.0)
    )


def _with_statistics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with the `STATISTICS` columns."""
    statistics = measure_text(
        F.col("text"), _measure, ", ".join(f"{name} double" for name in STATISTICS)
    )
    return texts.withColumn("text", statistics).select("*", "text.*").drop("text")


def _measure(batch: pa.Array) -> Columns:
    texts = Texts.of(batch)
    data = texts.data
    char_classes = _CHAR_CLASS_BY_BYTE[texts.data]
    words = texts.runs(_IS_WORD_BYTE[data])
    lines = texts.runs((data != ord("\n")) & (data != ord("\r")))
    n_bytes, n_words, n_lines = (
        np.diff(bounds).clip(1)
        for bounds in (texts.offsets, words.bounds, lines.bounds)
    )
    n_symbols, n_digits, n_uppercase, n_punctuation = (
        count_per_segment(texts.offsets, char_classes == class_id)
        for class_id in range(1, 5)
    )

    word_lengths, (_, word_ids) = words.ends - words.starts, texts.vocabulary(words)
    _, top_word_counts = _distinct_and_max_counts(words, word_ids)
    n_distinct_lines, _ = _distinct_and_max_counts(lines, texts.vocabulary(lines)[1])
    return {
        "n_words": np.diff(words.bounds),
        "mean_word_bytes": np.bincount(words.texts(), word_lengths, len(batch))
        / n_words,
        "words_per_line": np.diff(words.bounds) / n_lines,
        "symbol_share": n_symbols / n_bytes,
        "digit_share": n_digits / n_bytes,
        "capital_share": n_uppercase / n_bytes,
        "punctuation_per_word": n_punctuation / n_words,
        "short_word_share": count_per_segment(
            words.bounds, word_lengths <= _SHORT_WORD_BYTES
        )
        / n_words,
        "non_word_share": count_per_segment(
            words.bounds, ~_IS_LETTER[data[words.starts]]
        )
        / n_words,
        "distinct_word_share": _count_distinct_per_segment(words, word_ids) / n_words,
        "top_word_share": top_word_counts / n_words,
        "stutter_share": count_per_segment(
            words.bounds, np.diff(_run_keys(words, word_ids), prepend=-1) == 0
        )
        / n_words,
        "distinct_line_share": n_distinct_lines / n_lines,
        "closed_line_share": count_per_segment(
            lines.bounds, _IS_SENTENCE_END[data[lines.ends - 1]]
        )
        / n_lines,
    }


def _run_keys(runs: Runs, vocab_ids: np.ndarray) -> np.ndarray:
    """Build a composite key for each run from its text index and vocabulary id."""
    return (runs.texts() << 32) + vocab_ids


def _distinct_and_max_counts(
    runs: Runs, vocab_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct runs and the count of its most frequent run."""
    keys, counts = np.unique(_run_keys(runs, vocab_ids), return_counts=True)
    max_counts = np.zeros(len(runs.bounds) - 1, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(max_counts)), max_counts


def _count_distinct_per_segment(words: Runs, word_ids: np.ndarray) -> np.ndarray:
    """Count the distinct words in each segment and sum the counts per text."""
    positions = np.arange(len(word_ids)) - words.bounds[words.texts()]
    segment_starts = np.flatnonzero(positions % _SEGMENT_WORDS == 0)
    n_distinct, _ = _distinct_and_max_counts(
        Runs(words.starts, words.ends, np.append(segment_starts, len(word_ids))),
        word_ids,
    )
    return np.bincount(
        segment_indices(words.bounds, segment_starts), n_distinct, len(words.bounds) - 1
    )
