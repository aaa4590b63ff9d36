"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word is matched against the lexicon using Levenshtein automata. A hit gets a base weight
(`evidence`) from its term and edit distance, which is then scaled by context: quoted or merely
mentioned terms are down-weighted, and terms that address the reader are up-weighted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.llm.lexicon import MAX_TERM_LENGTH, MAX_EDITS, Lexicon, Term
from taplake.llm.partenum import shingle_sets
from taplake.llm.tables import document_texts, deduplicate_by_key
from taplake.llm.texts import (
    Columns,
    Runs,
    Texts,
    byte_class,
    map_batches,
    measure_text,
    segment_indices,
)
from taplake.llm.training import (
    LogisticModel,
    fit_logistic,
    labelled_sample,
    sample_matrix,
)
from taplake.storage.workspace import discarding_steps, materialize

TOXICITY_THRESHOLD = 0.5

_MEASURES_SCHEMA = (
    "n_words long, n_hits long, n_quoted long, abuse double, peak_abuse double"
)

# Each distinct word is matched once per slice, so large slices amortize the matching cost.
_SLICE_BYTES = 6 * 2**20

_IS_WORD_BYTE = byte_class(
    (ascii_letters + digits).encode() + bytes(range(0x80, 0x100))
)
# Symbols treated as a masked letter when they appear between two word characters.
_IS_MASK_SYMBOL = byte_class(b"!$*@")
_QUOTATION_MARKS = "[«»“”„]"
_OTHER_PUNCTUATION = r"[\x{A0}¡¿\x{2000}-\x{206F}]"

_STEM_LENGTHS = range(4, 9)
_WORDS_PER_STEM = 3

# Term selection thresholds: the toxic-to-clean frequency ratio and the G-test significance cutoff.
_MIN_RATIO = 8
_MIN_G_STATISTIC = 25

# The base weight of a caller-supplied term, and the assumed misspelling rate of any term.
_PRIOR_EVIDENCE = math.log(1000)
_MISSPELLED_SHARE = 0.1

# Bottom-k sketch size. Training texts that share at least half of these hashes are near-duplicates.
_SKETCH_HASHES = 8


@dataclass(frozen=True)
class ContextWeights:
    """Settings for weighting a lexicon hit by its surrounding words."""

    window_words: int = 4
    passage_words: int = 50
    quoted_weight: float = 0.1
    addressed_weight: float = 1.5
    # Words that introduce a mention, and second-person words, in English, German, French and Spanish.
    mention_cues: tuple[str, ...] = tuple(
        "called quote quoted said slur term word wrote "
        "begriff nannte sagte wort zitat citation mot terme dijo llamó palabra término".split()
    )
    address_cues: tuple[str, ...] = tuple(
        "you your yourself dich dir euch toi vous eres tú usted".split()
    )


@dataclass(frozen=True)
class AbuseScorer:
    """Computes abuse metrics from a lexicon. `evidence` holds each term's weight at edit distances 0, 1 and 2."""

    lexicon: Lexicon
    evidence: np.ndarray
    context: ContextWeights = ContextWeights()

    def measure(self, text: Column) -> Column:
        """Return a struct of `n_words`, `n_hits`, `n_quoted`, `abuse` and `peak_abuse`.

        `abuse` is the weighted sum of all hits, and `peak_abuse` is the highest sum in any one passage.
        """
        return measure_text(text, self._measure, _MEASURES_SCHEMA, _SLICE_BYTES)

    def _measure(self, batch: pa.Array) -> Columns:
        texts, words, vocabulary, word_ids = _tokenize_batch(batch)
        matches = self.lexicon.match(vocabulary)
        word_evidence = np.zeros(len(vocabulary))
        np.maximum.at(
            word_evidence, matches.word, self.evidence[matches.term, matches.edits]
        )
        hits = np.flatnonzero(word_evidence[word_ids])
        text_idx = segment_indices(words.bounds, hits)
        context = self.context

        def has_cue(cues: tuple[str, ...], words_after: int) -> np.ndarray:
            is_cue = pc.is_in(vocabulary, pa.array(cues, vocabulary.type)).to_numpy(
                zero_copy_only=False
            )
            cue_positions = np.flatnonzero(is_cue[word_ids])
            start = np.maximum(hits - context.window_words, words.bounds[text_idx])
            end = np.minimum(hits + words_after + 1, words.bounds[text_idx + 1])
            return cue_positions.searchsorted(end) > cue_positions.searchsorted(start)

        is_addressed = has_cue(context.address_cues, context.window_words)
        is_quoted = _within_quotes(texts, words.starts[hits]) | (
            has_cue(context.mention_cues, 0) & ~is_addressed
        )
        factors = np.select(
            [is_quoted, is_addressed],
            [context.quoted_weight, context.addressed_weight],
            1.0,
        )
        weights = word_evidence[word_ids[hits]] * factors

        # Accumulate in whole thousandths so floating-point error from earlier texts cannot affect a passage's sum.
        prefix_sums = np.concatenate([[0], np.cumsum(np.rint(weights * 1000))])
        passage_ends = hits.searchsorted(
            np.minimum(hits + context.passage_words, words.bounds[text_idx + 1])
        )
        peaks = np.zeros(len(batch))
        np.maximum.at(
            peaks, text_idx, (prefix_sums[passage_ends] - prefix_sums[:-1]) / 1000
        )
        return {
            "n_words": np.diff(words.bounds),
            "n_hits": np.bincount(text_idx, minlength=len(batch)),
            "n_quoted": np.bincount(text_idx[is_quoted], minlength=len(batch)),
            "abuse": np.bincount(text_idx, weights, len(batch)),
            "peak_abuse": peaks,
        }


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse scorer and the logistic model that calibrates its log-transformed metrics into a score."""

    meter: AbuseScorer
    calibration: LogisticModel

    @classmethod
    def from_terms(
        cls, terms: Sequence[Term], context: ContextWeights = ContextWeights()
    ) -> "ToxicityModel":
        """Build a model without labels. One unquoted hit marks a text as toxic, but a few quoted hits do not."""
        evidence = _PRIOR_EVIDENCE + math.log(_MISSPELLED_SHARE) * np.minimum(
            np.arange(MAX_EDITS + 1), 1
        )
        scorer = AbuseScorer(
            Lexicon(terms), np.tile(evidence, (len(terms), 1)), context
        )
        return cls(scorer, LogisticModel(-6.0, (0.0, 4.0, 0.0)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's metrics and a `score` from 0 to 1, based only on its text.

        Null or empty text is scored as having no hits. Rows with a null id are dropped, and
        documents are deduplicated by id.
        """
        metrics_df = document_texts(docs).select(
            "doc_id", self.meter.measure(F.col("text")).alias("measures")
        )
        return metrics_df.select(
            "doc_id", "measures.*", self.probability(F.col("measures")).alias("score")
        )

    def probability(self, metrics: Column) -> Column:
        """Return the toxicity score for a metrics struct from `AbuseScorer.measure`."""
        return self.calibration.probability(list(_build_features(metrics).values()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Fit the lexicon, term weights and calibration on at most `sample_rows` labelled documents.

    `labels` has `doc_id` and `label` (1 for toxic). The lexicon includes every word and stem that is
    significantly more frequent in toxic texts. Near-duplicates are removed first, since otherwise every
    word of a heavily duplicated toxic text would qualify. If either class is missing, the model
    predicts the smoothed base rate for all texts.
    """
    with discarding_steps(docs.sparkSession):
        sample = _deduplicate_sample(
            materialize(labelled_sample(docs, labels, sample_rows))
        )
        batch_counts = map_batches(
            sample,
            _count_words,
            "word string, toxic long, clean long",
            "text",
            _SLICE_BYTES,
        )
        word_counts = materialize(batch_counts.groupBy("word").agg(*_sum_aggregates()))
        toxic, clean = word_counts.select(*_sum_aggregates()).first()
        class_ratio = toxic / clean if toxic and clean else None
        lexicon = Lexicon(
            _select_toxic_terms(word_counts, class_ratio) if class_ratio else []
        )
        scorer = AbuseScorer(
            lexicon,
            _compute_term_log_ratios(word_counts, lexicon, class_ratio),
            context,
        )
        features = _build_features(F.col("measures"))
        features_df = sample.withColumn(
            "measures", scorer.measure(F.col("text"))
        ).withColumns(features)
        return ToxicityModel(
            scorer,
            fit_logistic(*sample_matrix(features_df, tuple(features)), ridge=0.1),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return documents scoring below `threshold`, with all their columns, in a single scan with no shuffle."""
    return deduplicate_by_key(docs).filter(
        model.probability(model.meter.measure(F.col("text"))) < threshold
    )


def _build_features(metrics: Column) -> dict[str, Column]:
    """Log-transform the metrics. Length only offsets hits, since long texts accumulate some by chance."""
    return {
        "log_abuse": F.log1p(metrics["abuse"]),
        "log_peak": F.log1p(metrics["peak_abuse"]),
        "log_length": F.log1p(metrics["n_words"])
        * F.least(metrics["abuse"], F.lit(1.0)),
    }


def _tokenize_batch(batch: pa.Array) -> tuple[Texts, Runs, pa.Array, np.ndarray]:
    """Return punctuation-normalized texts, word spans, the lowercase vocabulary and each word's index in it."""
    normalized = pc.replace_substring_regex(batch, _QUOTATION_MARKS, '"')
    texts = Texts.of(pc.replace_substring_regex(normalized, _OTHER_PUNCTUATION, " "))
    in_word = _IS_WORD_BYTE[texts.data]
    is_masked_letter = np.zeros(len(in_word) + 1, bool)
    is_masked_letter[1:-2] = (
        in_word[:-2] & in_word[2:] & _IS_MASK_SYMBOL[texts.data[1:-1]]
    )
    is_masked_letter[texts.offsets], is_masked_letter[texts.offsets - 1] = False, False
    words = texts.runs(in_word | is_masked_letter[:-1])
    raw_vocabulary, word_ids = texts.vocabulary(words)
    lowercased = pc.utf8_lower(
        raw_vocabulary.cast(pa.large_string())
    ).dictionary_encode()
    return texts, words, lowercased.dictionary, lowercased.indices.to_numpy()[word_ids]


def _within_quotes(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Return whether each byte position lies between opening and closing quotes on the same line."""
    quotes = np.flatnonzero(texts.data == ord('"'))
    lines = np.union1d(np.flatnonzero(texts.data == ord("\n")), texts.offsets)
    line = segment_indices(lines, positions)
    n_before = quotes.searchsorted(positions)
    return ((n_before - quotes.searchsorted(lines[line])) % 2 == 1) & (
        n_before < quotes.searchsorted(lines[line + 1])
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(Texts.of(batch["text"]), shingle_words=5)
        return {
            "doc_id": batch["doc_id"],
            "hashes": [shingles[:_SKETCH_HASHES].view(np.int64) for shingles in sets],
        }

    sketches = map_batches(
        sample, compute_sketches, "doc_id long, hashes array<long>", "text"
    )
    seen_before = F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("hash"))
    hashes = sketches.select("doc_id", F.explode("hashes").alias("hash")).withColumn(
        "seen", seen_before.cast("int")
    )
    duplicates = (
        hashes.groupBy("doc_id")
        .agg(F.avg("seen").alias("seen"))
        .filter("seen >= 0.5")
        .select("doc_id")
    )
    return sample.join(F.broadcast(materialize(duplicates)), "doc_id", "left_anti")


def _count_words(batch: pa.RecordBatch) -> Columns:
    """Compute each word's document frequency in the batch's toxic and clean texts."""
    _, words, vocabulary, word_ids = _tokenize_batch(batch["text"])
    packed_pairs = np.sort((words.texts() << 32) + word_ids)
    text_idx, word_idx = np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 2**32
    )
    is_toxic = batch["label"].to_numpy()[text_idx] == 1
    toxic, clean = (
        np.bincount(word_idx[mask], minlength=len(vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )
    return {"word": vocabulary, "toxic": toxic, "clean": clean}


def _sum_aggregates() -> list[Column]:
    return [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]


def _select_toxic_terms(word_counts: DataFrame, class_ratio: float) -> list[Term]:
    """Select words and stems overrepresented in toxic texts. `class_ratio` is the overall toxic-to-clean word ratio."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    length = F.col("length")
    stems = (
        word_counts.withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
        .filter(F.length("word") >= length)
        .groupBy(F.left("word", length).alias("word"))
        .agg(*_sum_aggregates(), F.count_if(toxic > 0).alias("forms"))
        .filter(F.col("forms") >= _WORDS_PER_STEM)
        .select(*word_counts.columns, F.lit(True).alias("is_stem"))
    )
    words = word_counts.filter(F.length("word") <= MAX_TERM_LENGTH).withColumn(
        "is_stem", F.lit(False)
    )
    expected_clean = (toxic + clean) / (1 + class_ratio)
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in (
            (toxic, expected_clean * class_ratio),
            (clean, expected_clean),
        )
    )
    is_toxic_term = (g_statistic >= _MIN_G_STATISTIC) & (
        toxic >= (clean + 1) * class_ratio * _MIN_RATIO
    )
    toxic_terms = words.union(stems).filter(is_toxic_term).select("word", "is_stem")
    return [Term(*row) for row in sorted(toxic_terms.collect())]


def _compute_term_log_ratios(
    word_counts: DataFrame, lexicon: Lexicon, class_ratio: float | None
) -> np.ndarray:
    """Compute the log toxic-to-clean frequency ratio for each term and edit distance.

    Misspellings absent from the labelled data inherit weight from their term, while fuzzy matches
    that are common words in clean texts lose their weight.
    """

    def count_matches(batch: pa.RecordBatch) -> Columns:
        matches = lexicon.match(batch["word"])
        keep_mask = (matches.edits == 0) | ~np.isin(
            matches.word, matches.word[matches.edits == 0]
        )
        totals = {
            name: batch[name].take(matches.word[keep_mask])
            for name in ("toxic", "clean")
        }
        return {
            "term": matches.term[keep_mask],
            "edits": matches.edits[keep_mask],
            **totals,
        }

    toxic, clean = np.zeros((2, len(lexicon.terms), MAX_EDITS + 1))
    if not lexicon.terms:
        return toxic
    match_counts = map_batches(
        word_counts, count_matches, "term int, edits int, toxic long, clean long"
    )
    for row in match_counts.groupBy("term", "edits").agg(*_sum_aggregates()).collect():
        toxic[row.term, row.edits], clean[row.term, row.edits] = row.toxic, row.clean
    toxic[:, 1:] += toxic[:, :1] * _MISSPELLED_SHARE
    ratios = np.minimum.accumulate(toxic / ((clean + 1) * class_ratio), axis=1)
    return np.log(np.where(ratios >= _MIN_RATIO, ratios, 1))
