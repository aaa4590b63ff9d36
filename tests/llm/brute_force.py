"""Brute-force reference implementations of the corpus operators. Texts are passed as {id: text}."""

import os
import re
from collections import defaultdict
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer

from tests.support import find_connected_components

Corpus = dict[int, str | None]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", ascii_lower(text))


def token_ids(texts: Corpus, tokenizer_file: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similarity_groups(
    texts: Corpus, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Group texts by all-pairs Jaccard similarity and return (ID, shingle count, lowest ID in group) for each."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if (overlap := len(left_set & right_set))
        and 100 * overlap
        >= threshold_percent * (len(left_set) + len(right_set) - overlap)
    ]
    labels = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def repeated_spans(texts: Corpus, window: int) -> dict[int, list[tuple[int, int]]]:
    """Return each document's maximal byte ranges covered by previously seen windows."""
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                doc_spans = spans.setdefault(doc_id, [])
                doc_spans.append(
                    (
                        (
                            doc_spans.pop()[0]
                            if doc_spans and doc_spans[-1][1] >= start
                            else start
                        ),
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def contamination(
    texts: Corpus, benchmark_items: list[tuple], ngram_size: int
) -> list[tuple]:
    """Return (ID, word count, matched word positions, matched item IDs as strings) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id in sorted(texts):
        words = plain_words(texts[doc_id])
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (
                    window := tuple(words[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_ngram[window])
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def nearest(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    """Return (query ID, rank, vector ID, distance) for each query's exact `k` nearest neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(np.float64)
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id], axis=1)
        top_k = [
            row for row in np.lexsort((ids, distances))[: k + 1] if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, int(ids[row]), float(distances[row]))
            for rank, row in enumerate(top_k, start=1)
        ]
    return results


def get_sequence_lengths(segments: list[dict]) -> list[int]:
    """Return the token count of each sequence, asserting that its segments have no gaps or overlaps."""
    lengths = []
    sorted_segments = sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    )
    for _, sequence_segments in groupby(
        sorted_segments, key=lambda segment: segment["sequence_id"]
    ):
        lengths.append(0)
        for segment in sequence_segments:
            assert segment["offset"] == lengths[-1]
            lengths[-1] += segment["length"]
    return lengths
