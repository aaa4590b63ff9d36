"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets have a bounded Hamming distance (the number of shingles in only one of the sets). The
shingle hash space is split into partitions, and each partition into a few parts. A signature is the
hash of a set's projection onto a subset of one partition's parts. All subsets that omit
`skipped_parts` parts are enumerated, so two sets with at most that many differences in a partition
share a signature. The number of partitions depends on the size band of the smaller set.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from taplake.llm.texts import WHITE_SPACE, Texts, byte_class, mix64

_IS_WORD_BYTE = ~byte_class(WHITE_SPACE)


def shingle_sets(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit word shingle hashes of each text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words produces one shingle, and a text with no words produces none.
    """
    runs = texts.runs(_IS_WORD_BYTE[texts.data])
    vocabulary, word_ids = texts.vocabulary(runs)
    lowercased = map(bytes.lower, vocabulary.to_numpy(zero_copy_only=False))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, lowercased), np.uint64)[word_ids]
    ngram_hashes = [word_hashes]
    for step in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[step:])

    sets = []
    for start, end in pairwise(runs.bounds):
        length = min(max(end - start, 1), shingle_words)
        shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        sets.append(np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1])))
    return sets


@dataclass(frozen=True)
class Signatures:
    """A set's signatures in one size band, with a row per partition and a column per subset of its parts."""

    values: np.ndarray
    projected_sizes: np.ndarray
    most_differences: int


class PartEnum:
    """A signature scheme in which sets with a Jaccard similarity of at least `percent` always share a signature."""

    def __init__(self, percent: int, n_parts: int = 3, skipped_parts: int = 1):
        if not 0 < percent <= 100 or not 0 <= skipped_parts < n_parts:
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and a signature must keep some part."
            )
        self.percent, self._parts = percent, n_parts
        subsets = list(combinations(range(n_parts), n_parts - skipped_parts))
        self._subsets = np.array(
            [[part in subset for subset in subsets] for part in range(n_parts)],
            np.uint64,
        )
        # Maximum number of a partition's signatures that 0, 1, ... differences can change.
        self._spoiled = [
            len(subsets) - comb(n_parts - n, skipped_parts - n)
            for n in range(skipped_parts + 1)
        ]

    def are_similar(
        self, intersection_sizes: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its set sizes and intersection size."""
        return 100 * intersection_sizes >= self.percent * (
            size + other_sizes - intersection_sizes
        )

    def signatures(self, shingles: np.ndarray) -> list[Signatures]:
        """Compute a set's signatures for its own size band and the bands of smaller sets it could match.

        Bands in which only identical sets can match are skipped, since exact duplicates need no join.
        """
        size, bands, band_max_size = len(shingles), [], 0
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(shingles))]
        )
        while band_max_size < size:
            band_max_size += band_max_size // 2 + 1
            max_distance = self._most_differences(min(size, band_max_size))
            if max_distance and 100 * band_max_size >= self.percent * size:
                bands.append(
                    Signatures(
                        *self._project(shingles, prefix_sums, band_max_size),
                        max_distance
                    )
                )
        return bands

    def necessary(
        self, band: Signatures, frequencies: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the prefix filter mask: the shortest signature prefix the allowed differences cannot fully change.

        Signatures are sorted by ascending frequency, then descending shingle count. This ordering is
        global, so the first signature that two similar sets share is in both prefixes.
        """
        sort_keys = (
            band.values,
            -band.projected_sizes,
            np.broadcast_to(frequencies, band.values.shape),
        )
        ranks = np.empty(band.values.size, np.int64)
        ranks[np.lexsort([key.ravel() for key in sort_keys])] = np.arange(len(ranks))
        ranks = ranks.reshape(band.values.shape)
        cutoff_ranks = np.sort(ranks, axis=1)[:, self._spoiled].ravel()
        return (
            ranks
            <= np.partition(cutoff_ranks, band.most_differences)[band.most_differences]
        )

    def _most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _project(
        self, shingles: np.ndarray, prefix_sums: np.ndarray, band_max_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures and their shingle counts for the size band ending at `band_max_size`."""
        total_parts = (self._most_differences(band_max_size) + 1) * self._parts
        lower_bounds = np.arange(total_parts, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // total_parts
        )
        offsets = np.append(shingles.searchsorted(lower_bounds), len(shingles))
        sums = (prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]).reshape(
            -1, self._parts
        ) @ self._subsets
        sizes = (offsets[1:] - offsets[:-1]).reshape(
            -1, self._parts
        ) @ self._subsets.view(np.int64)
        projection_ids = np.arange(sums.size, dtype=np.uint64).reshape(
            sums.shape
        ) + np.uint64(band_max_size << 32)
        return (sums + projection_ids).view(np.int64), sizes
