"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting for a single batch of rows.

A *trigger* is a fixed-width string whose minimum rolling hash is at its first or last position.
A *phrase* extends from just after the start of one trigger to the end of the next. No phrase suffix
that contains the entire closing trigger can be a proper prefix of another. Corpus suffixes can
therefore be sorted by their phrase suffixes, with ties broken by the parse that follows.

The distance between triggers is bounded, so the first `window` bytes of every suffix reach the end
of its phrase. A phrase's *context* is the phrase plus the following bytes that those windows cover.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from taplake.llm.texts import (
    Texts,
    lengths_to_bounds,
    segment_indices,
    concat_ranges,
    mix64,
)

_HASHED_BYTES = 8

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Phrases:
    """The phrases of a batch, each with its text index and the batch offsets of its context and trigger."""

    text: np.ndarray
    start: np.ndarray
    trigger: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class SuffixOrder:
    """Sorted suffixes as (context, offset), with a flag for those whose first window equals the previous suffix's."""

    context: np.ndarray
    offset: np.ndarray
    same_window: np.ndarray


def trigger_width(window: int) -> int:
    """Return the largest trigger width that guarantees a trigger in every string of `window` bytes.

    In a string of 2 * width - 9 bytes, a trigger always fits on one side of the minimum hash.
    """
    if window < 2 * _HASHED_BYTES:
        raise ValueError(f"Repeats must be at least {2 * _HASHED_BYTES} bytes long.")
    return (window + _HASHED_BYTES + 1) // 2


def parse_phrases(texts: Texts, window: int) -> Phrases:
    """Parse the texts into phrases, keeping those in which at least one full window starts."""
    width = trigger_width(window)
    hashes = ((_sliding_uint64(texts.data) * _GOLDEN_RATIO_64) >> 32).astype(np.uint32)
    last_offset = width - _HASHED_BYTES
    min_hashes = _sliding_minimum(hashes, last_offset + 1)
    triggers = np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes) | (hashes[last_offset:] == min_hashes)
    )

    text_ids = segment_indices(texts.offsets, triggers)
    within_text = triggers + width <= texts.offsets[text_ids + 1]
    text_ids = text_ids[within_text]
    triggers = triggers[within_text]
    starts = np.maximum(
        np.concatenate([[0], triggers + 1])[:-1], texts.offsets[text_ids]
    )
    ends = np.minimum(triggers + window, texts.offsets[text_ids + 1])
    has_full_window = ends - starts >= window
    return Phrases(
        text_ids[has_full_window],
        starts[has_full_window],
        triggers[has_full_window],
        ends[has_full_window],
    )


def fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    """Compute 64-bit hashes of byte ranges that are 8 to `max_length` bytes long."""
    chunks = _sliding_uint64(data)
    last_chunk_starts = ends - _HASHED_BYTES
    state = mix64((ends - starts).astype(np.uint64))
    for offset in range(0, max_length, _HASHED_BYTES):
        state = mix64(state ^ chunks[np.minimum(starts + offset, last_chunk_starts)])
    return state.view(np.int64)


def sort_suffixes(
    contexts: Texts, trigger_offsets: np.ndarray, window: int
) -> SuffixOrder:
    """Sort the suffixes that start in the phrases of `contexts`, given each trigger's byte offset in its context."""
    width = trigger_width(window)
    starts = contexts.offsets[:-1]
    sizes = np.diff(contexts.offsets)
    phrase_sizes = trigger_offsets + width

    # Deduplicate the phrases into a dictionary, whose suffix array ranks the phrase suffixes.
    unique_indices, phrase_ids = _rank(
        to_padded_matrix(contexts.data, starts, phrase_sizes, window)
    )
    suffix_counts = trigger_offsets[unique_indices] + 1
    suffix_starts = concat_ranges(starts[unique_indices], suffix_counts)
    suffix_sizes = (
        np.repeat((starts + phrase_sizes)[unique_indices], suffix_counts)
        - suffix_starts
    )
    _, dictionary_ranks = _rank(
        to_padded_matrix(contexts.data, suffix_starts, suffix_sizes, window)
    )

    # Rank the parse suffix after each phrase by its raw bytes, truncated to what a window can cover.
    trailing_bytes = to_padded_matrix(
        contexts.data, starts + phrase_sizes, sizes - phrase_sizes, window - width
    )
    _, parse_ranks = _rank(trailing_bytes)

    window_counts = sizes - window + 1
    context_ids = np.repeat(np.arange(len(sizes)), window_counts)
    offsets = concat_ranges(np.zeros_like(sizes), window_counts)
    ranks = dictionary_ranks[
        lengths_to_bounds(suffix_counts)[phrase_ids[context_ids]] + offsets
    ]
    order = np.argsort(ranks * len(sizes) + parse_ranks[context_ids])
    context_ids = context_ids[order]
    offsets = offsets[order]
    ranks = ranks[order]

    ties = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1
    lcp_lengths = common_prefix_lengths(
        trailing_bytes[context_ids[ties]], trailing_bytes[context_ids[ties - 1]]
    )
    same_window = np.zeros(len(order), bool)
    same_window[ties] = (
        phrase_sizes[context_ids[ties]] - offsets[ties] + lcp_lengths >= window
    )
    return SuffixOrder(context_ids, offsets, same_window)


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return the byte ranges as the rows of a zero-padded matrix."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width) < sizes[:, None]
    return rows


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of corresponding rows."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(
        max(len(data) - _HASHED_BYTES + 1, 0), "<u8", data, strides=(1,)
    ).copy()


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _rank(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct rows in ascending value order, and the dense rank of every row."""
    _, unique_indices, ranks = np.unique(
        rows.view(f"S{rows.shape[1]}").ravel(), return_index=True, return_inverse=True
    )
    return unique_indices, ranks
