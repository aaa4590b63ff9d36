"""Exact comparison of the shingle sets of two blocks within a single task.

A *tile* has one row per set: `doc_id`, `shingles` (sorted hashes as bytes), `signatures` and
`block`, which equals the tile's `low` or `high` block. The two blocks may be the same.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from taplake.llm.partenum import PartEnum
from taplake.llm.texts import lengths_to_bounds, concat_ranges

LINK_SCHEMA = "left_id long, right_id long, similarity double"

_INITIAL_STEP = 16


def decode_shingle_sets(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Decode the binary `shingles` column into one array of hashes per row."""
    return [
        np.frombuffer(encoded, np.uint64) for encoded in batch["shingles"].to_pylist()
    ]


def find_verified_links(
    tile: pa.Table, scheme: PartEnum, only_spanning: bool
) -> Iterator[dict]:
    """Yield the similar pairs between the tile's blocks. With `only_spanning`, yield only a spanning forest."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    block = tile["block"].to_numpy()
    shingles = _OverlapCounter(decode_shingle_sets(tile))
    signatures = _OverlapCounter(
        [doc_signatures.values.to_numpy() for doc_signatures in tile["signatures"]]
    )
    sizes = shingles.sizes
    shared_sizes = shingles.shared_sizes
    component = np.arange(len(ids))
    is_eligible = block == tile["high"][0].as_py()
    for probe in np.flatnonzero(block == tile["low"][0].as_py()):
        is_eligible[probe] = False
        may_be_similar = scheme.are_similar(
            np.minimum(shared_sizes[probe], shared_sizes), sizes[probe], sizes
        )
        pending = np.flatnonzero(is_eligible & may_be_similar)
        step = _INITIAL_STEP
        # Start with small steps: one link to a connected component lets us skip its remaining members.
        while len(pending := pending[component[pending] != component[probe]]):
            candidates = pending[:step]
            pending = pending[step:]
            step = step * 4
            candidates = candidates[signatures.between(probe, candidates) > 0]
            overlaps = shingles.between(probe, candidates)
            is_similar = scheme.are_similar(overlaps, sizes[probe], sizes[candidates])
            for candidate, overlap in zip(candidates[is_similar], overlaps[is_similar]):
                if component[candidate] != component[probe]:
                    left_id, right_id = sorted((ids[probe], ids[candidate]))
                    yield dict(
                        left_id=left_id,
                        right_id=right_id,
                        similarity=overlap
                        / (sizes[probe] + sizes[candidate] - overlap),
                    )
                    if only_spanning:
                        component[component == component[candidate]] = component[probe]


class _OverlapCounter:
    """Computes intersection sizes between a probe set and candidate sets from the same tile."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        _, element_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = frequencies[element_ids] > 1
        self.shared_sizes = np.add.reduceat(
            is_shared, lengths_to_bounds(self.sizes)[:-1]
        )
        self._elements, self._bounds = element_ids[is_shared], lengths_to_bounds(
            self.shared_sizes
        )
        self._marks = np.zeros(len(frequencies), bool)

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_elements = self._elements[self._bounds[probe] : self._bounds[probe + 1]]
        lengths = self.shared_sizes[candidates]
        self._marks[probe_elements] = True
        cum_matches = lengths_to_bounds(
            self._marks[
                self._elements[concat_ranges(self._bounds[candidates], lengths)]
            ]
        )
        self._marks[probe_elements] = False
        return np.diff(cum_matches[lengths_to_bounds(lengths)])
