"""Fuzzy matching that intersects a lexicon trie with the Levenshtein automata of a batch of words.

Each word's automaton has one bitmask per edit count: bit `i` is set if the current trie prefix is
within that many edits of the word's first `i` characters. Trie traversal is vectorized across all
words, and a word is pruned from a branch as soon as its automaton has no active states.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taplake.llm.texts import Texts, lengths_to_bounds

MAX_EDITS = 2
MAX_TERM_LENGTH = 28

# Safe truncation length: no term is within `MAX_EDITS` of a word this long, and no stem needs more characters.
_COMPARED_CHARACTERS = MAX_TERM_LENGTH + MAX_EDITS + 1


@dataclass(frozen=True)
class Term:
    """A lowercase word, or a stem that matches any word with that exact prefix."""

    text: str
    is_stem: bool = False

    @property
    def allowed_edits(self) -> int:
        """Maximum edit distance: 0 for stems and short terms, 1 for 4-7 characters and 2 for 8 or more."""
        return 0 if self.is_stem else min(len(self.text) // 4, MAX_EDITS)


@dataclass(frozen=True)
class Matches:
    """Parallel arrays holding the word index, term index and edit distance of each match."""

    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    most_edits: int = 0


class Lexicon:
    """Matches words against terms, exactly or with insertions, deletions and substitutions."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = tuple(terms)
        self._letters = sorted({letter for term in terms for letter in term.text})
        self._root = _Node()
        for term_id, term in enumerate(terms):
            if not 0 < len(term.text) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"A term must have from 1 to {MAX_TERM_LENGTH} characters: {term.text!r}"
                )
            node = self._root
            for letter in term.text:
                node = node.children.setdefault(letter, _Node())
                node.most_edits = max(node.most_edits, term.allowed_edits)
            node.terms.append(term_id)

    def match(self, words: pa.Array) -> Matches:
        """Return all (word, term) pairs within the term's allowed edit distance. `words` must be lowercase."""
        lengths, position_masks = self._letter_places(words)
        accept_masks = (1 << lengths).astype(np.uint32)
        valid_masks = accept_masks | (accept_masks - 1)
        initial_states = (
            (np.uint32(2) << np.arange(MAX_EDITS + 1, dtype=np.uint32)[:, None]) - 1
        ) & valid_masks
        matches = [np.empty((3, 0), np.int64)]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active_ids, states = stack.pop()
            for term_id in node.terms:
                term = self.terms[term_id]
                accepts = (
                    states[: term.allowed_edits + 1]
                    & (valid_masks if term.is_stem else accept_masks)[active_ids]
                ) != 0
                hits = np.flatnonzero(accepts[-1])
                matches.append(
                    np.stack(
                        [
                            active_ids[hits],
                            np.full(len(hits), term_id),
                            accepts[:, hits].argmax(axis=0),
                        ]
                    )
                )
            active_valid_masks = valid_masks[active_ids]
            for letter, child in node.children.items():
                next_states = (
                    _advance_automata(
                        states[: child.most_edits + 1],
                        position_masks[letter][active_ids],
                    )
                    & active_valid_masks
                )
                if len(still_active := np.flatnonzero(next_states[-1] != 0)):
                    stack.append(
                        (
                            child,
                            active_ids[still_active],
                            next_states.take(still_active, axis=1),
                        )
                    )
        return Matches(*np.hstack(matches))

    def _letter_places(
        self, words: pa.Array
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the word lengths and, for each letter in the lexicon, a bitmask of its positions in each word."""
        words = pc.utf8_slice_codeunits(words, 0, _COMPARED_CHARACTERS)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            Texts.of(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        # Characters outside the lexicon's alphabet map to the last row of masks, which is never read.
        row_lookup = np.full(
            max(map(ord, self._letters), default=0) + 2, len(self._letters)
        )
        row_lookup[list(map(ord, self._letters))] = np.arange(len(self._letters))
        mask_rows = row_lookup.take(code_points, mode="clip")
        word_offsets = lengths_to_bounds(lengths)
        masks = np.zeros((len(self._letters) + 1, len(words)), np.uint32)
        for position in range(lengths.max(initial=0)):
            word_ids = np.flatnonzero(lengths > position)
            masks[mask_rows[word_offsets[word_ids] + position], word_ids] |= np.uint32(
                1 << position
            )
        return lengths, dict(zip(self._letters, masks))


def _advance_automata(states: np.ndarray, position_masks: np.ndarray) -> np.ndarray:
    """Advance the automata by one letter, given a bitmask of that letter's positions in each word."""
    next_states = (states & position_masks) << 1
    for edits in range(1, len(states)):
        next_states[edits] |= states[edits - 1] | (
            (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states
