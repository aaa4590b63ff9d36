"""Batch tokenization with a per-task cache that avoids re-encoding repeated words."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from taplake.llm.texts import Runs, Texts, lengths_to_bounds, byte_class, concat_ranges

_IS_LETTER = byte_class(ascii_letters.encode())

# Control characters, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_BEGIN_WHITE_SPACE = byte_class(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")

# Exercises every split rule in `_pretokenize`.
_PROBE_TEXT = "It's one, two.Three  four \nFive...\n\nsix 7,8 (é) 'll  end. "

_WORDS_PER_CALL = 10_000


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Encodes texts to token ids using a `tokenizers` file, without adding special tokens.

    The file is read once and serialized with the tasks. Most tokenizers never merge across the
    start of a word, so texts are split there and the ids of up to `most_remembered` words are cached.
    If splitting changes the tokenization of a probe text, texts are encoded whole instead.
    """

    def __init__(self, path: str, most_remembered: int = 1_500_000):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._most_remembered = most_remembered
        self._forget()

    def count(self, texts: Texts) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices, bounds = self._look_up(texts)
        return np.diff(lengths_to_bounds(self._lengths[cache_indices])[bounds])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        cache_indices, bounds = self._look_up(texts)
        lengths = self._lengths[cache_indices]
        return (
            self._ids[
                concat_ranges(lengths_to_bounds(self._lengths)[cache_indices], lengths)
            ],
            lengths_to_bounds(lengths)[bounds],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts_are_safe(self) -> bool:
        probe = Texts.of(pa.array([_PROBE_TEXT]))
        words, word_indices = probe.vocabulary(_pretokenize(probe))
        return (
            list(chain(*self._tokenize(words.take(word_indices))))
            == self._tokenize(pa.array([_PROBE_TEXT.encode()]))[0]
        )

    def _tokenize(self, words: pa.Array) -> list[list[int]]:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._lengths, self._ids = np.empty(0, np.int32), np.empty(0, np.uint32)

    def _remember(self, words: pa.Array) -> None:
        lengths, ids = [self._lengths], [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoded = self._tokenize(words.slice(start, _WORDS_PER_CALL))
            lengths.append(np.fromiter(map(len, encoded), np.int32))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        self._known = pa.concat_arrays([self._known, words])
        self._lengths, self._ids = np.concatenate(lengths), np.concatenate(ids)

    def _look_up(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and the offsets that delimit each text, caching any new words."""
        if max(len(self._known), self._known.nbytes // 32) > self._most_remembered:
            self._forget()
        runs = (
            _pretokenize(texts)
            if self._cuts_are_safe
            else texts.runs(np.ones(len(texts.data), bool))
        )
        words, word_indices = texts.vocabulary(runs)
        matches = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._remember(words.take(cache_misses))
        return cache_indices[word_indices], runs.bounds


def _pretokenize(texts: Texts) -> Runs:
    """Split texts before the space or newline that precedes a word, and between a letter and a comma or period."""
    data, offsets = texts.data, texts.offsets
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_positions = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_boundary[whitespace_positions] = ~_MAY_BEGIN_WHITE_SPACE[
        data[whitespace_positions + 1]
    ]
    is_boundary[offsets - 1] = False
    punctuation_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_positions] = _IS_LETTER[data[punctuation_positions - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Runs(boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets))
