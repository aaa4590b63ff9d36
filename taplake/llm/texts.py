"""Text batches stored as flat byte arrays, for vectorized processing without a Python object per word."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, object]

WHITE_SPACE = b" \t\n\v\f\r"

# Tasks allocate several arrays with one element per text byte, so text is processed in slices to bound memory use.
_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Runs:
    """Ordered byte ranges within a batch. The runs of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that each run belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of several texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def runs(self, mask: np.ndarray) -> Runs:
        """Return the maximal runs of bytes where `mask` is true, split at text boundaries."""
        is_first, is_last = mask.copy(), mask.copy()
        is_first[1:] &= ~mask[:-1]
        is_last[:-1] &= ~mask[1:]
        boundaries = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        is_first[boundaries], is_last[boundaries - 1] = (
            mask[boundaries],
            mask[boundaries - 1],
        )
        starts = np.flatnonzero(is_first)
        return Runs(
            starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, self.offsets)
        )

    def vocabulary(self, runs: Runs) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode `runs`, returning the distinct byte strings and each run's index into them."""
        if not len(runs.starts):
            return pa.array([], pa.large_binary()), np.empty(0, np.int32)
        run_offsets = np.column_stack([runs.starts, runs.ends]).ravel()
        buffers = [None, pa.py_buffer(run_offsets), pa.py_buffer(self.data)]
        runs_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(run_offsets) - 1, buffers
        )
        encoded = runs_and_gaps.take(
            np.arange(0, len(run_offsets), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for `members`."""
    return np.isin(np.arange(256), list(members))


def segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, where `bounds` delimits the segments."""
    return np.searchsorted(bounds, positions, side="right") - 1


def count_per_segment(bounds: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each segment delimited by `bounds`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    slice_col: str | None = None,
    slice_bytes: int = _SLICE_BYTES,
    slice_rows: int | None = None,
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch and return a DataFrame with the schema `schema_ddl`.

    If `slice_col` names a string or binary column, batches are first split on row boundaries into
    slices holding about `slice_bytes` of it. Otherwise they are limited to `slice_rows` rows, if set.
    """
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = (
                _slice_starts(batch[slice_col], slice_bytes)
                if slice_col
                else range(0, len(batch), slice_rows or len(batch))
            )
            for start, end in pairwise([*starts, len(batch)]):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, end - start)), schema
                )

    return df.mapInArrow(process_partition, schema_ddl)


def measure_text(
    text: Column,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `text` in an Arrow UDF that returns a `schema_ddl` struct. Only the text leaves the JVM."""
    schema = arrow_schema(schema_ddl)

    @F.arrow_udf(schema_ddl)
    def measure(texts: pa.Array) -> pa.Array:
        slices = (
            texts[start:end]
            for start, end in pairwise([*_slice_starts(texts, slice_bytes), len(texts)])
        )
        results = [
            pa.RecordBatch.from_pydict(func(text_slice), schema).to_struct_array()
            for text_slice in slices
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    return measure(text.cast("string"))


def _slice_starts(texts: pa.Array, slice_bytes: int) -> np.ndarray:
    """Return the index of the first row of each slice."""
    return np.unique(Texts.of(texts).offsets[:-1] // slice_bytes, return_index=True)[1]
