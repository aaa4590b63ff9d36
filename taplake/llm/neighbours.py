"""Nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each vector is split into two subvectors that are quantised separately, and the pair of centroids
identifies its cell. A query uses a heap to probe cells in order of summed subvector distance until
it has enough candidates, which are then reranked by exact distance. Entries are partitioned into
blocks of adjacent cells. Each query is shuffled only to the blocks it probes, and large cells are
split across several blocks to limit skew.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.llm.tables import hash_sample, deduplicate_by_key
from taplake.llm.texts import (
    Columns,
    arrow_schema,
    lengths_to_bounds,
    map_batches,
    concat_ranges,
    mix64,
)
from taplake.operators.sizes import get_target_parallelism
from taplake.storage.workspace import materialize

_MAX_CENTROIDS = 512
_ENTRIES_PER_CELL = 16
_KMEANS_ITERATIONS = 12

# A query may probe most cells, so limit how many queries a task plans at a time.
_QUERIES_PER_SLICE = 64

_PROBE_SCHEMA = "block long, query_id long, embedding array<double>, cells array<int>, passed array<long>"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, passed long"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second subvectors."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_dists, second_dists = self._distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def nearest_cells(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, ordered by the summed squared distance from the subvectors to the cell's centroids."""
        distances = [half[0] for half in self._distances(vector[None])]
        first_ids, second_ids = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        first_dists, second_dists = (np.sort(half).tolist() for half in distances)
        heap = [(first_dists[0] + second_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield first_ids[row] * len(second_ids) + second_ids[column]
            if column == 0 and row + 1 < len(first_ids):
                heapq.heappush(
                    heap, (first_dists[row + 1] + second_dists[0], row + 1, 0)
                )
            if column + 1 < len(second_ids):
                heapq.heappush(
                    heap, (first_dists[row] + second_dists[column + 1], row, column + 1)
                )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(
                _squared_distances,
                np.array_split(vectors, 2, axis=1),
                (self.first, self.second),
            )
        )


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors as `entries` (`vec_id`, `embedding`, `cell`), with entry counts per cell."""

    entries: DataFrame
    dimensions: int
    codebooks: Codebooks
    cell_sizes: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int,
        candidates: int | None = None,
        block_entries: int = 10_000,
        block_queries: int = 2_000,
    ) -> DataFrame:
        """Search for the `k` nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

        Returns `query_id`, `rank` (1-based), `vec_id`, `score` (double-precision Euclidean distance)
        and `passed`, the number of entries in the cells probed before the neighbour's cell. Ties are
        broken by smallest id. At least `candidates` entries are reranked, and always enough to return
        `k`. The default reranks all entries, giving an exact search. Queries that would be invalid
        as index entries produce no rows.
        """
        queries = materialize(
            _filter_valid_vectors(queries).filter(
                F.size("embedding") == self.dimensions
            )
        )
        spark = queries.sparkSession
        n_entries = int(self.cell_sizes.sum())
        n_queries = queries.count()
        min_candidates = max(k + 1, n_entries if candidates is None else candidates)
        entries_per_core = n_entries // spark.sparkContext.defaultParallelism + 1
        layout = _BlockLayout(
            lengths_to_bounds(self.cell_sizes), min(block_entries, entries_per_core)
        )
        n_partitions = min(
            n_queries // _QUERIES_PER_SLICE + 1, get_target_parallelism(spark)
        )
        plan = partial(_plan_probes, self.codebooks, layout, min_candidates)
        probes = map_batches(
            queries.repartition(n_partitions, "vec_id"),
            plan,
            _PROBE_SCHEMA,
            slice_rows=_QUERIES_PER_SLICE,
        )
        blocks = map_batches(
            self.entries, layout.place, f"block long, {_entry_schema(self.entries)}"
        )

        n_salts = max(1, math.ceil(n_queries / block_queries))
        probes = probes.withColumn(
            "turn", F.pmod(F.xxhash64("query_id"), F.lit(n_salts)).cast("int")
        )
        blocks = blocks.withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        schema = arrow_schema(_NEIGHBOUR_SCHEMA)

        def rerank_block(block_probes: pa.Table, entries: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(list(_rerank(block_probes, entries, k)), schema)

        neighbours = (
            probes.groupBy("block", "turn")
            .cogroup(blocks.groupBy("block", "turn"))
            .applyInArrow(rerank_block, _NEIGHBOUR_SCHEMA)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "passed"
        ).filter(F.col("rank") <= k)

    def candidates_for_recall(
        self, recall: float, k: int, n_sample_queries: int = 200
    ) -> int:
        """Estimate the number of candidates needed to reach the target recall@k.

        Runs an exact search on a hash-based sample of `n_sample_queries` index entries.
        """
        sample_queries = hash_sample(self.entries, "vec_id", n_sample_queries, seed=1)
        n_scanned = (
            self.search(sample_queries, k)
            .select(F.percentile("passed", recall))
            .first()[0]
        )
        return math.ceil(n_scanned or 0) + 1


def build_index(vectors: DataFrame, sample_rows: int = 20_000) -> MultiIndex:
    """Index the valid rows of `vectors` (`vec_id`, `embedding`), training centroids on at most `sample_rows`.

    Drops vectors that are null, all zero, contain a null or non-finite component, or do not have
    the most common dimensionality. Rows with a null id are dropped, and duplicate ids keep their
    greatest vector. Empty input produces an index that returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    most_common = (
        valid_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions, n_rows = most_common or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimensions)

    sample = hash_sample(valid_vectors, "vec_id", sample_rows).toArrow()
    n_centroids = min(_MAX_CENTROIDS, math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1)
    points = _to_matrix(sample) if n_rows else np.zeros((1, dimensions))
    codebooks = Codebooks(
        *(
            _kmeans(subvectors, n_centroids)
            for subvectors in np.array_split(points, 2, axis=1)
        )
    )

    def quantise(batch: pa.RecordBatch) -> Columns:
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "cell": codebooks.cells(_to_matrix(batch)),
        }

    entries = materialize(
        map_batches(valid_vectors, quantise, _entry_schema(valid_vectors))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, dimensions, codebooks, cell_sizes)


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.select(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


@dataclass(frozen=True)
class _BlockLayout:
    """A range partitioning of the entries into blocks, logically ordered by cell."""

    cell_bounds: np.ndarray
    block_entries: int

    def place(self, entries: pa.RecordBatch) -> Columns:
        """Add each entry's block id, using a hash of `vec_id` as its position within the cell."""
        cells = entries["cell"].to_numpy()
        id_hashes = (mix64(entries["vec_id"].to_numpy().view(np.uint64)) >> 1).view(
            np.int64
        )
        positions = (
            self.cell_bounds[cells] + id_hashes % np.diff(self.cell_bounds)[cells]
        )
        return {
            "block": positions // self.block_entries,
            **{name: entries[name] for name in entries.schema.names},
        }

    def blocks(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Return (block id, indices into `cells`) for each block that overlaps the given non-empty cells."""
        first_blocks = self.cell_bounds[cells] // self.block_entries
        block_counts = (
            (self.cell_bounds[cells + 1] - 1) // self.block_entries - first_blocks + 1
        )
        blocks = concat_ranges(first_blocks, block_counts)
        indices = np.repeat(np.arange(len(cells)), block_counts)
        order = np.argsort(blocks)
        unique_blocks, starts = np.unique(blocks[order], return_index=True)
        return zip(unique_blocks.tolist(), np.split(indices[order], starts[1:]))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vectors = vectors.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_key(
        valid_vectors.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


def _entry_schema(vectors: DataFrame) -> str:
    return f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, cell int"


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(batch)["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(batch), -1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _kmeans(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit k-means centroids, initialised from distinct points so a duplicated vector seeds at most one."""
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :max_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids


def _plan_probes(
    codebooks: Codebooks, layout: _BlockLayout, wanted: int, queries: pa.RecordBatch
) -> Columns:
    """Return one row per query and block, with the cells to probe and the number of entries scanned before each."""
    cell_sizes = np.diff(layout.cell_bounds).tolist()
    probes = {
        name: [] for name in ("block", "query_id", "embedding", "cells", "passed")
    }
    for query_id, vector in zip(queries["vec_id"].to_pylist(), _to_matrix(queries)):
        cells, n_scanned = [], [0]
        for cell in filter(cell_sizes.__getitem__, codebooks.nearest_cells(vector)):
            cells.append(cell)
            n_scanned.append(n_scanned[-1] + cell_sizes[cell])
            if n_scanned[-1] >= wanted:
                break
        cells = np.array(cells, np.int32)
        n_scanned = np.array(n_scanned)
        for block, indices in layout.blocks(cells):
            for column, value in zip(
                probes.values(),
                (block, query_id, vector, cells[indices], n_scanned[indices]),
            ):
                column.append(value)
    return probes


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> Iterator[dict]:
    """Yield each query's `k` nearest entries from the cells it probes in this block."""
    if not len(probes) or not len(entries):
        return
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries)
    plans = zip(
        probes["query_id"].to_pylist(),
        _to_matrix(probes),
        probes["cells"],
        probes["passed"],
    )
    for query_id, vector, probed_cells, n_scanned in plans:
        starts, ends = (
            cells.searchsorted(probed_cells.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows = concat_ranges(starts, ends - starts)
        n_scanned = np.repeat(n_scanned.values.to_numpy(), ends - starts)
        rows, n_scanned = rows[ids[rows] != query_id], n_scanned[ids[rows] != query_id]
        differences = vectors[rows]
        differences -= vector
        scores = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        shortlist = (
            np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
            if len(rows) > k
            else np.arange(len(rows))
        )
        for idx in shortlist[np.lexsort((ids[rows[shortlist]], scores[shortlist]))[:k]]:
            yield {
                "query_id": query_id,
                "vec_id": ids[rows[idx]],
                "score": scores[idx],
                "passed": n_scanned[idx],
            }
