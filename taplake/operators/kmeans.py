"""Deterministic spherical k-means.

Spark's built-in k-means samples its initial centres per partition, so its result depends on the
partitioning. Here initialisation follows k-means|| (Bahmani et al., 2012) with hash-based sampling,
and positions are summed as exact decimals, so the result is independent of the partitioning.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from taplake.functions.sphere import AXES, arc_metres, position
from taplake.storage.workspace import materialize

_SAMPLING_ROUNDS = 3
_SAMPLES_PER_CLUSTER = 4
_SEEDING_TRIALS = 8
_SEEDING_ITERATIONS = 30


def spherical_kmeans(
    points: DataFrame, k: int, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Add `cluster`, its `centre` position and `distance_m` to points with `latitude` and `longitude`.

    Produces `k` non-empty clusters, or one per distinct position if there are fewer. Every point is
    assigned to its nearest centre. Iteration stops when moving the centres to their cluster means
    would reduce the sum of squared distances by no more than the fraction `tolerance`.
    """
    points = points.withColumn("position", _canonical_position())
    locations = materialize(
        points.groupBy("position").agg(F.count("*").alias("weight"))
    )
    centres = _seed_centres(locations, k, seed)
    while len(centres):
        summaries = _summarise_clusters(locations, centres)
        centres = centres[[summary.cluster for summary in summaries]]
        if len(centres) < k and (
            new_centres := _farthest_positions(locations, centres, k - len(centres))
        ):
            centres = np.vstack([centres, new_centres])
            continue
        means = np.array(
            [
                _mean_direction(summary, centre)
                for summary, centre in zip(summaries, centres)
            ]
        )
        resultant_lengths = np.linalg.norm(
            [summary.total for summary in summaries], axis=1
        )
        cost_reduction = resultant_lengths @ ((means - centres) ** 2).sum(axis=1)
        if cost_reduction <= tolerance * sum(summary.cost for summary in summaries):
            break
        centres = means
    return (
        _assign_clusters(points, centres)
        .withColumn("distance_m", arc_metres(F.col("cost")))
        .drop("position", "cost")
    )


def _canonical_position() -> Column:
    """Return the position, with longitude normalised at the poles and on the antimeridian."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return position(
        latitude,
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude),
    )


def _exact_sum() -> Column:
    """Sum the weighted positions as decimals, so the result does not depend on row order."""
    weighted = (F.col("position")[axis] * F.col("weight") for axis in AXES)
    return F.array(
        *(F.sum(value.cast("decimal(32,18)")).cast("double") for value in weighted)
    )


def _assign_clusters(locations: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest `centre`, its index `cluster` and the squared distance `cost`."""

    # A vectorised operation per batch is much faster than a lambda over the centres, which Spark would interpret.
    @F.pandas_udf("cluster int, cost double, x double, y double, z double")
    def find_nearest_centre(positions: pd.DataFrame) -> pd.DataFrame:
        costs = ((positions.to_numpy()[:, np.newaxis] - centres) ** 2).sum(axis=2)
        cluster = costs.argmin(axis=1)
        return pd.DataFrame(centres[cluster], columns=AXES).assign(
            cluster=cluster, cost=costs.min(axis=1)
        )

    centre = F.struct(*(f"nearest.{axis}" for axis in AXES)).alias("centre")
    assigned = locations.withColumn("nearest", find_nearest_centre("position"))
    return assigned.select(
        *locations.columns, "nearest.cluster", "nearest.cost", centre
    )


def _summarise_clusters(locations: DataFrame, centres: np.ndarray) -> list[Row]:
    """Collect one summary row per non-empty cluster, ordered by cluster index."""
    summaries = (
        _assign_clusters(locations, centres)
        .groupBy("cluster")
        .agg(
            _exact_sum().alias("total"),
            F.sum(F.col("cost") * F.col("weight")).alias("cost"),
            F.when(
                F.count("*") == 1,
                F.array(*(F.min(F.col("position")[axis]) for axis in AXES)),
            ).alias("only_spot"),
        )
    )
    return sorted(summaries.collect(), key=lambda summary: summary.cluster)


def _mean_direction(summary: Row, centre: np.ndarray) -> np.ndarray:
    if summary.only_spot:
        return np.array(summary.only_spot)
    norm = np.linalg.norm(summary.total)
    return np.array(summary.total) / norm if norm else centre


def _farthest_positions(
    locations: DataFrame, centres: np.ndarray, count: int
) -> list[Row]:
    """Return up to `count` positions with the highest weighted cost, to seed the missing clusters."""
    candidates = _assign_clusters(locations, centres).where(F.col("cost") > 0)
    farthest = candidates.orderBy(
        (F.col("cost") * F.col("weight")).desc(), "position"
    ).limit(count)
    return [row.position for row in farthest.collect()]


def _seed_centres(locations: DataFrame, k: int, seed: int) -> np.ndarray:
    """Choose initial centres: sample candidates, weight them by their assigned points, then cluster them."""
    candidates = np.empty((0, len(AXES)))
    for round_index in range(_SAMPLING_ROUNDS):
        sampled = _sample_positions(
            locations,
            candidates,
            _SAMPLES_PER_CLUSTER * k,
            seed * _SAMPLING_ROUNDS + round_index,
        )
        candidates = np.vstack([candidates, *sampled])
    if len(candidates) <= k:
        return candidates
    totals = np.array(
        [summary.total for summary in _summarise_clusters(locations, candidates)]
    )
    rng = np.random.default_rng(seed)
    trials = [_cluster_candidates(totals, k, rng) for _ in range(_SEEDING_TRIALS)]
    return max(trials, key=lambda centres: (totals @ centres.T).max(axis=1).sum())


def _sample_positions(
    locations: DataFrame, candidates: np.ndarray, count: int, seed: int
) -> list[Row]:
    """Sample up to `count` new positions in proportion to weight times squared distance to the nearest candidate."""
    scored = (
        _assign_clusters(locations, candidates)
        if len(candidates)
        else locations.withColumn("cost", F.lit(1.0))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("position", F.lit(seed)), 11) + 1
    ) / 2**53
    sampling_key = -F.log(uniform) / (F.col("cost") * F.col("weight"))
    return [
        row.position
        for row in scored.where(F.col("cost") > 0)
        .orderBy(sampling_key, "position")
        .take(count)
    ]


def _cluster_candidates(
    totals: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ on the candidates, each given as the summed positions of its assigned points."""
    directions = _directions(totals)
    weights = np.linalg.norm(totals, axis=1)
    centres = np.empty((k, len(AXES)))
    costs = np.full(len(totals), 4.0)
    for index in range(k):
        centres[index] = directions[
            rng.choice(len(totals), p=weights * costs / (weights @ costs))
        ]
        costs = np.minimum(costs, ((directions - centres[index]) ** 2).sum(axis=1))
    for _ in range(_SEEDING_ITERATIONS):
        # Start from a tiny multiple of the previous centre so that an empty cluster keeps its position.
        sums = centres * 1e-9
        np.add.at(sums, (directions @ centres.T).argmax(axis=1), totals)
        centres = _directions(sums)
    return centres


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
