"""Tests for nearest neighbours, districts and regions, using brute-force results and invariant checks."""

import random

import numpy as np
import pytest

from taplake.geo.maps import compact_regions, walkable_districts
from taplake.geo.queries import brewery_districts, service_regions
from taplake.operators.proximity import nearest_neighbours
from taplake.sql_specs import load_spec
from tests.support import (
    make_df,
    great_circle_m,
    find_connected_components,
    run_sql_as_dicts,
    count_stored_rows,
    collect_tuples,
)

DEGREES_PER_METRE = 1 / 111_194.93


def create_points_df(spark, points: dict):
    return make_df(
        spark,
        "id string, latitude double, longitude double",
        [(point_id, *coords) for point_id, coords in points.items()],
    )


def assign_shuffled_ids(locations: list[tuple]) -> dict:
    return {
        f"p{i:04}": coords
        for i, coords in enumerate(random.Random(0).sample(locations, len(locations)))
    }


def generate_point_cluster(rng, latitude, longitude, spread_m, count) -> list[tuple]:
    def add_jitter(degrees):
        return degrees + rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE

    return [
        (min(add_jitter(latitude), 90.0), (add_jitter(longitude) + 180) % 360 - 180)
        for _ in range(count)
    ]


def get_listing_coordinates(dataset) -> dict:
    return {
        row["id"]: (row["latitude"], row["longitude"])
        for row in run_sql_as_dicts(dataset, load_spec("located_listings"))
    }


def to_unit_vectors(locations) -> np.ndarray:
    lat, lon = np.radians(list(locations)).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def compute_districts_brute_force(points: dict) -> list[tuple]:
    neighbours = {
        point_id: [
            other_id
            for other_id, other_coords in points.items()
            if other_id != point_id
            and abs(coords[0] - other_coords[0]) < 0.005
            and great_circle_m(coords, other_coords) <= 500
        ]
        for point_id, coords in points.items()
    }
    core_ids = {point_id for point_id in points if len(neighbours[point_id]) >= 3}
    labels_by_id = find_connected_components(
        core_ids,
        [
            (point_id, other_id)
            for point_id in core_ids
            for other_id in neighbours[point_id]
            if other_id in core_ids
        ],
    )
    for point_id in points.keys() - core_ids:
        labels_by_id[point_id] = min(
            (
                labels_by_id[other_id]
                for other_id in neighbours[point_id]
                if other_id in core_ids
            ),
            default=None,
        )
    labels = list(labels_by_id.values())
    roles = {True: "core", False: "border"}
    return [
        (
            (point_id, "alone", None, None)
            if label is None
            else (point_id, roles[point_id in core_ids], label, labels.count(label))
        )
        for point_id, label in sorted(labels_by_id.items())
    ]


def assert_compact_regions(rows, points: dict, num_regions: int):
    assert sorted(row.id for row in rows) == sorted(points)
    region_centres = sorted(
        {(row.region_id, row.centre_latitude, row.centre_longitude) for row in rows}
    )
    assert [region_id for region_id, _, _ in region_centres] == list(range(num_regions))
    for row in rows:
        assert row.distance_km * 1000 == pytest.approx(
            great_circle_m(points[row.id], row[2:4]), abs=1e-4
        )

    point_vectors = to_unit_vectors(points[row.id] for row in rows)
    centre_vectors = to_unit_vectors(centre[1:] for centre in region_centres)
    assignments = np.array([row.region_id for row in rows])
    costs = ((point_vectors[:, None] - centre_vectors[None]) ** 2).sum(axis=2)
    assigned_costs = costs[np.arange(len(rows)), assignments]
    assert (assigned_costs <= costs.min(axis=1) * (1 + 1e-9) + 1e-28).all()
    centroids = np.array(
        [
            point_vectors[assignments == region_id].sum(axis=0)
            for region_id in range(num_regions)
        ]
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    assert (
        (point_vectors - centroids[assignments]) ** 2
    ).sum() >= 0.99 * assigned_costs.sum() - 1e-24


def test_nearest_neighbours_match_brute_force_across_densities(spark, many_tasks):
    rng = random.Random(1)
    locations = [
        coords
        for spread_m in (1.5, 40, 3000, 400_000)
        for coords in generate_point_cluster(rng, 48, 11, spread_m, 120)
    ]
    locations += [
        *generate_point_cluster(rng, -17, 180, 2000, 30),
        *((89.9, lon) for lon in range(-170, 180, 100)),
        (90.0, 5.0),
    ]
    locations += [
        *[(5.0, 5.0)] * 40,
        (20.0, 20.0),
        (20 + 50_000.4 * DEGREES_PER_METRE, 20.0),
    ]
    locations += [(30.0, 20.0), (30 + 50_000.6 * DEGREES_PER_METRE, 20.0)]
    points = assign_shuffled_ids(locations)

    expected = []
    for point_id, coords in sorted(points.items()):
        distance_m, neighbour_id = min(
            (round(great_circle_m(coords, points[neighbour_id])), neighbour_id)
            for neighbour_id in points
            if neighbour_id != point_id
        )
        expected.append(
            (point_id, neighbour_id, distance_m)
            if distance_m <= 50_000
            else (point_id, None, None)
        )
    assert (
        collect_tuples(nearest_neighbours(create_points_df(spark, points), 50_000))
        == expected
    )


def test_districts_match_brute_force_for_dense_cells_near_distance_threshold(spark):
    rng = random.Random(2)
    locations = [
        *generate_point_cluster(rng, 48, 11, 4000, 250),
        *generate_point_cluster(rng, -17, 180, 300, 12),
    ]
    locations += [*[(5.0, 5.0)] * 4, *[(6.0, 6.0)] * 3]
    locations += [(10 + step * 240 * DEGREES_PER_METRE, 10.0) for step in range(60)]
    for lon, gap_m in enumerate([540, 570, 575, 580, 590, 1040]):
        locations += [
            *generate_point_cluster(rng, 1, lon, 40, 50),
            *generate_point_cluster(rng, 1 + gap_m * DEGREES_PER_METRE, lon, 40, 50),
        ]
    locations += [
        (1 + 520 * DEGREES_PER_METRE, 5.0),
        (1 - 535 * DEGREES_PER_METRE, 5.0),
    ]
    points = assign_shuffled_ids(locations)
    expected = compute_districts_brute_force(points)
    assert {role for _, role, _, _ in expected} == {"core", "border", "alone"}
    assert (
        collect_tuples(walkable_districts(create_points_df(spark, points))) == expected
    )


def test_dense_districts_do_not_materialize_all_neighbour_pairs(spark, step_folder):
    rng = random.Random(4)
    points = assign_shuffled_ids(
        [
            *generate_point_cluster(rng, 1, 1, 1200, 700),
            *generate_point_cluster(rng, 1, 1, 4000, 200),
            *generate_point_cluster(rng, 1, 1, 100, 60),
        ]
    )
    assert collect_tuples(
        walkable_districts(create_points_df(spark, points))
    ) == compute_districts_brute_force(points)
    assert count_stored_rows(step_folder) < 15 * len(points)


def test_regions_in_small_area_are_independent_of_partitioning(spark):
    points = assign_shuffled_ids(
        [
            *generate_point_cluster(random.Random(3), 48, 11, 900, 200),
            *[(48.0, 11.0)] * 100,
        ]
    )
    points_df = create_points_df(spark, points)
    regions = compact_regions(points_df.coalesce(1), 6).collect()
    assert_compact_regions(regions, points, 6)
    assert sorted(regions) == sorted(
        compact_regions(points_df.repartition(5), 6).collect()
    )
