"""Compare the spatial searches with brute force on layouts designed to stress their optimisations."""

import math
import random

import pytest

from pedalpost.operators.spatial.density import density_clusters
from pedalpost.operators.spatial.farthest import farthest_pair
from pedalpost.operators.spatial.nearest import (
    find_neighbour_candidates,
    nearest_neighbours,
)
from tests import brute_force
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

POINTS_SCHEMA = "id bigint, x double, y double"


def generate_gaussian_cluster(x, y, stddev, num_points):
    rng = random.Random(num_points)
    return [(rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(num_points)]


def diagonal(offset):
    return [(step * 5e-5 + offset, step * 5e-5 - offset) for step in range(60)]


def assign_point_ids(coordinates):
    ids = random.Random(1).sample(range(10_000), len(coordinates))
    return [
        (point_id, float(x), float(y)) for point_id, (x, y) in zip(ids, coordinates)
    ]


LAYOUTS = {
    "lone point": [(3, 4)],
    "one spot": [(0.0, -0.0), (-0.0, 0.0)] * 5,
    "lattice with ties": [
        (x / 256, y / 256) for x in range(-4, 5) for y in range(-4, 5)
    ],
    "circle": [
        (math.cos(n * math.pi / 150), math.sin(n * math.pi / 150)) for n in range(300)
    ],
    "city and outposts": [
        *generate_gaussian_cluster(40, -3, 0.012, 150),
        *generate_gaussian_cluster(40, -3, 1e-7, 60),
        *[(40.001, -3.001)] * 100,
        *generate_gaussian_cluster(0, 0, 50, 12),
        (1e20, 5),
    ],
}
parametrize_layouts = pytest.mark.parametrize("spots", LAYOUTS.values(), ids=LAYOUTS)


@parametrize_layouts
def test_farthest_pair(spark, spots):
    points = assign_point_ids(spots)
    result = farthest_pair(create_dataframe(spark, POINTS_SCHEMA, points), few=2)
    assert collect_sorted_rows(result) == [brute_force.farthest_pair(points)]


@parametrize_layouts
def test_nearest_neighbours(cluster, spots):
    points = assign_point_ids(spots)
    result = nearest_neighbours(create_dataframe(cluster, POINTS_SCHEMA, points), 3)
    assert collect_sorted_rows(result) == sort_rows(
        brute_force.nearest_neighbours(points, 3)
    )


@pytest.mark.parametrize(
    "layout", ["one spot", "lattice with ties", "city and outposts"]
)
def test_density_clusters(spark, layout):
    points = assign_point_ids(LAYOUTS[layout])
    result = density_clusters(
        create_dataframe(spark, POINTS_SCHEMA, points), 1 / 256, 5, witnesses=2
    )
    assert collect_sorted_rows(result) == sort_rows(
        brute_force.density_clusters(points, 1 / 256, 5)
    )


@pytest.mark.parametrize(("bridge", "clusters"), [([], 2), ([(1.54e-3, 1.46e-3)], 1)])
def test_parallel_dense_clusters_merge_only_with_bridge_point(spark, bridge, clusters):
    points = assign_point_ids(diagonal(0) + diagonal(0.00505 / math.sqrt(2)) + bridge)
    result = collect_sorted_rows(
        density_clusters(
            create_dataframe(spark, POINTS_SCHEMA, points), 0.005, 4, witnesses=2
        )
    )
    assert result == sort_rows(brute_force.density_clusters(points, 0.005, 4))
    assert len({cluster_id for _, _, cluster_id in result}) == clusters


def test_distant_outlier_has_few_neighbour_candidates_in_dense_cluster(cluster):
    points = assign_point_ids([*generate_gaussian_cluster(40, -3, 0.01, 1500), (0, 0)])
    points_df = create_dataframe(cluster, POINTS_SCHEMA, points)
    count_rows = (
        find_neighbour_candidates(points_df, 4, 8).groupBy("x", "y").count().collect()
    )
    candidate_counts = {(x, y): count for x, y, count in count_rows}
    assert candidate_counts[0, 0] < 50 and max(candidate_counts.values()) < 150
    result = collect_sorted_rows(nearest_neighbours(points_df, 3, fan_out=8))
    assert [row[:3] for row in result] == sort_rows(
        row[:3] for row in brute_force.nearest_neighbours(points, 3)
    )
