"""Tests for the spatial operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from cairnwatch.operators.components import connected_components
from cairnwatch.operators.nearest import nearest
from cairnwatch.operators.proximity import cluster_by_distance
from tests.builders import NAN, make_df
from tests.comparison import assert_rows, collect_rows


def haversine_km(point1, point2):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1[-2:], *point2[-2:]))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def generate_points(seed, count, spread_degrees):
    """Generate a random mix of sparse, dense, coincident, antimeridian and polar points."""
    rng = random.Random(seed)

    def sample_near(lat, lon, max_offset):
        wrapped_lon = (lon + rng.uniform(-max_offset, max_offset) + 180) % 360 - 180
        return lat + rng.uniform(-max_offset, max_offset), wrapped_lon

    def sample_location():
        polar = (90 - rng.uniform(0, spread_degrees), rng.uniform(-180, 180))
        sparse = sample_near(46.5, 11.8, spread_degrees)
        dense = sample_near(46.5, 11.8, spread_degrees / 100)
        return rng.choice(
            [sparse, dense, (46.5, 11.8), sample_near(-16, 180, spread_degrees), polar]
        )

    return [(point_id, point_id % 2, *sample_location()) for point_id in range(count)]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@pytest.mark.parametrize(("count", "within_km"), [(1, None), (3, 10.0)])
def test_nearest_matches_brute_force(spark, count, within_km):
    origins = generate_points(1, 120, 0.3)
    targets = generate_points(2, 300, 0.3)
    invalid_points = [(900, 0, None, 11.8), (901, 1, 46.5, NAN)]
    result_df = nearest(
        make_df(
            spark,
            "origin_id bigint, kind int, lat double, lon double",
            origins + invalid_points,
        ),
        make_df(
            spark,
            "target_id bigint, kind int, lat double, lon double",
            targets + invalid_points,
        ),
        count=count,
        within_km=within_km,
        by=["kind"],
        cell_capacity=8,
    )
    expected = []
    for origin in origins:
        ranked = sorted(
            (haversine_km(origin, t), t[0]) for t in targets if t[1] == origin[1]
        )
        for rank, (distance, target_id) in enumerate(ranked[:count], 1):
            if within_km is None or distance <= within_km:
                expected.append((origin[0], target_id, rank, distance))
    assert_rows(
        result_df.select("origin_id", "target_id", "rank", "distance_km"), expected
    )


def test_cluster_by_distance_matches_brute_force(spark):
    chain_points = [(1000 + step, 0, 40 + step * 0.0008, 9.0) for step in range(40)]
    points = generate_points(3, 250, 0.006) + chain_points
    edges = [
        (a[0], b[0]) for a, b in combinations(points, 2) if haversine_km(a, b) <= 0.1
    ]
    labels = label_connected_components([point[0] for point in points], edges) | {
        2000: 2000
    }
    cluster_sizes = Counter(labels.values())
    invalid_point = (2000, 0, NAN, 11.8)
    points_df = make_df(
        spark, "id bigint, kind int, lat double, lon double", [*points, invalid_point]
    )
    expected = [
        (point_id, label, cluster_sizes[label]) for point_id, label in labels.items()
    ]
    assert_rows(cluster_by_distance(points_df, 0.1), expected)


def test_connected_components_handles_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, 100 + n) for n in range(1, 60)]
        + [(200, 200)]
    )
    rows = collect_rows(
        connected_components(make_df(spark, "node bigint, neighbour bigint", edges * 2))
    )
    components = {
        label: {node for node, node_label in rows if node_label == label}
        for _, label in rows
    }
    assert len(rows) == 122
    assert sorted(components.values(), key=min) == [
        set(range(61)),
        set(range(100, 160)),
        {200},
    ]
