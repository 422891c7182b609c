"""Tests for street name suggestions with many roads near each address. All names are synthetic."""

import random
from functools import cache

import pytest

from tests.maps import DEGREES_PER_METRE, node, path, tags
from tests.support import assert_same_rows, collect_sorted_rows, write_map
from tests.test_operators import POINT_SCHEMA, reference_distance_m, generate_points
from wayfold.geography import places
from wayfold.operators.proximity import find_groups_within_radius, nearest_within


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.fixture
def town(tmp_path):
    """Return a map folder (case variants, ties, multi-name roads) and its brute-force fixes."""
    rng = random.Random(1)

    def generate_name():
        return "".join(rng.choices("abcdABCD", k=rng.randint(2, 7)))

    def add_jitter(degrees):
        return degrees + rng.uniform(-60, 60) * DEGREES_PER_METRE

    points = generate_points(rng, [(500, 10, 20, 600)])
    addresses = [(point, generate_name()) for point in points[:200]]
    road_names = {
        id: [generate_name() for _ in range(2 if id % 50 else 25)]
        for id, *_ in points[200:]
    }
    road_vertices = {
        id: [(1000 * step + id, add_jitter(lat), add_jitter(lon)) for step in (1, 2, 3)]
        for id, lat, lon in points[200:]
    }
    expected = []
    for point, street in addresses:
        distances = {
            id: min(reference_distance_m(point, vertex) for vertex in road_vertices[id])
            for id in road_vertices
        }
        edit_distance, distance_m, id, best_match = min(
            (edits(street.lower(), candidate.lower()), distance_m, id, candidate)
            for id, distance_m in distances.items()
            if distance_m <= 200
            for candidate in road_names[id]
        )
        if edit_distance:
            expected.append(
                (point[0], street, best_match, id, edit_distance, distance_m)
            )
    folder = write_map(
        tmp_path,
        node=[
            node(*point)
            for group in (points[:200], *road_vertices.values())
            for point in group
        ],
        node_tags=[(point[0], "street", street, "addr") for point, street in addresses],
        way_tags=[
            row
            for id in road_names
            for name in road_names[id]
            for row in tags(id, highway="a", name=name)
        ],
        way_nodes=[
            row
            for id in road_vertices
            for row in path(id, *[vertex[0] for vertex in road_vertices[id]])
        ],
    )
    return folder, expected


def test_fixes_match_brute_force_with_pruned_candidates(spark, town, monkeypatch):
    (folder, expected), search_inputs = town, []

    def spy_nearest_within(points_df, *args):
        search_inputs.append(points_df)
        return nearest_within(points_df, *args)

    monkeypatch.setattr(places, "nearest_within", spy_nearest_within)
    assert_same_rows(
        collect_sorted_rows(places.street_name_fixes(spark, folder)), expected
    )
    assert search_inputs[-1].count() < 10 * len(expected)


def test_excludes_groups_outside_radius_in_same_grid_cell(spark):
    clusters = [(60, 10, 20, 400), (60, -40, 180, 400), (30, 89.999, 0, 90)]
    points = generate_points(random.Random(2), clusters)
    points_df = spark.createDataFrame(points, POINT_SCHEMA)
    matches_df = find_groups_within_radius(
        points_df, points_df.withColumnRenamed("id", "group"), 100, "group"
    )
    expected = [
        (a[0], b[0])
        for a in points
        for b in points
        if reference_distance_m(a, b) <= 100
    ]
    assert collect_sorted_rows(matches_df, "id", "group") == expected
