"""Compare operators with brute-force references, using low limits to exercise skew handling."""

import math
import random
import string
from collections import defaultdict
from functools import partial
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, rand, when

from tests.maps import DEGREES_PER_METRE
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    settings,
    collect_shuffle_metrics,
)
from wayfold.operators.components import connected_components
from wayfold.operators.density import density_clusters
from wayfold.operators.joins import sharded_join, skew_join
from wayfold.operators.proximity import (
    find_k_nearest,
    nearest_within,
    find_pairs_within_radius,
)
from wayfold.operators.ranking import top_per_group
from wayfold.operators.reachability import compute_min_hops, shortest_distances
from wayfold.operators.sequences import aggregate_preceding_rows, with_next
from wayfold.operators.similarity import find_similar_pairs
from wayfold.operators.typos import find_typo_corrections

POINT_SCHEMA = "id long, lat double, lon double"


def reference_distance_m(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def sort_by_distance(point, candidates):
    return sorted(
        (reference_distance_m(point, other), other[0]) for other in candidates
    )


def generate_points(rng, clusters):
    """Generate (id, lat, lon) points from (count, lat, lon, spread in metres) cluster specs."""
    positions = []
    for count, lat, lon, spread_m in clusters:
        for _ in range(count):
            lat_offset = rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE
            lon_offset = (
                rng.uniform(-spread_m, spread_m)
                * DEGREES_PER_METRE
                / math.cos(math.radians(lat))
            )
            positions.append(
                (min(90.0, lat + lat_offset), (lon + lon_offset + 180) % 360 - 180)
            )
    rng.shuffle(positions)
    return [(id, *position) for id, position in enumerate(positions)]


def reference_components(edges):
    """Map each vertex to the set of vertices in its connected component."""
    components = {vertex: {vertex} for edge in edges for vertex in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("join", [skew_join, partial(skew_join, compact=True)])
def test_skew_join_lets_aqe_split_hot_key_unlike_plain_join(spark, join):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts_df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("x")
    )
    key_counts_df = facts_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        plain_plan, skew_plan = (
            get_final_plan(joined_df.agg(F.sum(col("x") / col("count"))))
            for joined_df in (
                facts_df.join(key_counts_df, "key"),
                join(facts_df, key_counts_df, "key"),
            )
        )
    assert "skew=true" not in plain_plan
    assert "skew=true" in skew_plan


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_compact_join_matches_plain_join_on_null_and_duplicate_keys(spark, how):
    left = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (None, 3)], "key int, a int")
    right = spark.createDataFrame(
        [(1, 4), (1, 5), (3, 6), (None, 7)], "key long, b int"
    )
    joined_df = skew_join(left, right, "key", how, compact=True)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key", how)
    )


def test_sharded_join_matches_plain_join(spark):
    left = spark.range(60).select(
        least("id", lit(20)).alias("key"), col("id").alias("a")
    )
    right = left.withColumnRenamed("a", "b").filter("b > 5")
    assert collect_sorted_rows(
        sharded_join(left, right, ["key"], 7)
    ) == collect_sorted_rows(left.join(right, "key"))


def test_top_per_group_limits_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(99).withColumn("key", col("id") % 2), ["key"], ["id"], 2
    )
    assert "2, Partial" in get_final_plan(top_df)


@pytest.mark.parametrize("max_window_rows", [10_000, 20])
def test_with_next_handles_groups_spanning_partitions(spark, max_window_rows):
    rng = random.Random(1)
    keys = [*range(30), *[7] * 40, *[8] * 9]
    rows = [(rng.choice(keys), rng.randrange(3), rng.randrange(60)) for _ in range(900)]
    expected = [
        (*row, next_row[1:] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*sorted(set(rows)), (None,)])
    ]
    df = spark.createDataFrame(rows, "id long, position int, node_id long")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_next(
            df, "id", ["position", "node_id"], max_window_rows=max_window_rows
        )
    assert collect_sorted_rows(result_df) == expected


def test_with_next_shuffles_only_input_columns(spark):
    df = spark.range(600).selectExpr("id % 50 AS way", "id AS position", "-id AS node")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ((columns, _),) = collect_shuffle_metrics(with_next(df, "way", ["position"]))
    assert columns == {"way", "position", "node"}


@pytest.mark.parametrize("partitions", [3, 11])
def test_with_next_respects_shuffle_partitions_setting(spark, partitions):
    df = spark.range(600).selectExpr("id % 50 AS way", "id AS position")
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert with_next(df, "way", ["position"]).rdd.getNumPartitions() == partitions


@pytest.mark.parametrize("max_remaining_edges", [10_000, 100, 0])
def test_connected_components(spark, max_remaining_edges):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-600, 0), 600)),
        *[(2**62, leaf) for leaf in range(1000, 1300)],
        *[(rng.randrange(400), rng.randrange(400)) for _ in range(220)],
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    components = reference_components([(a, b) for a, b in edges if a != b])
    expected = [
        (id, min(component), len(component)) for id, component in components.items()
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    assert_same_rows(
        collect_sorted_rows(connected_components(edges_df, max_remaining_edges)),
        expected,
    )


def test_compute_min_hops_handles_long_chains_and_cycles(spark):
    edges = [*pairwise(range(40)), (39, 30), (3, 20), (5, 5), (0, 1)]
    expected = []
    for origin in range(40):
        visited, frontier, depth = {origin}, {origin}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            visited, depth = visited | frontier, depth + 1
            expected += [(origin, target, depth) for target in frontier]
    hops_df = compute_min_hops(spark.createDataFrame(edges, "origin long, target long"))
    assert_same_rows(collect_sorted_rows(hops_df), expected)


@pytest.mark.parametrize("links_per_block", [10_000, 70])
def test_shortest_distances(spark, links_per_block):
    rng = random.Random(3)
    max_distance = 30.0
    sources = (0, 77)
    grid_edges = [
        (a, a + step, rng.uniform(0, 9)) for a in range(120) for step in (1, 12)
    ]
    expected = []
    for source in sources:
        dist = defaultdict(lambda: math.inf, {source: 0.0})
        for a, b, length in grid_edges * 132:
            dist[a], dist[b] = min(dist[a], dist[b] + length), min(
                dist[b], dist[a] + length
            )
        expected += [
            (source, vertex, distance)
            for vertex, distance in dist.items()
            if distance <= max_distance
        ]
    rows = [(source, *edge) for source in sources for edge in grid_edges]
    edges_df = spark.createDataFrame(rows, "source long, a long, b long, length double")
    assert_same_rows(
        collect_sorted_rows(
            shortest_distances(edges_df, max_distance, [], links_per_block)
        ),
        expected,
    )


def test_find_pairs_within_radius_handles_poles_and_antimeridian(spark):
    points = generate_points(
        random.Random(4), [(80, 89.9995, 0, 60), (80, -40, 180, 150), (80, 0, 0, 150)]
    )
    pair_distances = [
        (a[0], b[0], reference_distance_m(a, b)) for a, b in combinations(points, 2)
    ]
    expected = [pair for pair in pair_distances if pair[2] <= 50]
    pairs_df = find_pairs_within_radius(spark.createDataFrame(points, POINT_SCHEMA), 50)
    assert_same_rows(
        collect_sorted_rows(pairs_df, "id", "other_id", "distance_m"), expected
    )


@pytest.mark.parametrize("max_points_per_cube", [10_000, 12])
def test_nearest_within_is_exact_in_and_around_dense_cluster(
    spark, max_points_per_cube
):
    rng = random.Random(5)
    candidates = generate_points(
        rng, [(400, 10, 20, 8), (60, 10, 20, 500), (20, 10.001, 20, 0)]
    )
    points = generate_points(rng, [(100, 10, 20, 10), (200, 10, 20, 600)])
    nearest = [(point[0], *sort_by_distance(point, candidates)[0]) for point in points]
    dfs = [spark.createDataFrame(rows, POINT_SCHEMA) for rows in (points, candidates)]
    result_df = nearest_within(*dfs, 120, max_points_per_cube=max_points_per_cube)
    expected = [row for row in nearest if row[1] <= 120]
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "distance_m", "other_id"), expected
    )


@pytest.mark.parametrize("count", [3, 50])
def test_find_k_nearest_expands_search_radius_as_needed(spark, count):
    points = generate_points(
        random.Random(6), [(20, 10, 20, 300), (2, 11, 20, 0), (1, -10, -160, 9999)]
    )
    expected = [
        (point[0], id, rank)
        for point in points
        for rank, (_, id) in enumerate(
            sort_by_distance(point, set(points) - {point})[:count], 1
        )
    ]
    points_df = spark.createDataFrame(points, POINT_SCHEMA)
    with_ineligible_df = points_df.union(points_df.withColumn("id", col("id") + 100))
    result_df = find_k_nearest(
        points_df, with_ineligible_df, points_df.select("id"), count
    )
    assert_same_rows(collect_sorted_rows(result_df, "id", "other_id", "rank"), expected)


def test_density_clusters_with_gaps_just_inside_and_outside_radius(spark):
    dense_clusters = [
        (300, 10 + offset_m * DEGREES_PER_METRE, 20, 5) for offset_m in (0, 109, 221)
    ]
    points = generate_points(
        random.Random(7), [*dense_clusters, (40, 30, 30, 0), (500, 50, 180, 900)]
    )
    adjacency = defaultdict(set)
    for a, b in combinations(points, 2):
        if reference_distance_m(a, b) <= 100:
            adjacency[a[0]].add(b[0])
            adjacency[b[0]].add(a[0])
    core_ids = {id for id, neighbours in adjacency.items() if len(neighbours) >= 4}
    components = reference_components(
        [(a, b) for a in core_ids for b in adjacency[a] & core_ids | {a}]
    )
    cluster_ids = {id: min(component) for id, component in components.items()}
    expected = []
    for id, *_ in points:
        cluster_id = min(
            (cluster_ids[core_id] for core_id in (adjacency[id] | {id}) & core_ids),
            default=None,
        )
        role = "core" if id in core_ids else "noise" if cluster_id is None else "border"
        expected.append((id, role, cluster_id))
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        collect_sorted_rows(
            density_clusters(spark.createDataFrame(points, POINT_SCHEMA), 100, 4)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "max_texts"), [(0.7, 10_000), (0.7, 3), (0.5, 3), (0.25, 1)]
)
def test_find_similar_pairs_matches_brute_force_jaccard(spark, threshold, max_texts):
    rng = random.Random(8)
    alphabet = "ab\n\U0001f333"
    texts = {
        "".join(rng.choices(alphabet, (9, 9, 1, 1), k=rng.randrange(16)))
        for _ in range(300)
    }
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for text in sorted(texts)
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(filter(trigrams.get, trigrams), 2)
    ]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    pairs_df = find_similar_pairs(texts_df, threshold, max_texts)
    assert_same_rows(
        collect_sorted_rows(pairs_df),
        [pair for pair in scored_pairs if pair[2] >= threshold],
    )


def test_find_similar_pairs_does_not_truncate_long_texts(spark):
    rng = random.Random(9)
    prefix, *suffixes = (
        "".join(rng.choices(string.ascii_letters, k=10_000)) for _ in range(3)
    )
    texts = [prefix + suffixes[0], prefix + suffixes[0] + "!", prefix + suffixes[1]]
    pairs_df = find_similar_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string"), 0.7
    )
    assert collect_sorted_rows(pairs_df, "text_a", "text_b") == [tuple(texts[:2])]


def test_find_typo_corrections_corrects_only_rare_spellings(spark):
    frequencies = {
        "hillsidebank": 900,
        "hillsidbank": 20,
        "hilsidbank": 1,
        "millsidebank": 300,
    }
    frequencies |= {"hillsdiebank": 3, "abcbank": 900, "abdbank": 1}
    spellings_df = spark.createDataFrame(
        frequencies.items(), "spelling string, uses long"
    )
    corrections = dict(
        collect_sorted_rows(
            find_typo_corrections(spellings_df, min_length=8, max_typo_share=0.1)
        )
    )
    typos = dict.fromkeys(("hillsidbank", "hilsidbank", "hillsdiebank"), "hillsidebank")
    assert corrections == {spelling: spelling for spelling in frequencies} | typos


@pytest.mark.parametrize("join", [skew_join, partial(sharded_join, rows_per_shard=3)])
@pytest.mark.parametrize("other_type", ["bigint", "double", "decimal(20, 2)"])
def test_join_key_type_coercion_matches_plain_join(spark, join, other_type):
    left = spark.range(100).select((col("id") % 10).cast("int").alias("key"), "id")
    right = spark.range(10).select(col("id").cast(other_type).alias("key"))
    assert join(left, right, ["key"]).count() == 100


def test_running_totals_carry_across_partitions_of_large_group(spark):
    df = spark.range(900).withColumn("key", greatest(col("id") % 7, lit(5)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = collect_sorted_rows(
            aggregate_preceding_rows(df, ["key"], col("id"), F.sum, col("id"), "sum")
        )
    totals = {}
    for id, key, total in result:
        assert total == totals.get(key)
        totals[key] = (total or 0) + id
    assert len(result) == 900
