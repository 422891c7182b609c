"""Exact density-based clustering (DBSCAN) without enumerating point pairs in dense regions.

Follows the grid method of Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015). Grid cubes are small
enough that all points in a cube are neighbours. In a dense cube (flagged `full`), one with more
than `min_neighbours` points, all points are therefore core points of the same cluster. Neighbours
are enumerated only for points in sparse cubes, and the grid bounds how many lie near any point.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from wayfold.functions import geo
from wayfold.operators.components import connected_components
from wayfold.operators.joins import skew_join
from wayfold.operators.proximity import join_within_radius, nearest_within
from wayfold.operators.unions import union_all
from wayfold.workspace import materialize, materialize_and_count


def density_clusters(
    points: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Cluster points with a unique `id`, `lat` and `lon`. Returns `id`, `role` and `cluster`.

    A 'core' point has at least `min_neighbours` others within `radius_m`, a 'border' point has a
    core neighbour, and the rest are 'noise'. Connected core points form a cluster, identified by
    its smallest core id. A border point is assigned to the adjacent cluster with the smallest id.
    """
    points = _with_anchors(materialize(points), radius_m, min_neighbours)
    dense_points = points.filter("full").drop("full")
    sparse_points = points.filter(~col("full")).select("id", "lat", "lon")

    neighbours = join_within_radius(sparse_points, points, radius_m).filter(
        col("id") != col("other_id")
    )
    neighbours = materialize(
        neighbours.groupBy("id", col("other_anchor").alias("anchor")).count()
    )
    sparse_core_points = (
        neighbours.groupBy("id")
        .agg(F.sum("count").alias("neighbours"))
        .filter(col("neighbours") >= min_neighbours)
        .select("id", col("id").alias("anchor"))
    )
    core_points = materialize(
        dense_points.select("id", "anchor").unionByName(sparse_core_points)
    )
    core_anchors = core_points.filter(col("id") == col("anchor")).select("anchor")
    core_neighbours = skew_join(neighbours, core_anchors, "anchor", "left_semi").select(
        "id", "anchor"
    )

    core_edges = core_neighbours.join(core_points, "id", "left_semi").toDF("a", "b")
    clusters = _label_anchor_components(
        core_edges, dense_points, radius_m
    ).withColumnRenamed("id", "anchor")

    candidate_assignments = union_all(
        [core_points.withColumn("core", lit(True)), core_neighbours]
    )
    membership = (
        skew_join(candidate_assignments, clusters, "anchor", "left")
        .groupBy("id")
        .agg(
            F.min(coalesce("component", "anchor")).alias("cluster"),
            F.max("core").alias("core"),
        )
    )
    role = when(col("core"), "core").when(col("cluster").isNotNull(), "border")
    return points.join(membership, "id", "left").select(
        "id", role.otherwise("noise").alias("role"), "cluster"
    )


def _with_anchors(points: DataFrame, radius_m: float, min_neighbours: int) -> DataFrame:
    """Add the `full` flag and `anchor`: the smallest id in a dense cube, else the point's id."""
    side_m = 0.999 * radius_m / math.sqrt(3)
    cube = array(*geo.cube_indexes(side_m))
    gridded_points = points.withColumns(geo.earth_centred_coordinates()).withColumn(
        "cube", cube
    )
    dense_cubes = (
        gridded_points.groupBy("cube")
        .agg(F.min("id").alias("anchor"), F.count("*").alias("points"))
        .filter(col("points") > min_neighbours)
    )
    anchored_points = skew_join(gridded_points, dense_cubes, "cube", "left").select(
        "id",
        "lat",
        "lon",
        col("anchor").isNotNull().alias("full"),
        coalesce("anchor", "id").alias("anchor"),
    )
    return materialize(anchored_points)


def _label_anchor_components(
    core_edges: DataFrame, dense_points: DataFrame, radius_m: float
) -> DataFrame:
    """Label each anchor `id` with its `component`, using `core_edges` and dense cube connectivity.

    Cubes whose anchors are neighbours are always connected, which covers the interior of a dense
    region. Point distances are computed only between nearby cubes still in different components.
    """
    anchors = dense_points.filter(col("id") == col("anchor")).select("id", "lat", "lon")
    candidate_pairs = (
        join_within_radius(anchors, anchors, 3 * radius_m)
        .select(col("id").alias("a"), col("other_id").alias("b"), "distance_m")
        .filter(col("a") < col("b"))
    )
    direct_edges = candidate_pairs.filter(col("distance_m") <= radius_m).select(
        "a", "b"
    )
    components = connected_components(core_edges.unionByName(direct_edges)).select(
        "id", "component"
    )

    for endpoint in "ab":
        candidate_pairs = candidate_pairs.join(
            components.toDF(endpoint, f"{endpoint}_component"), endpoint, "left"
        )
    is_disconnected = coalesce("a_component", "a") != coalesce("b_component", "b")
    disconnected_pairs, count = materialize_and_count(
        candidate_pairs.filter(is_disconnected).select("a", "b")
    )
    if not count:
        return components

    query_points = skew_join(
        dense_points.select(col("anchor").alias("a"), "lat", "lon"),
        disconnected_pairs,
        "a",
    )
    target_points = skew_join(
        dense_points.withColumnRenamed("anchor", "b"),
        disconnected_pairs,
        "b",
        "left_semi",
    )
    connecting_edges = (
        nearest_within(query_points, target_points, radius_m, ["b"])
        .select("a", "b")
        .distinct()
    )
    connecting_edges, count = materialize_and_count(connecting_edges)
    if not count:
        return components
    return connected_components(
        components.toDF("a", "b").unionByName(connecting_edges)
    ).drop("size")
