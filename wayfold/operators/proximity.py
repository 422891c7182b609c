"""Exact spatial joins, implemented as equi-joins on a grid followed by a distance filter.

Inputs must have valid coordinates in the columns `lat` and `lon`. `on` lists additional equi-join
keys. In results, columns of the second input are prefixed with ``other_``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from wayfold.functions import geo
from wayfold.operators.joins import sharded_join, skew_join
from wayfold.operators.ranking import top_per_group
from wayfold.operators.unions import union_all
from wayfold.workspace import materialize, materialize_and_count

# Grid cube width in search radii. A search probes fewer than five cubes on average.
_RADII_PER_CUBE = 3

# A nearest-neighbour search starts with wider cubes and probes fewer than two on average.
_RADII_PER_INITIAL_CUBE = 12

# That search subdivides cubes with more distinct positions than this, down to the minimum side.
MAX_POINTS_PER_CUBE = 256
_MIN_CUBE_SIDE_M = 0.001

# An unbounded search starts at this radius and expands by this factor.
_INITIAL_RADIUS_M = 1000.0
_RADIUS_GROWTH_FACTOR = 16

# Floating-point tolerance for pruning cubes by distance.
_EPSILON_M = 1e-6


def join_within_radius(
    points: DataFrame, others: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the `others` at most `radius_m` away, adding `distance_m`.

    At least one input should be spatially sparse; the other may be arbitrarily dense.
    """
    side_m = _RADII_PER_CUBE * radius_m
    probes = _build_probes(points, side_m, radius_m)
    candidates = skew_join(probes, _assign_cubes(others, side_m, on), [*on, "cube"])
    return _filter_by_distance(candidates, radius_m)


def find_pairs_within_radius(
    points: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of points at most `radius_m` apart once, with `id` < `other_id`.

    Cubes are small enough that a constant fraction of each cube's candidates are true pairs, so
    the cost is linear in input plus output size. Dense cubes are sharded across tasks.
    """
    side_m = _RADII_PER_CUBE * radius_m
    probes = _build_probes(points, side_m, radius_m)
    candidates = sharded_join(probes, _assign_cubes(points, side_m, on), [*on, "cube"])
    return _filter_by_distance(candidates.filter(col("id") < col("other_id")), radius_m)


def find_groups_within_radius(
    points: DataFrame,
    others: DataFrame,
    radius_m: float,
    by: str,
    cost: Column | None = None,
) -> DataFrame:
    """Pair each distinct point with every `by` group of `others` that has a member in range.

    Groups are matched by their bounding box within each cube, so the result may include a few
    false positives, but dense clusters on both sides cost one comparison per point and group.

    To search for the cheapest group in range, pass `cost` as an expression over the point's columns
    and `by`. A group is then pruned if a cheaper one is guaranteed to be in range. Groups with a
    null cost are never pruned.
    """
    side_m = _RADII_PER_CUBE * radius_m
    indexed = others.withColumns(geo.earth_centred_coordinates()).withColumn(
        "cube", geo.cube_key(side_m)
    )
    bboxes = materialize(indexed.groupBy("cube", by).agg(*_bbox_aggregates()))
    candidates = sharded_join(_build_probes(points, side_m, radius_m), bboxes, ["cube"])
    candidates = candidates.filter(_distance_to_bbox() <= radius_m + _EPSILON_M)
    if cost is not None:
        is_guaranteed_match = (
            _nearest_distance_upper_bound() <= geo.chord_m(radius_m) - _EPSILON_M
        )
        cost_bound = F.min(when(is_guaranteed_match, cost)).over(
            Window.partitionBy(*points.columns)
        )
        candidates = candidates.withColumn("beaten", cost > cost_bound).filter(
            ~col("beaten").eqNullSafe(True)
        )
    return candidates.select(*points.columns, by).distinct()


def nearest_within(
    points: DataFrame,
    others: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    max_points_per_cube: int = MAX_POINTS_PER_CUBE,
) -> DataFrame:
    """Inner join each distinct point to its nearest neighbour in `others` within `radius_m`.

    Adds `other_id` and `distance_m`; ties go to the smaller id. Both inputs may be densely
    clustered: dense cubes are subdivided, and a point probes only the subcubes that could contain
    its nearest neighbour, so it is never compared with the whole cluster.
    """
    side_m = _RADII_PER_INITIAL_CUBE * radius_m
    join_keys = [*on, "cube"]
    others = materialize(others.groupBy(*on, "lat", "lon").agg(F.min("id").alias("id")))
    probes = _build_probes(points.distinct(), side_m, radius_m)
    candidates = []
    while side_m > _MIN_CUBE_SIDE_M:
        indexed = others.withColumns(geo.earth_centred_coordinates()).withColumn(
            "cube", geo.cube_key(side_m)
        )
        dense_cubes = (
            indexed.groupBy(*join_keys)
            .count()
            .filter(col("count") > max_points_per_cube)
        )
        if dense_cubes.isEmpty():
            break
        dense_cubes = materialize(dense_cubes)
        sparse_points = skew_join(
            _assign_cubes(others, side_m, on), dense_cubes, join_keys, "left_anti"
        )
        candidates.append(skew_join(probes, sparse_points, join_keys))
        dense_points = materialize(
            skew_join(indexed, dense_cubes, join_keys, "left_semi")
        )
        side_m = side_m / 4
        others = dense_points.select(*others.columns)
        probes = materialize(_refine_probes(probes, dense_points, side_m, radius_m, on))
    candidates.append(skew_join(probes, _assign_cubes(others, side_m, on), join_keys))

    nearest = F.min(struct("distance_m", "other_id")).alias("nearest")
    in_range = _filter_by_distance(union_all(candidates), radius_m)
    return (
        in_range.groupBy(*points.columns)
        .agg(nearest)
        .select(*points.columns, "nearest.*")
    )


def find_k_nearest(
    points: DataFrame, others: DataFrame, eligible: DataFrame, k: int
) -> DataFrame:
    """Return each point's `k` nearest `others` whose `id` is in `eligible`, at any distance.

    Intended for a small number of points. Adds the columns of `eligible`, `distance_m` and `rank`;
    ties go to the smaller `other_id`, and self-matches are excluded. The search starts with a small
    radius so that only nearby rows are joined with `eligible`, then expands for points that have
    fewer than `k` neighbours.
    """
    attributes = eligible.toDF(*[f"other_{name}" for name in eligible.columns])
    results, radius_m = [], _INITIAL_RADIUS_M
    points, num_pending = materialize_and_count(points)
    while True:
        neighbours = join_within_radius(points, others, radius_m).filter(
            col("id") != col("other_id")
        )
        candidates = neighbours.join(attributes, "other_id")
        ranked = top_per_group(candidates, ["id"], ["distance_m", "other_id"], k)
        ranked, num_completed = materialize_and_count(ranked, col("rank") == k)
        if num_completed == num_pending or radius_m > math.pi * geo.EARTH_RADIUS_M:
            return union_all([*results, ranked])
        if not results:
            others = materialize(others.join(eligible, "id", "left_semi"))
        completed_ids = ranked.filter(col("rank") == k).select("id")
        results.append(ranked.join(completed_ids, "id", "left_semi"))
        points = points.join(completed_ids, "id", "left_anti")
        num_pending = num_pending - num_completed
        radius_m *= _RADIUS_GROWTH_FACTOR


def _build_probes(points: DataFrame, side_m: float, radius_m: float) -> DataFrame:
    cubes = geo.cube_keys_within_radius(side_m, radius_m)
    return points.withColumns(geo.earth_centred_coordinates()).withColumn(
        "cube", explode(cubes)
    )


def _assign_cubes(others: DataFrame, side_m: float, on: Sequence[str]) -> DataFrame:
    prefixed_columns = [
        col(name).alias(f"other_{name}") for name in others.columns if name not in on
    ]
    with_coordinates = others.withColumns(geo.earth_centred_coordinates())
    return with_coordinates.select(
        *on, geo.cube_key(side_m).alias("cube"), *prefixed_columns
    )


def _filter_by_distance(candidates: DataFrame, radius_m: float) -> DataFrame:
    distance = geo.distance_m("lat", "lon", "other_lat", "other_lon")
    with_distance = candidates.withColumn("distance_m", distance).drop(
        "cube", *geo.AXES
    )
    return with_distance.filter(col("distance_m") <= radius_m)


def _refine_probes(
    probes: DataFrame,
    dense_points: DataFrame,
    side_m: float,
    radius_m: float,
    on: Sequence[str],
) -> DataFrame:
    """Reassign probes from dense cubes to subcubes that could contain their nearest neighbour."""
    bboxes = dense_points.groupBy(*on, "cube", geo.cube_key(side_m).alias("piece")).agg(
        *_bbox_aggregates()
    )
    lower_bound = _distance_to_bbox()
    upper_bound = _length([least(below, above) for below, above in _bbox_axis_gaps()])
    probe_window = Window.partitionBy(
        *[name for name in probes.columns if name != "cube"]
    )
    return (
        skew_join(probes, bboxes, [*on, "cube"])
        .filter(lower_bound <= radius_m + _EPSILON_M)
        .withColumn("certain", F.min(upper_bound).over(probe_window))
        .filter(lower_bound <= col("certain") + _EPSILON_M)
        .withColumn("cube", col("piece"))
        .select(*probes.columns)
    )


def _bbox_aggregates() -> list[Column]:
    return [array(F.min(axis), F.max(axis)).alias(f"{axis}_span") for axis in geo.AXES]


def _bbox_axis_gaps() -> list[tuple[Column, Column]]:
    """Return a point's signed distances below and above the bounding box on each axis."""
    return [
        (col(f"{axis}_span")[0] - col(axis), col(axis) - col(f"{axis}_span")[1])
        for axis in geo.AXES
    ]


def _distance_to_bbox() -> Column:
    return _length(
        [greatest(below, above, lit(0.0)) for below, above in _bbox_axis_gaps()]
    )


def _nearest_distance_upper_bound() -> Column:
    """Return an upper bound on the Euclidean distance to the nearest point in a bounding box.

    The bound (MINMAXDIST) holds because each face of the box contains at least one point.
    """
    near, far = (
        [func(*gap) for gap in _bbox_axis_gaps()] for func in (greatest, least)
    )
    return least(
        *[
            _length([*far[:i], face_gap, *far[i + 1 :]])
            for i, face_gap in enumerate(near)
        ]
    )


def _length(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
