"""An exact point-in-polygon join that never holds a whole polygon boundary in one row or task.

Each polygon is decomposed into horizontal *slabs*. Points are matched to slab bounding boxes using
a grid index whose cells are about the size of each box. Each point is then ray cast against only
the edges that intersect its slab, and an aggregation counts the crossings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log2,
    sequence,
    some,
    try_divide,
)

from wayfold.operators.joins import sharded_join, skew_join
from wayfold.workspace import materialize

# Cap the slab height so a long, thin polygon is not joined to every point in its bounding box.
_SLAB_HEIGHT = 0.05
_EDGES_PER_SLAB = 8

# Grid cells are 2 ** level wide. Only even levels are used.
_FINEST_LEVEL = -12

# Bounding box padding that absorbs floating-point error.
_EPSILON = 1e-9


def points_in_polygons(
    points: DataFrame, edges: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Pair each `polygon` with every `point` inside it or within `tolerance` of its boundary.

    `points` has a unique `point`, `x` and `y`. `edges` has `polygon`, `x1`, `y1`, `x2` and `y2` for
    every edge of the closed rings, which may self-intersect; containment follows the even-odd
    rule. Coordinates are in degrees and treated as planar.
    """
    margin = tolerance + _EPSILON
    slab_edges = materialize(_assign_edges_to_slabs(edges, margin))
    slabs = materialize(_compute_slab_bounds(slab_edges, margin))
    candidates = materialize(_join_points_to_slabs(points, slabs))

    x, y, x1, y1, x2, y2 = map(col, ("x", "y", "x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    crosses = ((y1 > y) != (y2 > y)) & (x - x1 < try_divide(dx * (y - y1), dy))
    fraction = _clamp_to_unit_interval(
        try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy), 0
    )
    touches = hypot(x - x1 - fraction * dx, y - y1 - fraction * dy) <= tolerance
    return (
        sharded_join(candidates, slab_edges.drop("south", "north"), ["polygon", "slab"])
        .groupBy("polygon", "point")
        .agg((some(touches) | (count_if(crosses) % 2 == 1)).alias("inside"))
        .filter("inside")
        .drop("inside")
    )


def _assign_edges_to_slabs(edges: DataFrame, margin: float) -> DataFrame:
    """Return one row per edge and `slab` it overlaps, with the slab's `south` and `north`."""
    y_min = least("y1", "y2") - margin
    y_max = greatest("y1", "y2") + margin
    extent = F.max(y_max) - F.min(y_min)
    # Slabs much shorter than the average edge height would only replicate more edges.
    target_height = least(avg(y_max - y_min) * _EDGES_PER_SLAB / 2, lit(_SLAB_HEIGHT))
    num_slabs = ceil(extent / target_height)
    slab_layouts = edges.groupBy("polygon").agg(
        F.min(y_min).alias("base"),
        (extent / num_slabs).alias("height"),
        num_slabs.alias("slabs"),
    )

    def get_slab_index(y: Column) -> Column:
        return least(floor((y - col("base")) / col("height")), col("slabs") - 1)

    south, north = (
        col("base") + (col("slab") + offset) * col("height") for offset in (0, 1)
    )
    return (
        skew_join(edges, slab_layouts, "polygon")
        .withColumn(
            "slab", explode(sequence(get_slab_index(y_min), get_slab_index(y_max)))
        )
        .select(*edges.columns, "slab", south.alias("south"), north.alias("north"))
    )


def _compute_slab_bounds(slab_edges: DataFrame, margin: float) -> DataFrame:
    def interpolate_x(y: Column, if_horizontal: int) -> Column:
        fraction = _clamp_to_unit_interval(
            try_divide(y - col("y1"), col("y2") - col("y1")), if_horizontal
        )
        return col("x1") + fraction * (col("x2") - col("x1"))

    clipped_xs = interpolate_x(col("south") - margin, 0), interpolate_x(
        col("north") + margin, 1
    )
    bbox_size = greatest(col("east") - col("west"), col("north") - col("south"))
    return (
        slab_edges.groupBy("polygon", "slab", "south", "north")
        .agg(
            (F.min(least(*clipped_xs)) - margin).alias("west"),
            (F.max(greatest(*clipped_xs)) + margin).alias("east"),
        )
        .withColumn(
            "level", greatest(2 * ceil(log2(bbox_size) / 2), lit(_FINEST_LEVEL))
        )
    )


def _join_points_to_slabs(points: DataFrame, slabs: DataFrame) -> DataFrame:
    def to_cell(coordinate: str) -> Column:
        return floor(col(coordinate) / F.pow(2, "level"))

    # Safe to collect: about a dozen levels cover the whole Earth.
    levels = [row.level for row in slabs.select("level").distinct().collect()] or [0]
    point_cells = points.withColumn("level", explode(lit(levels))).withColumns(
        {"column": to_cell("x"), "row": to_cell("y")}
    )
    slab_cells = slabs.withColumn(
        "column", explode(sequence(to_cell("west"), to_cell("east")))
    )
    slab_cells = slab_cells.withColumn(
        "row", explode(sequence(to_cell("south"), to_cell("north")))
    )
    in_y_range = (col("south") <= col("y")) & (col("y") < col("north"))
    return (
        sharded_join(point_cells, slab_cells, ["level", "column", "row"])
        .filter(in_y_range & col("x").between(col("west"), col("east")))
        .select("polygon", "slab", *points.columns)
    )


def _clamp_to_unit_interval(value: Column, if_null: int) -> Column:
    return greatest(least(coalesce(value, lit(if_null)), lit(1)), lit(0))
