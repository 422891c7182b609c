"""Point-in-polygon queries for buildings, parks and other areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, struct

from wayfold.operators.joins import skew_join
from wayfold.operators.polygons import points_in_polygons
from wayfold.operators.sequences import with_next
from wayfold.operators.tags import HIGHWAY, NAME, get_ids_with_tag, pivot_tags
from wayfold.operators.ways import PATH_ORDER, get_valid_positions, with_coordinates
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize

# Tolerance in degrees for treating a node as lying on a polygon boundary.
_ON_THE_LINE = 1e-12


def nodes_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tagged node to the id and name of every area containing it, boundary included.

    An area is a closed, non-road way with at least four node references, all with valid
    coordinates. Areas may be concave, nested or self-intersecting.
    """
    data = MapData(spark, data_dir)
    tagged_nodes_df = get_valid_positions(data["node"]).join(
        data["node_tags"].select("id").distinct(), "id"
    )
    matches_df = points_in_polygons(
        tagged_nodes_df.toDF("point", "y", "x"),
        _build_polygon_edges(data),
        _ON_THE_LINE,
    )
    names_df = pivot_tags(data["way_tags"], area_name=NAME).withColumnRenamed(
        "id", "way_id"
    )
    return skew_join(matches_df.toDF("way_id", "node_id"), names_df, "way_id", "left")


def _build_polygon_edges(data: MapData) -> DataFrame:
    sort_key = struct(*PATH_ORDER)
    closed_ways_df = (
        data["way_nodes"]
        .groupBy("id")
        .agg((F.min(sort_key)["node_id"] == F.max(sort_key)["node_id"]).alias("closed"))
        .filter("closed")
        .join(data["way"], "id", "left_semi")
        .join(get_ids_with_tag(data["way_tags"], HIGHWAY), "id", "left_anti")
    )
    way_nodes_df = skew_join(data["way_nodes"], closed_ways_df, "id", "left_semi")
    vertices_df = with_coordinates(way_nodes_df, data["node"])
    edges_df = materialize(
        with_next(vertices_df, "id", PATH_ORDER, sized_like=data["way_nodes"])
    )
    is_complete = (count("*") >= 4) & every(col("lat").isNotNull())
    complete_rings_df = (
        edges_df.groupBy("id").agg(is_complete.alias("whole")).filter("whole")
    )
    return (
        skew_join(edges_df.dropna(subset="next"), complete_rings_df, "id", "left_semi")
        .select("id", "lon", "lat", "next.lon", "next.lat")
        .toDF("polygon", "x1", "y1", "x2", "y2")
    )
