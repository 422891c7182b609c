"""Build a routing graph from the road network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, struct

from wayfold.functions import geo
from wayfold.geography.roads import get_road_way_nodes
from wayfold.operators.joins import skew_join
from wayfold.operators.sequences import aggregate_preceding_rows, with_next
from wayfold.operators.tags import HIGHWAY, Tag, pivot_tags
from wayfold.operators.ways import PATH_ORDER, get_valid_positions
from wayfold.schemas import BIGINT, DOUBLE, INT, TEXT, build_schema
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import ParquetTable, commit
from wayfold.workspace import materialize, new_scratch_path

EDGE = build_schema(
    way_id=BIGINT,
    edge=INT,
    from_node=BIGINT,
    to_node=BIGINT,
    length_m=DOUBLE,
    road_class=TEXT,
    oneway=TEXT,
)
VERTEX = build_schema(id=BIGINT, lat=DOUBLE, lon=DOUBLE)


def build_routing_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split roads at junctions into edges with lengths, write the graph and return its edges.

    A road is split at every node that roads reference more than once, and on both sides of nodes
    that are missing or have invalid coordinates. Edges are numbered from 0 along each road, and
    may be self-loops. Writes ``edges`` and ``vertices`` (endpoint coordinates) under `output_dir`.
    """
    data = MapData(spark, data_dir)
    segments = _build_path_segments(
        materialize(get_road_way_nodes(data).distinct()), data["node"]
    )
    numbered_segments = aggregate_preceding_rows(
        segments, ["id"], col("stretch"), F.sum, lit(1), "edge"
    )
    road_attributes = pivot_tags(
        data["way_tags"], road_class=HIGHWAY, oneway=Tag("oneway")
    )
    edge_rows = skew_join(numbered_segments, road_attributes, "id").withColumns(
        {"way_id": col("id"), "edge": coalesce("edge", lit(0)).cast(INT)}
    )
    endpoint_ids = numbered_segments.select(
        explode(array("from_node", "to_node")).alias("id")
    ).distinct()

    target_dir = output_dir or new_scratch_path(spark, "graph")
    edges = ParquetTable(spark, f"{target_dir}/edges", EDGE)
    vertices = ParquetTable(spark, f"{target_dir}/vertices", VERTEX)
    commit(
        vertices.replacing(data["node"].join(endpoint_ids, "id", "left_semi")),
        edges.replacing(edge_rows),
    )
    return edges.read()


def _build_path_segments(way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split paths into segments with endpoints and lengths. `stretch` orders them within a way."""
    junction_flags = way_nodes.groupBy("node_id").agg(
        (count("*") > 1).alias("junction")
    )
    road_nodes = junction_flags.join(
        get_valid_positions(nodes).withColumnRenamed("id", "node_id"), "node_id"
    )
    node_pairs = with_next(
        skew_join(way_nodes, road_nodes, "node_id", "left"), "id", PATH_ORDER, way_nodes
    )
    node_pairs = node_pairs.select(
        "id",
        struct(*PATH_ORDER).alias("here"),
        struct("next.position", "next.node_id").alias("there"),
        geo.distance_m("lat", "lon", "next.lat", "next.lon").alias("length_m"),
        # A next node without valid coordinates ends the segment, just as a junction does.
        coalesce("next.junction", lit(True)).cast(INT).alias("ends"),
    )
    return (
        aggregate_preceding_rows(
            node_pairs, ["id"], col("here"), F.sum, col("ends"), "stretch"
        )
        .dropna(subset="length_m")
        .groupBy("id", coalesce("stretch", lit(0)).alias("stretch"))
        .agg(
            F.min("here")["node_id"].alias("from_node"),
            F.max("there")["node_id"].alias("to_node"),
            F.sum("length_m").alias("length_m"),
        )
    )
