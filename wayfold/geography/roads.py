"""Geometry and connectivity queries on ways and the road network.

A *road* is any id with a `highway` tag. Distances are great-circle metres. A node that is missing
or has invalid coordinates leaves a gap in the polyline; its neighbours are not connected across it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    lit,
    nvl2,
    sort_array,
    struct,
    transform,
)

from wayfold.functions import geo
from wayfold.functions.text import lower_ascii, trim_ascii
from wayfold.operators.components import (
    connected_components,
    build_edges_by_shared_columns,
)
from wayfold.operators.joins import skew_join
from wayfold.operators.proximity import join_within_radius
from wayfold.operators.reachability import shortest_distances
from wayfold.operators.sequences import with_next
from wayfold.operators.tags import (
    HIGHWAY,
    NAME,
    get_ids_with_tag,
    pivot_tags,
    get_tag_values,
)
from wayfold.operators.unions import union_all
from wayfold.operators.ways import (
    PATH_ORDER,
    most_used_nodes,
    get_valid_positions,
    compute_way_lengths,
    with_coordinates,
)
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize

# Prevents floating-point error from excluding the last node of a perfectly straight path.
_RANGE_MARGIN = 1.0001


def way_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way's `lats`, `lons`, `missing` node count, `closed` flag and length."""
    data = MapData(spark, data_dir)
    point = struct(*PATH_ORDER, "lat", "lon")
    paths = (
        with_coordinates(data["way_nodes"], data["node"])
        .groupBy("id")
        .agg(sort_array(collect_set(point)).alias("path"))
    )
    path = col("path")
    num_points = array_size("path")

    def segment_length_m(current: Column, index: Column) -> Column:
        previous = get(path, index - 1)
        return geo.haversine_m(
            previous["lat"], previous["lon"], current["lat"], current["lon"]
        )

    segment_lengths = array_compact(transform(path, segment_length_m))
    endpoints_match = get(path, 0)["node_id"] == get(path, num_points - 1)["node_id"]
    return (
        data["way"]
        .join(paths, "id", "left")
        .withColumn("path", coalesce(path, array()))
        .withColumn("lats", array_compact("path.lat"))
        .select(
            "id",
            "lats",
            array_compact("path.lon").alias("lons"),
            (num_points - array_size("lats")).cast("bigint").alias("missing"),
            ((num_points >= 4) & endpoints_match).alias("closed"),
            aggregate(segment_lengths, lit(0.0), lambda acc, x: acc + x).alias(
                "length_m"
            ),
        )
    )


def road_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road count, total kilometres and named-road kilometres for each road class."""
    data = MapData(spark, data_dir)
    roads = pivot_tags(data["way_tags"], road_class=HIGHWAY, name=NAME).dropna(
        subset="road_class"
    )
    length = coalesce("length_m", lit(0.0))
    return (
        roads.join(
            compute_way_lengths(
                get_road_way_nodes(data), data["node"], data["way_nodes"]
            ),
            "id",
            "left",
        )
        .groupBy("road_class")
        .agg(
            count("*").alias("roads"),
            (F.sum(length) / 1000).alias("length_km"),
            (F.sum(nvl2("name", length, lit(0.0))) / 1000).alias("named_km"),
        )
    )


def road_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes shared by two or more distinct roads, with those roads' sorted names."""
    data = MapData(spark, data_dir)
    road_nodes = get_road_way_nodes(data).select("id", "node_id").distinct()
    shared = (
        road_nodes.groupBy("node_id")
        .agg(count("*").alias("roads"))
        .filter(col("roads") >= 2)
    )
    # Join names last, so a road's names are replicated only to its junctions.
    names = get_tag_values(data["way_tags"], NAME, "name")
    junctions = (
        skew_join(skew_join(road_nodes, shared, "node_id"), names, "id", "left")
        .groupBy("node_id")
        .agg(
            F.max("roads").alias("roads"),
            sort_array(collect_set("name")).alias("names"),
        )
        .withColumnRenamed("node_id", "id")
    )
    return data["node"].select("id", "lat", "lon").join(junctions, "id")


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road with the minimum road id and road count of its connected component."""
    data = MapData(spark, data_dir)
    roads = get_ids_with_tag(data["way_tags"], HIGHWAY)
    road_nodes = skew_join(data["way_nodes"].select("id", "node_id"), roads, "id")
    components = connected_components(
        build_edges_by_shared_columns(road_nodes, ["node_id"])
    )
    return roads.join(components, "id", "left").select(
        "id",
        coalesce("component", "id").alias("component"),
        coalesce("size", lit(1)).alias("roads"),
    )


def merge_street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge connected road segments with the same name, ignoring ASCII case, into streets."""
    data = MapData(spark, data_dir)
    segments = materialize(
        pivot_tags(data["way_tags"], road_class=HIGHWAY, name=NAME)
        .dropna()
        .select("id", lower_ascii(trim_ascii("name")).alias("name"))
        .filter(col("name") != "")
    )
    road_nodes = skew_join(data["way_nodes"].select("id", "node_id"), segments, "id")
    components = connected_components(
        build_edges_by_shared_columns(road_nodes, ["name", "node_id"])
    )
    return (
        skew_join(union_all([segments, road_nodes]), components, "id", "left")
        .groupBy(coalesce("component", "id").alias("street_id"), "name")
        .agg(
            coalesce(F.max("size"), lit(1)).alias("pieces"),
            count_distinct("node_id").alias("nodes"),
        )
    )


def walk_range_of_busiest_nodes(
    spark: SparkSession, data_dir: str, nodes: int = 10, range_m: float = 1000.0
) -> DataFrame:
    """Find all nodes reachable by road within `range_m` of each of the most used nodes.

    Great-circle distance is a lower bound on network distance, so the graph is built only from
    roads within that radius.
    """
    data = MapData(spark, data_dir)
    positions = get_valid_positions(data["node"])
    sources = materialize(most_used_nodes(data["way_nodes"], positions, nodes))
    within_radius = join_within_radius(sources, positions, range_m * _RANGE_MARGIN)
    nearby = materialize(
        within_radius.select("id", "other_id", "other_lat", "other_lon")
    )
    edges = _build_road_edges(data, nearby.toDF("source", "node_id", "lat", "lon"))

    # Add self-loops so a source that is not on any road still reaches itself.
    self_loops = sources.select(
        *[col("id").alias(name) for name in ("source", "a", "b")],
        lit(0.0).alias("length")
    )
    reachable = shortest_distances(
        union_all([edges, self_loops]), range_m, ["lat", "lon"]
    )
    return reachable.toDF("source_id", "node_id", "distance_m")


def get_road_way_nodes(data: MapData) -> DataFrame:
    """Return the `way_nodes` rows that belong to roads, including duplicates."""
    road_tags = data["way_tags"].filter(HIGHWAY.matches())
    return skew_join(data["way_nodes"], road_tags, "id", "left_semi")


def _build_road_edges(data: MapData, nearby: DataFrame) -> DataFrame:
    """Build road edges (`a`, `b`) between the nodes near each `source`, with `a`'s coordinates."""
    way_ids = (
        skew_join(data["way_nodes"], nearby, "node_id", "left_semi")
        .select("id")
        .distinct()
    )
    roads = materialize(
        get_ids_with_tag(data["way_tags"], HIGHWAY).join(way_ids, "id", "left_semi")
    )
    node_pairs = with_next(
        skew_join(data["way_nodes"], roads, "id", "left_semi"), "id", PATH_ORDER
    )

    edges = node_pairs.select(col("node_id").alias("a"), col("next.node_id").alias("b"))
    edges = skew_join(edges, nearby.toDF("source", "a", "lat", "lon"), "a")
    edges = skew_join(
        edges, nearby.toDF("source", "b", "b_lat", "b_lon"), ["source", "b"]
    )
    length = geo.distance_m("lat", "lon", "b_lat", "b_lon").alias("length")
    return edges.select("source", "a", "b", length, "lat", "lon").distinct()
