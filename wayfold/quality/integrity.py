"""Integrity checks for the stored tables. They report violations without removing any data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftright,
    some,
    when,
)

from wayfold.functions import geo
from wayfold.operators.joins import skew_join
from wayfold.operators.keys import find_missing_parents
from wayfold.operators.ranking import count_rows
from wayfold.operators.sequences import with_next
from wayfold.operators.unions import union_all
from wayfold.schemas import BIGINT, FOREIGN_KEYS
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node and way ids that child rows reference but that are missing from the parent table."""
    data = MapData(spark, data_dir)
    return union_all(
        find_missing_parents(data[child], column, data[parent]).select(
            lit(child).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def way_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per way and `problem` in its node list. Duplicate rows are ignored.

    'too_short': fewer than two distinct nodes. 'position_gap': positions are not contiguous
    from 0. 'position_clash': multiple nodes at one position. 'repeated_node': the same node at
    consecutive positions. 'missing_node': a reference to a node that does not exist.
    """
    data = MapData(spark, data_dir)
    node_ids = data["node"].select(col("id").alias("node_id"))
    dangling_refs = skew_join(
        data["way_nodes"], node_ids, "node_id", "left_anti", compact=True
    )
    incomplete = (
        dangling_refs.select("id")
        .distinct()
        .withColumn("problems", lit(["missing_node"]))
    )

    way_nodes = with_next(data["way_nodes"], "id", ["node_id", "position"])
    is_repeated = (col("next.node_id") == col("node_id")) & (
        col("next.position") == col("position").cast(BIGINT) + 1
    )
    # A distinct count needs a hash table row per entry; a bitmap needs one per 64 positions.
    position_bit = expr("shiftleft(1L, position & 63)")
    bucket_stats = way_nodes.groupBy("id", shiftright("position", 6)).agg(
        bit_count(bit_or(position_bit)).alias("positions"),
        count("*").alias("entries"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
        F.min("node_id").alias("min_node"),
        F.max("node_id").alias("max_node"),
        some(is_repeated).alias("doubled"),
    )
    num_positions = coalesce(F.sum("positions"), lit(0))
    checks = {
        "too_short": F.min("min_node") == F.max("max_node"),
        "position_gap": (F.min("min_position") != 0)
        | (F.max("max_position") != num_positions - 1),
        "position_clash": F.sum("entries") > num_positions,
        "repeated_node": some("doubled"),
    }
    problems = array(*[when(failed, name) for name, failed in checks.items()])
    checked = bucket_stats.groupBy("id").agg(array_compact(problems).alias("problems"))
    ways = skew_join(
        data["way"], union_all([checked, incomplete]), "id", "left", compact=True
    )
    problem = explode(coalesce("problems", lit(["too_short"])))
    return ways.select("id", problem.alias("problem"))


def unused_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untagged nodes that no way references; `twin_id` is the smallest other colocated id."""
    data = MapData(spark, data_dir)
    unused = data["node"].join(get_node_references(data).distinct(), "id", "left_anti")
    return unused.select("id", "lat", "lon", "uid").join(
        find_colocated_nodes(data["node"]), "id", "left"
    )


def misplaced_nodes(
    spark: SparkSession, data_dir: str, swap_ratio: int = 100
) -> DataFrame:
    """Return nodes with incorrect coordinates, along with the `problem` and their changeset.

    'out_of_range': invalid coordinates. 'zero': at (0, 0), as after a failed GPS fix. 'swapped':
    the one-degree cell with latitude and longitude swapped has at least `swap_ratio` times as many
    nodes as the node's current cell.
    """
    nodes = MapData(spark, data_dir)["node"].withColumns(
        {"y": geo.degree_cell("lat", 1), "x": geo.degree_cell("lon", 1)}
    )
    cell_counts = count_rows(nodes.filter(geo.is_located()), "y", "x")
    cell_pairs = cell_counts.join(cell_counts.toDF("x", "y", "mirror_num"), ["y", "x"])
    # Safe to broadcast: there are at most 65,341 one-degree cells.
    swapped_cells = broadcast(
        cell_pairs.filter(col("mirror_num") >= swap_ratio * col("num"))
    )
    problem = (
        when(~geo.is_located(), "out_of_range")
        .when((col("lat") == 0) & (col("lon") == 0), "zero")
        .when(col("mirror_num").isNotNull(), "swapped")
    )
    return (
        nodes.join(swapped_cells, ["y", "x"], "left")
        .select("id", "lat", "lon", "changeset", problem.alias("problem"))
        .dropna(subset="problem")
    )


def get_node_references(data: MapData) -> DataFrame:
    """Return the node `id` of every `node_tags` and `way_nodes` row, even if the node is missing."""
    way_refs = data["way_nodes"].select(col("node_id").alias("id"))
    return data["node_tags"].select("id").unionByName(way_refs)


def find_colocated_nodes(nodes: DataFrame) -> DataFrame:
    """Find nodes with identical coordinates; `twin_id` is the smallest other id at that location.

    Only the two smallest ids per location are needed, so cost is linear however many nodes share it.
    """
    located = nodes.filter(geo.is_located())
    shared_locations = (
        located.groupBy("lat", "lon")
        .agg(F.min("id").alias("twin_id"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    colocated = skew_join(located, materialize(shared_locations), ["lat", "lon"])
    duplicates = materialize(
        colocated.filter(col("id") != col("twin_id")).select("id", "twin_id")
    )
    min_id_nodes = duplicates.groupBy("twin_id").agg(F.min("id")).toDF("id", "twin_id")
    return duplicates.unionByName(min_id_nodes)
