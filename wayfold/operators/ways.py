"""Operations on ways as ordered sequences of nodes.

A way's *path* is its distinct `way_nodes` rows, ordered by position and then node id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wayfold.functions import geo
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import most_common
from wayfold.operators.sequences import with_next

PATH_ORDER = ("position", "node_id")


def get_valid_positions(nodes: DataFrame) -> DataFrame:
    """Return the `id`, `lat` and `lon` of nodes with valid coordinates."""
    return nodes.filter(geo.is_located()).select("id", "lat", "lon")


def most_used_nodes(way_nodes: DataFrame, nodes: DataFrame, limit: int) -> DataFrame:
    """Return the rows of `nodes` whose id is among the `limit` most referenced in `way_nodes`."""
    top_node_ids = most_common(way_nodes, "node_id", limit).select(
        col("node_id").alias("id")
    )
    return nodes.join(top_node_ids, "id", "left_semi")


def with_coordinates(
    way_nodes: DataFrame, nodes: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `lat` and `lon` to each row; null if the node is missing or has invalid coordinates."""
    return skew_join(
        way_nodes,
        get_valid_positions(nodes).withColumnRenamed("id", "node_id"),
        "node_id",
        how,
    )


def compute_way_lengths(
    way_nodes: DataFrame, nodes: DataFrame, size_reference: DataFrame | None = None
) -> DataFrame:
    """Compute each way's `length_m` and number of path `entries`.

    Gaps left by missing nodes do not count toward the length. `size_reference` defaults to
    `way_nodes` and is passed to `sequences.with_next`.
    """
    size_reference = way_nodes if size_reference is None else size_reference
    node_pairs = with_next(
        with_coordinates(way_nodes, nodes), "id", PATH_ORDER, size_reference
    )
    length = coalesce(
        F.sum(geo.distance_m("lat", "lon", "next.lat", "next.lon")), lit(0.0)
    )
    return node_pairs.groupBy("id").agg(
        length.alias("length_m"), count("*").alias("entries")
    )
