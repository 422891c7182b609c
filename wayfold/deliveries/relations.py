"""Flatten nested relations into their node and way members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from wayfold.functions.parsing import parse_integer
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import best_per_group
from wayfold.operators.reachability import compute_min_hops
from wayfold.operators.validation import split_by_valid_id_and_version
from wayfold.schemas import PARENT_TABLES
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize


def flatten_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive node and way members of each raw relation.

    Only the latest version of each relation is used. `depth` is the minimum number of membership
    hops (1 for a direct member). Cycles and references to unknown relations add no rows. Only
    edges between relations are traversed iteratively; the far more numerous leaf members are
    joined once.
    """
    relations_df = MapData(spark, data_dir)["raw_elements"].filter(
        col("kind") == "relation"
    )
    valid_df, _ = split_by_valid_id_and_version(
        relations_df.select("id", "version", "seq", "members")
    )
    members_df = materialize(
        best_per_group(valid_df, ["id"], ["version", "seq"])
        .select("id", inline("members"))
        .select("id", "type", parse_integer(col("ref")).alias("ref"))
        .dropna()
        .distinct()
    )
    edges_df = (
        members_df.filter(col("type") == "relation")
        .select("id", "ref")
        .toDF("origin", "target")
    )
    leaves_df = members_df.filter(col("type").isin(*PARENT_TABLES))
    transitive_df = skew_join(
        leaves_df.withColumnRenamed("id", "target"),
        compute_min_hops(edges_df),
        "target",
    )
    return (
        transitive_df.select(col("origin").alias("id"), "type", "ref", "depth")
        .unionByName(leaves_df.withColumn("depth", lit(0)))
        .groupBy("id", "type", "ref")
        .agg(F.min("depth") + 1)
        .toDF("relation_id", "member_type", "member_id", "depth")
    )
