"""Reports on contributors and their edit activity.

A single import account may own much of the map, so data is pre-aggregated before grouping by
account to limit skew. Timestamps that are invalid or not in the standard format are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    row_number,
    substring,
    when,
)

from wayfold.functions import geo
from wayfold.functions.parsing import format_edit_time, parse_edit_time
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import most_common_value, count_rows
from wayfold.operators.unions import union_all
from wayfold.schemas import PARENT_TABLES
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize


def contributor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's most frequent name, edit counts, active period and share of the map."""
    data = MapData(spark, data_dir)
    changeset_stats = (
        data.edits()
        .withColumn("time", parse_edit_time(col("timestamp")))
        .groupBy("uid", "user", "changeset")
        .agg(
            *_element_counts(),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    # Compute each account's subtotals by user name and by changeset in a single pass.
    count_cols = ("nodes", "ways")
    grouping_sets = [["uid", "user"], ["uid", "changeset"]]
    subtotals = changeset_stats.groupingSets(
        grouping_sets, "uid", "user", "changeset"
    ).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    profiles = subtotals.groupBy("uid").agg(
        most_common_value("user", col("nodes") + col("ways")).alias("user"),
        *[
            F.sum(when(col("changeset").isNull(), col(name))).alias(name)
            for name in count_cols
        ],
        count("changeset").alias("changesets"),
        format_edit_time(F.min("first")).alias("first_edit"),
        format_edit_time(F.max("last")).alias("last_edit"),
    )
    tagged_elements = union_all(
        count_rows(data[f"{kind}_tags"], "id").join(data[kind], "id")
        for kind in PARENT_TABLES
    )
    tag_counts = tagged_elements.groupBy("uid").agg(F.sum("num").alias("tags"))
    share = (col("nodes") + col("ways")) / count_rows(data.edits()).scalar()
    return (
        profiles.join(tag_counts, "uid", "left")
        .fillna(0, "tags")
        .select(
            "uid", "user", *count_cols, "tags", "changesets", "first_edit", "last_edit"
        )
        .withColumn("share", share)
    )


def user_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with multiple user names and user names shared by multiple accounts.

    These conflicts explain why account counts and rankings by user name can disagree.
    """
    pair_counts = materialize(
        count_rows(MapData(spark, data_dir).edits(), "uid", "user")
    )
    count_col_by_key = {"uid": "names_of_uid", "user": "uids_of_name"}
    result = pair_counts
    for key, column in count_col_by_key.items():
        duplicates = (
            pair_counts.groupBy(key)
            .agg(count("*").alias(column))
            .filter(col(column) > 1)
        )
        result = skew_join(result, duplicates, key, "left").fillna(1, column)
    conflicts = result.filter(greatest(*count_col_by_key.values()) > 1)
    return conflicts.select("uid", "user", "num", *count_col_by_key.values())


def monthly_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits, active accounts and new accounts per UTC month, with a running total of edits."""
    dated_edits = (
        MapData(spark, data_dir)
        .edits()
        .filter(parse_edit_time(col("timestamp")).isNotNull())
    )
    by_account_month = dated_edits.groupBy(
        "uid", substring("timestamp", 1, 7).alias("month")
    )
    # Partitions of both windows hold at most one row per calendar month.
    is_first_month = row_number().over(Window.partitionBy("uid").orderBy("month")) == 1
    running_total = F.sum(col("nodes") + col("ways")).over(Window.orderBy("month"))
    return (
        by_account_month.agg(*_element_counts())
        .withColumn("is_new", is_first_month)
        .groupBy("month")
        .agg(
            F.sum("nodes").alias("nodes"),
            F.sum("ways").alias("ways"),
            count("*").alias("users"),
            count_if("is_new").alias("new_users"),
        )
        .withColumn("running_total", running_total)
    )


def changeset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changeset's size, account count, duration and bounding box, to spot bulk imports."""
    return summarise_changesets(MapData(spark, data_dir).edits())


def summarise_changesets(edits: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate `MapData.edits` by changeset. The bounding box excludes invalid coordinates."""
    bounds = [
        agg_func(when(geo.is_located(), col(axis))).alias(f"{name}_{axis}")
        for axis in ("lat", "lon")
        for name, agg_func in (("min", F.min), ("max", F.max))
    ]
    return (
        edits.withColumn("time", parse_edit_time(col("timestamp")))
        .groupBy("changeset")
        .agg(
            *_element_counts(),
            count_distinct("uid").alias("users"),
            (F.max("time") - F.min("time")).alias("seconds"),
            *bounds,
            *aggregates,
        )
    )


def _element_counts() -> list[Column]:
    return [count_if(col("kind") == kind).alias(f"{kind}s") for kind in PARENT_TABLES]
