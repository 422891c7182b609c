"""Standard reports on loaded map data.

Stored text is not normalized, and counts include duplicate and orphaned rows. All top-N reports
break ties by ascending value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from wayfold.functions.tag_keys import LOCAL_LANGUAGE
from wayfold.functions.text import contains_keyword
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import count_rows, most_common
from wayfold.operators.tags import BUSINESS_KEYS, EATERIES
from wayfold.operators.unions import stack, union_all
from wayfold.operators.ways import most_used_nodes
from wayfold.sources.map_data import MapData

LIST_LENGTH = 10

_TAG_TABLES = ("node_tags", "way_tags")


def language_tag_counts(
    spark: SparkSession, data_dir: str, language: str = LOCAL_LANGUAGE
) -> DataFrame:
    """Count local-language tags separately for nodes and ways."""
    data = MapData(spark, data_dir)
    is_local_language = contains_keyword("key", f":{language}")
    counts_by_table = {
        name: count_rows(data[name].filter(is_local_language)) for name in _TAG_TABLES
    }
    return stack("table_name", counts_by_table)


def top_amenities(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "amenity",
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return the most common values of node tags whose key contains `keyword`, in any namespace."""
    tags_df = MapData(spark, data_dir)["node_tags"]
    return most_common(tags_df.filter(contains_keyword("key", keyword)), "value", limit)


def top_banks(
    spark: SparkSession, data_dir: str, keyword: str = "bank", limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the most common bank names, counting name, operator and brand tags, not nodes."""
    tags_df = MapData(spark, data_dir)["node_tags"]
    banks_df = tags_df.filter(
        col("key").isin(*BUSINESS_KEYS) & contains_keyword("value", keyword)
    )
    return most_common(banks_df, "value", limit)


def top_cuisines(
    spark: SparkSession,
    data_dir: str,
    eateries: Sequence[str] = EATERIES,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top cuisines of nodes with any tag value in `eateries`. Lists are not split."""
    tags_df = MapData(spark, data_dir)["node_tags"]
    eatery_ids_df = tags_df.filter(col("value").isin(*eateries)).select("id").distinct()
    cuisines_df = skew_join(
        tags_df.filter(col("key") == "cuisine"), eatery_ids_df, "id", "left_semi"
    )
    return most_common(cuisines_df, "value", limit)


def road_tag_count(
    spark: SparkSession, data_dir: str, keyword: str = "road"
) -> DataFrame:
    """Count way tags (not distinct ways) whose value contains `keyword`."""
    return count_rows(
        MapData(spark, data_dir)["way_tags"].filter(contains_keyword("value", keyword))
    )


def busiest_nodes(
    spark: SparkSession, data_dir: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Select the `limit` node IDs most referenced by ways, then drop any missing from `node`."""
    data = MapData(spark, data_dir)
    return most_used_nodes(data["way_nodes"], data["node"], limit).select("id")


def busiest_node_tags(
    spark: SparkSession, data_dir: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return all tags of the most referenced nodes."""
    tags_df = MapData(spark, data_dir)["node_tags"]
    top_node_ids_df = broadcast(busiest_nodes(spark, data_dir, limit))
    return tags_df.join(top_node_ids_df, "id", "left_semi")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five map tables."""
    tables = MapData(spark, data_dir).tables()
    return stack("table_name", {name: count_rows(df) for name, df in tables.items()})


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct user IDs that last edited a node or way."""
    return MapData(spark, data_dir).edits().agg(count_distinct("uid").alias("num"))


def top_contributors(
    spark: SparkSession, data_dir: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the contributors with the most nodes and ways, grouped by user name, not user ID."""
    return most_common(MapData(spark, data_dir).edits(), "user", limit)


def report_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = LOCAL_LANGUAGE,
    amenity_keyword: str = "amenity",
    bank_keyword: str = "bank",
    road_keyword: str = "road",
    eateries: Sequence[str] = EATERIES,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Union all standard reports into one DataFrame so that Spark runs them in parallel.

    `report` holds the report name and `item` holds the table name, value or user. `id`, `key`,
    `type` and `num` are null for reports that lack those columns.
    """
    reports = {
        "top_amenities": top_amenities(spark, data_dir, amenity_keyword, limit),
        "top_banks": top_banks(spark, data_dir, bank_keyword, limit),
        "top_cuisines": top_cuisines(spark, data_dir, eateries, limit),
        "busiest_nodes": busiest_nodes(spark, data_dir, limit),
        "busiest_node_tags": busiest_node_tags(spark, data_dir, limit),
        "unique_users": unique_users(spark, data_dir),
        "top_contributors": top_contributors(spark, data_dir, limit),
    }
    rename_map = dict.fromkeys(("table_name", "value", "user"), "item")
    reports_df = stack(
        "report",
        {name: df.withColumnsRenamed(rename_map) for name, df in reports.items()},
    )
    tables = MapData(spark, data_dir).tables()
    count_dfs = [
        _compute_table_counts(name, df, language, road_keyword)
        for name, df in tables.items()
    ]
    return union_all([reports_df, *count_dfs]).select(
        "report", "item", "id", "key", "type", "num"
    )


def _compute_table_counts(
    name: str, rows: DataFrame, language: str, road_keyword: str
) -> DataFrame:
    """Compute a table's row count and any applicable language and road tag counts in one scan."""
    count_exprs = {("table_row_counts", name): count("*")}
    if name in _TAG_TABLES:
        count_exprs["language_tag_counts", name] = count_if(
            contains_keyword("key", f":{language}")
        )
    if name == "way_tags":
        count_exprs["road_tag_count", None] = count_if(
            contains_keyword("value", road_keyword)
        )
    entries = [
        struct(lit(report).alias("report"), lit(item).alias("item"), expr.alias("num"))
        for (report, item), expr in count_exprs.items()
    ]
    return rows.agg(array(*entries).alias("entries")).select(inline("entries"))
