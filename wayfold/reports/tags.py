"""Tag usage reports. String comparisons are exact unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    some,
    split,
    try_divide,
    when,
)

from wayfold.functions.tag_keys import LOCAL_LANGUAGE
from wayfold.functions.text import lower_ascii, contains_keyword, trim_ascii
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import count_rows, top_per_group
from wayfold.operators.tags import (
    AMENITY,
    BUSINESS_KEYS,
    CUISINE,
    EATERIES,
    HIGHWAY,
    NAME,
    local_name_tag,
    get_tags_of_matching_elements,
    get_tag_values,
)
from wayfold.operators.unions import stack
from wayfold.sources.map_data import MapData

_TAG_KEY = ["kind", "type", "key"]


def search_elements(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "bank",
    keys: Sequence[str] = BUSINESS_KEYS,
) -> DataFrame:
    """Return all tags of nodes and ways whose value for any of `keys` contains `keyword`."""
    condition = col("key").isin(*keys) & contains_keyword("value", keyword)
    return get_tags_of_matching_elements(
        MapData(spark, data_dir).tags(), condition, ["kind", "id"]
    )


def tag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tag key: row, element, distinct and empty value counts, and max value length."""
    tags_df = MapData(spark, data_dir).tags()
    # Two distinct counts in one aggregation would make Spark expand every row into three.
    element_stats_df = tags_df.groupBy(*_TAG_KEY).agg(
        count("*").alias("num"), count_distinct("id").alias("elements")
    )
    value_stats_df = (
        count_rows(tags_df, *_TAG_KEY, "value")
        .groupBy(*_TAG_KEY)
        .agg(
            count("*").alias("distinct_values"),
            F.sum(when(col("value") == "", col("num")).otherwise(0)).alias(
                "empty_values"
            ),
            F.max(length("value")).alias("max_length"),
        )
    )
    return element_stats_df.join(value_stats_df, _TAG_KEY)


def top_values_per_key(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most common values per key with their `rank`, breaking ties by ascending value."""
    counts_df = count_rows(MapData(spark, data_dir).tags(), *_TAG_KEY, "value")
    return top_per_group(counts_df, _TAG_KEY, [desc("num"), "value"], limit)


def cuisines_by_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eateries by amenity and cuisine, after splitting cuisine lists and normalizing case.

    `share` is relative to the eateries of the same amenity type that list at least one cuisine.
    """
    tags_df = MapData(spark, data_dir)["node_tags"]
    eateries_df = get_tag_values(tags_df, AMENITY, "amenity").filter(
        col("amenity").isin(*EATERIES)
    )
    cuisines_df = (
        tags_df.filter(CUISINE.matches())
        .select("id", explode(split("value", ";")).alias("piece"))
        .select("id", lower_ascii(trim_ascii("piece")).alias("cuisine"))
        .filter(col("cuisine") != "")
    )
    eatery_cuisines_df = skew_join(cuisines_df.distinct(), eateries_df, "id")
    totals_df = eatery_cuisines_df.groupBy("amenity").agg(
        count_distinct("id").alias("total")
    )
    counts_df = eatery_cuisines_df.groupBy("amenity", "cuisine").agg(
        count("*").alias("places")
    )
    # Safe to broadcast: the totals have one row for each of the three eatery types.
    return counts_df.join(broadcast(totals_df), "amenity").select(
        "amenity", "cuisine", "places", (col("places") / col("total")).alias("share")
    )


def local_name_coverage(
    spark: SparkSession, data_dir: str, language: str = LOCAL_LANGUAGE
) -> DataFrame:
    """Compute the share of named elements with a local name, per amenity and road class."""
    data = MapData(spark, data_dir)
    is_name = NAME.matches()
    is_local_name = local_name_tag(language).matches()

    def compute_coverage(tags_df: DataFrame, categories_df: DataFrame) -> DataFrame:
        name_flags_df = (
            tags_df.filter(is_name | is_local_name)
            .groupBy("id")
            .agg(
                some(is_name).alias("has_name"), some(is_local_name).alias("has_local")
            )
        )
        return (
            skew_join(categories_df, name_flags_df, "id", "left")
            .groupBy("category")
            .agg(
                count("*").alias("elements"),
                count_if("has_name").alias("named"),
                count_if(col("has_name") & col("has_local")).alias("bilingual"),
            )
        )

    coverage_by_kind = {
        kind: compute_coverage(
            data[f"{kind}_tags"], get_tag_values(data[f"{kind}_tags"], tag, "category")
        )
        for kind, tag in (("node", AMENITY), ("way", HIGHWAY))
    }
    return stack("kind", coverage_by_kind).withColumn(
        "share", try_divide("bilingual", "named")
    )
