"""Approximate reports using fixed-size sketches, for when exact results need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    some,
    spark_partition_id,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import BinaryType

from wayfold.functions.parsing import parse_edit_time
from wayfold.operators.tags import BUILDING, HIGHWAY
from wayfold.schemas import BIGINT, TEXT, build_schema
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import ParquetTable, commit
from wayfold.workspace import new_scratch_path

PERIOD_SUMMARY = build_schema(
    period=TEXT, elements=BIGINT, users=BinaryType(), changesets=BinaryType()
)

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14

# Pre-aggregate per-task sketches into this many groups to bound the input of the final merge.
_MERGE_GROUPS = 256


def approx_unique_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct user IDs and changesets per year and overall (period 'all').

    Each year's HyperLogLog sketches are saved to `output_dir`. Summaries from multiple datasets
    can be unioned and passed to `estimate_periods` without rescanning the source data.
    """
    has_valid_timestamp = parse_edit_time(col("timestamp")).isNotNull()
    period = when(has_valid_timestamp, substring("timestamp", 1, 4)).otherwise(
        "unknown"
    )
    summaries_df = (
        MapData(spark, data_dir)
        .edits()
        .groupBy(period.alias("period"))
        .agg(
            count("*").alias("elements"),
            hll_sketch_agg("uid", _HLL_PRECISION).alias("users"),
            hll_sketch_agg("changeset", _HLL_PRECISION).alias("changesets"),
        )
    )
    summary_table = ParquetTable(
        spark, output_dir or new_scratch_path(spark, "summaries"), PERIOD_SUMMARY
    )
    commit(summary_table.replacing(summaries_df))
    return estimate_periods(summary_table.read())


def estimate_periods(summaries_df: DataFrame) -> DataFrame:
    """Merge `PERIOD_SUMMARY` rows into one estimate per period plus an overall 'all' row."""
    agg_exprs = [
        coalesce(F.sum("elements"), lit(0)).alias("elements"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users"),
        hll_sketch_estimate(hll_union_agg("changesets")).alias("changesets"),
    ]
    overall_df = summaries_df.agg(lit("all").alias("period"), *agg_exprs)
    return summaries_df.groupBy("period").agg(*agg_exprs).unionByName(overall_df)


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, support: float = 0.002
) -> DataFrame:
    """Estimate the most frequent node and way tags in a single pass with bounded memory.

    Includes every tag with a relative frequency of at least `support`, and none below half that
    threshold. The error in `num` is at most `support / 8` times the total row count.
    """
    # A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
    num_counters = lit(math.ceil(3.5 / (support / 8)))
    threshold = 0.75 * support
    tag_json = to_json(array("type", "key", "value"))
    sketches_df = (
        MapData(spark, data_dir)
        .tags()
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            call_function("approx_top_k_accumulate", tag_json, num_counters).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable empty sketch.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / support))
    )
    tag_fields = from_json("item", "array<string>")
    return (
        merged_df.select("rows", inline(top_items))
        .filter(col("count") >= threshold * col("rows"))
        .select(
            *[
                tag_fields[i].alias(name)
                for i, name in enumerate(("type", "key", "value"))
            ],
            col("count").alias("num"),
        )
    )


def approx_way_size_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the position count per way for roads, buildings and other ways.

    Each `size` is an observed value, with a relative rank error of at most 1/10,000.
    """
    data = MapData(spark, data_dir)
    sizes_df = (
        data["way_nodes"].groupBy("id").agg(count_distinct("position").alias("size"))
    )
    categories_df = (
        data["way_tags"]
        .filter(HIGHWAY.matches() | BUILDING.matches())
        .groupBy("id")
        .agg(
            when(some(HIGHWAY.matches()), "road")
            .otherwise("building")
            .alias("category")
        )
    )
    quantiles = percentile_approx(
        "size", [percent / 100 for percent in percents], 10_000
    )
    return (
        data["way"]
        .join(sizes_df, "id", "left")
        .join(categories_df, "id", "left")
        .fillna({"size": 0, "category": "other"})
        .groupBy("category")
        .agg(count("*").alias("ways"), quantiles.alias("size"))
        .withColumn("percent", lit(list(percents)))
        .select("category", "ways", inline(arrays_zip("percent", "size")))
        .select("category", "percent", "ways", "size")
    )
