"""Lead and running-aggregate window operations that scale to groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, spark_partition_id, struct

from wayfold.operators.joins import skew_join
from wayfold.operators.unions import union_all
from wayfold.workspace import materialize

MAX_WINDOW_ROWS = 100_000


def with_next(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    sized_like: DataFrame | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Deduplicate the rows and add the following row of the group as the struct `next`.

    `key` and `order` together must determine the other columns. A group with more rows than
    `max_window_rows` is range-partitioned into chunks that are linked at their boundaries, so no
    single task has to sort it. If `rows` is expensive to compute, pass a cheaper DataFrame with the
    same keys as `sized_like` to estimate the group sizes.
    """
    value_columns = [
        column for column in rows.columns if column != key and column not in order
    ]
    entry = struct(*order, *value_columns).alias("entry")
    group_sizes = (rows if sized_like is None else sized_like).groupBy(key).count()
    hot_keys = group_sizes.filter(col("count") > max_window_rows).select(key)

    if hot_keys.isEmpty():
        linked = _with_next_unchunked(rows, key, entry)
    else:
        hot_keys = materialize(hot_keys)
        small_groups = skew_join(rows, hot_keys, key, "left_anti")
        large_groups = skew_join(rows, hot_keys, key, "left_semi").select(key, entry)
        linked = union_all(
            [
                _with_next_unchunked(small_groups, key, entry),
                _with_next_chunked(large_groups, key),
            ]
        )
    return linked.select(key, "entry.*", "next")


def aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    agg_func: Callable[[Column], Column],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Aggregate `value` over the group's preceding rows into `output_column`, or null if none.

    `order` must be unique within a group, and `agg_func` must be `F.sum`, `F.min` or `F.max`.
    Rows are range-partitioned into chunks regardless of group boundaries, and only one partial
    aggregate per chunk is carried forward, so no single task has to sort a large group.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    partitioned = rows.repartitionByRange(*keys, order)
    chunks = materialize(partitioned.withColumn("piece", spark_partition_id()))
    prefix_agg = agg_func(agg_func(value)).over(
        preceding.partitionBy(*keys).orderBy("piece")
    )
    chunk_prefixes = (
        chunks.groupBy(*keys, "piece")
        .agg(prefix_agg.alias(output_column))
        .dropna(subset=output_column)
    )
    # Insert the aggregate of the preceding chunks as a synthetic first row of each chunk.
    entries = union_all(
        [chunks.withColumns({output_column: value, "own": lit(True)}), chunk_prefixes]
    )
    running_agg = agg_func(col(output_column)).over(
        preceding.partitionBy(*keys, "piece").orderBy("own", order)
    )
    return (
        entries.withColumn(output_column, running_agg)
        .filter("own")
        .drop("piece", "own")
    )


def _with_next_entry(entries: DataFrame, *keys: str) -> DataFrame:
    """Add `next` and keep only the last of any duplicate entries, avoiding a `distinct` shuffle."""
    next_entry = lead("entry").over(Window.partitionBy(*keys).orderBy("entry"))
    return entries.withColumn("next", next_entry).filter(
        ~col("entry").eqNullSafe(col("next"))
    )


def _with_next_unchunked(rows: DataFrame, key: str, entry: Column) -> DataFrame:
    """Add `next`, building entry structs after the shuffle because flat columns are smaller."""
    # AQE coalesces partitions by compressed size, which would put too many narrow rows in one.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _with_next_entry(
        rows.repartition(num_partitions, key).select(key, entry), key
    )


def _with_next_chunked(entries: DataFrame, key: str) -> DataFrame:
    partitioned = entries.distinct().repartitionByRange(key, "entry")
    chunks = materialize(partitioned.withColumn("piece", spark_partition_id()))
    next_chunk_head = lead(F.min("entry")).over(
        Window.partitionBy(key).orderBy("piece")
    )
    chunk_boundaries = chunks.groupBy(key, "piece").agg(
        next_chunk_head.alias("next_head")
    )
    return (
        _with_next_entry(chunks, key, "piece")
        .join(chunk_boundaries, [key, "piece"])
        .select(key, "entry", coalesce("next", "next_head").alias("next"))
    )
