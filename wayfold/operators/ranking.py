"""Counting, ranking and top-N selection. All of these reduce their input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, row_number, struct, when


def count_rows(df: DataFrame, *by: Column | str) -> DataFrame:
    """Count the rows per group as `num`. Without grouping columns, return exactly one row."""
    return df.groupBy(*by).agg(count("*").alias("num"))


def most_common(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the `limit` most frequent values with counts in `num`; ties go to the smaller."""
    return count_rows(df, column).orderBy(desc("num"), column).limit(limit)


def most_common_value(column: str, weight: Column) -> Column:
    """Aggregate to the non-null value with the highest weight; ties go to the smaller value."""
    sort_key = when(col(column).isNotNull(), struct((-weight).alias("_weight"), column))
    return F.min(sort_key)[column]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based `rank`.

    Spark applies the limit within each input partition first, so a hot key shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column
) -> DataFrame:
    """Return one row per group, the highest by `order`, along with any extra `aggregates`."""
    value_columns = [column for column in df.columns if column not in keys]
    best_row = max_by(struct(*value_columns), struct(*order)).alias("_best")
    return (
        df.groupBy(*keys)
        .agg(best_row, *aggregates)
        .select("*", "_best.*")
        .drop("_best")
    )
