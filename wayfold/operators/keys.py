"""Primary and foreign key checks, since Parquet tables cannot enforce these constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import count_rows


class DuplicateKeyError(ValueError):
    """Raised when a strict load finds a duplicate primary key."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its lowest `seq` as `first_seq`.

    Only keys are shuffled. The result is usually small, so `flag_duplicates` can then avoid
    shuffling the wide rows.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min("seq").alias("first_seq"), count("*").alias("num"))
        .filter(col("num") > 1)
        .drop("num")
    )


def flag_duplicates(
    df: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `repeat` flag that is true if a row with a lower `seq` has the same key."""
    is_duplicate = coalesce(col("seq") > col("first_seq"), lit(False))
    flagged = skew_join(df, duplicate_keys, keys, "left").withColumn(
        "repeat", is_duplicate
    )
    return flagged.drop("first_seq")


def find_missing_parents(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return foreign key values absent from `parents` as `missing_id`, with row counts in `num`."""
    reference_counts = count_rows(children, col(foreign_key).alias("id"))
    return reference_counts.join(parents, "id", "left_anti").withColumnRenamed(
        "id", "missing_id"
    )
