"""Detect rare misspellings and map them to their canonical spellings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from wayfold.operators.joins import skew_join
from wayfold.workspace import materialize


def find_typo_corrections(
    spellings: DataFrame,
    min_length: int,
    max_typo_share: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Map each distinct `spelling`, given its frequency in `uses`, to its correction, `original`.

    Two spellings match if their `within` columns are equal and deleting at most one character from
    each makes them identical (symmetric delete). A spelling is a typo of its most frequent match if
    it is rare in absolute terms (one or two uses) or relative to that match (`max_typo_share`).
    Other spellings, including those shorter than `min_length`, map to themselves. Only the most
    frequent spelling is kept per deletion variant, which avoids enumerating pairs.
    """
    spelling = col("spelling")
    keys = [*within, "spelling"]
    variants = (
        spellings.filter(length(spelling) >= min_length)
        .withColumn("place", explode(sequence(lit(1), length(spelling) + 1)))
        .withColumn(
            "variant", xxhash64(*within, overlay(spelling, lit(""), "place", 1))
        )
    )
    most_frequent = variants.groupBy("variant").agg(
        F.max(struct("uses", "spelling")).alias("best")
    )
    # Force a sort-merge join: Spark underestimates exploded rows and might broadcast far too many.
    most_frequent = most_frequent.hint("merge")
    typos = (
        skew_join(variants, most_frequent, "variant")
        .filter(is_rare(col("uses"), col("best.uses"), max_typo_share))
        .groupBy(*keys)
        .agg(F.max("best")["spelling"].alias("original"))
    )
    typos = resolve_typo_chains(materialize(typos), within)
    correction = coalesce("original", "spelling").alias("original")
    return spellings.join(typos, keys, "left").select(*keys, correction)


def is_rare(count: Column, other_count: Column, max_ratio: float) -> Column:
    """Check that `count` is below `other_count`, and either at most 2 or `max_ratio` of it."""
    return (count < other_count) & (count <= greatest(lit(2), max_ratio * other_count))


def resolve_typo_chains(typos: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Resolve corrections transitively so that each typo maps to its canonical spelling.

    Frequency strictly increases along a chain, so the loop terminates.
    """
    while True:
        next_corrections = typos.select(*within, "spelling", "original").toDF(
            *within, "original", "next"
        )
        joined = skew_join(typos, next_corrections, [*within, "original"], "left")
        if joined.filter(col("next").isNotNull()).isEmpty():
            return typos
        joined = joined.withColumn("original", coalesce("next", "original"))
        typos = materialize(joined.drop("next"))
