"""Detect spelling variants in street names and tag values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, translate

from wayfold.functions.tag_keys import DEFAULT_TAG_TYPE
from wayfold.functions.text import lower_ascii, trim_ascii
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import most_common_value, count_rows
from wayfold.operators.similarity import find_similar_pairs
from wayfold.operators.tags import STREET
from wayfold.operators.typos import find_typo_corrections
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize

# Keys whose values are categorical rather than free text.
CATEGORY_KEYS = (
    "amenity",
    "building",
    "cuisine",
    "highway",
    "landuse",
    "shop",
    "surface",
)

# Shorter spellings are too often one edit away from a different word.
_MIN_CATEGORY_LENGTH = 5

_MAX_TYPO_SHARE = 0.1


def similar_street_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find all pairs of near-duplicate street names in addresses, as candidates for correction.

    Names are trimmed and lower-cased; `similarity` is the Jaccard index of their trigrams.
    """
    streets = MapData(spark, data_dir).tags().filter(STREET.matches())
    names = streets.select(lower_ascii(trim_ascii("value")).alias("text"))
    return find_similar_pairs(names, threshold).toDF("name_a", "name_b", "similarity")


def tag_value_typos(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Find likely typos in categorical tag values and return a `suggestion` for each.

    A value is flagged if it differs from a more frequent one in case, in spaces for underscores or
    by a rare typo. Lists are split on semicolons. `num` is the value's occurrence count.
    """
    tags = MapData(spark, data_dir).tags()
    exploded = tags.filter(
        (col("type") == DEFAULT_TAG_TYPE) & col("key").isin(*keys)
    ).select("key", explode(split("value", ";")).alias("piece"))
    values = count_rows(exploded, "key", trim_ascii("piece").alias("value"))
    values = materialize(
        values.withColumn("spelling", translate(lower_ascii("value"), " ", "_"))
    )
    spelling_counts = values.groupBy("key", "spelling").agg(F.sum("num").alias("uses"))
    corrections = find_typo_corrections(
        spelling_counts, _MIN_CATEGORY_LENGTH, _MAX_TYPO_SHARE, within=["key"]
    )
    resolved = skew_join(values, corrections, ["key", "spelling"])
    suggestion = most_common_value("value", col("num")).alias("suggestion")
    canonical_values = resolved.groupBy("key", "original").agg(suggestion)
    return (
        skew_join(resolved, canonical_values, ["key", "original"])
        .filter(col("value") != col("suggestion"))
        .select("key", "value", "num", "suggestion")
    )
