"""Look up elements and their properties in the long-format tag tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wayfold.functions.tag_keys import DEFAULT_TAG_TYPE
from wayfold.operators.joins import skew_join


class Tag(NamedTuple):
    """A tag key and its namespace, both matched exactly."""

    key: str
    type: str = DEFAULT_TAG_TYPE

    def matches(self) -> Column:
        """Return a predicate for tag rows with this key and type."""
        return (col("key") == self.key) & (col("type") == self.type)


AMENITY = Tag("amenity")
BUILDING = Tag("building")
CUISINE = Tag("cuisine")
HIGHWAY = Tag("highway")
NAME = Tag("name")
OPERATOR = Tag("operator")
SHOP = Tag("shop")
STREET = Tag("street", "addr")

# The amenities that serve food.
EATERIES = ("restaurant", "cafe", "fast_food")

# The tag keys that can hold a business name.
BUSINESS_KEYS = ("name", "operator", "brand")


def local_name_tag(language: str) -> Tag:
    """Return the name tag for the given language."""
    return Tag(f"name:{language}")


def get_ids_with_tag(tags: DataFrame, tag: Tag) -> DataFrame:
    """Return the distinct ids that have the tag."""
    return tags.filter(tag.matches()).select("id").distinct()


def get_tag_values(tags: DataFrame, tag: Tag, output_column: str) -> DataFrame:
    """Return the distinct pairs of `id` and tag value, with the value in `output_column`."""
    return (
        tags.filter(tag.matches())
        .select("id", col("value").alias(output_column))
        .distinct()
    )


def pivot_tags(tags: DataFrame, **columns: Tag) -> DataFrame:
    """Pivot to one row per id that has any of the tags, with each tag's minimum value or null."""
    aggregates = [
        F.min(when(tag.matches(), col("value"))).alias(column)
        for column, tag in columns.items()
    ]
    matches_any_tag = reduce(or_, (tag.matches() for tag in columns.values()))
    return tags.filter(matches_any_tag).groupBy("id").agg(*aggregates)


def get_tags_of_matching_elements(
    tags: DataFrame, condition: Column, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return all tag rows of the elements that have at least one row matching `condition`."""
    return skew_join(
        tags, tags.filter(condition).select(*keys).distinct(), keys, "left_semi"
    )
