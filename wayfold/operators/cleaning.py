"""Transformations for cleaning string columns."""

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, replace, when

from wayfold.functions import streets
from wayfold.functions.tag_keys import LOCAL_LANGUAGE, split_tag_key
from wayfold.functions.text import trim_ascii, without_quotes

StreetRules = Literal["classic", "whole_words", "none"]

STREET_KEYS = ("addr:street",)

# The tag key for the editor software. Underscores in its values are part of the name.
EDITOR_KEY = "created_by"


@dataclass(frozen=True)
class Cleaning:
    """Configuration for cleaning raw tags.

    `street_rules` is "classic" (every value, see `functions.streets`), "whole_words" (only values
    under `street_keys`) or "none". `replace_underscores` is off by default because the reports
    match on values such as ``fast_food``.
    """

    language: str = LOCAL_LANGUAGE
    street_rules: StreetRules = "classic"
    street_keys: tuple[str, ...] = STREET_KEYS
    replace_underscores: bool = False

    def __post_init__(self):
        if self.street_rules not in get_args(StreetRules):
            raise ValueError(f"street_rules must be one of {get_args(StreetRules)}")


DEFAULT_CLEANING = Cleaning()


def add_cleaned_tag_columns(
    tags: DataFrame, config: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Add the stored columns `type`, `key` and `value` to raw tags with columns `k` and `v`."""
    tags = tags.withColumn("value", trim_ascii("v"))
    if config.replace_underscores:
        tags = underscores_to_spaces(tags, "value")
    if config.street_rules == "classic":
        tags = normalize_street_names(tags, "value")
    elif config.street_rules == "whole_words":
        value = col("value")
        normalized_street = when(
            col("k").isin(*config.street_keys), streets.standardise_whole_words(value)
        )
        tags = tags.withColumn("value", normalized_street.otherwise(value))
    return tags.withColumns(split_tag_key(col("k"), config.language))


def normalize_street_names(df: DataFrame, column: str) -> DataFrame:
    """Apply the seven classic street rules to a column, in order and exactly once."""
    text = col(column)
    df = df.withColumn("_may_change", streets.may_change(text))
    for rule in streets.CLASSIC_RULES:
        df = df.withColumn(column, when(col("_may_change"), rule(text)).otherwise(text))
    # Use a generator to block Catalyst's predicate pushdown. Each rule references its input several
    # times, so pushing a filter through all seven would inline them into thousands of calls.
    return df.withColumn(column, explode(array(text))).drop("_may_change")


def underscores_to_spaces(tags: DataFrame, column: str) -> DataFrame:
    """Replace underscores with spaces, except where the raw key `k` is `EDITOR_KEY`."""
    with_spaces = replace(column, lit("_"), lit(" "))
    is_editor = col("k") == EDITOR_KEY
    return tags.withColumn(column, when(is_editor, col(column)).otherwise(with_spaces))


def strip_quotes(df: DataFrame) -> DataFrame:
    """Remove ASCII quotes from all string columns, as is done on every table load."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: without_quotes(name) for name in string_columns})
