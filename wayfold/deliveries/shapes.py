"""The extract job's transformations, exposed as standalone queries over `raw_elements`.

Rows keep their sequence number (`seq`) and tags keep their position (`pos`), so results can be
traced back to their input. The `shape_` queries process only valid nodes and ways; the others
process all tags.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfold.functions.tag_keys import LOCAL_LANGUAGE, split_tag_key
from wayfold.operators.cleaning import (
    STREET_KEYS,
    Cleaning,
    add_cleaned_tag_columns,
    underscores_to_spaces,
)
from wayfold.operators.shaping import (
    explode_tags,
    build_parent_rows,
    build_tag_rows,
    build_way_node_rows,
)
from wayfold.operators.validation import filter_valid_elements
from wayfold.sources.map_data import MapData


def shape_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and trim the eight attributes of each valid node."""
    return build_parent_rows(_read_valid_elements(spark, data_dir), "node", ["seq"])


def shape_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and trim the six attributes of each valid way, leaving the timestamp unchanged."""
    return build_parent_rows(_read_valid_elements(spark, data_dir), "way", ["seq"])


def shape_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags of valid nodes and ways, with split keys and cleaned values."""
    return build_tag_rows(_read_valid_elements(spark, data_dir), ["seq"])


def shape_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node references of each valid way with their zero-based positions."""
    return build_way_node_rows(_read_valid_elements(spark, data_dir), ["seq"])


def split_tag_keys(
    spark: SparkSession, data_dir: str, language: str = LOCAL_LANGUAGE
) -> DataFrame:
    """Split tag keys into a namespace (`type`) and a `key`, except for local-language keys."""
    tags_df = _tags(spark, data_dir).withColumns(split_tag_key(col("k"), language))
    return tags_df.select("seq", "pos", "type", "key")


def clean_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven classic street rules to every tag value, regardless of key."""
    return add_cleaned_tag_columns(_tags(spark, data_dir)).select("seq", "pos", "value")


def clean_street_names_corrected(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = STREET_KEYS
) -> DataFrame:
    """Return all tag values, applying the whole-word rules to street tags only."""
    config = Cleaning(street_rules="whole_words", street_keys=keys)
    return add_cleaned_tag_columns(_tags(spark, data_dir), config).select(
        "seq", "pos", "k", "value"
    )


def replace_underscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace underscores with spaces in tag values, except in editor software names."""
    return underscores_to_spaces(
        _tags(spark, data_dir).withColumnRenamed("v", "value"), "value"
    )


def _read_valid_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_elements(MapData(spark, data_dir)["raw_elements"])


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tags(MapData(spark, data_dir)["raw_elements"], "seq")
