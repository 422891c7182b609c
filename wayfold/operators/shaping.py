"""Flatten valid raw elements into rows of the five tables, without a shuffle.

`passthrough` lists the element columns, such as `seq`, that are prepended to each output row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode

from wayfold.functions.text import trim_ascii
from wayfold.operators.cleaning import (
    DEFAULT_CLEANING,
    Cleaning,
    add_cleaned_tag_columns,
)
from wayfold.schemas import BIGINT, TABLES

# The text attributes to trim. A way's timestamp is stored unchanged.
_TRIMMED_COLUMNS = {
    "node": ("user", "version", "timestamp"),
    "way": ("user", "version"),
}


def explode_tags(elements: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return one row per tag of any element, valid or not, with a 0-based `pos`, `k` and `v`."""
    exploded = elements.select(*passthrough, posexplode("tags").alias("pos", "_tag"))
    return exploded.select("*", "_tag.k", "_tag.v").drop("_tag")


def child_counts() -> dict[str, Column]:
    """Return expressions counting an element's `tags` and `links` (way nodes, relation members)."""
    num_tags, num_nds, num_members = (
        coalesce(array_size(name), lit(0)).cast(BIGINT)
        for name in ("tags", "nds", "members")
    )
    return {"tags": num_tags, "links": num_nds + num_members}


def count_element_copies(elements: DataFrame) -> DataFrame:
    """Count `copies` and total `tags` and `links` per `kind` and raw `id` (empty if missing)."""
    totals = [F.sum(count).alias(name) for name, count in child_counts().items()]
    by_element = elements.groupBy("kind", coalesce("id", lit("")).alias("id"))
    return by_element.agg(F.count("*").alias("copies"), *totals)


def build_parent_rows(
    elements: DataFrame, kind: str, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Build rows for the `node` or `way` table."""
    columns = [
        (
            trim_ascii(field.name).alias(field.name)
            if field.name in _TRIMMED_COLUMNS[kind]
            else col(field.name).try_cast(field.dataType).alias(field.name)
        )
        for field in TABLES[kind]
    ]
    return elements.filter(col("kind") == kind).select(*passthrough, *columns)


def build_tag_rows(
    elements: DataFrame,
    passthrough: Sequence[str] = (),
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> DataFrame:
    """Build rows for the tag tables, including each tag's `pos` and its element's `kind`."""
    tags = explode_tags(elements, *passthrough, "kind", _typed_id())
    return add_cleaned_tag_columns(tags, cleaning).select(
        *passthrough, "pos", "kind", "id", "key", "value", "type"
    )


def build_way_node_rows(
    elements: DataFrame, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Build rows for the `way_nodes` table, numbered from 0 in document order."""
    return (
        elements.filter(col("kind") == "way")
        .select(*passthrough, _typed_id(), posexplode("nds").alias("position", "ref"))
        .select(
            *passthrough, "id", col("ref").try_cast(BIGINT).alias("node_id"), "position"
        )
    )


def build_table_rows(
    elements: DataFrame,
    passthrough: Sequence[str] = (),
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> dict[str, DataFrame]:
    """Build rows for all five tables, keyed by name. Quotes and duplicate elements are kept."""
    tags = build_tag_rows(elements, passthrough, cleaning)
    return {
        "node": build_parent_rows(elements, "node", passthrough),
        "node_tags": tags.filter(col("kind") == "node").drop("pos", "kind"),
        "way": build_parent_rows(elements, "way", passthrough),
        "way_nodes": build_way_node_rows(elements, passthrough),
        "way_tags": tags.filter(col("kind") == "way").drop("pos", "kind"),
    }


def _typed_id() -> Column:
    return col("id").try_cast(BIGINT).alias("id")
