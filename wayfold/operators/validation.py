"""Validate raw nodes and ways against the table schemas.

There are two rules: a field must be present ('required'), and must parse if its column is numeric
('coerce'). Ranges and the formats of `version` and `timestamp` are not checked, nor are relations.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from wayfold.functions.parsing import parse_integer, is_parseable
from wayfold.schemas import BIGINT, DOUBLE, PARENT_TABLES, TABLES, TEXT

# Sentinel `pos` for attribute errors; errors in children use the child's zero-based index.
ATTRIBUTE_POSITION = -1

_NODE_ONLY_FIELDS = ("lat", "lon")


class InvalidElementError(ValueError):
    """Raised when strict validation finds an element that violates the schema."""


def is_valid() -> Column:
    """Return true for valid nodes and ways, false for invalid ones and null for other kinds."""
    checks = [is_parseable(col(field.name), field.dataType) for field in TABLES["way"]]
    has_position = reduce(
        and_, (is_parseable(col(name), DOUBLE) for name in _NODE_ONLY_FIELDS)
    )
    has_valid_refs = forall("nds", lambda ref: is_parseable(ref, BIGINT))
    has_valid_tags = forall(
        "tags", lambda tag: tag["k"].isNotNull() & tag["v"].isNotNull()
    )
    kind_check = when(col("kind") == "node", has_position).otherwise(has_valid_refs)
    # A check is null only for a null array, which is treated as empty and therefore passes.
    all_passed = coalesce(
        reduce(and_, [*checks, kind_check, has_valid_tags]), lit(True)
    )
    return when(col("kind").isin(*PARENT_TABLES), all_passed)


def with_validity(elements: DataFrame) -> DataFrame:
    """Add the result of `is_valid` as a `valid` column."""
    return elements.withColumn("valid", is_valid())


def filter_valid_elements(elements: DataFrame) -> DataFrame:
    """Return the nodes and ways that pass validation."""
    return elements.filter(is_valid())


def faults() -> Column:
    """Return a node's or way's validation errors as an array of (field, pos, rule).

    This is several times more expensive than `is_valid`, so filter on that first.
    """
    is_node = col("kind") == "node"
    is_way = col("kind") == "way"
    attribute_errors = []
    for field in TABLES["node"]:
        error = _check_field(
            field.name, col(field.name), field.dataType, lit(ATTRIBUTE_POSITION)
        )
        attribute_errors.append(
            when(is_node, error) if field.name in _NODE_ONLY_FIELDS else error
        )
    errors = concat(
        array(*attribute_errors),
        _check_children(
            col("tags"), lambda tag, pos: _check_field("k", tag["k"], TEXT, pos)
        ),
        _check_children(
            col("tags"), lambda tag, pos: _check_field("v", tag["v"], TEXT, pos)
        ),
        _check_children(
            when(is_way, col("nds")),
            lambda ref, pos: _check_field("ref", ref, BIGINT, pos),
        ),
    )
    return array_compact(errors)


def split_by_valid_id_and_version(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split elements into (valid, invalid) by whether `id` and `version` parse as integers.

    Both columns are cast in the valid DataFrame.
    """
    parsed_cols = {name: parse_integer(col(name)) for name in ("id", "version")}
    has_valid_key = parsed_cols["id"].isNotNull() & parsed_cols["version"].isNotNull()
    return elements.filter(has_valid_key).withColumns(parsed_cols), elements.filter(
        ~has_valid_key
    )


def describe_faults() -> Column:
    """Format the errors from `faults` as text, such as ``uid: required, ref[2]: coerce``."""

    def format_error(error: Column) -> Column:
        index_suffix = when(
            error["pos"] != ATTRIBUTE_POSITION, format_string("[%d]", error["pos"])
        )
        return concat_ws("", error["field"], index_suffix, lit(": "), error["rule"])

    return array_join(transform(faults(), format_error), ", ")


def require_valid(elements: DataFrame) -> None:
    """Raise `InvalidElementError` for the invalid element with the lowest `seq`, if any."""
    invalid = elements.filter(~is_valid())
    summary = invalid.select("seq", "kind", "id", describe_faults().alias("faults"))
    if first := summary.orderBy("seq").first():
        raise InvalidElementError(
            f"{first.kind} {first.id!r} (seq {first.seq}): {first.faults}"
        )


def _check_field(
    field_name: str, raw_value: Column, data_type: DataType, pos: Column
) -> Column:
    rule = when(raw_value.isNull(), "required").otherwise("coerce")
    error = struct(lit(field_name).alias("field"), pos.alias("pos"), rule.alias("rule"))
    return when(~is_parseable(raw_value, data_type), error)


def _check_children(
    children: Column, check: Callable[[Column, Column], Column]
) -> Column:
    return coalesce(transform(children, check), array())
