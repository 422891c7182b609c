"""Apply incremental updates to the tables, or preview the changes they would make.

An incoming node or way is a *candidate* if it is valid and its version is an integer. Candidates
are deduplicated per element by keeping the highest version, with ties broken by the highest `seq`.

Updates read and rewrite only the affected id ranges; see `sources.key_ranges`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, every, lit, when

from wayfold.functions.parsing import parse_integer
from wayfold.operators.cleaning import DEFAULT_CLEANING, Cleaning, strip_quotes
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import best_per_group
from wayfold.operators.shaping import build_table_rows, build_tag_rows
from wayfold.operators.unions import stack
from wayfold.operators.validation import (
    describe_faults,
    split_by_valid_id_and_version,
    filter_valid_elements,
    with_validity,
)
from wayfold.plans.rejects import build_rejects, build_unidentified_element_rejects
from wayfold.schemas import BIGINT, CHILD_TABLES, ELEMENT, PARENT_TABLES
from wayfold.sources.key_ranges import AffectedRanges
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import commit
from wayfold.sources.warehouse import Warehouse
from wayfold.workspace import materialize

_ELEMENT_KEY = ["kind", "id"]


def upsert_elements(
    deliveries: DataFrame, warehouse: Warehouse, cleaning: Cleaning = DEFAULT_CLEANING
) -> int:
    """Insert new elements and replace outdated ones, including all their child rows.

    Nodes and ways that are not candidates go to the rejects table. Returns the number of elements
    upserted. The operation is idempotent.
    """
    latest = _get_latest_candidates(deliveries)
    upserts = _filter_newer_than_stored(latest, warehouse)
    new_rows = {
        name: strip_quotes(df)
        for name, df in build_table_rows(upserts, [], cleaning).items()
    }
    return _replace_element_rows(
        upserts, new_rows, _build_non_candidate_rejects(deliveries), warehouse
    )


def apply_deletions(changes: DataFrame, warehouse: Warehouse) -> int:
    """Delete the nodes and ways whose latest row in `changes` is `deleted`, with their child rows.

    An element is kept if its stored version is at least as high. Deletes do not cascade to ways
    that reference a deleted node. Rows with a non-integer id or version are rejected; other
    validation errors are ignored. Returns the number of deletions in effect and is idempotent.
    """
    valid, invalid = split_by_valid_id_and_version(
        changes.filter(col("kind").isin(*PARENT_TABLES))
    )
    versions = valid.select(
        *_ELEMENT_KEY, col("version").alias("new_version"), "seq", "deleted"
    )
    latest = best_per_group(versions, _ELEMENT_KEY, ["new_version", "seq"])
    deletions = _filter_newer_than_stored(
        materialize(latest.filter("deleted")), warehouse
    )
    rejects = build_unidentified_element_rejects(
        invalid.withColumnRenamed("seq", "location")
    )
    return _replace_element_rows(deletions, {}, rejects, warehouse)


def diff_against_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that `raw_elements` would make to the tables in the same directory."""
    data = MapData(spark, data_dir)
    return diff_elements(data["raw_elements"], data)


def diff_elements(deliveries: DataFrame, data: MapData) -> DataFrame:
    """Return each incoming element's `status` and its counts of distinct added and removed tags.

    The status is 'new', 'newer', 'same' or 'older'. A non-integer stored version is treated as
    older than any incoming version.
    """
    latest = _get_latest_candidates(deliveries)
    tag_cols = [*_ELEMENT_KEY, "type", "key", "value"]
    stored_tags = data.tags().join(latest, _ELEMENT_KEY, "left_semi")
    sides = {
        "new": strip_quotes(build_tag_rows(latest)).select(*tag_cols),
        "old": stored_tags.select(*tag_cols),
    }
    is_new = col("side") == "new"
    tag_changes = (
        stack("side", sides)
        .groupBy(*tag_cols)
        .agg(every(is_new).alias("added"), every(~is_new).alias("removed"))
        .groupBy(*_ELEMENT_KEY)
        .agg(
            count_if("added").alias("tags_added"),
            count_if("removed").alias("tags_removed"),
        )
    )
    return (
        _compare_versions(latest, data.edits())
        .select(*_ELEMENT_KEY, "new_version", "stored_version", "status")
        .join(tag_changes, _ELEMENT_KEY, "left")
        .fillna(0, ["tags_added", "tags_removed"])
    )


def _filter_newer_than_stored(latest: DataFrame, warehouse: Warehouse) -> DataFrame:
    parents = {
        kind: _get_affected_ranges(warehouse, kind, latest).rows
        for kind in PARENT_TABLES
    }
    compared = _compare_versions(latest, stack("kind", parents))
    return materialize(compared.filter(col("status").isin("new", "newer")))


def _replace_element_rows(
    elements: DataFrame,
    new_rows: dict[str, DataFrame],
    rejects: DataFrame,
    warehouse: Warehouse,
) -> int:
    """Delete all rows of `elements` from each table and insert that table's `new_rows`, if any."""
    counts_by_kind = dict(elements.groupBy("kind").count().collect())
    existing_rejects = warehouse.rejects.read().filter(col("path").isNull())
    changes = [warehouse.rejects.appending(rejects.subtract(existing_rejects))]
    # Parents go last: they drive the version check, so retrying a failed run rewrites the children.
    for name in (*CHILD_TABLES, *PARENT_TABLES):
        if CHILD_TABLES.get(name, name) in counts_by_kind:
            ranges = _get_affected_ranges(warehouse, name, elements)
            unchanged = skew_join(
                ranges.rows, _get_ids_for_table(name, elements), "id", "left_anti"
            )
            changes.append(
                ranges.replacing(
                    unchanged.unionByName(new_rows.get(name, unchanged.limit(0)))
                )
            )
    commit(*changes)
    return sum(counts_by_kind.values())


def _get_affected_ranges(
    warehouse: Warehouse, table: str, elements: DataFrame
) -> AffectedRanges:
    return AffectedRanges(
        warehouse.tables[table], _get_ids_for_table(table, elements), col("id")
    )


def _get_ids_for_table(table: str, elements: DataFrame) -> DataFrame:
    return elements.filter(col("kind") == CHILD_TABLES.get(table, table)).select("id")


def _get_latest_candidates(deliveries: DataFrame) -> DataFrame:
    numeric_cols = {
        "id": col("id").try_cast(BIGINT),
        "new_version": parse_integer(col("version")),
    }
    valid = filter_valid_elements(deliveries.select(*ELEMENT.names).drop("members"))
    candidates = valid.withColumns(numeric_cols).dropna(subset="new_version")
    return materialize(best_per_group(candidates, _ELEMENT_KEY, ["new_version", "seq"]))


def _build_non_candidate_rejects(deliveries: DataFrame) -> DataFrame:
    non_candidates = (
        with_validity(deliveries.filter(col("kind").isin(*PARENT_TABLES)))
        .filter(~col("valid") | parse_integer(col("version")).isNull())
        .withColumnRenamed("seq", "location")
    )
    reason = when(col("valid"), "unusable_version").otherwise("invalid_element")
    detail = when(col("valid"), col("version")).otherwise(describe_faults())
    return build_rejects(non_candidates, reason, detail)


def _compare_versions(latest: DataFrame, parents: DataFrame) -> DataFrame:
    """Add `stored_version` and `status`. A small batch against large tables needs no shuffle."""
    stored = parents.join(latest, _ELEMENT_KEY, "left_semi").select(
        *_ELEMENT_KEY,
        parse_integer(col("version")).alias("stored_version"),
        lit(True).alias("is_stored"),
    )
    new_version = col("new_version")
    stored_version = col("stored_version")
    status = (
        when(col("is_stored").isNull(), "new")
        .when(new_version == stored_version, "same")
        .when(new_version < stored_version, "older")
        .otherwise("newer")
    )
    return (
        latest.join(stored, _ELEMENT_KEY, "left")
        .withColumn("status", status)
        .drop("is_stored")
    )
