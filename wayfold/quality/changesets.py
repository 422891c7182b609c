"""Rank changesets by signals of a faulty import or vandalism."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    count_if,
    desc,
    lit,
    log,
    log10,
    some,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wayfold.functions import geo
from wayfold.functions.parsing import parse_edit_time
from wayfold.functions.text import trim_ascii
from wayfold.operators.unions import stack, union_all
from wayfold.quality.integrity import (
    misplaced_nodes,
    get_node_references,
    find_colocated_nodes,
    way_integrity,
)
from wayfold.reports.contributors import summarise_changesets
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize

# Maps each fault to the denominator column of its rate and its weight in the score.
FAULTS = {
    "misplaced_nodes": ("nodes", 3.0),
    "stacked_nodes": ("nodes", 1.0),
    "unused_nodes": ("nodes", 1.0),
    "broken_ways": ("ways", 2.0),
    "untagged_ways": ("ways", 1.0),
    "blank_tags": ("elements", 1.0),
    "conflicting_tags": ("elements", 1.0),
    "bad_timestamps": ("elements", 1.0),
}

# Upper thresholds for manual editing. Each order of magnitude above adds `_POINTS_PER_DECADE`.
MANUAL_ELEMENTS = 500
MANUAL_ELEMENTS_PER_MINUTE = 300
MANUAL_EXTENT_KM = 50
_POINTS_PER_DECADE = 5.0

# A changeset belongs to one account, so multiple accounts indicate corrupt data.
_SEVERAL_ACCOUNTS_POINTS = 10.0


def flag_suspect_changesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every changeset's anomaly score, highest first, with `reasons` and supporting counts.

    Each fault is scored by how unlikely its count is given the map-wide baseline rate, so a large
    changeset with a typical fault rate is not flagged. Size, speed and extent add to the score when
    they exceed the manual editing thresholds. A changeset with no anomalies scores 0.
    """
    fault_counts = [count_if(fault).alias(fault) for fault in FAULTS]
    summary = summarise_changesets(
        _collect_edits_and_faults(spark, data_dir),
        F.min("uid").alias("uid"),
        *fault_counts,
    )
    extent_km = geo.distance_m("min_lat", "min_lon", "max_lat", "max_lon") / 1000
    summary = materialize(
        summary.withColumns(
            {"elements": col("nodes") + col("ways"), "extent_km": extent_km}
        )
    )
    signals = array(
        *[
            struct(points.alias("points"), lit(name).alias("name"))
            for name, points in _signal_scores(summary).items()
        ]
    )
    sorted_signals = sort_array(
        F.filter(signals, lambda signal: signal["points"] > 0), asc=False
    )
    score = aggregate("signs.points", lit(0.0), lambda total, points: total + points)
    return (
        summary.withColumn("signs", sorted_signals)
        .select(
            "changeset",
            "uid",
            score.alias("score"),
            array_join("signs.name", ", ").alias("reasons"),
            *("nodes", "ways", "users", "seconds", "extent_km"),
            *FAULTS,
        )
        .orderBy(desc("score"), "changeset")
    )


def _collect_edits_and_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union `MapData.edits` with rows containing only an element's `changeset` and fault flags.

    Each fault is a boolean column, where null means false. The expensive checks run sequentially
    and materialize only the failing elements, which keeps per-task memory low.
    """
    data = MapData(spark, data_dir)
    has_invalid_timestamp = parse_edit_time(col("timestamp")).isNull()
    faults = [
        _find_faulty_elements(data),
        _find_unreferenced_elements(
            data["node"], get_node_references(data), "unused_nodes"
        ),
        _find_unreferenced_elements(data["way"], data["way_tags"], "untagged_ways"),
    ]
    edits = data.edits().withColumn("bad_timestamps", has_invalid_timestamp)
    return union_all([edits, *map(materialize, faults)])


def _find_faulty_elements(data: MapData) -> DataFrame:
    """Return `changeset` and fault flags for elements with bad tags, coordinates or node lists."""
    node_kind = lit("node").alias("kind")
    way_kind = lit("way").alias("kind")
    is_blank = (trim_ascii("key") == "") | (trim_ascii("value") == "")
    value_hash = xxhash64("value")
    bad_keys = materialize(
        data.tags()
        .groupBy("kind", "id", "type", "key")
        .agg(
            some(is_blank).alias("blank"),
            (F.min(value_hash) != F.max(value_hash)).alias("conflict"),
        )
        .filter(col("blank") | col("conflict"))
        .drop("type", "key")
    )
    findings = {
        "blank_tags": bad_keys.filter("blank"),
        "conflicting_tags": bad_keys.filter("conflict"),
        "misplaced_nodes": misplaced_nodes(data.spark, data.data_dir).select(
            node_kind, "id"
        ),
        "stacked_nodes": find_colocated_nodes(data["node"])
        .filter("twin_id < id")
        .select(node_kind, "id"),
        "broken_ways": materialize(
            way_integrity(data.spark, data.data_dir).select(way_kind, "id")
        ),
    }
    flags = [some(col("finding") == name).alias(name) for name in findings]
    element_flags = stack("finding", findings).groupBy("kind", "id").agg(*flags)
    return (
        data.edits().join(element_flags, ["kind", "id"]).select("changeset", *findings)
    )


def _find_unreferenced_elements(
    elements: DataFrame, references: DataFrame, fault: str
) -> DataFrame:
    """Return `changeset` and a `fault` flag for each element whose `id` is not in `references`."""
    # Force a sort-merge join: ids are so small on disk that Spark might broadcast far too many.
    referenced_ids = references.select("id").distinct().hint("merge")
    return elements.join(referenced_ids, "id", "left_anti").select(
        "changeset", lit(True).alias(fault)
    )


def _signal_scores(summary: DataFrame) -> dict[str, Column]:
    """Build a score expression over `summary` for each signal; null where it does not apply."""
    count_cols = ["nodes", "ways", "elements", *FAULTS]
    totals = (
        summary.agg(*[F.sum(name).alias(name) for name in count_cols]).fillna(0).first()
    )
    fault_scores = {
        fault: weight
        * _fault_surprisal(
            fault, total_col, (totals[fault] + 1) / (totals[total_col] + 2)
        )
        for fault, (total_col, weight) in FAULTS.items()
    }
    elements_per_minute = col("elements") / (1 + col("seconds") / 60)
    return fault_scores | {
        "bulk_size": _excess_score(col("elements"), MANUAL_ELEMENTS),
        "machine_speed": _excess_score(elements_per_minute, MANUAL_ELEMENTS_PER_MINUTE),
        "wide_extent": _excess_score(col("extent_km"), MANUAL_EXTENT_KM),
        "several_accounts": when(col("users") > 1, _SEVERAL_ACCOUNTS_POINTS),
    }


def _fault_surprisal(fault: str, total_col: str, baseline_rate: float) -> Column:
    """Return the negative log Chernoff bound for the fault count; null at or below the baseline."""
    num_faulty = col(fault)
    num_valid = col(total_col) - col(fault)
    rate = try_divide(fault, total_col)
    valid_term = when(
        num_valid > 0, num_valid * log((1 - rate) / (1 - baseline_rate))
    ).otherwise(0)
    return when(
        rate > baseline_rate, num_faulty * log(rate / baseline_rate) + valid_term
    )


def _excess_score(value: Column, threshold: float) -> Column:
    return when(value > threshold, _POINTS_PER_DECADE * log10(value / threshold))
