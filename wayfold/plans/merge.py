"""Merge and deduplicate extracts that cover overlapping areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wayfold.operators.ranking import best_per_group
from wayfold.operators.validation import split_by_valid_id_and_version
from wayfold.plans.rejects import (
    build_unidentified_element_rejects,
    build_unreadable_file_rejects,
)
from wayfold.schemas import BIGINT, REJECT, VERSIONED_ELEMENT, extend_schema
from wayfold.sources.files import list_files
from wayfold.sources.versions import ParquetTable, commit
from wayfold.sources.xml_extracts import read_extracts

MERGED_ELEMENT = extend_schema(VERSIONED_ELEMENT, file_id=BIGINT, copies=BIGINT)


def merge_extracts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the latest version of every node, way and relation, and return the written table.

    Keeps the highest version, breaking ties by earliest file and then earliest position in that
    file. The selected row retains its own attributes and children; `copies` counts all candidate
    rows. Results are written to ``elements`` under `output_dir`. Malformed files and elements with
    an invalid id or version are written to ``rejects``.
    """
    scan = read_extracts(spark, list_files(spark, input_dir))
    valid, invalid = split_by_valid_id_and_version(scan.rows)
    latest_versions = best_per_group(
        valid, ["kind", "id"], ["version", -col("seq")], count("*").alias("copies")
    )
    element_rejects = build_unidentified_element_rejects(scan.locate(invalid))

    elements = ParquetTable(spark, f"{output_dir}/elements", MERGED_ELEMENT)
    rejects = ParquetTable(spark, f"{output_dir}/rejects", REJECT)
    commit(
        rejects.replacing(
            element_rejects.unionByName(
                build_unreadable_file_rejects(scan.files, "malformed_file")
            )
        ),
        elements.replacing(latest_versions),
    )
    return elements.read()
