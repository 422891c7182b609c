"""Build `schemas.REJECT` rows, which record what a job rejected, its source and the reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wayfold.operators.validation import describe_faults
from wayfold.schemas import REJECT
from wayfold.sources.ranges import Scan


def build_rejects(
    df: DataFrame, reason: Column | str, detail: Column | None = None
) -> DataFrame:
    """Build one reject per row. Missing `path`, `location`, `kind` or `id` columns become null."""
    values = {name: col(name) for name in df.columns} | {
        "reason": reason,
        "detail": detail,
    }
    return df.select(
        [
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in REJECT
        ]
    )


def build_unreadable_file_rejects(files: DataFrame, reason: str) -> DataFrame:
    """Build one reject for each of a scan's `files` that could not be read."""
    return build_rejects(files.filter(col("error").isNotNull()), reason, col("error"))


def build_invalid_element_rejects(scan: Scan) -> DataFrame:
    """Build one reject per invalid element in a scan annotated by `validation.with_validity`."""
    invalid = scan.locate(scan.rows.filter(~col("valid")))
    return build_rejects(invalid, "invalid_element", describe_faults())


def build_unidentified_element_rejects(elements: DataFrame) -> DataFrame:
    """Build one reject per invalid element from `validation.split_by_valid_id_and_version`."""
    return build_rejects(elements, "unusable_id_or_version", col("version"))
