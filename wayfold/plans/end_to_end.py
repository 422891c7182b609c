"""End-to-end pipeline from XML extracts to the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.cleaning import DEFAULT_CLEANING, Cleaning
from wayfold.operators.tags import EATERIES
from wayfold.plans.extract import extract_to_csv
from wayfold.plans.load import load_export
from wayfold.reports.standard import report_suite
from wayfold.sources.csv_exports import CsvExport
from wayfold.sources.warehouse import Warehouse


def extract_to_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    cleaning: Cleaning = DEFAULT_CLEANING,
    abort: bool = False,
) -> DataFrame:
    """Convert extracts to CSV, load the CSV into tables, and return their report suite.

    Writes two outputs under `output_dir`: ``csv``, a `CsvExport` whose rejects are the malformed
    files and invalid elements, and ``tables``, a `Warehouse` whose rejects are the duplicate nodes
    and ways. With `strict`, a file with any invalid element is rejected entirely; with `abort`,
    it raises `InvalidExtractError`. A rerun overwrites both outputs, and a failed run leaves the
    existing rows in place.
    """
    export = CsvExport(spark, f"{output_dir}/csv")
    extract_to_csv(spark, input_dir, export, strict, cleaning, abort)

    warehouse = Warehouse(spark, f"{output_dir}/tables")
    load_export(export, warehouse)

    separator = " " if cleaning.replace_underscores else "_"
    eateries = [amenity.replace("_", separator) for amenity in EATERIES]
    return report_suite(
        spark, warehouse.folder, language=cleaning.language, eateries=eateries
    )
