"""Export the tables as CSV or XML. Both jobs read their output back and return it.

If `output_dir` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    transform,
)

from wayfold.functions.tag_keys import format_tag_key
from wayfold.operators.unions import stack
from wayfold.schemas import PARENT_TABLES, TABLES
from wayfold.sources.csv_exports import CsvExport
from wayfold.sources.files import list_files
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import VersionedFolder
from wayfold.sources.xml_extracts import read_extracts, write_elements
from wayfold.workspace import run_concurrently, new_scratch_path

logger = logging.getLogger(__name__)


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five tables losslessly as CSV, and log each one's size in bytes.

    Returns one row per record, with `table_name` and that table's columns. Other columns are null.
    """
    export = CsvExport(spark, output_dir or new_scratch_path(spark, "csv"))
    export.write(MapData(spark, data_dir).tables())
    for name, size in export.sizes().items():
        logger.info("%s.csv has %d bytes", name, size)
    return stack("table_name", export.read())


def export_extract_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize the tables into XML extracts, so that map tools can read the cleaned data.

    Returns one row per element: `kind`, its typed attributes, sorted `tags` and ordered `nds`.
    """
    output = VersionedFolder(spark, output_dir or new_scratch_path(spark, "xml"))
    part = output.new_part()
    elements = nest_elements(MapData(spark, data_dir).tables())
    run_concurrently(
        spark,
        [
            partial(write_elements, df, kind, f"{output.path_of(part)}/{kind}")
            for kind, df in elements.items()
        ],
    )
    output.publish([part])

    exported = read_extracts(spark, list_files(spark, output.current_path())).rows
    return exported.select(
        "kind",
        *[col(field.name).cast(field.dataType) for field in TABLES["node"]],
        # `sort_array` sorts long arrays on several threads, which breaks Parquet's column reader.
        array_sort("tags").alias("tags"),
        col("nds").cast("array<bigint>"),
    )


def nest_elements(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Nest distinct child rows into nodes and ways as `tags` and `nds`. Orphan rows are dropped."""

    def to_raw_tag(tag: Column) -> Column:
        return struct(
            format_tag_key(tag["type"], tag["key"]).alias("k"), tag["value"].alias("v")
        )

    tags = transform(
        sort_array(collect_set(struct("type", "key", "value"))), to_raw_tag
    )
    nds = sort_array(collect_set(struct("position", "node_id")))["node_id"]
    nested = {
        kind: _with_children(tables[kind], tables[f"{kind}_tags"], "tags", tags)
        for kind in PARENT_TABLES
    }
    return nested | {
        "way": _with_children(nested["way"], tables["way_nodes"], "nds", nds)
    }


def _with_children(
    parents: DataFrame, children: DataFrame, name: str, agg_expr: Column
) -> DataFrame:
    child_arrays = children.groupBy("id").agg(agg_expr.alias(name))
    return parents.join(child_arrays, "id", "left").withColumn(
        name, coalesce(name, array())
    )
