"""Remove duplicate rows caused by running a load twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wayfold.operators.unions import stack
from wayfold.schemas import CHILD_TABLES, TABLES
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import ParquetTable, commit
from wayfold.workspace import new_scratch_path


def repair_doubled_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the three child tables with exact duplicate rows removed.

    Pass a warehouse's directory as both `data_dir` and `output_dir` to repair it in place; its
    catalog tables are refreshed when it is next opened. Returns one row per `table_name` and `id`,
    with row counts from the source (`rows_before`) and the written copy (`rows_after`).
    """
    data = MapData(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "repaired")
    targets = {
        name: ParquetTable(spark, f"{target_dir}/{name}", TABLES[name])
        for name in CHILD_TABLES
    }
    before = {name: data[name] for name in CHILD_TABLES}
    commit(*[targets[name].replacing(df.distinct()) for name, df in before.items()])
    after = {name: table.read() for name, table in targets.items()}

    snapshots = {
        "rows_before": stack("table_name", before),
        "rows_after": stack("table_name", after),
    }
    counts = [count_if(col("state") == state).alias(state) for state in snapshots]
    return stack("state", snapshots).groupBy("table_name", "id").agg(*counts)
