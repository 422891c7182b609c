"""Build the version history of nodes and ways, with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, least
from pyspark.sql.types import BooleanType

from wayfold.functions.parsing import parse_edit_time
from wayfold.operators.ranking import best_per_group
from wayfold.operators.sequences import aggregate_preceding_rows
from wayfold.operators.unions import union_all
from wayfold.operators.validation import split_by_valid_id_and_version
from wayfold.plans.rejects import build_rejects, build_unidentified_element_rejects
from wayfold.schemas import BIGINT, PARENT_TABLES, REJECT, TEXT, build_schema
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import ParquetTable, commit
from wayfold.workspace import new_scratch_path

HISTORY = build_schema(
    kind=TEXT,
    id=BIGINT,
    version=BIGINT,
    seq=BIGINT,
    user=TEXT,
    deleted=BooleanType(),
    valid_from=TEXT,
    valid_to=TEXT,
)


def build_element_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each node and way with its validity interval, and return the table.

    Versions come from the stored tables and from `raw_changes`. Deduplication prefers the stored
    row, which has no `seq`, and otherwise keeps the last one delivered. An interval starts at the
    earliest timestamp of its own and all higher versions, so clock skew can make it empty but
    never negative. It ends where the next one starts. These rows are written to ``history`` under
    `output_dir`, and rows without a valid id, version or timestamp to ``rejects``.
    """
    data = MapData(spark, data_dir)
    stored_edits = (
        data.edits().withColumn("id", col("id").cast(TEXT)).drop("lat", "lon")
    )
    edits = union_all(
        [data["raw_changes"].filter(col("kind").isin(*PARENT_TABLES)), stored_edits]
    )
    keyed_edits, invalid_key_edits = split_by_valid_id_and_version(
        edits.withColumn("location", col("seq"))
    )
    has_valid_timestamp = parse_edit_time(col("timestamp")).isNotNull()
    timestamp_rejects = build_rejects(
        keyed_edits.filter(~has_valid_timestamp), "unusable_timestamp", col("timestamp")
    )

    valid_edits = keyed_edits.filter(has_valid_timestamp).select(
        *HISTORY.names[:-2], "timestamp"
    )
    versions = best_per_group(
        valid_edits, ["kind", "id", "version"], [isnull("seq"), "seq"]
    )
    intervals = aggregate_preceding_rows(
        versions,
        ["kind", "id"],
        bitwise_not("version"),
        F.min,
        col("timestamp"),
        "valid_to",
    ).withColumn("valid_from", least("timestamp", "valid_to"))

    target_dir = output_dir or new_scratch_path(spark, "history")
    history = ParquetTable(spark, f"{target_dir}/history", HISTORY)
    rejects = ParquetTable(spark, f"{target_dir}/rejects", REJECT)
    commit(
        rejects.replacing(
            timestamp_rejects.unionByName(
                build_unidentified_element_rejects(invalid_key_edits)
            )
        ),
        history.replacing(intervals.fillna(False, "deleted")),
    )
    return history.read()
