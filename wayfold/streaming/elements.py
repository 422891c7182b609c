"""Track the current state of elements across duplicate and out-of-order deliveries.

An element's current delivery is the one with the highest version; ties go to the highest `seq`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, lit, some, struct, xxhash64

from wayfold.functions.tag_keys import split_tag_key
from wayfold.functions.text import contains_keyword, without_quotes
from wayfold.operators.cleaning import add_cleaned_tag_columns
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import best_per_group
from wayfold.operators.shaping import explode_tags
from wayfold.operators.validation import (
    split_by_valid_id_and_version,
    filter_valid_elements,
)
from wayfold.plans.rejects import build_unidentified_element_rejects
from wayfold.schemas import (
    BIGINT,
    REJECT,
    TEXT,
    VERSIONED_ELEMENT,
    extend_schema,
    build_schema,
)
from wayfold.sources.key_ranges import AffectedRanges
from wayfold.sources.versions import ParquetTable, commit
from wayfold.streaming.job import CurrentStateTable, AppendTable, StreamJob
from wayfold.workspace import materialize


class LatestElements(StreamJob):
    """Upserts the latest version of each element, with its children, into a table.

    Selecting the latest version is order-independent, so that table is the job's only state.
    Deliveries with a non-integer id or version are written to `rejects`.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = extend_schema(VERSIONED_ELEMENT, deliveries=BIGINT)
        self.elements = CurrentStateTable(
            spark, f"{self.folder}/elements", schema, col("id")
        )
        self.rejects = AppendTable(spark, f"{self.folder}/rejects", REJECT)

    def read(self) -> DataFrame:
        """Return the current elements, each with its cumulative `deliveries` count."""
        return self.elements.read()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_by_valid_id_and_version(
            batch_df.select(*VERSIONED_ELEMENT.names)
        )
        updates = materialize(valid_df.withColumn("deliveries", lit(1)))
        rejects = build_unidentified_element_rejects(
            invalid_df.withColumnRenamed("seq", "location")
        )
        commit(
            *self.rejects.absorbing(rejects, batch_id),
            *self.elements.updating(updates, _get_latest_elements, batch_id),
        )


class TopAmenities(StreamJob):
    """Publishes the most common amenities of current nodes after every batch.

    Spark's state store holds each node's current amenity tags. The `ledger` table stores per-node
    counts, and each batch applies only its delta to the totals, so retagging retracts a count.
    """

    def __init__(self, spark: SparkSession, output_dir: str, limit: int = 10):
        super().__init__(spark, output_dir)
        self.limit = limit
        totals_schema = build_schema(value=TEXT, num=BIGINT)
        ledger_schema = extend_schema(totals_schema, id=BIGINT)
        self.ledger = CurrentStateTable(
            spark, f"{self.folder}/ledger", ledger_schema, col("id")
        )
        self.totals = CurrentStateTable(
            spark, f"{self.folder}/totals", totals_schema, xxhash64("value")
        )
        self.top = ParquetTable(spark, f"{self.folder}/top", totals_schema)

    def read(self) -> DataFrame:
        """Return the latest published ranking, breaking ties by ascending value."""
        return self.top.read().orderBy(desc("num"), "value")

    def prepare(self, source: DataFrame) -> DataFrame:
        def is_amenity(tag: Column) -> Column:
            return contains_keyword(
                without_quotes(split_tag_key(tag["k"])["key"]), "amenity"
            )

        nodes, _ = split_by_valid_id_and_version(
            filter_valid_elements(source.filter(col("kind") == "node"))
        )
        return (
            nodes.withColumn("tags", F.filter("tags", is_amenity))
            .groupBy("id")
            .agg(
                F.max(struct("version", "seq", "tags")).alias("current"),
                some(array_size("tags") > 0).alias("ever_counted"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_nodes = materialize(
            batch_df.filter("ever_counted").select("id", "current.tags")
        )
        additions = add_cleaned_tag_columns(explode_tags(updated_nodes, "id")).select(
            "id", without_quotes("value").alias("value"), lit(1).alias("num")
        )
        previous_counts = AffectedRanges(
            self.ledger, updated_nodes, self.ledger.key
        ).rows
        retractions = skew_join(
            previous_counts, updated_nodes, "id", "left_semi"
        ).withColumn("num", -col("num"))
        delta = additions.unionByName(retractions)
        # Commit the ledger last: as long as it is unchanged, a restart recomputes the same delta.
        commit(
            *self.totals.updating(delta, partial(_net_counts, ["value"]), batch_id),
            *self.ledger.updating(
                delta, partial(_net_counts, ["id", "value"]), batch_id
            ),
        )
        top_amenities = (
            self.totals.read().orderBy(desc("num"), "value").limit(self.limit)
        )
        commit(self.top.replacing(top_amenities, batch=batch_id))


def _get_latest_elements(elements: DataFrame) -> DataFrame:
    renamed_df = elements.withColumnRenamed("deliveries", "share")
    total_deliveries = F.sum("share").alias("deliveries")
    return best_per_group(
        renamed_df, ["kind", "id"], ["version", "seq"], total_deliveries
    ).drop("share")


def _net_counts(by: list[str], entries: DataFrame) -> DataFrame:
    return entries.groupBy(*by).agg(F.sum("num").alias("num")).filter(col("num") != 0)
