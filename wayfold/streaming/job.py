"""Shared streaming components: file sources, checkpointing and exactly-once sink tables.

Deliveries can arrive years late and none may be dropped, so no job uses a watermark.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from wayfold import storage
from wayfold.operators.unions import union_all
from wayfold.schemas import DELIVERY
from wayfold.sources.key_ranges import AffectedRanges
from wayfold.sources.versions import Change, ParquetTable
from wayfold.workspace import scratch_scope

# Compaction fan-in: the number of parts of similar age that are merged into one.
_MERGE_WIDTH = 8


def read_deliveries(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files under `path` using the `schemas.DELIVERY` schema."""
    return file_stream(spark, files_per_batch).schema(DELIVERY).parquet(path)


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that includes files over a week old (skipped by default)."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


class CurrentStateTable(ParquetTable):
    """A current-state table that applies each micro-batch exactly once.

    It is range-partitioned by the bigint `key`, and a batch rewrites only the affected ranges.
    Any Parquet reader can read it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Column):
        super().__init__(spark, path, schema)
        self.key = key

    def updating(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> list[Change]:
        """Return the changes that upsert a batch, or [] if a restart replays a committed batch.

        `merge_fn` takes the union of the existing rows and `updates_df` and returns the new state.
        """
        if batch_id <= self.latest().progress.get("batch", -1):
            return []
        ranges = AffectedRanges(self, updates_df, self.key)
        return [
            ranges.replacing(
                merge_fn(union_all([ranges.rows, updates_df])), batch=batch_id
            )
        ]


class AppendTable(ParquetTable):
    """A table that appends each micro-batch exactly once.

    Recent parts are compacted, which keeps both the part count and write amplification
    logarithmic in the number of batches.
    """

    def absorbing(self, batch_df: DataFrame, batch_id: int, **progress) -> list[Change]:
        """Return the changes that append a batch, or [] if a restart replays a committed batch."""
        version = self.latest()
        if batch_id <= version.progress.get("batch", -1):
            return []
        count, num_to_compact = version.number + 1, 0
        while count % _MERGE_WIDTH == 0:
            count = count // _MERGE_WIDTH
            num_to_compact = num_to_compact + _MERGE_WIDTH - 1
        if not num_to_compact:
            return [self.appending(batch_df, batch=batch_id, **progress)]
        parts = version.parts[-num_to_compact:]
        compacted_df = batch_df.select(*self.schema.names).unionByName(self.read(parts))
        return [self.replacing(compacted_df, parts, batch=batch_id, **progress)]


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one shared directory.

    A new instance with the same path resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = storage.qualify_path(spark, path)

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute").

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.write_batch))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all available input, blocking until the query terminates."""
        self.start(source_df).awaitTermination()

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return source_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `prepare`'s output to the job's tables."""
