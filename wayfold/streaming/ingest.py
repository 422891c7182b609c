"""Streaming ingestion of XML extracts from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfold import storage
from wayfold.operators.cleaning import DEFAULT_CLEANING, Cleaning, strip_quotes
from wayfold.plans.extract import ExtractionResult
from wayfold.schemas import BIGINT, REJECT, TABLES, extend_schema
from wayfold.sources.files import identify_arrived_files, visible_files
from wayfold.sources.versions import commit
from wayfold.streaming.job import AppendTable, StreamJob, file_stream

_FILE_SOURCE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class ExtractIngest(StreamJob):
    """Appends the cleaned rows of each new extract to five landing tables exactly once.

    Rows include their `file_id`; elements are not deduplicated. Malformed files and invalid
    elements are written to `rejects`. Files must appear atomically, e.g. via a rename. Empty
    files are reported in the first batch of the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        cleaning: Cleaning = DEFAULT_CLEANING,
    ):
        super().__init__(spark, output_dir)
        self.input_dir = storage.qualify_path(spark, input_dir)
        self.cleaning = cleaning
        self._empty_files: set[str] = set()
        self.rejects = AppendTable(spark, f"{self.folder}/rejects", REJECT)
        self.tables = {
            name: AppendTable(
                spark, f"{self.folder}/{name}", extend_schema(schema, file_id=BIGINT)
            )
            for name, schema in TABLES.items()
        }

    def arrivals(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return a stream of new file paths and sizes for `start`. File content is read later."""
        reader = file_stream(self.spark, files_per_batch)
        files = reader.load(self.input_dir, "binaryFile", _FILE_SOURCE_SCHEMA)
        return files.select("path", col("length").alias("size"))

    def prepare(self, source: DataFrame) -> DataFrame:
        # Spark's file source skips empty files, but they are failed downloads and must be reported.
        file_sizes = visible_files(self.input_dir)
        self._empty_files = {name for name, size in file_sizes.items() if size == 0}
        return source

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: one small row per file, and at most `files_per_batch` rows.
        file_sizes = {
            row.path.removeprefix(f"{self.input_dir}/"): row.size
            for row in batch_df.collect()
        }
        file_sizes |= dict.fromkeys(self._empty_files, 0)
        extraction = ExtractionResult(
            self.spark, identify_arrived_files(self.input_dir, file_sizes)
        )
        rejects = extraction.rejects
        if self._empty_files:
            reported_files = self.rejects.read().filter(
                col("reason") == "malformed_file"
            )
            rejects = rejects.join(reported_files, "path", "left_anti")
        if changes := self.rejects.absorbing(rejects, batch_id):
            self._empty_files = set()
        for name, df in extraction.tables(self.cleaning).items():
            changes += self.tables[name].absorbing(strip_quotes(df), batch_id)
        commit(*changes)
