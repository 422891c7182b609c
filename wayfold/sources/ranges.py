"""Split-safe parallel reader for files with multi-line records.

Spark's XML and multi-line CSV readers assign a whole file to one task. This module splits files
into byte ranges instead. Each range starts at its first candidate record boundary and reads until
it reaches the boundary at which a later range started, normally the next one. If the next range
picked a false boundary, e.g. inside a comment or a quoted field, it is overrun and its rows are
discarded. The result is therefore independent of the split points.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfold import storage
from wayfold.schemas import BIGINT, TEXT, extend_schema, build_schema
from wayfold.sources.files import InputFile
from wayfold.workspace import materialize, materialize_and_count

# Approximate chunk size in which parsers read a range.
READ_BYTES = 256 * 1024

# Approximate size of the record batches sent to Spark, regardless of input file size.
_BATCH_BYTES = 1024 * 1024

_MIN_TASK_BYTES = 32 * 1024
_SMALL_TASK_BYTES = 8 * 1024 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024

# Estimated cost of opening a file, in bytes, used to balance tasks.
_OPEN_COST_BYTES = 8 * 1024

# Maximum lookahead of the record start pattern. Lookbehind is limited to one byte.
_LOOKAHEAD_BYTES = 16

_FILE = build_schema(
    file_id=BIGINT, name=TEXT, path=TEXT, size=BIGINT, first_seq=BIGINT
)


class UnreadableFileError(Exception):
    """Raised by a parser to reject an entire file."""


class ByteRange:
    """An input split of an open file, covering the records from `start` up to `stop`."""

    def __init__(
        self, stream: io.BufferedReader, file: dict, length: int, pattern: re.Pattern
    ):
        self.stream = stream
        self.name = file["name"]
        self.first_seq = file["first_seq"]
        self.start = file["start"]
        self.stop = self.start + length
        self.handed_over = False
        self._size = file["size"]
        self._length = length
        self._pattern = pattern

    def first_record(self) -> int | None:
        """Return the offset to start parsing at, or None if no record can start in this range."""
        return self._guess(self.start) if self.start else 0

    def hands_over(self, offset: int) -> bool:
        """Return whether a later range starts with the record at `offset` (at or after `stop`).

        If not, advance `stop` so that this range also covers the range containing the record.
        """
        self.stop = offset - offset % self._length
        self.handed_over = self._guess(self.stop) == offset
        if not self.handed_over:
            self.stop += self._length
        return self.handed_over

    def _guess(self, start: int) -> int | None:
        """Return the offset of the first pattern match in the range at `start`, or None."""
        saved_position = self.stream.tell()
        end = min(start + self._length, self._size)
        try:
            for offset in range(start, end, READ_BYTES):
                chunk_size = min(READ_BYTES, end - offset)
                self.stream.seek(offset - 1)
                match = self._pattern.search(
                    self.stream.read(1 + chunk_size + _LOOKAHEAD_BYTES), 1
                )
                if match and match.start() <= chunk_size:
                    return offset - 1 + match.start()
            return None
        finally:
            self.stream.seek(saved_position)


@dataclass(frozen=True)
class RecordFormat:
    """The schema, record start pattern and parser of a file format.

    `parse` yields the records of a range in tables of bounded size. Columns of `schema` missing
    from a table are null. `seq` must be the range's `first_seq` plus the record's byte offset.
    """

    schema: StructType
    record_start: re.Pattern
    parse: Callable[[ByteRange], Iterator[pa.Table]]


@dataclass(frozen=True)
class Scan:
    """A materialized file scan that can be queried repeatedly without reparsing.

    `rows` holds the records of readable files with their `file_id`; `seq` is unique and follows
    file order, then document order. `errors` holds the `file_id` and `error` of unreadable files.
    """

    rows: DataFrame
    inputs: list[InputFile]
    errors: DataFrame

    def in_input_order(self, rows: DataFrame) -> DataFrame:
        """Sort rows by `seq`, using its known bounds to avoid the sampling pass of `orderBy`."""
        num_tasks, task_bytes = _plan_tasks(rows.sparkSession, self.inputs)
        partition_id = floor(col("seq") / task_bytes).cast("int")
        return rows.repartitionById(num_tasks, partition_id).sortWithinPartitions("seq")

    @cached_property
    def files(self) -> DataFrame:
        """One row per file, with the `InputFile` fields, `first_seq` and a nullable `error`."""
        return build_file_listing(self.rows.sparkSession, self.inputs).join(
            self.errors, "file_id", "left"
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add each row's source `path` and byte offset (`location`)."""
        files = build_file_listing(rows.sparkSession, self.inputs).select(
            "file_id", "path", "first_seq"
        )
        joined = rows.join(files, "file_id")
        return joined.withColumn("location", col("seq") - col("first_seq")).drop(
            "first_seq"
        )


def scan_files(
    spark: SparkSession,
    files: list[InputFile],
    record_format: RecordFormat,
    range_bytes: int | None = None,
    annotate: Callable[[DataFrame], DataFrame] | None = None,
    where: Column | None = None,
    split_by: Sequence[str] = (),
) -> Scan:
    """Parse `files` in a single pass without shuffling their content.

    `range_bytes` defaults to a size that keeps every core busy. `annotate` may add columns to
    compute once during the scan rather than in every downstream query. Records that do not match
    `where` are dropped before materialization. The rest are partitioned by `split_by`, for
    queries that read one value at a time.
    """
    num_tasks, task_bytes = _plan_tasks(spark, files)
    range_bytes = range_bytes or task_bytes

    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(range_bytes))
    partition_id = floor((col("first_seq") + col("start")) / task_bytes).cast("int")
    output_schema = extend_schema(
        record_format.schema, file_id=BIGINT, start=BIGINT, stop=BIGINT, error=TEXT
    )
    read_partition = partial(
        _read_ranges, record_format, range_bytes, to_arrow_schema(output_schema)
    )
    parsed = (
        build_file_listing(spark, files)
        .withColumn("start", explode(starts))
        .repartitionById(num_tasks, partition_id)
        .mapInArrow(read_partition, output_schema)
    )
    is_incident = col("stop").isNotNull()
    if where is not None:
        parsed = parsed.where(is_incident | where)
    annotated = annotate(parsed) if annotate else parsed
    materialized, incident_count = materialize_and_count(
        annotated, is_incident, split_by
    )

    rows = materialized.where(~is_incident)
    incidents = materialized.where(is_incident).select(
        "file_id", "start", "stop", "error"
    )
    if incident_count:
        incidents = materialize(_drop_overrun_incidents(incidents))
        ranges = incidents.toDF("file", "begin", "end", "failure")
        is_overrun = (ranges.begin < rows.start) & (rows.start < ranges.end)
        is_invalid = (rows.file_id == ranges.file) & (
            ranges.failure.isNotNull() | is_overrun
        )
        rows = rows.join(ranges, is_invalid, "left_anti")
    errors = incidents.select("file_id", "error").where(
        isnotnull("error") & lit(incident_count > 0)
    )
    return Scan(rows.drop("start", "stop", "error"), files, errors)


def build_file_listing(spark: SparkSession, files: list[InputFile]) -> DataFrame:
    """Return a DataFrame of `files`, each with `first_seq`, the base offset of its `seq` values."""
    first_seqs = accumulate((file.size + _OPEN_COST_BYTES for file in files), initial=0)
    rows = [(*file, seq) for file, seq in zip(files, first_seqs, strict=False)]
    structs = pa.array(rows, pa.struct(to_arrow_schema(_FILE)))
    return spark.createDataFrame(pa.Table.from_struct_array(structs), _FILE)


def _plan_tasks(spark: SparkSession, files: list[InputFile]) -> tuple[int, int]:
    """Return the number of tasks and the bytes per task.

    Small inputs get one task per core. Larger inputs get four or more, as cost per byte varies.
    """
    total_bytes = sum(file.size + _OPEN_COST_BYTES for file in files)
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism + 1
    target_bytes = max(bytes_per_core // 4 + 1, min(bytes_per_core, _SMALL_TASK_BYTES))
    task_bytes = min(max(target_bytes, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    return total_bytes // task_bytes + 1, task_bytes


def _read_ranges(
    record_format: RecordFormat,
    range_bytes: int,
    output: pa.Schema,
    ranges: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def concat_to_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        table = pa.concat_tables(
            [output.empty_table(), *tables], promote_options="default"
        )
        return table.combine_chunks().to_batches()

    buffer, buffered_bytes = [], 0
    for file in (file for batch in ranges for file in batch.to_pylist()):
        for table in _read_range(record_format, range_bytes, file):
            for name in ("file_id", "start"):
                constant = pa.scalar(file[name], pa.int64())
                table = table.append_column(name, pa.repeat(constant, len(table)))
            buffer.append(table)
            buffered_bytes += table.get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES:
                yield from concat_to_batches(buffer)
                buffer, buffered_bytes = [], 0
    yield from concat_to_batches(buffer)


def _read_range(
    record_format: RecordFormat, range_bytes: int, file: dict
) -> Iterator[pa.Table]:
    """Yield the range's records, then one *incident* row if it failed or overran another range."""
    with io.BufferedReader(storage.open_file(file["path"]), _BATCH_BYTES) as stream:
        byte_range = ByteRange(stream, file, range_bytes, record_format.record_start)
        try:
            yield from record_format.parse(byte_range)
        except UnreadableFileError as exc:
            yield pa.table({"stop": [file["size"]], "error": [str(exc)]})
            return
    stop = byte_range.stop if byte_range.handed_over else file["size"]
    if stop > byte_range.start + range_bytes:
        yield pa.table({"stop": [stop]})


def _drop_overrun_incidents(incidents: DataFrame) -> DataFrame:
    """Drop the incidents of ranges overrun by an earlier range that was not itself overrun."""

    def append_unless_overrun(acc: Column, incident: Column) -> Column:
        is_overrun = incident["start"] < try_element_at(acc, lit(-1))["stop"]
        return when(is_overrun, acc).otherwise(array_append(acc, incident))

    sorted_incidents = sort_array(collect_list(struct("start", "stop", "error")))
    empty_array = array().cast(
        "array<struct<start: bigint, stop: bigint, error: string>>"
    )
    retained = aggregate(sorted_incidents, empty_array, append_unless_overrun).alias(
        "settled"
    )
    return (
        incidents.groupBy("file_id").agg(retained).select("file_id", inline("settled"))
    )
