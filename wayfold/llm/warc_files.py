"""Read and write WARC files, one file per task and one record at a time."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayfold import storage
from wayfold.llm.batches import CHUNK_BYTES
from wayfold.sources.files import list_files
from wayfold.workspace import materialize

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")

# The standard record terminator, and a lenient pattern for non-compliant writers.
_RECORD_END = b"\r\n\r\n"
_LENIENT_RECORD_END = re.compile(rb"\s*(?:WARC/|\Z)")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into rows of `file`, `number` and `record`.

    Bytes outside any record are also returned as rows; parsing resumes at the next ``WARC/`` line.
    A record shorter than its declared length ends at the next record, which is read as usual.
    A corrupt or truncated gzip stream produces a final row with a null record. Archives are
    typically about 1 GB each, so a crawl has enough files to parallelise across a cluster.
    """
    paths = [(file.path,) for file in list_files(spark, path)]
    files = spark.createDataFrame(paths, "file string").repartition(max(1, len(paths)))
    return files.mapInArrow(_read_files, "file string, number bigint, record binary")


def write_archives(
    records: DataFrame, column: str, folder: str, suffix: str = "warc"
) -> DataFrame:
    """Write the records in `column` to a new folder and return each `file` and its `records` count.

    Each partition becomes one file and each record one gzip member, to allow indexed random access.
    Nulls are skipped. Files are renamed into place once complete, so task retries are idempotent.
    """
    spark = records.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    write_partition = partial(_write_file, storage.qualify_path(spark, folder), suffix)
    non_null_records = records.select(column).filter(col(column).isNotNull())
    return materialize(
        non_null_records.mapInArrow(write_partition, "file string, records bigint")
    )


def _write_file(
    folder: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch[0])
    gzip_members = (
        gzip.compress(record, compresslevel=6, mtime=0) for record in records
    )
    if (first_member := next(gzip_members, None)) is None:
        return
    file_system, dir_path = storage.resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05}.{suffix}.gz"
    temp_path = f"{dir_path}/.draft-{uuid.uuid4().hex}"
    record_count = 1
    file_system.create_dir(dir_path)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        stream.write(first_member)
        for member in gzip_members:
            stream.write(member)
            record_count += 1
    file_system.move(temp_path, f"{dir_path}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"file": "string", "number": "int64", "record": "binary"})
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["file"].to_pylist()):
        for number, record in enumerate(_read_file(path)):
            rows.append({"file": path, "number": number, "record": record})
            if (buffered_bytes := buffered_bytes + len(record or b"")) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(path: str) -> Iterator[bytes | None]:
    with io.BufferedReader(storage.open_file(path), CHUNK_BYTES) as stream:
        is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from _split_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


class _PushbackStream:
    """A stream wrapper that lets read-ahead bytes be pushed back and read again."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned = io.BytesIO()

    def line(self) -> bytes:
        line = self._returned.readline(CHUNK_BYTES)
        if line.endswith(b"\n"):
            return line
        return line + self._stream.readline(CHUNK_BYTES - len(line))

    def read(self, size: int) -> bytes:
        """Read up to `size` bytes in chunks, to avoid preallocating memory for an invalid size."""
        chunks = [self._returned.read(size)]
        while chunk := self._stream.read(
            min(size := size - len(chunks[-1]), CHUNK_BYTES)
        ):
            chunks.append(chunk)
        return b"".join(chunks)

    def give_back(self, data: bytes) -> None:
        self._returned = io.BytesIO(data + self._returned.read())


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    source = _PushbackStream(stream)
    for line in iter(source.line, b""):
        if line.startswith(b"WARC/"):
            yield _read_record(source, line)
        elif line.strip():
            yield line


def _read_record(source: _PushbackStream, first_line: bytes) -> bytes:
    """Read the record starting at `first_line`. A truncated record ends where the next starts."""
    lines = [first_line]
    while lines[-1].strip():
        lines.append(source.line())
        if _VERSION_LINE_PATTERN.match(lines[-1]):
            source.give_back(lines.pop())
            return b"".join(lines)
    header_block = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(header_block)):
        return header_block

    content_length = int(length_match[1])
    buffer = source.read(content_length + len(_RECORD_END))
    if buffer[content_length:] == _RECORD_END:
        return header_block + buffer
    buffer += source.line()
    has_lenient_end = len(buffer) >= content_length and _LENIENT_RECORD_END.match(
        buffer, content_length
    )
    next_record_match = (
        None if has_lenient_end else _VERSION_LINE_PATTERN.search(buffer)
    )
    end = min(
        content_length, next_record_match.start() if next_record_match else len(buffer)
    )
    source.give_back(buffer[end:])
    return header_block + buffer[:end] + (_RECORD_END if end == content_length else b"")
