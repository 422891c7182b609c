"""Read and write CSV exports of the five map tables.

Files are UTF-8 with a header row. Fields containing commas, double quotes or line breaks are
double-quoted, and embedded quotes are escaped by doubling. Backslash is not an escape character.

`CsvExport` writes and reads our own exports with Spark's CSV source. External files go through
`read_csv_records`, since Spark's source cannot match columns by each file's header, preserve
carriage returns inside CRLF files, or split a large file with multiline values.
"""

import codecs
import io
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wayfold.schemas import BIGINT, COLUMN_TYPES, REJECT, TABLES, TEXT, build_schema
from wayfold.sources.files import InputFile, visible_files
from wayfold.sources.ranges import (
    READ_BYTES,
    ByteRange,
    RecordFormat,
    Scan,
    UnreadableFileError,
    scan_files,
)
from wayfold.sources.versions import VersionedFolder
from wayfold.workspace import run_concurrently

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = _DIALECT | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = _DIALECT | {"multiLine": True, "mode": "FAILFAST"}

_TABLE_FILE = re.compile(rf"(?:[^/]*/)?({'|'.join(TABLES)})\.csv")
_RECORD_SCHEMA = build_schema(
    seq=BIGINT, table_name=TEXT, misfit=TEXT, **dict.fromkeys(COLUMN_TYPES, TEXT)
)

# An opening quote must be at the start of a field. On a single line, text may follow the closing quote.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELDS = re.compile(rf',(?:"({_QUOTED_CONTENT})")?+([^,]*+)')
_UNCLOSED_QUOTE = re.compile(
    rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\Z'.encode()
)
_INVALID_CLOSING_QUOTE = re.compile(rf'{_QUOTED_CONTENT}"(?!,|\r?\n?\Z)'.encode())


class CsvExport(VersionedFolder):
    """A versioned CSV export of the five map tables. Each write replaces all five atomically."""

    def write(
        self, tables: dict[str, DataFrame], rejects: DataFrame | None = None
    ) -> None:
        """Write ``<table>.csv/`` directories in parallel, with columns in schema order."""
        part = self.new_part()
        export_dir = self.path_of(part)
        jobs = [
            partial(
                tables[name].select(*schema.names).write.csv,
                f"{export_dir}/{name}.csv",
                **_WRITE_OPTIONS,
            )
            for name, schema in TABLES.items()
        ]
        if rejects is not None:
            jobs.append(partial(rejects.write.parquet, f"{export_dir}/_rejects/rows"))
        run_concurrently(self.spark, jobs)
        self.publish([part])

    def read(self) -> dict[str, DataFrame]:
        """Read the five tables with their schemas, preserving empty strings."""
        export_dir = self.current_path()
        return {
            name: self.spark.read.csv(
                f"{export_dir}/{name}.csv", schema, **_READ_OPTIONS
            ).fillna("")
            for name, schema in TABLES.items()
        }

    def rejects(self) -> DataFrame:
        """Read the records rejected by the extract job that wrote this export."""
        return self.spark.read.schema(REJECT).parquet(
            f"{self.current_path()}/_rejects/rows"
        )

    def sizes(self) -> dict[str, int]:
        """Return the total size in bytes of each table's CSV files."""
        export_dir = self.current_path()
        return {
            name: sum(visible_files(f"{export_dir}/{name}.csv").values())
            for name in TABLES
        }


def target_table(file_name: str) -> str | None:
    """Extract the table name from ``node.csv``, ``export_3/node.csv`` or ``node.csv/part-0.csv``."""
    match = _TABLE_FILE.match(file_name)
    return match[1] if match else None


def read_csv_records(
    spark: SparkSession,
    files: list[InputFile],
    range_bytes: int | None = None,
    annotate: Callable[[DataFrame], DataFrame] | None = None,
) -> Scan:
    """Read CSV files for any map table, returning `table_name` and its columns as strings.

    Columns are matched by header. A record with the wrong field count has null data columns and
    its text in `misfit`. The same applies to a line with an open quote that no later line closes
    at the end of a field; parsing resumes on the next line. Blank lines are skipped, a standalone
    carriage return is treated as data, and a byte order mark is ignored. A file with an
    unrecognized name or invalid header yields no rows and has an `error` in the scan's `files`.
    """
    return scan_files(
        spark, files, CSV_FORMAT, range_bytes, annotate, split_by=["table_name"]
    )


def _parse_records(span: ByteRange) -> Iterator[pa.Table]:
    table_name = target_table(span.name)
    if table_name is None:
        raise UnreadableFileError("the file is not named after a table")
    start_offset = span.first_record()
    if start_offset is None:
        return
    try:
        span.stream.seek(0)
        bom_length = (
            len(codecs.BOM_UTF8) if span.stream.read(3) == codecs.BOM_UTF8 else 0
        )
        header, header_end = _read_record(span.stream, bom_length)
        if sorted(header) != sorted(TABLES[table_name].names):
            raise UnreadableFileError(
                f"the header does not name exactly the columns of {table_name}"
            )

        offset = start_offset or header_end
        while offset < span.stop or not span.hands_over(offset):
            # Read complete lines that start before the end of the byte range.
            span.stream.seek(offset)
            block = span.stream.read(min(READ_BYTES, span.stop - offset) - 1)
            if not (block := block + span.stream.readline()):
                return
            record_offsets, records, offset = _read_block(span.stream, offset, block)
            yield _to_arrow_table(
                table_name, header, span.first_seq + record_offsets, records
            )
    except (UnicodeDecodeError, pa.ArrowInvalid) as exc:
        raise UnreadableFileError("the file is not UTF-8") from exc


def _read_block(
    stream: io.BufferedReader, offset: int, block: bytes
) -> tuple[np.ndarray, pa.ListArray, int]:
    """Parse records starting in `block` and return their offsets, fields and final end offset.

    Unquoted lines use a vectorized Arrow split; only lines with quotes are parsed individually.
    """
    lines = pc.split_pattern(pa.array([block.removesuffix(b"\n")]), b"\n").flatten()
    line_sizes = pc.binary_length(lines).to_numpy() + 1
    line_offsets = offset + np.cumsum(line_sizes, dtype=np.int64) - line_sizes

    quoted_records = {}
    is_unquoted = np.ones(len(lines), bool)
    end = offset
    for i in np.flatnonzero(pc.match_substring(lines, b'"')):
        if line_offsets[i] >= end:
            quoted_records[i], end = _read_record(stream, int(line_offsets[i]))
            is_unquoted[i : line_offsets.searchsorted(end)] = False

    decoded_lines = pc.replace_substring_regex(
        lines.cast(pa.string()), r"\r$", "", max_replacements=1
    )
    is_unquoted &= pc.binary_length(decoded_lines).to_numpy() > 0
    unquoted_records = pc.split_pattern(decoded_lines.filter(is_unquoted), ",")
    records = pa.concat_arrays(
        [unquoted_records, pa.array(quoted_records.values(), unquoted_records.type)]
    )
    return (
        np.append(line_offsets[is_unquoted], line_offsets[list(quoted_records)]),
        records,
        max(end, offset + len(block)),
    )


def _read_record(stream: io.BufferedReader, start: int) -> tuple[list[str], int]:
    """Return the fields and end offset of the record at `start`. A malformed line is one field."""
    stream.seek(start)
    content, is_valid = stream.readline(), True
    if _UNCLOSED_QUOTE.match(content) and (is_valid := _skip_to_closing_line(stream)):
        size = stream.tell() - start
        stream.seek(start)
        content = stream.read(size)
    text = content.decode().removesuffix("\n").removesuffix("\r")
    fields = [
        quoted.replace('""', '"') + unquoted
        for quoted, unquoted in _FIELDS.findall(f",{text}")
    ]
    return fields if is_valid else [text], start + len(content)


def _skip_to_closing_line(stream: io.BufferedReader) -> bool:
    """Discard lines until a record with an open quote ends; return whether it closed validly."""
    for line in stream:
        if b'"' in line:
            if _INVALID_CLOSING_QUOTE.match(line):
                return False
            if not _UNCLOSED_QUOTE.match(b'"' + line):
                return True
    return False


def _to_arrow_table(
    table_name: str, header: list[str], seqs: np.ndarray, records: pa.ListArray
) -> pa.Table:
    is_valid = records.value_lengths().to_numpy() == len(header)
    value_offsets = records.offsets.to_numpy()[:-1]
    columns = {
        name: records.values.take(pa.array(value_offsets + i, mask=~is_valid))
        for i, name in enumerate(header)
    }
    malformed_records = pc.binary_join(
        records.take(pa.array(np.arange(len(is_valid)), mask=is_valid)), ","
    )
    table_names = pa.repeat(table_name, len(is_valid))
    return pa.table(
        {"seq": seqs, "table_name": table_names, **columns, "misfit": malformed_records}
    )


CSV_FORMAT = RecordFormat(_RECORD_SCHEMA, re.compile(rb"(?<=\n)"), _parse_records)
