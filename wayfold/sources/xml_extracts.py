"""Read and write map extracts in OSM XML.

Writes use Spark's XML sink. Reads cannot use Spark's XML source, which accepts files truncated
between elements, needs one pass per element kind and assigns each file to a single task.
"""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema

from wayfold import storage
from wayfold.schemas import ELEMENT, TABLES, TEXT
from wayfold.sources.files import InputFile, list_files, visible_files
from wayfold.sources.ranges import (
    READ_BYTES,
    ByteRange,
    RecordFormat,
    Scan,
    UnreadableFileError,
    scan_files,
)

logger = logging.getLogger(__name__)

# Columns populated for each element kind.
KIND_COLUMNS = {
    "node": [*TABLES["node"].names, "tags"],
    "way": [*TABLES["way"].names, "nds", "tags"],
    "relation": [*TABLES["way"].names, "members", "tags"],
}

_FORBIDDEN_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_ARROW_ELEMENT = pa.struct(to_arrow_schema(ELEMENT))
_PROLOG_READ_BYTES = 4096


def read_extracts(
    spark: SparkSession,
    files: list[InputFile],
    range_bytes: int | None = None,
    annotate: Callable[[DataFrame], DataFrame] | None = None,
) -> Scan:
    """Read nodes, ways and relations as `schemas.ELEMENT` rows, without trimming or casting.

    A malformed file produces no rows and has an `error` in the scan's `files`. Files are split
    between the root's children, so each child's subtree is read by a single task.
    """
    return scan_files(spark, files, XML_FORMAT, range_bytes, annotate)


def read_elements(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the nodes, ways or relations under `folder`, with `file_id` and the kind's columns.

    Malformed files are skipped with a warning; use `read_extracts` to get them as a DataFrame.
    """
    scan = scan_files(
        spark, list_files(spark, folder), XML_FORMAT, where=col("kind") == kind
    )
    malformed = scan.files.dropna(subset="error")
    count, example = malformed.agg(F.count("*"), F.min(struct("name", "error"))).first()
    if count:
        logger.warning("Skipped %d malformed files, such as %s: %s", count, *example)
    return scan.rows.select("file_id", *KIND_COLUMNS[kind])


def write_elements(elements: DataFrame, kind: str, folder: str) -> None:
    """Write nodes or ways as XML files in `folder`, which must not exist yet.

    `elements` must have the columns of the kind's table, `tags` and, for ways, `nds`. Characters
    that are invalid in XML 1.0 are removed.
    """
    columns = {
        f"_{field.name}": (
            _strip_invalid_xml_chars(field.name)
            if field.dataType == TEXT
            else col(field.name)
        )
        for field in TABLES[kind]
    }
    if kind == "way":
        columns["nd"] = transform("nds", lambda ref: struct(ref.alias("_ref")))
    columns["tag"] = transform(
        "tags",
        lambda tag: struct(
            *[_strip_invalid_xml_chars(tag[name]).alias(f"_{name}") for name in "kv"]
        ),
    )
    xml_df = elements.select(*[column.alias(name) for name, column in columns.items()])
    xml_df.write.xml(folder, rootTag='osm version="0.6"', rowTag=kind)

    # If the first write task had no rows, it left an empty file, which is not valid XML.
    file_system, fs_path = storage.resolve_filesystem(folder)
    for name, size in visible_files(folder).items():
        if size == 0:
            file_system.delete_file(f"{fs_path}/{name}")


def _strip_invalid_xml_chars(column: Column | str) -> Column:
    return regexp_replace(column, _FORBIDDEN_IN_XML, "")


class _StopParsing(Exception):
    """Raised from a parser callback to stop XML parsing early."""


def _parse_elements(span: ByteRange) -> Iterator[pa.Table]:
    start_offset = span.first_record()
    if start_offset is None:
        return
    prolog = _read_prolog(span) if start_offset else b""
    base_offset = start_offset - len(prolog)
    parser = expat.ParserCreate()
    ancestors: list[dict | None] = []
    parsed_elements: list[dict] = []

    def handle_start_element(name: str, attributes: dict) -> None:
        if name in KIND_COLUMNS:
            offset = parser.CurrentByteIndex + base_offset
            if offset >= span.stop and len(ancestors) == 1 and span.hands_over(offset):
                raise _StopParsing
            attributes.update(
                seq=span.first_seq + offset, kind=name, tags=[], nds=[], members=[]
            )
            ancestors.append(attributes)
            return
        if ancestors and (parent := ancestors[-1]):
            if name == "nd":
                parent["nds"].append(attributes.get("ref"))
            elif name == "tag":
                parent["tags"].append(attributes)
            elif name == "member":
                parent["members"].append(attributes)
        ancestors.append(None)

    def handle_end_element(_name: str) -> None:
        if element := ancestors.pop():
            parsed_elements.append(element)

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        handle_end_element,
    )
    span.stream.seek(start_offset)
    try:
        with suppress(_StopParsing):
            parser.Parse(prolog)
            while chunk := span.stream.read(READ_BYTES):
                parser.Parse(chunk)
                yield _to_arrow_table(parsed_elements)
                parsed_elements.clear()
            parser.Parse(b"", True)
    except expat.ExpatError as exc:
        offset = max(parser.ErrorByteIndex, 0) + base_offset
        raise UnreadableFileError(
            f"{expat.ErrorString(exc.code)} at byte {offset}"
        ) from exc
    except (LookupError, ValueError) as exc:
        raise UnreadableFileError(f"unsupported encoding: {exc}") from exc
    if parsed_elements:
        yield _to_arrow_table(parsed_elements)


def _to_arrow_table(elements: list[dict]) -> pa.Table:
    """Convert element dicts to an Arrow table, ignoring attributes that are not in the schema."""
    return pa.Table.from_struct_array(pa.array(elements, _ARROW_ELEMENT))


def _read_prolog(span: ByteRange) -> bytes:
    """Read up to the root's first child: encoding and entity declarations and the root start tag.

    Return empty bytes if there is no such child; the first range then covers the whole file.
    """
    parser = expat.ParserCreate()
    start_offsets: list[int] = []
    parser.StartElementHandler = lambda *_: start_offsets.append(
        parser.CurrentByteIndex
    )
    span.stream.seek(0)
    with suppress(expat.ExpatError, LookupError, ValueError):
        while len(start_offsets) < 2 and (
            chunk := span.stream.read(_PROLOG_READ_BYTES)
        ):
            parser.Parse(chunk)
        parser.Parse(b"", True)
    span.stream.seek(0)
    return span.stream.read(start_offsets[1]) if len(start_offsets) > 1 else b""


XML_FORMAT = RecordFormat(
    ELEMENT, re.compile(rb"<(?:node|way|relation)[\s/>]"), _parse_elements
)
