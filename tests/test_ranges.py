"""Fuzz byte-range reads against whole-file parsing on thousands of corrupted synthetic files.

The files are Arrow buffers, which do not allow seeking past EOF.
"""

import csv
import io
import random
import re

import pyarrow as pa
import pytest

from tests.extracts import EDGE_CASE_EXTRACTS, parse_whole
from wayfold.sources import ranges
from wayfold.sources.csv_exports import CSV_FORMAT
from wayfold.sources.xml_extracts import XML_FORMAT

XML_FRAGMENTS = (
    *(
        b"<!--",
        b"-->",
        b"<![CDATA[",
        b"]]>",
        b"<?a ",
        b"?>",
        b"<node ",
        b"<node/>",
        b"</way>",
    ),
    *(
        b"</osm>",
        b"<!-- <node > -->",
        b"<x><way/></x>",
        b"<node><node id='in'/></node>",
        b"&",
    ),
)
CSV_FRAGMENTS = (
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    "a",
    "é",
    ',"',
    '",',
    "1,2,3\n",
)


@pytest.fixture
def read_in_ranges(monkeypatch):
    monkeypatch.setattr(ranges, "READ_BYTES", 11)

    def read(record_format, name, content, range_bytes):
        monkeypatch.setattr(
            "wayfold.storage.open_file", lambda _: pa.BufferReader(content)
        )
        file = {"name": name, "path": name, "size": len(content), "first_seq": 0}
        rows = [
            row | {"start": start}
            for start in range(0, len(content), range_bytes)
            for table in ranges._read_range(
                record_format, range_bytes, file | {"start": start}
            )
            for row in table.to_pylist()
        ]
        invalid_starts = set()
        for incident in (row for row in rows if "stop" in row):
            if incident["start"] not in invalid_starts and "error" in incident:
                return None
            if incident["start"] not in invalid_starts:
                invalid_starts.update(range(incident["start"] + 1, incident["stop"]))
        valid_rows = [
            row
            for row in rows
            if "stop" not in row and row["start"] not in invalid_starts
        ]
        return sorted(valid_rows, key=lambda row: row["seq"])

    return read


def test_range_reads_of_corrupt_xml_match_whole_file_parse(read_in_ranges):
    def summarise(elements):
        return elements and [
            (element["kind"], element["id"], len(element["tags"]))
            for element in elements
        ]

    rng = random.Random(1)
    well_formed = [
        content for content in EDGE_CASE_EXTRACTS if parse_whole(content) is not None
    ]
    for content in rng.choices(well_formed, k=1000):
        content = content.encode() if isinstance(content, str) else content
        for _ in range(rng.randrange(3)):
            offset = rng.choice([match.end() for match in re.finditer(b">", content)])
            content = content[:offset] + rng.choice(XML_FRAGMENTS) + content[offset:]
        actual = read_in_ranges(XML_FORMAT, "x.osm", content, rng.randrange(30, 600))
        assert summarise(actual) == summarise(parse_whole(content)), content


def read_record(text, start):
    """Parse one CSV record character by character and return its fields and end offset.

    For a malformed record, return None and the end offset of its first line.
    """
    first_line_end = text.find("\n", start) + 1 or len(text)
    fields = [""]
    in_quotes = False
    at_field_start = True
    pos = start
    while pos < len(text) and (in_quotes or not re.match(r"\r?(\n|\Z)", text[pos:])):
        char, pos = text[pos], pos + 1
        if in_quotes and char == '"' and text[pos : pos + 1] == '"':
            fields[-1], pos = fields[-1] + '"', pos + 1
        elif char == '"' and (in_quotes or at_field_start):
            closes_multiline_field = in_quotes and "\n" in fields[-1]
            if closes_multiline_field and not re.match(r",|\r?(\n|\Z)", text[pos:]):
                return None, first_line_end
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
        at_field_start = char == "," and not in_quotes
    return (
        (None, first_line_end)
        if in_quotes
        else (fields, text.find("\n", pos) + 1 or len(text))
    )


def test_every_line_of_corrupt_csv_is_parsed_or_flagged_as_malformed(read_in_ranges):
    rng = random.Random(2)
    header = "id,node_id,position\n"
    for _ in range(2000):
        content = header + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(40)))
        expected, start = [], len(header)
        while start < len(content):
            fields, end = read_record(content, start)
            if content[start:end] not in ("\n", "\r\n", "\r"):
                line = content[start:end].removesuffix("\n").removesuffix("\r")
                malformed_row = [None] * 3 + [",".join(fields or [line])]
                expected.append(
                    [*fields, None] if len(fields or ()) == 3 else malformed_row
                )
            start = end
        actual = read_in_ranges(
            CSV_FORMAT, "way_nodes.csv", content.encode(), rng.randrange(1, 40)
        )
        columns = ("id", "node_id", "position", "misfit")
        assert [[row[name] for name in columns] for row in actual] == expected, content


def test_valid_csv_round_trips_from_stdlib_writer(read_in_ranges):
    rng = random.Random(3)
    for _ in range(300):
        records = [
            ["".join(rng.choices(CSV_FRAGMENTS, k=2)) for _ in "123"] for _ in range(5)
        ]
        csv.writer(buffer := io.StringIO()).writerows(
            [["id", "node_id", "position"], *records]
        )
        actual = read_in_ranges(
            CSV_FORMAT, "way_nodes.csv", buffer.getvalue().encode(), 17
        )
        assert [
            [row["id"], row["node_id"], row["position"]] for row in actual
        ] == records
