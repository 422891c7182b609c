"""Tests for the parallel XML and CSV readers. The malformed files are synthetic."""

import csv
import io
import os
import random
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from tests.extracts import (
    SAMPLE_NODES,
    EDGE_CASE_EXTRACTS,
    TINY_EXTRACT,
    build_element_xml,
    build_extract_xml,
    parse_whole,
)
from tests.support import collect_sorted_rows, write_files
from wayfold.schemas import ELEMENT, TABLES
from wayfold.sources.csv_exports import read_csv_records, target_table
from wayfold.sources.files import identify_arrived_files, list_files
from wayfold.sources.ranges import scan_files
from wayfold.sources.xml_extracts import XML_FORMAT, read_elements, read_extracts


@pytest.mark.parametrize("range_bytes", [None, 1, 7, 64, 333])
def test_xml_reader_is_independent_of_split_boundaries(spark, tmp_path, range_bytes):
    input_dir = write_files(
        tmp_path,
        {f"{id}__x.osm": content for id, content in enumerate(EDGE_CASE_EXTRACTS)},
    )
    scan = read_extracts(spark, list_files(spark, input_dir), range_bytes)

    parsed = dict(enumerate(map(parse_whole, EDGE_CASE_EXTRACTS)))
    expected = [
        (*element.values(), id) for id in parsed for element in parsed[id] or []
    ]
    assert [
        row[1:] for row in collect_sorted_rows(scan.rows, *ELEMENT.names, "file_id")
    ] == expected
    malformed = collect_sorted_rows(scan.files.filter("error IS NOT NULL"), "file_id")
    assert malformed == [(id,) for id, elements in parsed.items() if elements is None]


def test_large_file_is_split_evenly_across_tasks(spark, tmp_path):
    content = build_extract_xml(
        *[build_element_xml("node", str(id)) for id in range(20_000)]
    )
    files = list_files(spark, write_files(tmp_path, {"all.osm": content}))
    scan = read_extracts(
        spark, files, annotate=lambda df: df.withColumn("task", spark_partition_id())
    )
    rows_per_task = [
        count for _, count in collect_sorted_rows(scan.rows.groupBy("task").count())
    ]
    assert sum(rows_per_task) == 20_000
    assert max(rows_per_task) < 1.2 * 20_000 / min(
        spark.sparkContext.defaultParallelism, 32
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def parse_and_crash_once(span):
        yield from XML_FORMAT.parse(span)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    content = build_extract_xml(
        *[build_element_xml("node", str(id)) for id in range(100_000)]
    )
    files = list_files(
        spark, write_files(tmp_path, {"all.osm": content, "cut.osm": content[:999]})
    )
    scan = scan_files(spark, files, replace(XML_FORMAT, parse=parse_and_crash_once))
    assert scan.rows.count() == scan.rows.select("id").distinct().count() == 100_000
    assert collect_sorted_rows(scan.files.dropna(subset="error"), "name") == [
        ("cut.osm",)
    ]


def test_scan_locate_returns_element_byte_offset(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.osm": build_extract_xml(*SAMPLE_NODES), "b.osm": TINY_EXTRACT}
    )
    scan = read_extracts(spark, list_files(spark, input_dir), 100)
    relations_df = scan.locate(scan.rows.filter("kind = 'relation'"))
    ((path, byte_offset),) = collect_sorted_rows(relations_df, "path", "location")
    assert path.endswith("/b.osm")
    assert byte_offset == TINY_EXTRACT.encode().index(b"<relation")


def test_read_elements_logs_malformed_files(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path, {"good.osm": TINY_EXTRACT, "cut.osm": TINY_EXTRACT[:500]}
    )
    ways_df = read_elements(spark, input_dir, "way")
    assert collect_sorted_rows(ways_df, "id", "nds") == [
        ("1", ["1", "2", "3", "1"]),
        ("2", ["2", "99"]),
    ]
    assert "cut.osm" in caplog.text


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert read_elements(spark, str(tmp_path), "node").isEmpty()
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))


def test_file_ids_follow_natural_sort_unless_all_have_unique_id_prefixes(
    spark, tmp_path
):
    def create_and_list_files(subdir, *names):
        files = list_files(
            spark, write_files(tmp_path / subdir, dict.fromkeys(names, ""))
        )
        return [(file.file_id, file.name) for file in files]

    auto_numbered = create_and_list_files(
        "a b%20", "t10", "t9", "5__z", "_SUCCESS", "x/.crc"
    )
    assert auto_numbered == [(1, "5__z"), (2, "t9"), (3, "t10")]
    assert create_and_list_files("numbered", "70__a", "-2__b/c") == [
        (-2, "-2__b/c"),
        (70, "70__a"),
    ]
    assert create_and_list_files("clashing", "7__a", "7__b") == [
        (1, "7__a"),
        (2, "7__b"),
    ]


def test_identify_arrived_files_assigns_unique_stable_ids():
    sizes = dict.fromkeys(("5__a", "7__b/x", "7__b/y", "plain"), 1)
    ids = {
        file.name: file.file_id for file in identify_arrived_files("file:/in", sizes)
    }
    assert len(set(ids.values())) == 4
    assert ids["5__a"] == 5
    assert ids["plain"] == identify_arrived_files("file:/in", {"plain": 1})[0].file_id


def test_read_elements_accepts_single_file_path(spark, tmp_path):
    write_files(tmp_path, {"city.osm": TINY_EXTRACT, "other.osm": TINY_EXTRACT})
    assert collect_sorted_rows(
        read_elements(spark, tmp_path / "city.osm", "relation"), "id"
    ) == [("7",)]


@pytest.mark.parametrize("range_bytes", [None, 1, 13, 200])
def test_csv_reader_is_independent_of_split_boundaries(spark, tmp_path, range_bytes):
    rng = random.Random(5)
    columns = TABLES["way_tags"].names
    fragments = (
        "a",
        "é",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\n1,b,c,d\n",
        "\x00",
    )
    files, expected = {}, []
    for id in range(8):
        header, buffer = rng.sample(columns, 4), io.StringIO()
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(("\n", "\r\n"))
        )
        writer.writerow(header)
        for _ in range(id * 4):
            num_fields = rng.choice((4, 4, 4, 4, 0, 1, 5))
            fields = [
                "".join(rng.choices(fragments, k=rng.randrange(3)))
                for _ in range(num_fields)
            ]
            writer.writerow(fields)
            if num_fields == 4:
                expected.append(
                    (id, *[fields[header.index(name)] for name in columns], None)
                )
            elif fields:
                expected.append((id, None, None, None, None, ",".join(fields)))
        files[f"{id}__export/way_tags.csv"] = buffer.getvalue()

    scan = read_csv_records(
        spark, list_files(spark, write_files(tmp_path, files)), range_bytes
    )
    actual = collect_sorted_rows(scan.rows, "seq", "file_id", *columns, "misfit")
    assert [row[1:] for row in actual] == expected


@pytest.mark.parametrize("range_bytes", [None, 5])
def test_csv_reader_handles_nonstandard_and_malformed_input(
    spark, tmp_path, range_bytes
):
    header = "id,key,value,type\n"
    files = {
        "1__x/node_tags.csv": header
        + '1,size,5" pipe,t\n2,k,"a"b,t\n3,last,line,unended',
        "2__x/node_tags.csv": header + '4,k,"never closed,t\n5,k,v,t\n',
        "3__x/node_tags.csv": "id,key,key,type\n6,k,v,t\n",
        "4__x/node_tags.csv": "",
        "5__x/notes.csv": header,
        "6__x/node_tags.csv": (header + "7,k,v,t\n8,k,é,t\n").encode("latin-1"),
        "7__x/node_tags.csv": "\ufeff" + header + '6,k,a\rb,t\n7,k,a\rb,"t"\r\n',
    }
    scan = read_csv_records(
        spark, list_files(spark, write_files(tmp_path, files)), range_bytes
    )
    assert collect_sorted_rows(scan.rows, "id", "key", "value", "type", "misfit") == [
        (None, None, None, None, '4,k,"never closed,t'),
        ("1", "size", '5" pipe', "t", None),
        ("2", "k", "ab", "t", None),
        ("3", "last", "line", "unended", None),
        ("5", "k", "v", "t", None),
        ("6", "k", "a\rb", "t", None),
        ("7", "k", "a\rb", "t", None),
    ]
    assert collect_sorted_rows(scan.files.filter("error IS NOT NULL"), "file_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("node.csv", "node"),
        ("export_3/way_nodes.csv", "way_nodes"),
        ("node_tags.csv/part-0.csv", "node_tags"),
        ("node.csv/way.csv", "way"),
        ("a/b/node.csv", None),
        ("export/nodes.csv", None),
        ("export/Node.csv", None),
    ],
)
def test_target_table_is_inferred_from_csv_path(name, table):
    assert target_table(name) == table
