"""Tests for the XML ingestion jobs. The malformed files are synthetic."""

from pathlib import Path

import pytest

from tests.extracts import TILES, TINY_EXTRACT, build_element_xml, build_extract_xml
from tests.support import Crash, crash, sort_rows, collect_sorted_rows, write_files
from wayfold.operators.cleaning import Cleaning
from wayfold.operators.shaping import count_element_copies
from wayfold.operators.unions import stack
from wayfold.plans.end_to_end import extract_to_reports
from wayfold.plans.extract import InvalidExtractError, extract_to_csv, extract_to_tables
from wayfold.plans.load import load_csv, load_export
from wayfold.plans.merge import merge_extracts
from wayfold.schemas import TABLES
from wayfold.sources.csv_exports import CsvExport
from wayfold.sources.files import list_files
from wayfold.sources.versions import ParquetTable
from wayfold.sources.warehouse import Warehouse
from wayfold.sources.xml_extracts import read_extracts


@pytest.fixture
def extracts(tmp_path):
    return write_files(tmp_path / "in", TILES)


def test_extract_to_reports_builds_all_reports_idempotently(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"tiny.osm": TINY_EXTRACT})
    first_run, second_run = (
        collect_sorted_rows(extract_to_reports(spark, input_dir, tmp_path / "out"))
        for _ in "12"
    )
    assert first_run == second_run

    def get_counts(report):
        return {item: num for name, item, *_, num in first_run if name == report}

    assert get_counts("language_tag_counts") == {"node_tags": 1, "way_tags": 1}
    assert get_counts("top_amenities") == {"bank": 1, "cafe": 1, "fast_food": 1}
    assert get_counts("top_banks") == {"Peoples BANK": 2}
    assert get_counts("top_cuisines") == {"coffee_shop": 1, "indian;chinese": 1}
    assert get_counts("road_tag_count") == {None: 2}
    assert get_counts("table_row_counts") == dict(
        zip(TABLES, (4, 11, 2, 6, 4), strict=True)
    )
    assert get_counts("unique_users") == {None: 4}
    assert get_counts("top_contributors") == {
        "asha": 3,
        "mei": 1,
        "oneil": 1,
        "ravi": 1,
    }
    assert [row[2] for row in first_run if row[0] == "busiest_nodes"] == [1, 2, 3]
    assert (
        sorted(row[2] for row in first_run if row[0] == "busiest_node_tags")
        == [2] * 4 + [3] * 3
    )


def test_failed_rerun_preserves_previous_output(spark, tmp_path, extracts, monkeypatch):
    valid_dir = write_files(tmp_path / "sound", {"tiny.osm": TINY_EXTRACT})
    extract_to_reports(spark, valid_dir, tmp_path / "out", abort=True)
    with pytest.raises(InvalidExtractError, match="tile_2.osm is malformed"):
        extract_to_reports(spark, extracts, tmp_path / "out", abort=True)
    warehouse = Warehouse(spark, tmp_path / "out/tables")
    with pytest.raises(
        InvalidExtractError, match="tile_3.osm is invalid: way ' 9': uid: required"
    ):
        extract_to_tables(spark, f"{extracts}/tile_3.osm", warehouse, abort=True)
    assert CsvExport(spark, tmp_path / "out/csv").latest().number == 1

    monkeypatch.setattr("wayfold.sources.versions.Change.write", crash)
    with pytest.raises(Crash):
        extract_to_reports(spark, extracts, tmp_path / "out")
    assert [df.count() for df in warehouse.read().values()] == [4, 11, 2, 6, 4]


def test_reports_respect_cleaning_options(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"tiny.osm": TINY_EXTRACT})
    cleaning = Cleaning(replace_underscores=True)
    reports_df = extract_to_reports(
        spark, input_dir, tmp_path / "out", cleaning=cleaning
    )
    cuisines = collect_sorted_rows(reports_df.filter("report = 'top_cuisines'"), "item")
    assert cuisines == [("coffee shop",), ("indian;chinese",)]


def test_csv_export_preserves_quotes_and_duplicates_and_records_rejects(
    spark, tmp_path, extracts
):
    export = CsvExport(spark, tmp_path / "csv")
    for _ in ("run", "rerun"):
        extraction = extract_to_csv(spark, extracts, export)
    tables = export.read()

    assert [id for (id,) in collect_sorted_rows(tables["node"], "id")] == [
        1,
        1,
        1,
        2,
        3,
        8,
        5_000_000_000,
    ]
    tag_values = dict(collect_sorted_rows(tables["node_tags"], "key", "value"))
    assert tag_values["bad key"] == 'a & "b", c\r\nd'
    assert (tag_values["note"], tag_values["street"]) == ("", "9th Main Road")
    assert (
        tag_values["copy"] == "2nd main Road"
    ), "a second cleaning would add another Main"
    assert collect_sorted_rows(tables["way_nodes"]) == sort_rows(
        [(1, 1, 0), (1, 2, 1), (1, 3, 2), (1, 1, 3), (2, 2, 0), (2, 99, 1)]
    )
    assert collect_sorted_rows(export.rejects(), "reason", "kind", "id") == [
        ("invalid_element", "node", None),
        ("invalid_element", "way", " 9"),
        ("malformed_file", None, None),
    ]
    assert collect_sorted_rows(
        extraction.file_report().filter("file_id = 3"), "status", "nodes"
    ) == [("partial", 1)]
    for name, schema in TABLES.items():
        part_files = list(
            Path(export.current_path().removeprefix("file:")).glob(f"{name}.csv/part*")
        )
        assert {file.read_text().split("\n")[0] for file in part_files} == {
            ",".join(schema.names)
        }
        assert export.sizes()[name] == sum(file.stat().st_size for file in part_files)


def test_strict_validation_rejects_entire_files(spark, tmp_path, extracts):
    export = CsvExport(spark, tmp_path / "csv")
    report_df = extract_to_csv(spark, extracts, export, strict=True).file_report()
    assert collect_sorted_rows(report_df.drop("path")) == [
        (1, "accepted", None, None, None, 4, 11, 2, 6, 4),
        (2, "malformed", None, None, None, 0, 0, 0, 0, 0),
        (3, "invalid", "way", " 9", "uid: required, ref[0]: coerce", 0, 0, 0, 0, 0),
        (4, "accepted", None, None, None, 0, 0, 0, 0, 0),
        (5, "accepted", None, None, None, 2, 3, 0, 0, 0),
    ]
    assert (8,) not in collect_sorted_rows(export.read()["node"], "id")
    assert ("refused_file",) in collect_sorted_rows(export.rejects(), "reason")


def test_direct_load_matches_csv_load(spark, tmp_path, extracts):
    direct = Warehouse(spark, tmp_path / "direct")
    from_csv = Warehouse(spark, tmp_path / "loaded")
    for _ in ("run", "rerun"):
        extract_to_tables(spark, extracts, direct)
    extract_to_csv(spark, extracts, CsvExport(spark, tmp_path / "csv"))
    load_csv(spark, tmp_path / "csv", from_csv)

    assert collect_sorted_rows(stack("table", direct.read())) == collect_sorted_rows(
        stack("table", from_csv.read())
    )
    first_record_df = spark.sql(f"SELECT user FROM {direct.database}.node WHERE id = 1")
    assert collect_sorted_rows(first_record_df) == [("asha",)]
    assert direct.read()["node_tags"].filter("id = 1").count() == 3
    assert direct.rejects.read().filter("reason = 'repeated_key'").count() == 2


def test_deduplication_keeps_first_record_across_csv_part_files(spark, tmp_path):
    nodes = [
        build_element_xml("node", str(n * 7919 % 500), user=str(n)) for n in range(6000)
    ]
    input_dir = write_files(tmp_path / "in", {"all.osm": build_extract_xml(*nodes)})
    extract_to_csv(spark, input_dir, CsvExport(spark, tmp_path / "csv"))
    warehouse = Warehouse(spark, tmp_path / "tables")
    load_csv(spark, tmp_path / "csv", warehouse)
    loaded_users = collect_sorted_rows(warehouse.read()["node"], "user")
    assert {int(user) for (user,) in loaded_users} == set(range(500))
    load_export(CsvExport(spark, tmp_path / "csv"), warehouse)
    assert collect_sorted_rows(warehouse.read()["node"], "user") == loaded_users
    assert warehouse.rejects.read().count() == 5500


def test_merge_keeps_latest_version_with_its_child_records(spark, tmp_path, extracts):
    merged_df = merge_extracts(spark, extracts, tmp_path / "merged")
    duplicated_df = merged_df.filter("copies > 1").select(
        "kind", "id", "version", "user", "tags", "copies"
    )
    assert collect_sorted_rows(duplicated_df) == [
        ("node", 1, 10, "first", [("copy", "2nd main rd")], 3)
    ]
    assert merged_df.count() == 9
    rejects_df = ParquetTable(
        spark, tmp_path / "merged/rejects", "reason string"
    ).read()
    assert collect_sorted_rows(rejects_df) == [
        ("malformed_file",),
        *[("unusable_id_or_version",)] * 2,
    ]


def test_count_element_copies_groups_by_raw_id_string(spark, extracts):
    counts_df = count_element_copies(
        read_extracts(spark, list_files(spark, extracts)).rows
    )
    assert collect_sorted_rows(counts_df.filter("id IN ('', '1', '7')")) == [
        ("node", "", 1, 0, 0),
        ("node", "1", 2, 2, 0),
        ("relation", "", 1, 0, 0),
        ("relation", "7", 1, 1, 1),
        ("way", "1", 1, 2, 4),
    ]
