"""Tests for loading, updating and exporting a warehouse. Invalid records are synthetic."""

from pathlib import Path

import pytest

from tests.extracts import EXPORTS, parse_whole
from tests.maps import make_delivery, node, path, tags, make_way
from tests.support import (
    Crash,
    crash,
    get_final_plan,
    collect_sorted_rows,
    write_files,
    write_map,
)
from wayfold.operators.keys import DuplicateKeyError
from wayfold.operators.unions import stack
from wayfold.plans.export import export_extract_xml, export_tables_csv
from wayfold.plans.load import load_csv, reload_table
from wayfold.plans.repair import repair_doubled_rows
from wayfold.plans.tiles import TiledTables, split_into_tiles
from wayfold.plans.update import apply_deletions, upsert_elements
from wayfold.reports.standard import table_row_counts
from wayfold.sources.csv_exports import read_csv_records
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import ConcurrentWriteError, commit
from wayfold.sources.warehouse import Warehouse

EXPECTED_TABLES = {
    "node": [
        (1, 1.5, 2.0, "oneil, jr", 3, "007", 4, ""),
        (2, 1.0, 2.0, "ravi", 3, "1", 4, "t"),
    ],
    "node_tags": [(1, "k", " v ", "t"), (1, "k", " v ", "t"), (99, "k", "", "t")],
    "way": [(1, "mei", 3, "1", 4, "t")],
    "way_nodes": [(1, 1, 0)],
    "way_tags": [(1, "k", "v", "t")],
}
EXPECTED_REJECT_COUNTS = [
    ("bad_number", 3),
    ("repeated_key", 2),
    ("skipped_file", 2),
    ("wrong_field_count", 1),
]


@pytest.fixture
def exports(tmp_path):
    return write_files(tmp_path / "in", EXPORTS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "it's a warehouse")


def collect_tables(warehouse):
    return {name: collect_sorted_rows(df) for name, df in warehouse.read().items()}


def count_rejects_by_reason(warehouse):
    return collect_sorted_rows(warehouse.rejects.read().groupBy("reason").count())


def populate_warehouse(warehouse, folder, **tables):
    data = MapData(warehouse.spark, write_map(folder, **tables))
    commit(*[table.appending(data[name]) for name, table in warehouse.tables.items()])
    return data


@pytest.mark.parametrize("batch_bytes", [10**9, 300])
def test_load_reconciles_record_counts(spark, exports, warehouse, batch_bytes):
    summary_df = load_csv(spark, exports, warehouse, batch_bytes=batch_bytes)
    assert collect_tables(warehouse) == EXPECTED_TABLES
    assert count_rejects_by_reason(warehouse) == EXPECTED_REJECT_COUNTS
    assert collect_sorted_rows(summary_df) == [
        ("node", 0, 5, 1, 2, 2, 2),
        ("node_tags", 0, 4, 1, 0, 3, 3),
        ("way", 0, 1, 0, 0, 1, 1),
        ("way_nodes", 0, 3, 2, 0, 1, 1),
        ("way_tags", 0, 1, 0, 0, 1, 1),
    ]


def test_unclosed_quote_rejects_only_the_affected_line(spark, tmp_path, warehouse):
    lines = ['4,k,"x,t', "5,k,v,t", "6,k,v,t", '7,k,"a\rb",t', "8,k,v,t", '9,k,"x,t']
    csv_text = "\n".join(["id,key,value,type", *lines, *["10,k,v,t"] * 100_000])
    load_csv(
        spark, write_files(tmp_path / "in", {"node_tags.csv": csv_text}), warehouse
    )
    counts = collect_sorted_rows(warehouse.read()["node_tags"].groupBy("id").count())
    assert counts == [(5, 1), (6, 1), (7, 1), (8, 1), (10, 100_000)]
    assert collect_sorted_rows(warehouse.rejects.read(), "detail") == [
        ('4,k,"x,t',),
        ('9,k,"x,t',),
    ]


def test_table_version_omits_paths_from_earlier_loads(spark, tmp_path, warehouse):
    for folder in ("first", "second"):
        write_files(tmp_path / "in", {f"{folder}/way.csv": EXPORTS["export_1/way.csv"]})
        summary_df = load_csv(spark, tmp_path / "in", warehouse)
        assert sum(row.records for row in summary_df.collect()) == 1
    assert "first" not in str(warehouse.tables["way"].latest())


def test_load_skips_existing_ids_and_always_appends_child_rows(
    spark, tmp_path, exports, warehouse
):
    populate_warehouse(
        warehouse,
        tmp_path,
        node=[node(1)],
        way=[make_way(2)],
        node_tags=EXPECTED_TABLES["node_tags"][:1],
    )
    summary_df = load_csv(spark, exports, Warehouse(spark, warehouse.folder))
    assert collect_sorted_rows(summary_df)[:3] == [
        ("node", 1, 5, 1, 3, 1, 2),
        ("node_tags", 1, 4, 1, 0, 3, 4),
        ("way", 1, 1, 0, 0, 1, 2),
    ]
    assert collect_tables(warehouse)["node"] == [node(1), EXPECTED_TABLES["node"][1]]


def test_strict_load_raises_on_duplicate_keys_before_writing(spark, exports, warehouse):
    with pytest.raises(DuplicateKeyError, match="node 1"):
        load_csv(spark, exports, warehouse, strict=True)
    assert not list(Path(warehouse.folder.removeprefix("file:")).rglob("*.parquet"))


@pytest.mark.parametrize("victim", ["rejects", "node", "node_tags", "way_tags"])
def test_load_resumes_after_crash(spark, exports, warehouse, victim):
    warehouse.tables.get(victim, warehouse.rejects).publish = crash
    with pytest.raises(Crash):
        load_csv(spark, exports, warehouse)
    assert all(
        rows in ([], EXPECTED_TABLES[name])
        for name, rows in collect_tables(warehouse).items()
    )
    assert collect_tables(warehouse)["way_tags"] == []

    restarted = Warehouse(spark, warehouse.folder)
    load_csv(spark, exports, restarted)
    versions = [table.latest() for table in restarted.tables.values()]
    assert (
        collect_sorted_rows(load_csv(spark, exports, restarted), "records")
        == [(0,)] * 5
    )
    assert [table.latest() for table in restarted.tables.values()] == versions
    assert collect_tables(restarted) == EXPECTED_TABLES
    assert count_rejects_by_reason(restarted) == EXPECTED_REJECT_COUNTS


def test_reload_leaves_other_tables_unchanged(spark, tmp_path, exports, warehouse):
    populate_warehouse(
        warehouse,
        tmp_path,
        node=[node(5)],
        node_tags=tags(5, old="gone"),
        way_nodes=path(1, 5),
    )
    expected = collect_tables(warehouse) | {"node_tags": EXPECTED_TABLES["node_tags"]}
    for _ in ("run", "rerun"):
        reload_table(spark, exports, warehouse, "node_tags")
        assert collect_tables(warehouse) == expected
    catalog_df = spark.table(f"{warehouse.database}.node_tags").drop("part")
    assert collect_sorted_rows(catalog_df) == EXPECTED_TABLES["node_tags"]


def test_warehouse_can_be_queried_by_path(spark, tmp_path, warehouse):
    assert (
        collect_sorted_rows(table_row_counts(spark, warehouse.folder), "num")
        == [(0,)] * 5
    )
    populate_warehouse(warehouse, tmp_path, node=[node(5)])
    Warehouse(spark, warehouse.folder, database="picked_up")
    assert collect_sorted_rows(spark.sql("SELECT id FROM picked_up.node")) == [(5,)]
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, tmp_path / "elsewhere", database="picked_up")
    with pytest.raises(FileNotFoundError):
        table_row_counts(spark, tmp_path / "elsewhere")


@pytest.mark.parametrize("victim", [None, "way_nodes", "node", "way"])
def test_upsert_replaces_elements_only_with_newer_versions(
    spark, tmp_path, warehouse, victim
):
    data = populate_warehouse(
        warehouse,
        tmp_path,
        node=[node(1, version="9"), node(2, version="9"), node(3, version="v2")],
        node_tags=tags(1, a="old") + tags(2, a="kept") * 2 + tags(4, a="orphan"),
        way=[make_way(1), make_way(2)],
        way_nodes=path(1, 1, 2) + path(2, 2, 3),
        way_tags=tags(1, a="kept") + tags(2, a="old"),
        raw_elements=[
            make_delivery(1, id="1", version="10", tags=[("a", "earlier")]),
            make_delivery(
                2, id="01", version="10", user="o'neil", tags=[("a", "it's 4th mn")]
            ),
            make_delivery(3, id="1", version="8"),
            make_delivery(4, id="2", version="9"),
            make_delivery(5, id="2", version="99", lat=None),
            make_delivery(6, id="2", version="v99"),
            make_delivery(7, id="3", version="0"),
            make_delivery(8, id="4"),
            make_delivery(9, "way", "2", version="2", nds=["7"]),
            make_delivery(10, "relation", "1", version="x"),
        ],
    )
    if victim:
        warehouse.tables[victim].publish = crash
        with pytest.raises(Crash):
            upsert_elements(data["raw_elements"], warehouse)
    restarted = Warehouse(spark, warehouse.folder)
    assert upsert_elements(data["raw_elements"], restarted) > 0
    assert upsert_elements(data["raw_elements"], restarted) == 0
    assert collect_tables(restarted) == {
        "node": [
            node(1, version="10", user="oneil"),
            node(2, version="9"),
            node(3, version="0"),
            node(4),
        ],
        "node_tags": tags(1, a="its 4th Main Road") + tags(2, a="kept") * 2,
        "way": [make_way(1), make_way(2, version="2")],
        "way_nodes": path(1, 1, 2) + path(2, 7),
        "way_tags": tags(1, a="kept"),
    }
    assert collect_sorted_rows(
        restarted.rejects.read(), "location", "reason", "detail"
    ) == [
        (5, "invalid_element", "lat: required"),
        (6, "unusable_version", "v99"),
    ]


def test_update_rewrites_only_affected_id_ranges(
    spark, tmp_path, warehouse, monkeypatch
):
    def get_current_parts():
        return {
            (name, part)
            for name, table in warehouse.tables.items()
            for part in table.latest().parts
        }

    def make_changes(name, ids, **fields):
        rows = [make_delivery(id, id=str(id), **fields) for id in ids]
        return MapData(spark, write_map(tmp_path / name, raw_changes=rows))[
            "raw_changes"
        ]

    monkeypatch.setattr("wayfold.sources.key_ranges.ROWS_PER_RANGE", 10)
    node_tags = [row for id in range(60) for row in tags(id, a="x")]
    populate_warehouse(
        warehouse,
        tmp_path,
        node=list(map(node, range(60))),
        node_tags=node_tags,
        way=[make_way(1)],
    )
    upsert_elements(make_changes("lay_out", [60]), warehouse)
    parts_before = get_current_parts()
    upsert_elements(make_changes("one", [35], version="2"), warehouse)
    assert len(parts_before) == 15
    assert sorted(name for name, _ in parts_before - get_current_parts()) == [
        "node",
        "node_tags",
    ]

    apply_deletions(
        make_changes("gone", range(25), version="2", deleted=True), warehouse
    )
    populate_warehouse(
        warehouse, tmp_path / "appended", node_tags=tags(55, a="y") + tags(45, a="y")
    )
    upsert_elements(make_changes("back", [-3, 55], version="3"), warehouse)
    nodes_df = spark.table(f"{warehouse.database}.node")
    assert collect_sorted_rows(nodes_df, "id") == [(id,) for id in (-3, *range(25, 61))]
    tagged_ids = sorted([45, *set(range(25, 60)) - {35, 55}])
    assert [id for id, *_ in collect_tables(warehouse)["node_tags"]] == tagged_ids


@pytest.mark.parametrize("victim", [None, "node"])
def test_deletions_are_applied_unless_stale(spark, tmp_path, warehouse, victim):
    data = populate_warehouse(
        warehouse,
        tmp_path,
        node=[
            node(1, version="9"),
            node(2, version="2"),
            node(3),
            node(5, version="v7"),
        ],
        node_tags=tags(1, a="gone") + tags(2, a="kept") * 2 + tags(4, a="orphan"),
        way=[make_way(1), make_way(2)],
        way_nodes=path(1, 1, 2) + path(2, 2, 3),
        raw_changes=[
            make_delivery(1, id="01", version="10", lat=None, deleted=True),
            make_delivery(2, id="2", version="2", deleted=True),
            make_delivery(4, id="3", version="2", deleted=None),
            make_delivery(3, id="3", version="2", deleted=True),
            make_delivery(5, id="4", deleted=True),
            make_delivery(6, id="5", deleted=True),
            make_delivery(7, "way", "2", version="2", deleted=True),
            make_delivery(8, "way", "1", version="v9", deleted=True),
            make_delivery(9, "relation", "1", version="9", deleted=True),
        ],
    )
    if victim:
        warehouse.tables[victim].publish = crash
        with pytest.raises(Crash):
            apply_deletions(data["raw_changes"], warehouse)
    else:
        assert apply_deletions(data["raw_changes"], warehouse) == 4
    restarted = Warehouse(spark, warehouse.folder)
    apply_deletions(data["raw_changes"], restarted)
    assert collect_tables(restarted) == {
        "node": [node(2, version="2"), node(3)],
        "node_tags": tags(2, a="kept") * 2,
        "way": [make_way(1)],
        "way_nodes": path(1, 1, 2),
        "way_tags": [],
    }
    assert collect_sorted_rows(restarted.rejects.read(), "location", "detail") == [
        (8, "v9")
    ]


def test_concurrent_load_does_not_duplicate_rows(
    spark, exports, warehouse, monkeypatch
):
    def read_after_concurrent_load(*args, **kwargs):
        monkeypatch.undo()
        load_csv(spark, exports, Warehouse(spark, warehouse.folder))
        return read_csv_records(*args, **kwargs)

    monkeypatch.setattr(
        "wayfold.plans.load.read_csv_records", read_after_concurrent_load
    )
    with pytest.raises(ConcurrentWriteError):
        load_csv(spark, exports, warehouse)
    assert collect_tables(warehouse) == EXPECTED_TABLES
    assert count_rejects_by_reason(warehouse) == EXPECTED_REJECT_COUNTS


def test_warehouse_can_be_deduplicated_in_place(spark, tmp_path, warehouse):
    populate_warehouse(
        warehouse, tmp_path, node_tags=tags(1, a="x") * 3 + tags(1, a="X")
    )
    folder = warehouse.folder
    assert collect_sorted_rows(repair_doubled_rows(spark, folder, folder)) == [
        ("node_tags", 1, 4, 2)
    ]
    assert collect_sorted_rows(repair_doubled_rows(spark, folder, folder)) == [
        ("node_tags", 1, 2, 2)
    ]


def test_failed_export_preserves_previous_export(spark, tmp_path, monkeypatch):
    old_dir, new_dir = (write_map(tmp_path / str(id), node=[node(id)]) for id in (1, 2))
    export_tables_csv(spark, old_dir, tmp_path / "csv")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr("wayfold.storage.write_file", crash)
        export_tables_csv(spark, new_dir, tmp_path / "csv")
    target = Warehouse(spark, tmp_path / "tables")
    load_csv(spark, tmp_path / "csv", target)
    assert collect_tables(target)["node"] == [node(1)]
    assert collect_sorted_rows(
        export_tables_csv(spark, new_dir, tmp_path / "csv"), "id"
    ) == [(2,)]


def test_exported_xml_files_are_well_formed(spark, tmp_path, messy_dir):
    elements_df = export_extract_xml(spark, messy_dir, tmp_path)
    parsed_files = [parse_whole(file.read_bytes()) for file in tmp_path.rglob("part-*")]
    assert (
        sum(map(len, parsed_files))
        == elements_df.count()
        == MapData(spark, messy_dir).edits().count()
    )


def test_xml_export_preserves_all_children_of_large_element(spark, tmp_path):
    tag_pairs = [(f"key {n % 4}", f"value {n // 4}") for n in range(120_000)]
    node_ids = list(range(60_000, 0, -1))
    way_tags = [(1, key, value, "regular") for key, value in tag_pairs]
    folder = write_map(
        tmp_path, way=[make_way(1)], way_tags=way_tags, way_nodes=path(1, *node_ids)
    )
    ((exported_tags, exported_node_ids),) = collect_sorted_rows(
        export_extract_xml(spark, folder), "tags", "nds"
    )
    for actual, expected in zip(
        exported_tags + exported_node_ids, sorted(tag_pairs) + node_ids, strict=True
    ):
        assert actual == expected


def test_tile_contains_complete_ways(spark, tmp_path):
    folder = write_map(
        tmp_path / "map",
        node=[
            node(1, -0.01, 0.01),
            node(2, 5.0, 5.0),
            node(3, 5.0, 5.0),
            node(4, 95.0, 5.0),
        ],
        node_tags=tags(2, a="x") + tags(3, a="y"),
        way=[make_way(7)],
        way_nodes=path(7, 1, 2, 4) + path(8, 1, 3),
    )
    split_into_tiles(spark, folder, tmp_path / "tiles")
    tiles = TiledTables(spark, tmp_path / "tiles")
    tile_dfs = {
        name: tiles.read(name, (-1, 0))
        for name in ("node", "node_tags", "way", "way_nodes")
    }
    assert collect_sorted_rows(stack("table", tile_dfs), "table", "id") == [
        ("node", 1),
        ("node", 2),
        ("node_tags", 2),
        ("way", 7),
        *[("way_nodes", 7)] * 3,
    ]
    assert "PartitionFilters: [isnotnull(region_y" in get_final_plan(tile_dfs["node"])
