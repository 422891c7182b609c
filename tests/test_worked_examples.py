"""Tests for queries on small maps with hand-computed expected results. All names are synthetic."""

import pytest

from tests.maps import (
    DEGREES_PER_METRE,
    DEFAULT_TIMESTAMP,
    make_delivery,
    node,
    path,
    tags,
    make_way,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_map
from wayfold.deliveries import audits
from wayfold.geography import areas, places, roads
from wayfold.plans import history, routing, update
from wayfold.quality import integrity
from wayfold.reports import contributors
from wayfold.reports import tags as tag_reports
from wayfold.schemas import REJECT
from wayfold.sources.versions import ParquetTable


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            collect_sorted_rows(query(spark, write_map(tmp_path, **tables))), expected
        )

    return assert_query_result


def make_node_north(id, metres):
    """Build a node on the prime meridian, the given distance north of the equator."""
    return node(id, metres * DEGREES_PER_METRE, 0.0)


def street(id, name):
    return [(id, "street", name, "addr")]


def make_tagged_deliveries(key, *values):
    return [make_delivery(1, tags=[(key, value) for value in values])]


def timestamp_on_day(day):
    return f"2016-01-{day:02}T00:00:00Z"


def test_duplicate_keys_are_compared_numerically_per_kind(check):
    deliveries = [
        make_delivery(5, id="7", version=" 1"),
        make_delivery(2, id="+007", version="1", lat=None),
        make_delivery(9, id=" 7 ", version=None),
        make_delivery(3, "way", "7"),
        *[make_delivery(seq, id="7.0") for seq in (10, 11)],
        *[make_delivery(seq, "relation") for seq in (12, 13)],
    ]
    check(audits.check_primary_keys, [("node", 7, 3, 1, 2, 9)], raw_elements=deliveries)


def test_tag_keys_use_first_matching_class(check):
    keys = ["a_b", "a_b", "a:b9", "a:b c", "a:", "Ab", "", None]
    expected = [
        ("a_b", "lower", 2),
        ("a:b9", "lower_colon", 1),
        ("a:b c", "problem", 1),
    ]
    expected += [(key, "other", 1) for key in ("a:", "Ab", "")]
    deliveries = [make_delivery(1, "relation", tags=[(key, None) for key in keys])]
    check(audits.tag_key_classes, expected, raw_elements=deliveries)


def test_street_rules_are_applied_sequentially(check):
    expected = [
        (1, "oak road", "oak Road", 1),
        (3, "4th mn, East", "4th Main, East", 2),
        (4, "4th Main, East", "4th Main Road, East", 2),
        (7, "4th Main Road, East", "4th Main Road", 2),
    ]
    deliveries = make_tagged_deliveries(
        "k", " 4th mn, East", "4th mn, East", "oak road", " plain ", None
    )
    check(audits.street_rule_hits, expected, raw_elements=deliveries)


def test_cleaning_side_effects_exclude_street_names(check):
    name_tag = ("name", " Broadway")
    deliveries = [
        make_delivery(
            1,
            tags=[
                name_tag,
                ("highway", "stop"),
                ("addr:street", "Broadway"),
                ("a", " b "),
            ],
        ),
        make_delivery(2, "way", tags=[name_tag]),
        make_delivery(3, "way", tags=[name_tag, ("highway", None)]),
        make_delivery(4, "relation", tags=[name_tag]),
    ]
    check(
        audits.cleaning_side_effects,
        [("name", "Broadway", "BRoad", 2)],
        raw_elements=deliveries,
    )


def test_counts_street_suffixes_before_and_after_cleaning(check):
    deliveries = make_tagged_deliveries(
        "addr:street", "Oak rd", "Oak Rd.", "Elm Road ", "Lane", " ", None
    )
    expected = [("rd", 1, 0), ("Rd.", 1, 1), ("Road", 1, 2), ("Lane", 1, 1)]
    check(audits.street_ending_audit, expected, raw_elements=deliveries)


def test_reports_differences_between_street_rule_sets(check):
    deliveries = make_tagged_deliveries(
        "addr:street", "Broadway", "Broadway ", "Oak Rd.", "Oak rd"
    )
    expected = [
        ("Broadway", "BRoad", "Broadway", 2),
        ("Oak Rd.", "Oak Rd.", "Oak Road", 1),
    ]
    check(audits.street_rule_differences, expected, raw_elements=deliveries)


def test_reports_values_that_collide_after_quote_removal(check):
    values = ("Jo's", " Jo's", "Jos", '"Jos"', "Jo’s", "' x")
    deliveries = [*make_tagged_deliveries("k", *values), make_delivery(2, user="'")]
    expected = [
        ("value", "Jos", 3, 4, 3),
        ("value", " x", 1, 1, 1),
        ("user", "", 1, 1, 1),
    ]
    check(audits.quote_merge_audit, expected, raw_elements=deliveries)


def test_diff_compares_versions_as_numbers_and_tags_as_sets(check):
    check(
        update.diff_against_tables,
        [
            ("node", 1, 10, 9, "newer", 1, 1),
            ("node", 2, 1, 2, "older", 0, 0),
            ("node", 3, 1, None, "newer", 0, 0),
            ("node", 4, 1, None, "new", 0, 1),
            ("way", 1, 1, 1, "same", 0, 0),
        ],
        node=[node(1, version="9"), node(2, version="2"), node(3, version="v2")],
        node_tags=tags(1, a="x", b="old") * 2 + tags(4, a="orphan"),
        way=[make_way(1)],
        raw_elements=[
            make_delivery(
                9, version="10", tags=[("a", "'x'"), ("c", "new"), ("c", "new")]
            ),
            make_delivery(8, version="10"),
            *[make_delivery(id, id=str(id)) for id in (2, 3, 4)],
            make_delivery(5, "way"),
        ],
    )


def test_search_returns_each_tag_row_of_matching_element_once(check):
    matched_tags = tags(1, name="RiverBANK", brand="bank") + tags(1, a="") * 2
    tables = {
        "node_tags": matched_tags + tags(2, note="bank"),
        "way_tags": tags(1, name="Oak"),
    }
    check(
        tag_reports.search_elements, [("node", *row) for row in matched_tags], **tables
    )


def test_key_profiles_count_duplicates_and_empty_values(check):
    check(
        tag_reports.tag_key_profile,
        [
            ("node", "regular", "a", 4, 2, 3, 1, 2),
            ("way", "addr", "street", 1, 1, 1, 0, 1),
        ],
        node_tags=tags(1, a="😀é") * 2 + tags(1, a="") + tags(2, a=" "),
        way_tags=street(1, "x"),
    )


def test_top_values_break_ties_by_code_point(check):
    rows = [row for value in [*"zzabcdefghiB", ""] for row in tags(1, k=value)]
    ranked_values = enumerate(["z", "", "B", *"abcdefg"], 1)
    expected = [
        ("way", "regular", "k", value, 1 + (rank == 1), rank)
        for rank, value in ranked_values
    ]
    check(tag_reports.top_values_per_key, expected, way_tags=rows)


def test_cuisine_lists_are_split_and_normalised(check):
    check(
        tag_reports.cuisines_by_amenity,
        [
            ("cafe", "thai", 2, 1.0),
            ("cafe", "tea", 1, 0.5),
            ("fast_food", "thai", 1, 1.0),
        ],
        node_tags=tags(1, amenity="cafe", cuisine="Thai; tea;;THAI")
        + tags(2, amenity="cafe", cuisine="thai") * 2
        + tags(2, amenity="fast_food")
        + tags(3, amenity="cafe", cuisine=" ; ")
        + tags(4, amenity="Cafe", cuisine="pie"),
    )


def test_local_names_are_counted_only_for_named_elements(check):
    local_name_tag = {"name:kn": ""}
    check(
        tag_reports.local_name_coverage,
        [("node", "bank", 3, 2, 1, 0.5), ("way", "path", 1, 0, 0, None)],
        node_tags=tags(1, amenity="bank", name="", **local_name_tag) * 2
        + tags(2, amenity="bank", name="B")
        + tags(3, amenity="bank", **local_name_tag),
        way_tags=tags(1, highway="path", amenity="bank"),
    )


def test_contributor_profiles(check):
    check(
        contributors.contributor_profiles,
        [
            (1, "Zed", 2, 1, 3, 2, DEFAULT_TIMESTAMP, timestamp_on_day(5), 0.75),
            (2, "", 0, 1, 0, 1, None, None, 0.25),
        ],
        node=[
            node(1, user="ann"),
            node(2, user="Zed", timestamp="2015-02-30T00:00:00Z"),
        ],
        way=[
            make_way(3, "bo", changeset=2, timestamp=timestamp_on_day(5)),
            make_way(1, "", uid=2, timestamp=""),
        ],
        node_tags=tags(1, a="x") * 2 + tags(3, a="orphan"),
        way_tags=tags(3, a="x"),
    )


def test_user_name_conflicts_in_both_directions(check):
    check(
        contributors.user_name_conflicts,
        [(1, "asha", 2, 2, 1), (1, "", 1, 2, 2), (2, "", 1, 1, 2)],
        node=[node(1), node(2, user=""), node(3, user="Asha", uid=3)],
        way=[make_way(1), make_way(2, "", uid=2)],
    )


def test_contributor_counts_as_new_only_in_first_month(check):
    march_timestamp = "2016-03-31T23:59:59Z"
    invalid_timestamp = "2015-13-01T00:00:00Z"
    check(
        contributors.monthly_edit_activity,
        [("2016-01", 1, 0, 1, 1, 1), ("2016-03", 1, 1, 2, 1, 3)],
        node=[
            node(1),
            node(2, uid=2, timestamp=march_timestamp),
            node(3, uid=2, timestamp=invalid_timestamp),
        ],
        way=[make_way(1, timestamp=march_timestamp)],
    )


def test_changeset_bounding_box_uses_only_its_own_valid_nodes(check):
    check(
        contributors.changeset_summary,
        [(1, 3, 1, 2, 86_400, -1.0, 3.0, 2.0, 4.0), (2, 0, 1, 1, *[None] * 5)],
        node=[
            node(1, -1.0, 4.0),
            node(2, 3.0, 2.0),
            node(3, 91.0, 0.0, timestamp="2020"),
        ],
        way=[
            make_way(1, uid=2, timestamp=timestamp_on_day(2)),
            make_way(2, changeset=2, timestamp=""),
        ],
        way_nodes=path(2, 1),
    )


def test_place_directory_uses_min_value_of_exact_key(check):
    check(
        places.place_directory,
        [(1, 95.0, 20.0, "Cafe", None, None, "", None, "Oak")],
        node=[node(1, 95.0), node(2)],
        node_tags=tags(1, amenity="bank", cuisine="", street="no")
        + [*tags(1, amenity="Cafe"), (1, "name", "no", "addr"), *street(1, "Oak") * 2]
        + [*tags(2, name="no amenity"), *tags(3, amenity="orphan")],
    )


def test_grid_cells_round_down(check):
    amenities = {1: "cafe", 2: "bank", 3: "bank", 4: "bank"}
    check(
        places.amenity_density_grid,
        [(0, 0, 2, 1, 1, "bank"), (-1, 1, 1, 0, 0, "atm")],
        node=[
            node(1, 0.0, 0.0),
            node(2, 0.003, 0.003),
            node(3, -0.001, 1 / 256),
            node(4, 91.0),
        ],
        node_tags=[
            row for id in amenities for row in tags(id, amenity=amenities[id]) * 2
        ]
        + tags(3, amenity="atm"),
    )


def test_way_length_skips_segments_with_missing_nodes(check):
    lats = [0.0, 30 * DEGREES_PER_METRE, 100 * DEGREES_PER_METRE, 0.0]
    check(
        roads.way_geometries,
        [(1, lats, [0.0] * 4, 1, True, 130.0), (2, [], [], 0, False, 0.0)],
        node=[make_node_north(1, 0), make_node_north(2, 30), make_node_north(3, 100)],
        way=[make_way(1), make_way(2)],
        way_nodes=path(1, 1, 2, 9, 3, 1) * 2 + path(3, 1, 2),
    )


def test_road_lengths_are_grouped_by_min_highway_value(check):
    check(
        roads.road_length_by_class,
        [("lane", 2, 2.5, 0.5), ("path", 1, 0.0, 0.0)],
        node=[make_node_north(1, 0), make_node_north(2, 500), make_node_north(3, 2000)],
        way_tags=tags(1, highway="path", name="")
        + [
            *tags(1, highway="lane"),
            *tags(2, highway="lane") * 2,
            *tags(3, highway="path"),
        ],
        way_nodes=path(1, 1, 2, 9, 3) + path(2, 1, 3) * 2 + path(4, 1, 3),
    )


def test_junction_requires_two_distinct_roads(check):
    check(
        roads.road_junctions,
        [(2, 10.0, 20.0, 2, ["Oak", "elm"]), (4, 10.0, 20.0, 2, [])],
        node=[node(id) for id in (1, 2, 3, 4)],
        way_tags=[row for id in (1, 2, 3) for row in tags(id, highway="") * 2]
        + [*tags(1, name="elm"), *tags(1, name="Oak"), *tags(4, name="No road")],
        way_nodes=path(1, 1, 2, 1, 9)
        + path(2, 2, 3, 4, 9) * 2
        + path(3, 4)
        + path(4, 2, 3),
    )


def test_detects_orphans_for_all_four_foreign_keys(check):
    check(
        integrity.check_foreign_keys,
        [("node_tags", "id", 2, 2), ("way_tags", "id", 1, 1)]
        + [("way_nodes", "id", 1, 1), ("way_nodes", "node_id", 2, 1)],
        node=[node(1)],
        way=[make_way(2)],
        node_tags=tags(1, a="x") + tags(2, a="x") * 2,
        way_tags=tags(1, a="x"),
        way_nodes=path(1, 2) + path(2, 1),
    )


def test_detects_each_way_integrity_violation(check):
    expected = [(2, "too_short"), (3, "position_gap"), (3, "position_clash")]
    check(
        integrity.way_integrity,
        expected
        + [(4, problem) for problem in ("too_short", "repeated_node", "missing_node")],
        node=[node(1), node(2)],
        way=[make_way(id) for id in (1, 2, 3, 4)],
        way_nodes=path(1, 1, 2, 1) * 2
        + [(3, 1, 1), (3, 2, 1)]
        + path(4, 9, 9)
        + path(5, 9),
    )


def test_reports_unused_nodes_and_colocated_duplicates(check):
    check(
        integrity.unused_nodes,
        [(1, 10.0, 20.0, 1, 2), (4, 10.0, 20.0, 1, 1)]
        + [(id, 95.0, 20.0, 1, None) for id in (5, 6)],
        node=[*map(node, (1, 2, 3, 4)), node(5, 95.0), node(6, 95.0)],
        node_tags=[(2, "", "", "")],
        way_nodes=path(9, 3),
    )


def test_street_fixes_rank_by_edit_distance_then_proximity(check):
    road_names = {1: "Oak Road", 2: "Oék Roads", 3: "Elm Road", 4: "Oék Road"}
    check(
        places.street_name_fixes,
        [(10, "oék ROAD", "Oék Roads", 2, 1, 100.0), (11, "", None, None, None, None)],
        node=[
            make_node_north(*id_and_metres)
            for id_and_metres in {1: 150, 2: 100, 3: 5, 4: 201, 10: 0, 11: 900}.items()
        ],
        node_tags=street(10, "oék ROAD") * 2 + street(10, "elm road") + street(11, ""),
        way_tags=[
            row
            for id in road_names
            for row in tags(id, highway="lane", name=road_names[id])
        ],
        way_nodes=[row for id in road_names for row in path(id, id, 4)],
    )


def test_point_in_polygon_with_concave_self_intersecting_and_open_ways(check):
    vertices = {
        1: (0.0, 0.0),
        2: (0.0, 4.0),
        3: (4.0, 4.0),
        4: (4.0, 0.0),
        5: (1.0, 2.0),
    }
    points = {
        10: (0.5, 2.0),
        11: (3.0, 2.0),
        12: (1.0, 0.5),
        13: (2.0, 4.0),
        14: (-1e-11, 2.0),
    }
    check(
        areas.nodes_in_areas,
        [
            *[(1, id, "Notch") for id in (3, 10, 12, 13)],
            *[(2, id, None) for id in (3, 10, 11)],
        ],
        node=[node(id, *coords) for id, coords in (vertices | points).items()],
        node_tags=[row for id in (3, *points) for row in tags(id, a="") * 2],
        way=[make_way(id) for id in range(1, 6)],
        way_tags=tags(1, name="Notch") + tags(3, highway="ring"),
        way_nodes=path(1, 1, 2, 3, 5, 4, 1) * 2
        + path(2, 1, 2, 4, 3, 1)
        + [*path(3, 1, 2, 3, 1), *path(4, 1, 2, 3, 4)]
        + [*path(5, 1, 2, 3, 9, 1), *path(6, 1, 2, 3, 1)],
    )


def test_roads_are_split_at_junctions_and_gaps(spark, tmp_path):
    folder = write_map(
        tmp_path / "map",
        node=[make_node_north(id, 10 * id) for id in range(1, 9)],
        way_tags=tags(1, highway="lane", oneway="yes") + tags(2, highway="path"),
        way_nodes=path(1, 1, 2, 3, 4, 99, 5, 98, 6, 7) * 2
        + path(2, 3, 8, 3)
        + path(3, 2, 8),
    )
    expected = [(1, 0, 1, 3, 20.0), (1, 1, 3, 4, 10.0), (1, 2, 6, 7, 10.0)]
    assert_same_rows(
        collect_sorted_rows(routing.build_routing_graph(spark, folder, tmp_path)),
        [
            *[(*edge, "lane", "yes") for edge in expected],
            (2, 0, 3, 3, 100.0, "path", None),
        ],
    )
    vertices_df = ParquetTable(spark, tmp_path / "vertices", routing.VERTEX).read()
    assert collect_sorted_rows(vertices_df) == [
        make_node_north(id, 10 * id)[:3] for id in (1, 3, 4, 6, 7)
    ]


def test_out_of_order_timestamp_yields_empty_validity_interval(spark, tmp_path):
    folder = write_map(
        tmp_path / "map",
        node=[node(1, version="2", timestamp=timestamp_on_day(2))],
        raw_changes=[
            make_delivery(1, version="2", user="loses to the stored row"),
            make_delivery(2, version="9", timestamp=timestamp_on_day(8), user=None),
            make_delivery(3, version="10", timestamp=timestamp_on_day(4)),
            make_delivery(
                4, id="01", version="10", timestamp=timestamp_on_day(5), deleted=True
            ),
            make_delivery(5, version="11", timestamp=timestamp_on_day(32)),
            make_delivery(6, version="v12"),
        ],
    )
    assert collect_sorted_rows(
        history.build_element_history(spark, folder, tmp_path)
    ) == [
        ("node", 1, 2, None, "asha", False, timestamp_on_day(2), timestamp_on_day(5)),
        ("node", 1, 9, 2, None, False, timestamp_on_day(5), timestamp_on_day(5)),
        ("node", 1, 10, 4, "asha", True, timestamp_on_day(5), None),
    ]
    rejects_df = (
        ParquetTable(spark, tmp_path / "rejects", REJECT)
        .read()
        .select("location", "reason")
    )
    assert collect_sorted_rows(rejects_df) == [
        (5, "unusable_timestamp"),
        (6, "unusable_id_or_version"),
    ]
