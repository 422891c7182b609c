"""Check every SQL-expressible query against its reference SQL on realistic, dirty and empty maps."""

import re

import pytest

from tests.support import (
    assert_matches_sql,
    get_final_plan,
    get_physical_plan,
    settings,
)
from wayfold.deliveries import audits, relations, shapes
from wayfold.deliveries import sql as deliveries_sql
from wayfold.geography import areas, places, roads
from wayfold.geography import sql as geography_sql
from wayfold.plans import export, history, repair, routing, tiles, update
from wayfold.plans import sql as plans_sql
from wayfold.quality import integrity, spellings
from wayfold.quality import sql as quality_sql
from wayfold.reports import contributors, standard, tags
from wayfold.reports import sql as reports_sql

QUERIES = {
    deliveries_sql: (
        shapes.shape_nodes,
        shapes.shape_ways,
        shapes.shape_tags,
        shapes.shape_way_nodes,
        shapes.split_tag_keys,
        shapes.clean_street_names,
        shapes.clean_street_names_corrected,
        shapes.replace_underscores,
        audits.validate_elements,
        audits.check_primary_keys,
        audits.tag_key_classes,
        audits.street_rule_hits,
        audits.cleaning_side_effects,
        audits.street_ending_audit,
        audits.street_rule_differences,
        audits.quote_merge_audit,
        relations.flatten_relations,
    ),
    reports_sql: (
        standard.language_tag_counts,
        standard.top_amenities,
        standard.top_banks,
        standard.top_cuisines,
        standard.road_tag_count,
        standard.busiest_nodes,
        standard.busiest_node_tags,
        standard.table_row_counts,
        standard.unique_users,
        standard.top_contributors,
        standard.report_suite,
        tags.search_elements,
        tags.tag_key_profile,
        tags.top_values_per_key,
        tags.cuisines_by_amenity,
        tags.local_name_coverage,
        contributors.contributor_profiles,
        contributors.user_name_conflicts,
        contributors.monthly_edit_activity,
        contributors.changeset_summary,
    ),
    geography_sql: (
        places.place_directory,
        places.amenity_density_grid,
        places.duplicate_places,
        places.eatery_hotspots,
        places.busiest_node_landmarks,
        places.address_street_check,
        areas.nodes_in_areas,
        roads.way_geometries,
        roads.road_length_by_class,
        roads.road_junctions,
        roads.road_network_components,
        roads.merge_street_segments,
        roads.walk_range_of_busiest_nodes,
    ),
    quality_sql: (
        integrity.check_foreign_keys,
        integrity.way_integrity,
        integrity.unused_nodes,
        integrity.misplaced_nodes,
        spellings.similar_street_names,
    ),
    plans_sql: (
        export.export_tables_csv,
        export.export_extract_xml,
        update.diff_against_tables,
        repair.repair_doubled_rows,
        tiles.split_into_tiles,
        history.build_element_history,
        routing.build_routing_graph,
    ),
}

# Disable auto-broadcast joins and partition coalescing so small maps use the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, getattr(module, query.__name__.upper()), id=query.__name__)
        for module, queries in QUERIES.items()
        for query in queries
    ],
)


@parametrize_queries
def test_matches_sql_on_realistic_data(spark, city_dir, query, sql):
    result_df = query(spark, city_dir)
    assert assert_matches_sql(result_df, city_dir, sql) > 0
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
    )


@parametrize_queries
def test_matches_sql_on_dirty_data(spark, messy_dir, query, sql):
    with settings(spark, LARGE_DATA_CONF):
        assert assert_matches_sql(query(spark, messy_dir), messy_dir, sql) > 0


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, city_dir):
    banks_plan = get_physical_plan(standard.top_banks(spark, city_dir))
    assert "In(key, [brand,name,operator])" in banks_plan
    assert "ReadSchema: struct<key:string,value:string>" in banks_plan
    users_plan = get_physical_plan(standard.unique_users(spark, city_dir))
    assert re.findall("ReadSchema: (.*)", users_plan) == ["struct<uid:bigint>"] * 2


def test_report_suite_shares_file_scans(spark, city_dir):
    assert (
        get_physical_plan(standard.report_suite(spark, city_dir)).count("FileScan")
        <= 18
    )


def test_road_length_filters_to_roads_before_window(spark, city_dir):
    plan = get_physical_plan(roads.road_length_by_class(spark, city_dir))
    assert "LeftSemi" in plan[plan.index("Window") :]


def test_road_junctions_reuses_partitioning_for_final_join(spark, city_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(roads.road_junctions(spark, city_dir))
    assert plan.count("- Exchange") <= 11
