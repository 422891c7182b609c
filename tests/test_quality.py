"""Tests for suggestions, brands and changeset scores. The banks and vandalism are synthetic."""

import logging
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.maps import DEGREES_PER_METRE, generate_dirty_map, node, path, tags, make_way
from tests.support import (
    get_final_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    collect_shuffle_metrics,
    write_map,
)
from wayfold.functions.sql import min_tag_value
from wayfold.operators.naive_bayes import predict_labels
from wayfold.operators.sequences import with_next
from wayfold.operators.unions import stack
from wayfold.quality import changesets
from wayfold.quality.brands import resolve_bank_brands
from wayfold.quality.changesets import flag_suspect_changesets
from wayfold.quality.integrity import misplaced_nodes, way_integrity
from wayfold.quality.spellings import tag_value_typos
from wayfold.quality.suggestions import (
    held_out_accuracy,
    predict_amenity_from_name,
    predict_road_class,
)

AMENITIES_SQL = f"""
SELECT id, amenity FROM {min_tag_value("node_tags", "name", "name")}
LEFT JOIN {min_tag_value("node_tags", "amenity", "amenity")} USING (id)
"""
ROAD_CLASSES_SQL = f"SELECT id, nullif(kind, 'road') FROM {min_tag_value('way_tags', 'highway', 'kind')}"


@pytest.mark.parametrize(
    ("predict", "labels_sql", "margin"),
    [
        (predict_amenity_from_name, AMENITIES_SQL, 0.25),
        (predict_road_class, ROAD_CLASSES_SQL, 0.10),
    ],
    ids=["amenity", "road_class"],
)
def test_predictions_beat_majority_class_baseline(
    spark, city_dir, caplog, predict, labels_sql, margin
):
    caplog.set_level(logging.INFO, "wayfold")
    labels = dict(collect_sorted_rows(run_sql(city_dir, labels_sql)))
    train_labels = {
        id: label for id, label in labels.items() if id % 5 and label is not None
    }
    predictions = dict(collect_sorted_rows(predict(spark, city_dir), "id", "predicted"))
    assert set(predictions) == set(labels) - set(train_labels)
    assert set(predictions.values()) <= set(train_labels.values())

    held_out = [id for id in predictions if labels[id] is not None]
    ((majority_label, _),) = Counter(train_labels.values()).most_common(1)
    accuracy = sum(predictions[id] == labels[id] for id in held_out) / len(held_out)
    assert (
        accuracy
        >= sum(labels[id] == majority_label for id in held_out) / len(held_out) + margin
    )
    assert f"{len(held_out)} held-out elements: {accuracy}" in caplog.text


@pytest.mark.parametrize(
    ("predict", "table", "key"),
    [
        (predict_amenity_from_name, "node_tags", "amenity"),
        (predict_road_class, "way_tags", "highway"),
    ],
)
def test_duplicates_and_held_out_labels_do_not_affect_predictions(
    spark, tmp_path, messy_dir, predict, table, key
):
    tables = generate_dirty_map(seed=1)
    relabelled = [
        (id, k, "zzz" if id % 5 == 0 and k == key else value, tag_type)
        for id, k, value, tag_type in tables[table]
    ]
    tables[table] = relabelled[::-1] + relabelled[::3]
    tables["way_nodes"] += tables["way_nodes"][::2]
    before_df = predict(spark, messy_dir)
    after_df = predict(spark, write_map(tmp_path, **tables))
    assert collect_sorted_rows(before_df, "id", "predicted") == collect_sorted_rows(
        after_df, "id", "predicted"
    )


def test_predictions_are_null_without_training_data(spark, tmp_path):
    held_out = tags(5, name="Oak Cafe", amenity="cafe")
    map_dir = write_map(tmp_path, node_tags=held_out, way_tags=tags(1, highway="road"))
    amenities_df = predict_amenity_from_name(spark, map_dir)
    assert collect_sorted_rows(amenities_df) == [(5, "Oak Cafe", "cafe", None)]
    assert collect_sorted_rows(held_out_accuracy(amenities_df, col("amenity"))) == [
        (1, None)
    ]
    assert collect_sorted_rows(predict_road_class(spark, map_dir)) == [
        (1, "road", None)
    ]


def test_feature_shared_by_hundreds_of_labels_contributes_to_prediction(spark):
    examples = [
        *[(f"label {n:03}", "shared") for n in range(300)],
        *[("common", "other")] * 2,
    ]
    rows = [(id, *example) for id, example in enumerate([*examples, (None, "shared")])]
    df = spark.createDataFrame(rows, "id long, label string, feature string")
    predictions_df = predict_labels(df.drop("feature"), df.drop("label"), smoothing=0.1)
    assert collect_sorted_rows(predictions_df, "predicted") == [("label 000",)]


def test_brand_resolution_separates_short_names_and_merges_branches_and_abbreviations(
    spark, tmp_path
):
    full_name = "State Bank of Hillside"
    outlets = [
        *[{"name": "HQZX Bank"}] * 100,
        {"name": "HQZX Bnak"},
        *[{"name": "IQZX Bank"}] * 8,
        {"name": "IQZX Bank", "operator": "HQZX Bank"},
        *[{"name": full_name}] * 20,
        {"name": f"{full_name}, Lake Layout Branch"},
        {"name": f"{full_name} - Oak Town"},
        *[{"name": "SBH", "operator": full_name}] * 5,
        {"name": "SBH"},
    ]
    rows = [
        row
        for id, outlet in enumerate(outlets)
        for row in tags(id, amenity="bank", **outlet)
    ]
    brands_df = resolve_bank_brands(spark, write_map(tmp_path, node_tags=rows))
    assert collect_sorted_rows(brands_df, "brand", "nodes") == [
        ("HQZX Bank", 102),
        ("IQZX Bank", 9),
        (full_name, 28),
    ]


def test_bank_spellings_resolve_to_brands(spark, tmp_path):
    outlets = [
        *[{"amenity": "bank", "name": "Hillside Bank", "operator": "Hillside Bank"}]
        * 5,
        {"amenity": "atm", "name": "HILLSIDE BANK ATM"},
        {"amenity": "atm", "operator": "The Hillside Bank Ltd."},
        {"amenity": "bank", "name": "Hillside Bnak Ltdd"},
        {"brand": "Hilside Bank"},
        *[{"amenity": "bank", "name": "Millside Bank"}] * 3,
        *[{"amenity": "bank", "name": "Bank of Hillside"}] * 3,
        *[{"amenity": "atm", "operator": "Cashpoint"}] * 2,
        {"amenity": "atm", "name": "Corner Stores"},
        {"amenity": "cafe", "name": "Bankside Coffee"},
        {"name": "City Blood Bank"},
    ]
    rows = [row for id, outlet in enumerate(outlets) for row in tags(id, **outlet)]
    assert collect_sorted_rows(
        resolve_bank_brands(spark, write_map(tmp_path, node_tags=rows * 2))
    ) == [
        (1, "Hillside Bank", 9, 6, 2, 5),
        (2, "Bank of Hillside", 3, 3, 0, 1),
        (2, "Millside Bank", 3, 3, 0, 1),
        (4, "Cashpoint", 2, 0, 2, 1),
    ]


def test_typos_are_matched_per_tag_key(spark, tmp_path):
    amenities = ["restaurant"] * 30 + ["fast_food"] * 5 + ["bank"] * 30
    amenities += ["resturant", "bar; Restaurant", "Fast Food", "tank"]
    rows = [
        row for id, amenity in enumerate(amenities) for row in tags(id, amenity=amenity)
    ]
    map_dir = write_map(
        tmp_path, node_tags=rows, way_tags=tags(1, shop="restaurnt", name="Bank")
    )
    assert collect_sorted_rows(tag_value_typos(spark, map_dir)) == [
        ("amenity", "Fast Food", 1, "fast_food"),
        ("amenity", "Restaurant", 1, "restaurant"),
        ("amenity", "resturant", 1, "restaurant"),
    ]


def test_misplaced_nodes_flags_swapped_zero_and_out_of_range_coordinates(
    spark, tmp_path
):
    town_nodes = [node(id, 10.5, 20.5) for id in range(10, 110)]
    outliers = [
        node(1, 20.5, 10.5),
        node(2, 0.0, 0.0),
        node(3, 120.0, 10.0),
        node(4, 40.0, 3.0),
    ]
    misplaced_df = misplaced_nodes(
        spark, write_map(tmp_path, node=town_nodes + outliers)
    )
    assert collect_sorted_rows(misplaced_df, "id", "problem") == [
        (1, "swapped"),
        (2, "zero"),
        (3, "out_of_range"),
    ]


def test_suspect_changesets_rank_first_with_reasons(spark, tmp_path):
    valid_nodes = [
        node(id, 10 + id * DEGREES_PER_METRE, changeset=id // 20) for id in range(1000)
    ]
    null_island_nodes = [node(id, 0.0, 0.0, changeset=901) for id in range(1000, 1030)]
    broken_ways = [make_way(id, changeset=902) for id in range(100, 110)]
    map_dir = write_map(
        tmp_path,
        node=valid_nodes + null_island_nodes,
        node_tags=[row for id in range(1000) for row in tags(id, natural="tree")],
        way=[make_way(id, changeset=id // 2) for id in range(100)] + broken_ways,
        way_nodes=[
            row for id in range(110) for row in path(id, id, id + 1 if id < 100 else -1)
        ],
        way_tags=[row for id in range(110) for row in tags(id, highway="path")],
    )
    first, second, *rest = flag_suspect_changesets(spark, map_dir).collect()
    assert (first.changeset, first.misplaced_nodes) == (901, 30)
    assert first.reasons == "misplaced_nodes, unused_nodes, stacked_nodes"
    assert (second.changeset, second.reasons) == (902, "broken_ways")
    assert len(rest) == 50
    assert {(row.score, row.reasons) for row in rest} == {(0, "")}


def test_only_faulty_elements_are_unioned_and_counted_once_per_fault(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []

    def spy_on_stack(*args):
        captured_dfs.append(stack(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(changesets, "stack", spy_on_stack)
    bad_tags = tags(1, a="", b=" ", c="x") + tags(1, b="y", c="y")
    map_dir = write_map(
        tmp_path,
        node=[
            *[node(id, 10 + id * DEGREES_PER_METRE) for id in range(200)],
            node(200, timestamp=""),
        ],
        node_tags=[row for id in range(200) for row in tags(id, natural="tree")]
        + bad_tags,
        way=[make_way(1), make_way(2)],
        way_nodes=path(1, *range(200)) * 2 + path(2, -1, -1),
        way_tags=tags(2, highway="path"),
    )
    (row,) = flag_suspect_changesets(spark, map_dir).collect()
    assert (row.nodes, row.ways, row.users, row.uid, row.seconds) == (201, 2, 1, 1, 0)
    counts = {fault: row[fault] for fault in changesets.FAULTS}
    assert counts == dict.fromkeys(changesets.FAULTS, 1) | {"misplaced_nodes": 0}
    assert set(collect_sorted_rows(captured_dfs[0], "kind", "id")) == {
        ("node", 1),
        ("node", 200),
        ("way", 2),
    }


def get_aggregate_row_counts(plan):
    """Yield the output row count of each aggregate node in an executed plan."""
    if "Aggregate" in plan.nodeName():
        yield plan.metrics().apply("numOutputRows").value()
    for i in range(plan.children().size()):
        yield from get_aggregate_row_counts(plan.children().apply(i))


def test_way_integrity_checks_long_ways_without_per_position_groups(spark, tmp_path):
    valid_rows = [row for id in range(1, 6) for row in path(id, *range(640))]
    rows_with_gaps = [
        row for row in valid_rows if row not in ((2, 63, 63), (4, 64, 64))
    ]
    map_dir = write_map(
        tmp_path,
        node=[node(id) for id in range(640)],
        way=[make_way(id) for id in range(1, 6)],
        way_nodes=rows_with_gaps * 2 + [(3, 0, 127), (4, 63, 64), (5, 9, -1)],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        problems_df = way_integrity(spark, map_dir)
        problems = sorted(problems_df.collect())
    assert problems == [
        (2, "position_gap"),
        (3, "position_clash"),
        (4, "repeated_node"),
        (5, "position_gap"),
    ]
    assert (
        0
        < max(
            get_aggregate_row_counts(problems_df._jdf.queryExecution().executedPlan())
        )
        < len(valid_rows) / 50
    )


@pytest.fixture(scope="module")
def way_shuffles(spark, city_dir):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        return collect_shuffle_metrics(way_integrity(spark, city_dir))


def test_way_integrity_shuffles_positions_once(way_shuffles):
    shuffled_columns = [columns for columns, _ in way_shuffles]
    assert [names for names in shuffled_columns if "position" in names] == [
        {"id", "node_id", "position"}
    ]


def test_node_lookup_shuffle_size_is_close_to_id_only_baseline(
    spark, city_dir, way_shuffles
):
    ids_df = spark.read.parquet(f"{city_dir}/node.parquet").select("id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ((_, baseline_size),) = collect_shuffle_metrics(ids_df.repartition("id"))
    (lookup_size,) = [size for columns, size in way_shuffles if "id" not in columns]
    assert 0 < lookup_size < 1.25 * baseline_size


def test_way_integrity_avoids_hash_joins(spark, city_dir):
    assert "HashJoin" not in get_final_plan(way_integrity(spark, city_dir))


@pytest.mark.parametrize("max_window_rows", [100, 2])
def test_way_integrity_handles_nulls_and_duplicate_ids(
    spark, tmp_path, monkeypatch, max_window_rows
):
    bounded_with_next = partial(with_next, max_window_rows=max_window_rows)
    monkeypatch.setattr("wayfold.quality.integrity.with_next", bounded_with_next)
    map_dir = write_map(
        tmp_path,
        node=[node(id) for id in (1, 1, 2, None)],
        way=[make_way(id) for id in (None, 1, 2, 2, 3, 4, 5, 6, 7)],
        way_nodes=[
            *path(None, 1, 9),
            *path(1, 1, 2, 1) * 2,
            *path(2, 8, 9, 9) * 2,
            *path(3, 1, None, 2),
            *path(4, None, None),
            *[(5, 1, 0), (5, 2, None)],
            *[(6, 9, None)],
            *path(8, 9),
        ],
    )
    assert collect_sorted_rows(way_integrity(spark, map_dir)) == [
        (None, "too_short"),
        *[(2, "missing_node")] * 2,
        *[(2, "repeated_node")] * 2,
        (3, "missing_node"),
        (4, "missing_node"),
        (5, "position_clash"),
        (6, "missing_node"),
        (6, "position_clash"),
        (6, "too_short"),
        (7, "too_short"),
    ]


@pytest.mark.parametrize(
    "query", [resolve_bank_brands, tag_value_typos, flag_suspect_changesets]
)
def test_heuristic_checks_handle_dirty_and_empty_maps(
    spark, messy_dir, empty_dir, query
):
    assert query(spark, messy_dir).collect()
    assert not query(spark, empty_dir).collect()
