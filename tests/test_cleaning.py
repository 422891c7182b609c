"""Test street rules, tag key splitting and validation against hand-written expected results."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.maps import make_delivery, random_street_name
from tests.support import collect_sorted_rows, write_map
from wayfold.deliveries.audits import validate_elements
from wayfold.functions import streets
from wayfold.functions.text import lower_ascii, contains_keyword
from wayfold.operators.cleaning import (
    DEFAULT_CLEANING,
    Cleaning,
    normalize_street_names,
    add_cleaned_tag_columns,
)
from wayfold.operators.validation import InvalidElementError

# (raw value, expected with classic rules, expected with whole-word rules)
STREET_CASES = [
    ("17th Main, Lake Layout", "17th Main Road", "17th Main Road"),
    ("4th Main Road, Hill Side", "4th Main Road", "4th Main Road"),
    ("MG ROAD", "MG Road", "MG Road"),
    ("Hosur Rd", "Hosur Road", "Hosur Road"),
    ("Hosur Rd.", "Hosur Rd.", "Hosur Road"),
    (r"Old rd. New rd\.", "Old rd. New Road", "Old Road"),
    ("4th Main Rd.", "4th Main Road", "4th Main Road"),
    ("3rd Block", "3rd Block", "3rd Block"),
    ("5th main rd", "5th main Road", "5th Main Road"),
    ("5th main Road", "5th main Main Road", "5th Main Road"),
    ("2nd cross road", "2nd cross Cross Road", "2nd Cross Road"),
    ("2nd cross", "2nd cross", "2nd Cross Road"),
    ("1st mn.", "1st Main Road", "1st Main Road"),
    ("3rd MN", "3rd Main Road", "3rd Main Road"),
    ("8th Crs.", "8th Cross Road", "8th Cross Road"),
    ("8th crs", "8th Cross Road", "8th Cross Road"),
    ("6th cros", "6th cros", "6th Cross Road"),
    ("Broadway", "BRoad", "Broadway"),
    ("Maintenance", "Main Road", "Maintenance"),
    ("railroad_crossing", "railCross Road", "railroad_crossing"),
    ("Gymnasium 4th mn", "GyMain Road", "Gymnasium 4th Main Road"),
    ("1st Cross, 2nd Main Road", "1st Cross Road", "1st Cross Road"),
    ("Hosur Road, 2nd Cross", "Hosur Cross Road", "Hosur Road"),
    ("Red Cross Blood Bank", "Red Cross Road", "Red Cross Road"),
    ("éroad\nend", "éRoad", "éRoad"),
    ("\t fast_food\n", "fast_food", "fast_food"),
    ("ರಸ್ತೆ", "ರಸ್ತೆ", "ರಸ್ತೆ"),
    ("", "", ""),
    (None, None, None),
]

# (raw key, expected type, expected key)
TAG_KEY_CASES = [
    ("highway", "regular", "highway"),
    ("addr:city", "addr", "city"),
    ("addr:street:name", "addr", "street:name"),
    ("name:en", "name", "en"),
    ("name:kn", "regular", "name:kn"),
    ("addr:street:kn", "addr", "street:kn"),
    ("name:kn:iso15919", "regular", "name:kn:iso15919"),
    ("source:known", "regular", "source:known"),
    ("name:KN", "name", "KN"),
    ("bad key", "regular", "bad key"),
    (" a\n: b ", "a", "b"),
    (":x", "", "x"),
    ("x:", "x", ""),
    (None, None, None),
]


def collect_cleaned_tags(spark, tags, cleaning, *columns):
    indexed_tags = [(index, *tag) for index, tag in enumerate(tags)]
    cleaned_df = add_cleaned_tag_columns(
        spark.createDataFrame(indexed_tags, "place int, k string, v string"), cleaning
    )
    return [row[1:] for row in collect_sorted_rows(cleaned_df, "place", *columns)]


@pytest.mark.parametrize(("rules", "column"), [("classic", 1), ("whole_words", 2)])
def test_street_rules(spark, rules, column):
    tags = [("addr:street", case[0]) for case in STREET_CASES]
    expected = [(case[column],) for case in STREET_CASES]
    assert (
        collect_cleaned_tags(spark, tags, Cleaning(street_rules=rules), "value")
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "before", "after"),
    [
        (streets.normalise_road_case, "main ROAD road", "main Main Main"),
        (streets.expand_rd, "3rd RD rd", "3rd Road Road"),
        (streets.expand_mn, "4th mn, hymn", "4th Main, hyMain"),
        (streets.add_main_suffix, "Main, Main", "Main Road, Main Road"),
        (streets.expand_crs, "cros crs", "cros Cross"),
        (streets.add_cross_suffix, "Cross cross", "Cross Road cross"),
        (streets.truncate_after_road, "road Roads Road", "road Road"),
    ],
)
def test_each_classic_rule_in_isolation(spark, rule, before, after):
    assert spark.range(1).select(rule(lit(before))).first()[0] == after


def test_whole_word_rules_are_idempotent(spark):
    rng = random.Random(3)
    names_df = spark.createDataFrame(
        [(random_street_name(rng),) for _ in range(3000)], "raw string"
    )
    first_pass_df = names_df.select(
        streets.standardise_whole_words(col("raw")).alias("once")
    )
    second_pass_df = first_pass_df.withColumn(
        "twice", streets.standardise_whole_words(col("once"))
    )
    assert collect_sorted_rows(second_pass_df.filter("once <> twice")) == []


def test_splits_keys_on_first_colon_except_for_local_language(spark):
    tags = [(key, "") for key, *_ in TAG_KEY_CASES]
    assert (
        collect_cleaned_tags(spark, tags, DEFAULT_CLEANING, "k", "type", "key")
        == TAG_KEY_CASES
    )
    english_result = collect_cleaned_tags(
        spark, [("name:en", ""), ("name:kn", "")], Cleaning("en"), "key"
    )
    assert english_result == [("name:en",), ("kn",)]


def test_cleaning_options(spark):
    tags = [
        ("name", "Red Cross"),
        ("amenity", "fast_food"),
        ("created_by", "my_editor"),
    ]
    cleaning = Cleaning(street_rules="whole_words", replace_underscores=True)
    values = [
        value for (value,) in collect_cleaned_tags(spark, tags, cleaning, "value")
    ]
    assert values == ["Red Cross", "fast food", "my_editor"]
    assert (
        collect_cleaned_tags(spark, tags, Cleaning(street_rules="none"), "k", "value")
        == tags
    )
    with pytest.raises(ValueError, match="street_rules"):
        Cleaning(street_rules="modern")


def test_filter_after_street_cleaning_does_not_duplicate_plan_expressions(spark):
    values_df = spark.range(9).select(col("id").cast("string").alias("value"))
    filtered_df = normalize_street_names(values_df, "value").filter(
        contains_keyword("value", "road")
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= 8


def test_case_folding_is_ascii_only(spark):
    text = lit("É BAN\N{KELVIN SIGN}")
    result_df = spark.range(1).select(
        lower_ascii(text),
        contains_keyword(text, "bank"),
        contains_keyword(text, " ban"),
    )
    assert collect_sorted_rows(result_df.toDF("a", "b", "c")) == [
        ("É ban\N{KELVIN SIGN}", False, True)
    ]


def test_validation_reports_all_errors_and_strict_mode_raises_on_first_invalid_element(
    spark, tmp_path
):
    deliveries = [
        make_delivery(9, uid=None, lat="10.5d", tags=[("k", ""), None]),
        make_delivery(4, "way", " 7 ", lat="north", nds=["+1", "n7", None]),
        make_delivery(2, "relation", None),
        make_delivery(
            1, id="007", user="", version="v2", timestamp="never", lat="999", nds=["x"]
        ),
    ]
    data_dir = write_map(tmp_path, raw_elements=deliveries)
    assert collect_sorted_rows(validate_elements(spark, data_dir)) == [
        (4, "way", "ref", 1, "coerce"),
        (4, "way", "ref", 2, "required"),
        (9, "node", "k", 1, "required"),
        (9, "node", "lat", -1, "coerce"),
        (9, "node", "uid", -1, "required"),
        (9, "node", "v", 1, "required"),
    ]
    with pytest.raises(
        InvalidElementError, match=r"way ' 7 ' .*ref\[1\]: coerce, ref\[2\]: required"
    ):
        validate_elements(spark, data_dir, strict=True)
    valid_dir = write_map(tmp_path / "sound", raw_elements=deliveries[2:])
    assert validate_elements(spark, valid_dir, strict=True).isEmpty()
