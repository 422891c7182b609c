"""Data quality audits of `raw_elements`: validation errors and the impact of cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
)

from wayfold.functions import streets
from wayfold.functions.parsing import parse_integer
from wayfold.functions.tag_keys import classify_tag_key
from wayfold.functions.text import trim_ascii, without_quotes
from wayfold.operators.cleaning import STREET_KEYS, normalize_street_names
from wayfold.operators.ranking import count_rows
from wayfold.operators.shaping import explode_tags
from wayfold.operators.unions import stack
from wayfold.operators.validation import faults, is_valid, require_valid
from wayfold.schemas import PARENT_TABLES
from wayfold.sources.map_data import MapData


def validate_elements(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report missing fields and malformed numbers in raw nodes and ways.

    With `strict`, raise `InvalidElementError` for the first invalid element instead.
    """
    elements_df = _read_deliveries(spark, data_dir)
    if strict:
        require_valid(elements_df)
    return elements_df.filter(~is_valid()).select("seq", "kind", inline(faults()))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate node and way ids with their row and distinct version counts."""
    return (
        _read_deliveries(spark, data_dir)
        .withColumn("id", parse_integer(col("id")))
        .filter(col("kind").isin(*PARENT_TABLES) & col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(
            count("*").alias("num"),
            count_distinct(trim_ascii("version")).alias("versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter(col("num") > 1)
    )


def tag_key_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and classify raw tag keys, flagging problem characters and namespaces."""
    tags_df = explode_tags(_read_deliveries(spark, data_dir)).filter(
        col("k").isNotNull()
    )
    return count_rows(tags_df, "k").select(
        "k", classify_tag_key(col("k")).alias("key_class"), "num"
    )


def street_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes made by each classic street rule and the number of tags affected."""
    candidates_df = explode_tags(_read_deliveries(spark, data_dir)).filter(
        streets.may_change(col("v"))
    )
    values_df = count_rows(candidates_df, trim_ascii("v").alias("after_0"))
    step_structs = []
    for step, rule in enumerate(streets.CLASSIC_RULES, start=1):
        old = col(f"after_{step - 1}")
        new = col(f"after_{step}")
        values_df = values_df.withColumn(f"after_{step}", rule(old))
        step_structs.append(
            struct(
                lit(step).alias("step"), old.alias("old_value"), new.alias("new_value")
            )
        )
    return (
        values_df.select(inline(array(*step_structs)), "num")
        .filter(col("old_value") != col("new_value"))
        .groupBy("step", "old_value", "new_value")
        .agg(F.sum("num").alias("num"))
    )


def cleaning_side_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values changed by the classic rules that are not street addresses or road names."""
    elements_df = _read_deliveries(spark, data_dir).filter(
        col("kind").isin(*PARENT_TABLES)
    )
    is_road = (col("kind") == "way") & array_contains("tags.k", "highway").eqNullSafe(
        True
    )
    is_street = col("k").isin(*STREET_KEYS) | ((col("k") == "name") & col("is_road"))
    non_street_tags_df = explode_tags(elements_df, is_road.alias("is_road")).filter(
        col("k").isNotNull() & ~is_street & streets.may_change(col("v"))
    )
    values_df = count_rows(non_street_tags_df, "k", trim_ascii("v").alias("old_value"))
    return (
        normalize_street_names(
            values_df.withColumn("new_value", col("old_value")), "new_value"
        )
        .filter(col("new_value") != col("old_value"))
        .select("k", "old_value", "new_value", "num")
    )


def street_ending_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street name suffixes before and after cleaning to find missed abbreviations."""
    names_df = _count_street_names(spark, data_dir)
    suffixes = array(
        *[substring_index(column, " ", -1) for column in ("raw", "classic")]
    )
    is_raw = col("stage") == 0
    return (
        names_df.select(posexplode(suffixes).alias("stage", "ending"), "num")
        .groupBy("ending")
        .agg(
            F.sum(when(is_raw, col("num")).otherwise(0)).alias("raw_num"),
            F.sum(when(~is_raw, col("num")).otherwise(0)).alias("cleaned_num"),
        )
    )


def street_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report street names for which the classic and whole-word rules give different results."""
    whole_words = streets.standardise_whole_words(col("raw")).alias("whole_words")
    names_df = _count_street_names(spark, data_dir).select(
        "raw", "classic", whole_words, "num"
    )
    return names_df.filter(col("classic") != col("whole_words"))


def quote_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user names and tag values stripped of quotes on load, and how many variants merge."""
    elements_df = _read_deliveries(spark, data_dir)
    dfs_by_field = {
        "user": elements_df.select(col("user").alias("text")),
        "value": explode_tags(elements_df).select(col("v").alias("text")),
    }
    spellings_df = count_rows(
        stack("field", dfs_by_field), "field", trim_ascii("text").alias("spelling")
    )
    has_quotes = col("spelling") != col("stripped")
    return (
        spellings_df.withColumn("stripped", without_quotes("spelling"))
        .groupBy("field", "stripped")
        .agg(
            count("*").alias("spellings"),
            F.sum("num").alias("num"),
            F.sum(when(has_quotes, col("num"))).alias("changed"),
        )
        .filter(col("changed") > 0)
    )


def _count_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed street name (`raw`), its tag count (`num`) and its `classic` form."""
    tags_df = explode_tags(_read_deliveries(spark, data_dir)).filter(
        col("k").isin(*STREET_KEYS)
    )
    names_df = count_rows(tags_df, trim_ascii("v").alias("raw")).filter(
        col("raw") != ""
    )
    return normalize_street_names(names_df.withColumn("classic", col("raw")), "classic")


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return MapData(spark, data_dir)["raw_elements"]
