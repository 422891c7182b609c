"""Suggest missing tags using naive Bayes classifiers trained on the rest of the map.

Elements whose id is divisible by `HOLD_OUT_EVERY` are held out from training. They are predicted
along with the unlabelled ones, and the holdout accuracy is logged.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    log2,
    nullif,
    right,
    transform,
    try_element_at,
    when,
)

from wayfold.functions.text import words
from wayfold.operators.joins import skew_join
from wayfold.operators.naive_bayes import predict_labels
from wayfold.operators.tags import AMENITY, HIGHWAY, NAME, pivot_tags
from wayfold.operators.unions import union_all
from wayfold.operators.ways import compute_way_lengths
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize

logger = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5

# Placeholder value that mappers use when a road's class is unknown.
UNKNOWN_ROAD_CLASS = "road"


def predict_amenity_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the amenity of named nodes using only features of the name."""
    tags = MapData(spark, data_dir)["node_tags"]
    named_nodes = materialize(
        pivot_tags(tags, name=NAME, amenity=AMENITY).dropna(subset="name")
    )
    samples = named_nodes.withColumn("label", _training_label(col("amenity")))
    feature = explode(_name_features(col("words"))).alias("feature")
    features = named_nodes.withColumn("words", words("name")).select("id", feature)
    predictions = predict_labels(samples, features, smoothing=0.1)
    return _log_accuracy(predictions, col("amenity"))


def predict_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each road's class from its other tags, its geometry and its connected roads."""
    data = MapData(spark, data_dir)
    known_class = nullif(col("road_class"), lit(UNKNOWN_ROAD_CLASS))
    roads = pivot_tags(data["way_tags"], road_class=HIGHWAY)
    roads = materialize(roads.withColumn("label", _training_label(known_class)))
    way_nodes = materialize(
        skew_join(data["way_nodes"], roads.select("id", "label"), "id")
    )
    features = union_all(
        [
            _tag_features(skew_join(data["way_tags"], roads, "id", "left_semi")),
            _shape_features(way_nodes.drop("label"), data["node"]),
            _junction_features(way_nodes),
        ]
    )
    predictions = predict_labels(roads, materialize(features.distinct()), smoothing=0.5)
    return _log_accuracy(predictions, known_class)


def held_out_accuracy(predictions: DataFrame, true_label: Column) -> DataFrame:
    """Return one row with the count (`held_out`) and `accuracy` of predictions with a true label."""
    is_correct = (col("predicted") == true_label).cast("double")
    return predictions.agg(
        count(true_label).alias("held_out"), avg(is_correct).alias("accuracy")
    )


def _log_accuracy(predictions: DataFrame, true_label: Column) -> DataFrame:
    predictions = materialize(predictions)
    metrics = held_out_accuracy(predictions, true_label).first()
    logger.info(
        "Accuracy on %d held-out elements: %s", metrics.held_out, metrics.accuracy
    )
    return predictions


def _training_label(label: Column) -> Column:
    return when(col("id") % HOLD_OUT_EVERY != 0, label)


def _name_features(name_words: Column) -> Column:
    """Return the name's words plus suffixes of several lengths, to catch compounds like "Hillbank"."""
    joined = array_join(name_words, " ")
    suffixes = [concat(lit("end:"), right(joined, lit(length))) for length in (3, 4, 6)]
    return array_distinct(concat(name_words, array(*suffixes)))


def _feature(*parts: Column | str) -> Column:
    return concat_ws(":", *[lit(part) for part in parts])


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index; the width doubles every two buckets."""
    return floor(2 * log2(value + 1))


def _tag_features(tags: DataFrame) -> DataFrame:
    """Encode each non-highway tag as its key and last word (for a name, the street type)."""
    last_word = try_element_at(words("value"), lit(-1))
    feature = _feature("tag", col("type"), col("key"), last_word)
    return tags.filter(~HIGHWAY.matches()).select("id", feature.alias("feature"))


def _shape_features(way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    shape = _feature("shape", _log_bucket(col("length_m")), _log_bucket(col("entries")))
    return compute_way_lengths(way_nodes, nodes).select("id", shape.alias("feature"))


def _junction_features(way_nodes: DataFrame) -> DataFrame:
    """Build features from each road's junction count and the training labels of connected roads.

    Only the min and max road id are kept per node and class. That is enough to detect another road
    without leaking a road's own label, and avoids join fan-out at high-degree nodes.
    """
    node_classes = way_nodes.groupBy("node_id", col("label").alias("met")).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    is_other_road = (col("first") != col("id")) | (col("last") != col("id"))
    neighbour_features = transform(
        collect_set("met"), lambda label: _feature("meets", label)
    )
    degree_feature = _feature("junctions", _log_bucket(count_distinct("node_id")))
    return (
        skew_join(way_nodes, node_classes, "node_id")
        .filter(is_other_road)
        .groupBy("id")
        .agg(array_append(neighbour_features, degree_feature).alias("features"))
        .select("id", explode("features").alias("feature"))
    )
