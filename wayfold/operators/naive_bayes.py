"""A naive Bayes classifier whose model is stored as a DataFrame.

Labels and features are free text, so their cardinality is unbounded. MLlib would hold a dense
labels-by-features matrix on one machine; here training is a grouped count and prediction a join.
Scores are summed as integers, so predictions do not depend on partitioning or row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log

from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import most_common_value
from wayfold.workspace import materialize

_SCORE_SCALE = 1_000_000


def predict_labels(
    items: DataFrame, features: DataFrame, smoothing: float
) -> DataFrame:
    """Train on the items that have a `label` and return the rest with a `predicted` label.

    `items` has a unique `id`, and `features` has distinct pairs of `id` and `feature`. An item
    without a known feature gets the most frequent label, or null if no item has a label.
    """
    labelled = items.filter(col("label").isNotNull()).select("id", "label")
    unlabelled = items.filter(col("label").isNull()).drop("label")
    counts = materialize(
        skew_join(features, labelled, "id").groupBy("feature", "label").count()
    )
    vocabulary = counts.select("feature").distinct()
    # Each weight is the log-likelihood of a feature given a label, relative to an unseen feature.
    model = counts.select(
        "feature", "label", _scaled_log(1 + col("count") / smoothing).alias("weight")
    )

    label_counts = labelled.groupBy("label").agg(count("*").alias("examples"))
    unseen_log_prob = _scaled_log(
        smoothing / (F.sum("count") + smoothing * vocabulary.count())
    )
    priors = (
        counts.groupBy("label")
        .agg(unseen_log_prob.alias("unseen"))
        .join(label_counts, "label")
    )

    unlabelled_features = skew_join(features, unlabelled, "id", "left_semi")
    known_features = skew_join(unlabelled_features, vocabulary, "feature", "left_semi")
    known_feature_counts = known_features.groupBy("id").agg(count("*").alias("known"))
    label_weights = (
        skew_join(unlabelled_features, model, "feature")
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    score = _scaled_log(col("examples")) + col("known") * col("unseen") + col("weight")
    predictions = (
        skew_join(label_weights.join(known_feature_counts, "id"), priors, "label")
        .groupBy("id")
        .agg(most_common_value("label", score).alias("predicted"))
    )
    fallback_label = label_counts.agg(
        most_common_value("label", col("examples"))
    ).scalar()
    predicted_label = coalesce("predicted", fallback_label)
    return unlabelled.join(predictions, "id", "left").withColumn(
        "predicted", predicted_label
    )


def _scaled_log(value: Column) -> Column:
    return (log(value) * _SCORE_SCALE).cast("bigint")
