"""Pipeline that converts raw documents into token ids for training.

Each stage consumes the output of the previous one. Its result is materialized as Parquet in the
shared directory, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wayfold.llm.decontamination import drop_contaminated
from wayfold.llm.quality import drop_low_quality
from wayfold.llm.queries import load_piece_model, read_table, read_training_labels
from wayfold.llm.sentence_spans import drop_repeated_sentences
from wayfold.llm.simhash import drop_near_duplicates
from wayfold.llm.tokens import round_trip
from wayfold.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir, "quality"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans, and drop documents left empty as a result."""
    return drop_repeated_sentences(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, and flag whether they decode losslessly."""
    return (
        round_trip(docs, load_piece_model())
        .withColumn("n_tokens", size("ids").cast("bigint"))
        .withColumn("lossless", col("decoded") == coalesce("text", lit("")))
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
