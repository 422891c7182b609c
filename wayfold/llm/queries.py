"""Queries that run each operator on a full corpus table and return a compact result per row.

A corpus directory contains Parquet tables with names such as ``documents.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from wayfold.llm.batches import encode_utf8
from wayfold.llm.chat import TURNS_PER_PART, ChatTemplate, assemble_conversations
from wayfold.llm.decontamination import find_contamination
from wayfold.llm.neighbours import nearest_neighbours
from wayfold.llm.quality import fit_quality, score_quality
from wayfold.llm.repeated_bytes import remove_repeated_bytes
from wayfold.llm.sentence_spans import remove_repeated_sentences
from wayfold.llm.simhash import near_duplicate_groups
from wayfold.llm.tokens import PieceModel, round_trip
from wayfold.llm.toxicity import fit_toxicity, score_toxicity

# Maps each label to (number of folds, index of the fold held out for evaluation).
_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(label: str) -> Column:
    """Flag documents in the holdout fold for `label`, assigned by the CRC32 of `doc_id`."""
    num_folds, holdout_fold = _FOLDS[label]
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def load_piece_model(model_path: str | None = None) -> PieceModel:
    """Load the tokenizer model from `model_path`, or the default model from `$TOKENIZER_DIR`."""
    return PieceModel(
        model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label (1 if accepted)."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, *fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored.select("doc_id", held_out("quality"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label (1 if toxic)."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    )
    predicted = col("toxic").cast("int").alias("predicted")
    return scored.select("doc_id", held_out("toxic"), "score", predicted)


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans and return each document's cleaned text and removal metrics."""
    cleaned = remove_repeated_sentences(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", *_removal_metrics(), "text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return removal metrics and a digest of what remains."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), window=400
    )
    return cleaned.select(
        "doc_id",
        length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        *_removal_metrics(),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    num_matches = size("matches")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (num_matches > 0).alias("contaminated"),
        num_matches.alias("n_items"),
        "matches",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, return the 10 nearest among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    nearest = nearest_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )
    return nearest.withColumnRenamed("distance", "score")


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = round_trip(
        read_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format a chat log, parse it back, and hash the turns and the text selected by the loss mask.

    Each digest covers a whole conversation, so unlike formatting, this collects it into one row.
    """

    def parse_part(part: Column) -> Column:
        loss = template.read_loss(part["formatted"], part["loss_spans"]).alias("loss")
        return struct(template.read_turns(part["formatted"]).alias("turns"), loss)

    conversations = assemble_conversations(events, template, turns_per_part).select(
        "conv_id",
        transform("parts", parse_part).alias("parts"),
        length(concat_ws("", "parts.formatted"))
        .cast("bigint")
        .alias("formatted_chars"),
    )
    turns = flatten("parts.turns")
    loss_text = concat_ws("", flatten("parts.loss"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _removal_metrics() -> list[Column]:
    total_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    counts = {"n_removed": total_removed, "n_spans": size("removed")}
    return [count.cast("bigint").alias(name) for name, count in counts.items()]
