"""Shared helpers for document operators: join keys, result joins, spans and labelled samples.

A documents DataFrame has a bigint `doc_id` and a `text` column. Other columns pass through
unchanged, unless an operator overwrites them with an output column of the same name.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wayfold.llm.batches import chunk_texts, encode_utf8

# The join key combines the document id with a hash of its text, so that rows with a null or
# duplicate id are never joined to each other's results. Null ids sort last.
DOC_KEY_COLUMNS = ("doc_key", "text_key")
KEY_SCHEMA = "doc_key bigint, text_key bigint"
MISSING_ID = 2**63 - 1


def key_columns() -> list[Column]:
    doc_key = coalesce(col("doc_id").cast("bigint"), lit(MISSING_ID))
    return [doc_key.alias("doc_key"), xxhash64("text").alias("text_key")]


def select_keyed_bodies(docs: DataFrame) -> DataFrame:
    """Select each document's key columns and its UTF-8 encoded text as `body`."""
    return docs.select(*key_columns(), encode_utf8("text").alias("body"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left-join each document's distinct `findings` as a sorted array column, `output_col`.

    `findings` must contain `DOC_KEY_COLUMNS`; its other columns become the array's struct fields.
    The array is null for a document without findings.
    """
    join_key = unique_column_name(docs, f"{output_col}_key")
    entry = struct(
        *[column for column in findings.columns if column not in DOC_KEY_COLUMNS]
    )
    grouped = findings.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(entry)).alias(output_col)
    )
    grouped = grouped.select(struct(*DOC_KEY_COLUMNS).alias(join_key), output_col)
    return (
        docs.withColumn(join_key, struct(*key_columns()))
        .join(grouped, join_key, "left")
        .drop(join_key)
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by both `start` and `end`."""
    first_spans = F.filter(spans, lambda span, i: _has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: _has_gap(span, get(spans, i + 1)))
    merged = zip_with(
        first_spans, last_spans, lambda first, last: struct(first["start"], last["end"])
    )
    spans_type = "array<struct<start: int, end: int>>"
    return coalesce(merged.cast(spans_type), array().cast(spans_type))


def _has_gap(prev_span: Column, next_span: Column) -> Column:
    return coalesce(prev_span["end"] < next_span["start"], lit(True))


def remove_spans(content: Column, spans: Column, content_type: str) -> Column:
    """Remove `spans` from `content`. Offsets are code points for strings and bytes for binary.

    Only values with spans to remove are serialised to the Python worker.
    """

    def remove_from_value(value, value_spans):
        starts = [0, *(span["end"] for span in value_spans)]
        ends = [*(span["start"] for span in value_spans), len(value)]
        return value[:0].join(
            value[start:end] for start, end in zip(starts, ends, strict=True)
        )

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for values, batch_spans in batches:
            for chunk in chunk_texts(values):
                cleaned = map(
                    remove_from_value,
                    values[chunk].to_pylist(),
                    batch_spans[chunk].to_pylist(),
                )
                yield pa.array(cleaned, values.type)

    has_spans = size(spans) > 0
    udf_input = when(has_spans, content).otherwise(lit("").cast(content_type))
    return when(
        has_spans, arrow_udf(remove_from_batches, content_type)(udf_input, spans)
    ).otherwise(content)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int
) -> pa.Table:
    """Collect `label` and `features` for at most `max_rows` documents, sampled by id hash.

    `labels` has `doc_id` and `label`; rows with a label other than 0 or 1 are ignored. Ids are
    deduplicated by taking the maximum label and the minimum features. The sample is deterministic.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
