"""Sentence-level deduplication of repeated passages across a corpus.

Runs of consecutive sentences are hashed, and runs with the same hash are ordered by document id,
then by offset. A sentence is removed if it belongs to any run that is not the first occurrence, so
one copy of each passage is retained.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, make_valid_utf8, struct

from wayfold.llm.batches import decode_utf8, run_start_mask, chunk_texts
from wayfold.llm.documents import (
    DOC_KEY_COLUMNS,
    KEY_SCHEMA,
    attach_findings,
    remove_spans,
    unique_column_name,
    select_keyed_bodies,
    merge_spans,
)
from wayfold.llm.words import TokenizedTexts
from wayfold.operators.joins import skew_join
from wayfold.workspace import materialize

# Terminators end a sentence only if whitespace follows before the next word. Hard breaks always
# end a sentence.
_SENTENCE_TERMINATORS = ".!?…।؟"
_HARD_BREAKS = "\n。！？"

_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, end int, high bigint, low bigint"


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length for a run of sentences to be deduplicated.

    A run needs at least `sentences` sentences and `words` words, because a few very short sentences
    can match by chance. A run of at least `ample_words` words qualifies with any sentence count.
    """

    sentences: int = 3
    words: int = 20
    ample_words: int = 40


def remove_repeated_sentences(
    docs: DataFrame, length: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove duplicate sentence runs from `text` and record their spans in `removed`.

    Spans (`start`, `end`) are code point offsets into the original text. Runs are compared by a
    128-bit hash of their words, ignoring case, punctuation and spacing; they never cross document
    boundaries, but may repeat within a document. A sentence includes its trailing whitespace.

    Every row is returned. Null and empty texts are unchanged, and long texts are not truncated.
    Rows with the same id and text count as one document. Null ids sort last, and a hash of the
    text breaks ties between equal ids.
    """
    return _apply_removals(
        _with_removal_spans(docs.drop("removed"), length, "removed"), "removed"
    )


def drop_repeated_sentences(
    docs: DataFrame, length: MinRunLength = MinRunLength()
) -> DataFrame:
    """Like `remove_repeated_sentences`, but add no column and drop rows that become empty."""
    spans_col = unique_column_name(docs, "removed")
    # Filter on the spans: filtering on the remaining text would evaluate the removal twice.
    full_span = struct(lit(0).alias("start"), F.length("text").alias("end"))
    retained_docs = _with_removal_spans(docs, length, spans_col).filter(
        ~get(spans_col, 0).eqNullSafe(full_span)
    )
    return _apply_removals(retained_docs, spans_col).drop(spans_col)


def _apply_removals(docs: DataFrame, spans_col: str) -> DataFrame:
    return docs.withColumn(
        "text", remove_spans(make_valid_utf8("text"), col(spans_col), "string")
    )


def _with_removal_spans(
    docs: DataFrame, length: MinRunLength, spans_col: str
) -> DataFrame:
    runs = materialize(
        select_keyed_bodies(docs).mapInArrow(partial(_hash_runs, length), _RUN_SCHEMA)
    )
    # Partial aggregation reduces each run to its first occurrence per task before the shuffle.
    position = struct(*DOC_KEY_COLUMNS, "start")
    first_occurrences = (
        runs.groupBy("high", "low")
        .agg(F.min(position).alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = skew_join(runs, first_occurrences, ["high", "low"]).filter(
        position != col("first")
    )
    spans = materialize(duplicates.select(*DOC_KEY_COLUMNS, "start", "end"))
    return attach_findings(docs, spans, spans_col).withColumn(
        spans_col, merge_spans(col(spans_col))
    )


def _hash_runs(
    length: MinRunLength, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["body"]):
            words = TokenizedTexts(decode_utf8(batch["body"][chunk]))
            sentence_offsets, starts, ends = _split_sentences(words)
            doc_idx = words.owner[sentence_offsets[:-1]]
            first, last = _find_minimal_runs(sentence_offsets, doc_idx, length)
            hashes = words.hashes.data
            bounds = zip(
                sentence_offsets[first].tolist(),
                sentence_offsets[last + 1].tolist(),
                strict=True,
            )
            digests = b"".join([xxhash.xxh3_128_digest(hashes[a:b]) for a, b in bounds])
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            keys = batch[chunk].select(DOC_KEY_COLUMNS).take(doc_idx[first])
            yield pa.record_batch(
                [*keys.columns, starts[first], ends[last], high, low],
                names=[*DOC_KEY_COLUMNS, "start", "end", "high", "low"],
            )


def _split_sentences(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence boundaries as word offsets, and each sentence's span in its document."""
    is_space, is_terminator, is_break = (
        words.classify(predicate)
        for predicate in (
            str.isspace,
            _SENTENCE_TERMINATORS.__contains__,
            _HARD_BREAKS.__contains__,
        )
    )
    # Allow quotes, brackets and markup, but no words, between a terminator and the next whitespace.
    terminators = np.flatnonzero(is_terminator)
    spaces = np.flatnonzero(is_space)
    next_spaces = spaces[spaces.searchsorted(terminators)]
    is_break[
        next_spaces[
            words.starts.searchsorted(terminators)
            == words.starts.searchsorted(next_spaces)
        ]
    ] = True
    sentence_offsets = np.searchsorted(words.starts, np.flatnonzero(is_break))
    sentence_offsets = sentence_offsets[run_start_mask(sentence_offsets)]

    # A sentence includes any quotes or brackets immediately before its first word.
    separators = np.flatnonzero(is_space | is_break)
    starts = (
        separators[np.searchsorted(separators, words.starts[sentence_offsets[:-1]]) - 1]
        + 1
    )
    doc_idx = words.owner[sentence_offsets[:-1]]
    ends = words.origins[doc_idx + 1] - 1
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return sentence_offsets, *(
        (positions - words.origins[doc_idx]).astype(np.int32)
        for positions in (starts, ends)
    )


def _find_minimal_runs(
    sentence_offsets: np.ndarray, doc_idx: np.ndarray, length: MinRunLength
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest qualifying runs that start or end at each sentence.

    Returns their first and last sentence indices. Together they cover any longer run in full.
    """
    sentence_idx = np.arange(len(doc_idx))

    def find_run_ends(min_words: int) -> np.ndarray:
        return np.searchsorted(sentence_offsets, sentence_offsets[:-1] + min_words) - 1

    def find_run_starts(min_words: int) -> np.ndarray:
        return (
            np.searchsorted(
                sentence_offsets, sentence_offsets[1:] - min_words, side="right"
            )
            - 1
        )

    last = np.maximum(sentence_idx + length.sentences - 1, find_run_ends(length.words))
    last = np.minimum(last, find_run_ends(length.ample_words))
    first = np.minimum(
        sentence_idx - length.sentences + 1, find_run_starts(length.words)
    )
    first = np.maximum(first, find_run_starts(length.ample_words))

    forward_mask = last < len(doc_idx)
    backward_mask = (first >= 0) & (last[np.maximum(first, 0)] != sentence_idx)
    first = np.concatenate([sentence_idx[forward_mask], first[backward_mask]])
    last = np.concatenate([last[forward_mask], sentence_idx[backward_mask]])
    is_same_doc = doc_idx[first] == doc_idx[last]
    return first[is_same_doc], last[is_same_doc]
