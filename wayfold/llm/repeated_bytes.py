"""Exact substring deduplication: remove long repeated byte sequences using suffix arrays.

A single suffix array over the corpus would need a global sort of many times the input size.
Instead, equal windows are co-located first, and each task builds local suffix arrays:

1. Compute an *anchor* for each window: the hash of a substring selected by its minimizer. Adjacent
   windows usually share an anchor, so this yields about one narrow row per 130 bytes.
2. Filter out windows whose anchor is unique, as they cannot repeat. Shuffle the rest by a partition
   key, `route`. Anchors from the same passage share a route, so most passages stay in one segment.
3. Build a suffix array over each route's segments to find the exact duplicate windows.

Hot anchors are salted across multiple routes to mitigate skew. Each salted route emits one digest
per distinct window, and the digests are aggregated to find duplicates across routes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    floor,
    log2,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wayfold.llm.batches import (
    map_groups,
    offsets,
    run_start_mask,
    chunk_texts,
    encode_utf8,
)
from wayfold.llm.documents import (
    DOC_KEY_COLUMNS,
    KEY_SCHEMA,
    attach_findings,
    remove_spans,
    select_keyed_bodies,
    merge_spans,
)
from wayfold.llm.suffix_array import find_equal_windows, gram_length, find_minimizers
from wayfold.operators.joins import skew_join
from wayfold.workspace import materialize

# Each route covers the anchors of a single document section, which bounds its size.
_SECTION_BYTES = 4096

# Each row represents the windows whose start offset is in [start, stop).
_WINDOWS_SCHEMA = f"{KEY_SCHEMA}, start int, stop int"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, copies_per_route: int = 256
) -> DataFrame:
    """Remove every byte covered by a `window`-byte sequence that occurs more than once.

    All occurrences are removed, both within and across documents, even if they overlap. Sequences
    never cross document boundaries. Adds `removed`, the maximal spans (`start`, `end`) of removed
    UTF-8 bytes, and `kept`, the remaining bytes, which may contain partial characters.

    Every row is returned and treated as a separate document regardless of its id, so duplicate rows
    match each other. Null text is treated as empty, and long texts are not truncated.
    `copies_per_route` controls the salting of frequent passages and does not affect the result.
    """
    if window < 2:
        raise ValueError("A window needs at least two bytes.")
    bodies = select_keyed_bodies(docs)
    anchors = materialize(
        bodies.mapInArrow(
            partial(_extract_anchors, window),
            f"{_WINDOWS_SCHEMA}, anchor bigint, uses int",
        )
    )
    routed_ranges = materialize(_assign_routes(anchors, copies_per_route))
    segments = bodies.join(routed_ranges, list(DOC_KEY_COLUMNS)).mapInArrow(
        partial(_build_segments, window),
        f"{KEY_SCHEMA}, start int, route bigint, split boolean, piece binary",
    )
    route_results = materialize(
        map_groups(
            segments,
            "route",
            partial(_find_duplicate_windows, window),
            f"{_WINDOWS_SCHEMA}, repeated boolean, high bigint, low bigint",
        )
    )
    duplicates = route_results.filter(col("high").isNull()).unionByName(
        _find_cross_route_duplicates(route_results)
    )
    spans = duplicates.select(
        *DOC_KEY_COLUMNS, "start", (col("stop") + window - 1).alias("end")
    )
    return (
        attach_findings(docs.drop("removed"), materialize(spans), "removed")
        .withColumn("removed", merge_spans(col("removed")))
        .withColumn("kept", remove_spans(encode_utf8("text"), col("removed"), "binary"))
    )


def _assign_routes(anchors: DataFrame, copies_per_route: int) -> DataFrame:
    """Return each document's sorted window ranges with a recurring anchor, and their routes."""
    section = xxhash64(*DOC_KEY_COLUMNS, floor(col("start") / _SECTION_BYTES))
    anchors = anchors.withColumn("section", section)
    recurring_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.min("section").alias("home"),
            count("*").alias("rows"),
            F.sum("uses").alias("all"),
        )
        .filter(col("all") > 1)
    )
    # Round up to a power of two so adjacent anchors of similar frequency are sharded the same way.
    num_shards = F.pow(2, ceil(log2(ceil(col("rows") / copies_per_route)))).cast(
        "bigint"
    )
    route = xxhash64("home", "shards", pmod("section", "shards")).alias("route")
    window_range = struct("start", "stop", route, (col("shards") > 1).alias("split"))
    return (
        skew_join(
            anchors,
            recurring_anchors.select("anchor", "home", num_shards.alias("shards")),
            "anchor",
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set(window_range)).alias("ranges"))
    )


def _find_cross_route_duplicates(route_results: DataFrame) -> DataFrame:
    """Return the windows that are unique within their route but also occur in another."""
    digests = route_results.filter(col("high").isNotNull())
    duplicate_digests = digests.groupBy("high", "low").count().filter(col("count") > 1)
    return skew_join(
        digests.filter(~col("repeated")),
        duplicate_digests,
        ["high", "low"],
        "left_semi",
    )


def _extract_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    minimizer_width = 2 * window // 3
    anchor_length = window - minimizer_width + 1
    for batch in batches:
        for chunk in chunk_texts(batch["body"]):
            data, doc_offsets = _concat_with_offsets(batch["body"][chunk])
            minimizers, window_starts = find_minimizers(
                data, gram_length(window), minimizer_width
            )
            bounds = np.union1d(window_starts, doc_offsets)
            row_idx = np.searchsorted(doc_offsets, bounds[:-1], side="right") - 1
            start, stop = bounds[:-1], np.minimum(
                bounds[1:], doc_offsets[row_idx + 1] - window + 1
            )
            row_idx, start, stop = (
                column[start < stop] for column in (row_idx, start, stop)
            )
            positions = minimizers[
                np.searchsorted(window_starts, start, side="right") - 1
            ].tolist()
            digests = [
                xxhash.xxh3_64_digest(data[pos : pos + anchor_length])
                for pos in positions
            ]
            anchors = np.frombuffer(b"".join(digests), np.int64)

            # Periodic text selects the same anchor repeatedly; collapse each run into one row.
            is_run_start = run_start_mask(
                row_idx, anchors, (start - doc_offsets[row_idx]) // _SECTION_BYTES
            )
            first = np.flatnonzero(is_run_start)
            last = np.flatnonzero(np.roll(is_run_start, -1))
            run_lengths = (last - first + 1).astype(np.int32)
            doc_start = doc_offsets[row_idx[first]]
            ranges = (start[first] - doc_start, stop[last] - doc_start)
            yield _build_windows_batch(
                batch[chunk],
                row_idx[first],
                *ranges,
                anchor=anchors[first],
                uses=run_lengths,
            )


def _build_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent ranges with the same route. Each window belongs to exactly one segment."""
    for batch in batches:
        for chunk in chunk_texts(batch["body"]):
            bodies, range_lists = (
                batch["body"][chunk].to_pylist(),
                batch["ranges"][chunk],
            )
            row_idx = pc.list_parent_indices(range_lists).to_numpy()
            ranges = range_lists.flatten()
            start, stop, route, is_salted = map(np.asarray, ranges.flatten())
            is_run_start = run_start_mask(row_idx, route) | (start != np.roll(stop, 1))
            ends = stop[np.roll(is_run_start, -1)] + window - 1
            bounds = zip(
                row_idx[is_run_start].tolist(),
                start[is_run_start].tolist(),
                ends.tolist(),
                strict=True,
            )
            segments = pa.array(
                [bodies[i][a:b] for i, a, b in bounds], batch["body"].type
            )
            keys = batch[chunk].select(DOC_KEY_COLUMNS).take(row_idx[is_run_start])
            yield pa.record_batch(
                [
                    *keys.columns,
                    start[is_run_start],
                    route[is_run_start],
                    is_salted[is_run_start],
                    segments,
                ],
                names=[*DOC_KEY_COLUMNS, "start", "route", "split", "piece"],
            )


def _find_duplicate_windows(window: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Return duplicate window ranges, plus one digest per distinct window in salted routes."""
    data, segment_offsets = _concat_with_offsets(pieces["piece"])
    is_duplicate, is_extra_copy = np.zeros((2, len(data)), bool)
    for left, right in find_equal_windows(data, segment_offsets, window):
        is_duplicate[left] = is_duplicate[right] = is_extra_copy[right] = True
    start, stop = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T

    is_salted = np.zeros(len(data), bool)
    for segment_idx in np.flatnonzero(pieces["split"]):
        is_salted[
            segment_offsets[segment_idx] : segment_offsets[segment_idx + 1] - window + 1
        ] = True
    distinct_starts = np.flatnonzero(is_salted & ~is_extra_copy)
    digests = [
        xxhash.xxh3_128_digest(data[pos : pos + window])
        for pos in distinct_starts.tolist()
    ]
    digest_halves = np.frombuffer(
        bytes(16 * len(start)) + b"".join(digests), np.int64
    ).reshape(-1, 2)
    high, low = (
        pa.array(half, mask=np.arange(len(half)) < len(start))
        for half in digest_halves.T
    )

    start, stop = np.concatenate([start, distinct_starts]), np.concatenate(
        [stop, distinct_starts + 1]
    )
    row_idx = np.searchsorted(segment_offsets, start, side="right") - 1
    shift = pieces["start"].to_numpy()[row_idx] - segment_offsets[row_idx]
    ranges = (start + shift, stop + shift)
    return _build_windows_batch(
        pieces, row_idx, *ranges, repeated=is_duplicate[start], high=high, low=low
    )


def _concat_with_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    return b"".join(values.to_pylist()), offsets(pc.binary_length(values).to_numpy())


def _build_windows_batch(
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    keys = {name: source[name].take(row_idx) for name in DOC_KEY_COLUMNS}
    bounds = {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}
    return pa.record_batch(keys | bounds | extra_columns)
