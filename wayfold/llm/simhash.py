"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Two fingerprints match if their Hamming distance is within a threshold. By the triangle inequality,
their distances to any third fingerprint then differ by at most that threshold. Distances to a fixed
set of *pivots* are precomputed, candidate pairs are pruned as soon as one pivot violates the bound,
and the exact Hamming distance is computed only for the remaining pairs.

Pivot filtering alone would still examine every pair in the corpus, so Spark first buckets the
distinct fingerprints by blocks of bits. Matching fingerprints always share a bucket (`cell`).
"""

import math
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from wayfold.llm.batches import (
    map_groups,
    map_texts,
    offsets,
    parent_indices,
    run_start_mask,
)
from wayfold.llm.documents import DOC_KEY_COLUMNS, unique_column_name, key_columns
from wayfold.operators.components import connected_components, find_component_roots
from wayfold.operators.joins import skew_join
from wayfold.operators.unions import union_all
from wayfold.workspace import materialize, materialize_and_count

_SEED = 42

# Rows of a Hadamard matrix. Any two differ in half their bits, so no pivot is redundant.
_PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(64))
        for row in range(32, 64)
    ],
    np.uint64,
)


def compute_simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a bigint.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each shingle of `shingle_words`
    words is hashed with XXH64; a shorter text forms a single shingle. A bit is set if it is set in
    more than half of the hashes. Null text and text without words have fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and the `component_id` of its group.

    A group is a connected component of matching documents, identified by its smallest id.
    Null and empty texts have fingerprint zero and are matched like any other. Duplicate input rows
    are preserved. If every id in a group is null, its `component_id` is null.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_join(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    key_cols = [unique_column_name(docs, name) for name in DOC_KEY_COLUMNS]
    members = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        members.groupBy("group")
        .agg(F.min(struct(*DOC_KEY_COLUMNS)).alias("first"))
        .select("first.*")
    )
    keyed_docs = docs.withColumns(dict(zip(key_cols, key_columns(), strict=True)))
    return (
        keyed_docs.join(canonical_keys.toDF(*key_cols), key_cols, "left_semi")
        .dropDuplicates(key_cols)
        .drop(*key_cols)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of matching fingerprints.

    Each task returns a spanning forest of its matches, so the edge count scales with rows rather
    than pairs. A bucket with more than `tile_rows` fingerprints is sharded, and its most frequent
    fingerprint, the *hub*, is replicated to every shard. This connects almost all of a large
    near-duplicate cluster. Only fingerprints not connected to the hub are compared across shards.
    """
    weight = shiftleft(count("*"), 20) + pmod(F.hash("fingerprint"), lit(1 << 20))
    distinct, distinct_count = materialize_and_count(
        fingerprints.groupBy("fingerprint").agg(weight.alias("weight"))
    )
    masks = _build_bucket_masks(distinct_count, max_distance, tile_rows // 2)
    bucket_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bucketed = distinct.withColumn("mask", explode(lit(masks))).withColumn(
        "cell", bucket_key
    )
    bucket_stats = bucketed.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("shards"),
        max_by("fingerprint", "weight").alias("hub"),
        F.max("weight").alias("hub_weight"),
    )
    skewed_buckets, num_skewed_buckets = materialize_and_count(
        bucket_stats.filter(col("shards") > 1)
    )
    sharded = _assign_to_partition(
        skew_join(bucketed, skewed_buckets, "cell", "left"), "shard"
    )
    hubs = _replicate_to_partitions(
        skewed_buckets.toDF("cell", "shards", "fingerprint", "weight"), "shard"
    )
    edges = _find_edges(union_all([sharded, hubs]), ["cell", "shard"], max_distance)
    if not num_skewed_buckets:
        return edges

    edges = materialize(edges)
    skewed_rows = sharded.dropna(subset="hub")
    hub_edges = edges.toDF("hub", "fingerprint")
    unmatched = skew_join(
        skewed_rows.filter("fingerprint != hub"),
        hub_edges,
        hub_edges.columns,
        "left_anti",
    )
    unmatched = materialize(unmatched)
    batch_counts = unmatched.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("turns")
    )
    probes = _replicate_to_partitions(
        _assign_to_partition(skew_join(unmatched, batch_counts, "cell"), "turn"),
        "shard",
    )
    candidates = _replicate_to_partitions(
        skew_join(skewed_rows, batch_counts, "cell"), "turn"
    )
    return edges.union(
        _find_edges(
            union_all([probes, candidates]), ["cell", "shard", "turn"], max_distance
        )
    )


def _assign_to_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Assign each row a hash partition; column `<partition_col>s` holds the partition count."""
    return df.withColumn(
        partition_col, pmod(xxhash64("fingerprint"), f"{partition_col}s")
    )


def _replicate_to_partitions(df: DataFrame, partition_col: str) -> DataFrame:
    return df.withColumn(
        partition_col, explode(sequence(lit(0), col(f"{partition_col}s") - 1))
    )


def _find_edges(df: DataFrame, tile_cols: list[str], max_distance: int) -> DataFrame:
    tiles = df.select(xxhash64(*tile_cols).alias("tile"), "fingerprint", "weight")
    return map_groups(
        tiles, "tile", partial(_find_tile_edges, max_distance), "a bigint, b bigint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's id, key, fingerprint and `group` label."""
    fingerprint = compute_simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", *key_columns(), fingerprint))
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    labels = materialize(components.select(col("id").alias("fingerprint"), "component"))
    labelled = skew_join(fingerprints, labels, "fingerprint", "left")
    return labelled.withColumn("group", coalesce("component", "fingerprint"))


def _build_bucket_masks(
    num_fingerprints: int, max_distance: int, target_bucket_size: int
) -> list[int]:
    """Build bit masks such that matching fingerprints are equal under at least one mask.

    With `max_distance + k` blocks, at least `k` are equal by the pigeonhole principle. Larger
    inputs need a larger `k` to keep buckets small.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31.")
    required_bits, blocks_per_mask = (
        math.log2(max(1, num_fingerprints / max(1, target_bucket_size))),
        1,
    )
    while 64 * blocks_per_mask / (blocks_per_mask + max_distance) < required_bits:
        blocks_per_mask += 1
    bit_offsets = [
        64 * block // (blocks_per_mask + max_distance)
        for block in range(blocks_per_mask + max_distance + 1)
    ]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(bit_offsets)]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_tile_edges(max_distance: int, tiles: pa.RecordBatch) -> pa.RecordBatch:
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    pivot_distances = np.bitwise_count(fingerprints ^ _PIVOTS[:, None]).view(np.int8)
    # Sort by tile and first pivot distance so each fingerprint's candidates directly follow it.
    sort_key = (
        np.cumsum(run_start_mask(tiles["tile"].to_numpy())) * 128 + pivot_distances[0]
    )
    order = np.argsort(sort_key)
    fingerprints = fingerprints[order]
    pivot_distances = np.ascontiguousarray(pivot_distances[:, order])
    sort_key = sort_key[order]
    active_rows = np.arange(len(fingerprints))
    candidate_counts = (
        np.searchsorted(sort_key, sort_key + max_distance, side="right")
        - active_rows
        - 1
    )

    roots = np.arange(len(fingerprints))
    for step in range(1, candidate_counts.max() + 1):
        active_rows = left = active_rows[candidate_counts[active_rows] >= step]
        for distances in pivot_distances[1:]:
            left = left[
                np.abs(distances[left] - distances[left + step]) <= max_distance
            ]
            if not len(left):
                break
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + step])
            <= max_distance
        ]
        if (roots[left] != roots[left + step]).any():
            roots = find_component_roots(
                roots[np.column_stack([left, left + step])], len(roots)
            )[roots]

    # Emit each component as a star graph around its highest-weight member (the hub, if present).
    component_order = np.lexsort((-tiles["weight"].to_numpy()[order], roots))
    is_centre = run_start_mask(roots[component_order])
    signed_fingerprints = fingerprints.view(np.int64)[component_order]
    centres = signed_fingerprints[is_centre][np.cumsum(is_centre) - 1]
    return pa.record_batch(
        {"a": centres[~is_centre], "b": signed_fingerprints[~is_centre]}
    )


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> pa.Array:
    words = [text.encode().lower().split() for text in texts]
    word_counts = np.array([len(doc_words) for doc_words in words])
    data = b" ".join(
        [b"", *(b" ".join(doc_words) for doc_words in words if doc_words), b""]
    )
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))

    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_offsets = offsets(
        np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    )
    doc_idx = parent_indices(shingle_offsets)
    first_word = (
        np.arange(shingle_offsets[-1])
        + (offsets(word_counts) - shingle_offsets)[doc_idx]
    )
    bounds = zip(
        (spaces[first_word] + 1).tolist(),
        spaces[first_word + shingle_sizes[doc_idx]].tolist(),
        strict=True,
    )
    digests = b"".join(
        [xxhash.xxh64_digest(data[start:end], _SEED) for start, end in bounds]
    )

    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [bits[a:b].sum(axis=0, dtype=np.uint32) for a, b in pairwise(shingle_offsets)]
    )
    majority_bits = np.packbits(
        bit_counts > np.diff(shingle_offsets)[:, None] // 2, axis=1
    )
    return pa.array(majority_bits.view(">i8").ravel().astype(np.int64))
