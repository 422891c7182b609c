"""Exact k-nearest-neighbour search using a block matrix join on quantised vectors.

Queries and candidates are partitioned into blocks, and each pair of blocks is processed in one
task. The task quantises the vectors to int8 and estimates distances with tiled matrix products,
accurate to within the two quantisation errors. A pair is pruned if its lower bound exceeds the
query's k-th best distance. The remaining pairs are recomputed in double precision and merged with
heaps. The bounds hold for every pair, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
)

from wayfold.llm.batches import chunk_by_size, run_start_mask
from wayfold.workspace import materialize

_NEAREST = "array<struct<distance: double, vec_id: bigint>>"
_ARROW_NEAREST = pa.list_(pa.struct({"distance": "double", "vec_id": "int64"}))
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_MERGED_AT_ONCE = 256


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    values_per_block: int = 1 << 22,
) -> DataFrame:
    """Return each query's `k` nearest candidates: `query_id`, 1-based `rank`, `vec_id`, `distance`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Distance is Euclidean, and
    ties go to the smaller id. Each query is compared with candidates of the same dimension,
    excluding its own id. Rows with a null id are dropped, as are vectors that are null, empty, all
    zeros, or contain null or non-finite values. Ids are deduplicated by keeping the minimum vector.

    `values_per_block` is the approximate number of vector elements in a block. It bounds task
    memory and does not affect the result.
    """
    queries = materialize(_filter_valid_vectors(queries))
    candidates = materialize(_filter_valid_vectors(candidates))
    num_query_blocks = max(1, math.ceil(_size(queries)[1] / values_per_block))
    num_rows, num_values = _size(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(
        math.ceil(parallelism / num_query_blocks),
        math.ceil(num_rows / _TILE_CANDIDATES),
    )
    num_blocks = max(1, min_blocks, math.ceil(num_values / values_per_block))

    def group_by_block_pair(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(hash_col, pmod(F.hash("vec_id"), lit(num_buckets)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .repartition(num_query_blocks * num_blocks, "query_block", "block")
            .groupBy("query_block", "block")
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(left, right, k)

    top_k = (
        group_by_block_pair(
            queries, "query_block", num_query_blocks, "block", num_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "block", num_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(search, f"query_id bigint, block int, nearest {_NEAREST}")
    )
    while num_blocks > 1:
        top_k = (
            top_k.groupBy(
                "query_id", floor(col("block") / _MERGED_AT_ONCE).alias("block")
            )
            .agg(collect_list("nearest").alias("nearest"))
            .withColumn("nearest", _merge_top_k(col("nearest"), k))
        )
        num_blocks = math.ceil(num_blocks / _MERGED_AT_ONCE)
    ranked = top_k.select("query_id", posexplode("nearest"))
    return ranked.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.distance"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.select(col("vec_id").cast("bigint"), "embedding")
        .filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _size(vectors: DataFrame) -> tuple[int, int]:
    """Count rows and elements. Each vector counts as at least 64 to allow for its result list."""
    num_values = F.sum(greatest(size("embedding"), lit(64)))
    return tuple(vectors.agg(count("*"), coalesce(num_values, lit(0))).first())


def _merge_top_k(neighbour_lists: Column, k: int) -> Column:
    def take_top_k(sorted_lists: list[list[dict]]) -> list[dict]:
        return list(
            islice(heapq.merge(*sorted_lists, key=lambda hit: tuple(hit.values())), k)
        )

    def merge_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(batch.value_lengths().to_numpy() * k, 100_000):
                yield pa.array(
                    map(take_top_k, batch[chunk].to_pylist()), _ARROW_NEAREST
                )

    return arrow_udf(merge_batches, _NEAREST)(neighbour_lists)


class _QuantisedTile(NamedTuple):
    """Vectors and their int8 codes, each within `errors` of ``centre + scales * codes``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    id_chunks = [np.zeros(0, np.int64)]
    neighbour_chunks = []
    candidates_by_dimension = dict(_group_by_dimension(candidates))
    for dimension, (query_ids, query_vectors) in _group_by_dimension(queries):
        if dimension not in candidates_by_dimension:
            continue
        # At most k identical candidates can be returned; keep one extra in case one is the query.
        candidate_ids, vectors = _limit_duplicate_vectors(
            *candidates_by_dimension[dimension], k + 1
        )
        quantise = partial(_quantise_vectors, centre=vectors.mean(axis=0, dtype=float))
        candidate_tiles = list(quantise(candidate_ids, vectors, _TILE_CANDIDATES))
        for query_tile in quantise(query_ids, query_vectors, _TILE_QUERIES):
            id_chunks.append(query_tile.ids)
            neighbour_chunks.append(
                pa.array(_search_tiles(query_tile, candidate_tiles, k), _ARROW_NEAREST)
            )
    nearest = pa.chunked_array(neighbour_chunks, _ARROW_NEAREST)
    block = queries["block"][: len(nearest)]
    return pa.table(
        {"query_id": np.concatenate(id_chunks), "block": block, "nearest": nearest}
    )


def _search_tiles(
    queries: _QuantisedTile, candidate_tiles: list[_QuantisedTile], k: int
) -> list[list[tuple[float, int]]]:
    # Negate entries to get a max-heap, so the root is the farthest of each query's top k.
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for tile in candidate_tiles:
        estimate = _estimate_distances(queries, tile)
        not_self = queries.ids[:, None] != tile.ids
        error = queries.errors[:, None] + tile.errors
        max_distance = np.array(
            [-heap[0][0] if len(heap) == k else math.inf for heap in heaps]
        )
        if len(tile.ids) >= k and np.isinf(max_distance).any():
            upper_bound = np.where(not_self, estimate + error, math.inf)
            max_distance = np.minimum(
                max_distance, np.partition(upper_bound, k - 1, axis=1)[:, k - 1]
            )
        rerank_mask = not_self & (estimate - error <= max_distance[:, None])

        for row in np.flatnonzero(rerank_mask.any(axis=1)):
            differences = tile.vectors[rerank_mask[row]] - queries.vectors[row].astype(
                float
            )
            distances = np.sqrt((differences**2).sum(axis=1))
            ids = tile.ids[rerank_mask[row]]
            top_k, heap = np.lexsort((ids, distances))[:k], heaps[row]
            for distance, vec_id in zip(
                distances[top_k].tolist(), ids[top_k].tolist(), strict=True
            ):
                push = heapq.heappushpop if len(heap) == k else heapq.heappush
                push(heap, (-distance, -vec_id))
    return [sorted((-distance, -vec_id) for distance, vec_id in heap) for heap in heaps]


def _estimate_distances(left: _QuantisedTile, right: _QuantisedTile) -> np.ndarray:
    # BLAS has no int8 matrix product, so use a float type wide enough to keep the sums exact.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    cross_term = dot_products * (2 * left.scales[:, None]) * right.scales
    return np.sqrt(np.maximum(left.squares[:, None] + right.squares - cross_term, 0))


def _quantise_vectors(
    ids: np.ndarray, vectors: np.ndarray, rows: int, centre: np.ndarray
) -> Iterator[_QuantisedTile]:
    for start in range(0, len(ids), rows):
        chunk = slice(start, start + rows)
        centred = vectors[chunk] - centre
        scales = np.abs(centred).max(axis=1) / 127
        codes = np.rint(centred / np.where(scales > 0, scales, 1)[:, None]).astype(
            np.int8
        )
        dequantised = codes * scales[:, None]
        squared_norms = (dequantised**2).sum(axis=1)
        # The second term covers floating-point error in the distance estimate.
        errors = np.linalg.norm(centred - dequantised, axis=1) + 1e-6 * np.sqrt(
            squared_norms
        )
        yield _QuantisedTile(
            ids[chunk], vectors[chunk], codes, scales, squared_norms, errors
        )


def _group_by_dimension(
    rows: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield ``(dimension, (ids, matrix))`` for each distinct embedding dimension."""
    vectors = rows["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    for dimension in np.unique(lengths).tolist():
        values = vectors.filter(lengths == dimension).flatten().to_numpy()
        ids = rows["vec_id"].to_numpy()[lengths == dimension]
        yield dimension, (ids, values.reshape(-1, dimension))


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, copies: int
) -> tuple[np.ndarray, ...]:
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    positions = np.arange(len(ids))
    rank_in_group = positions - np.maximum.accumulate(
        positions * run_start_mask(group_ids[order])
    )
    keep_idx = np.sort(order[rank_in_group < copies])
    return ids[keep_idx], vectors[keep_idx]
