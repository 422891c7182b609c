"""Exact connected components by randomised contraction.

Implements the method of Boegeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). In each iteration every vertex merges into the neighbour with the lowest hash. This
shrinks the graph by a constant factor regardless of its diameter, and needs only an aggregation and
two joins, none of which sends all edges of a high-degree vertex to a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wayfold.operators.joins import skew_join
from wayfold.workspace import materialize, materialize_and_count

# Once contraction leaves at most this many edges (32 MB), a single task labels the remaining graph.
MAX_REMAINING_EDGES = 2_000_000


def build_edges_by_shared_columns(
    vertices: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) connecting the `id`s that have equal values in `join_keys`.

    Each group forms a star around its smallest id, so the edge count is linear, not quadratic.
    """
    star_centres = (
        vertices.groupBy(*join_keys)
        .agg(F.min("id").alias("a"), F.max("id").alias("largest"))
        .filter(col("a") < col("largest"))
    )
    return skew_join(vertices, star_centres, join_keys).select(
        "a", col("id").alias("b")
    )


def connected_components(
    edges: DataFrame, max_remaining_edges: int = MAX_REMAINING_EDGES
) -> DataFrame:
    """Label the vertices of an undirected graph with bigint edge columns `a` and `b`.

    Returns `id`, `component` (its smallest id) and `size` for every vertex with a neighbour.
    """
    edges = materialize(_normalize_edges(edges))
    vertex_mappings: list[DataFrame] = []
    while True:
        vertex_mappings.append(
            materialize(_select_min_hash_neighbour(edges, seed=len(vertex_mappings)))
        )
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, vertex_mappings[-1])
        )
        if edge_count <= max_remaining_edges:
            break

    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "id long, label long"
    )
    for vertex_mapping in reversed(vertex_mappings):
        labelled_mapping = skew_join(
            vertex_mapping, labels.withColumnRenamed("id", "into"), "into", "left"
        )
        labels = materialize(
            labelled_mapping.select("id", coalesce("label", "into").alias("label"))
        )

    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return skew_join(labels, components, "label").select("id", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") < col("b")).distinct()


def _select_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the lowest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("id"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("id").agg(min_by("offer", "hash").alias("into"))


def _contract_edges(edges: DataFrame, vertex_mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = skew_join(
            edges, vertex_mapping.withColumnRenamed("id", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("into", endpoint)
    return _normalize_edges(edges)


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        ids, endpoint_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = find_component_roots(endpoint_indices.reshape(-1, 2), len(ids))
        yield pa.record_batch({"id": ids, "label": ids[roots]})


def find_component_roots(edges: np.ndarray, vertex_count: int) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, for an in-memory graph.

    Links the larger root of every edge to the smaller one until no edge connects two trees.
    """
    roots = np.arange(vertex_count)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return roots
