"""Graph reachability: minimum hop counts and shortest-path distances."""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, spark_partition_id

from wayfold.operators.joins import skew_join
from wayfold.operators.unions import union_all
from wayfold.workspace import materialize, materialize_and_count

LINKS_PER_BLOCK = 500_000


def compute_min_hops(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of a directed graph, excluding self-loops.

    Returns `origin`, `target` and the minimum hop count as `depth`. Each iteration doubles the
    depth covered, so even long chains need few iterations.
    """
    direct_edges = (
        edges.select("origin", "target")
        .where(col("origin") != col("target"))
        .distinct()
    )
    paths, frontier_size = materialize_and_count(
        direct_edges.withColumn("depth", lit(1))
    )
    max_depth = 1
    while frontier_size:
        frontier = (
            paths.where(col("depth") == max_depth).drop("depth").toDF("origin", "via")
        )
        extended_paths = (
            skew_join(frontier, paths.withColumnRenamed("origin", "via"), "via")
            .where(col("origin") != col("target"))
            .select("origin", "target", (col("depth") + max_depth).alias("depth"))
        )
        max_depth *= 2
        grouped_paths = paths.unionByName(extended_paths).groupBy("origin", "target")
        paths, frontier_size = materialize_and_count(
            grouped_paths.agg(F.min("depth").alias("depth")), col("depth") == max_depth
        )
    return paths


def shortest_distances(
    edges: DataFrame,
    max_distance: float,
    locality: Sequence[Column | str] = (),
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return the exact `distance` from each `source` to every `vertex` within `max_distance`.

    `edges` holds a separate undirected graph for each `source` vertex, as rows of `a`, `b` and
    `length`. A source with no incident edge produces no rows.

    Edges are range-partitioned into blocks of bounded size, co-locating those that are close by
    `locality`. Each iteration runs Dijkstra's algorithm in the blocks that contain a vertex whose
    distance just improved, so iterations scale with the blocks a path crosses, not with its edges.
    """
    edges, num_edges = materialize_and_count(edges)
    num_blocks = math.ceil(num_edges / links_per_block)
    sources = edges.select(
        "source", col("source").alias("vertex"), lit(0.0).alias("distance")
    )
    if num_blocks <= 1:
        edges, sources = (
            df.withColumn("block", lit(0)) for df in (edges, sources.distinct())
        )
        return _search_blocks(edges, sources, max_distance)

    partitioned = edges.repartitionByRange(num_blocks, "source", *locality, "a", "b")
    edges = materialize(partitioned.withColumn("block", spark_partition_id()))
    endpoints = edges.select(
        "source", "block", explode(array("a", "b")).alias("vertex")
    )
    vertex_blocks = materialize(endpoints.distinct())

    is_improved = ~col("distance").eqNullSafe(col("before"))
    frontier = sources.distinct()
    visited = sources.limit(0)
    while True:
        seeds = frontier.join(vertex_blocks, ["source", "vertex"])
        active_blocks = seeds.select("source", "block").distinct()
        active_edges = skew_join(edges, active_blocks, ["source", "block"], "left_semi")
        block_distances = _search_blocks(active_edges, seeds, max_distance)
        distances = (
            union_all([visited.withColumn("before", col("distance")), block_distances])
            .groupBy("source", "vertex")
            .agg(F.min("distance").alias("distance"), F.min("before").alias("before"))
        )
        distances, num_improved = materialize_and_count(distances, is_improved)
        frontier = distances.where(is_improved).drop("before")
        visited = distances.drop("before")
        if not num_improved:
            return visited


def _search_blocks(
    edges: DataFrame, seeds: DataFrame, max_distance: float
) -> DataFrame:
    block_keys = ["source", "block"]
    grouped_edges = edges.select(*block_keys, "a", "b", "length").groupBy(*block_keys)
    # Seeds share lineage with edges; re-alias the columns to avoid ambiguous references.
    columns = [*block_keys, "vertex", "distance"]
    grouped_seeds = seeds.select(*columns).toDF(*columns).groupBy(*block_keys)
    return grouped_edges.cogroup(grouped_seeds).applyInPandas(
        lambda edges_pdf, seeds_pdf: _dijkstra(edges_pdf, seeds_pdf, max_distance),
        "source long, vertex long, distance double",
    )


def _dijkstra(
    edges: pd.DataFrame, seeds: pd.DataFrame, max_distance: float
) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for a, b, length in edges[["a", "b", "length"]].itertuples(index=False):
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    seed_rows = seeds[["distance", "vertex"]].itertuples(index=False, name=None)
    queue = sorted(seed for seed in seed_rows if seed[1] in adjacency)
    settled: dict[int, float] = {}
    while queue:
        distance, vertex = heapq.heappop(queue)
        if vertex in settled:
            continue
        settled[vertex] = distance
        for neighbour, length in adjacency[vertex]:
            if neighbour not in settled and distance + length <= max_distance:
                heapq.heappush(queue, (distance + length, neighbour))
    source = edges["source"].iloc[0]
    return pd.DataFrame(
        {"source": source, "vertex": settled.keys(), "distance": settled.values()}
    )
