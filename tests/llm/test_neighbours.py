import math

import numpy as np
import pytest

from tests.llm.corpora import create_df
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows
from wayfold.llm import neighbours, queries, sql

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    result = []
    for query_id in query_ids:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_id]) ** 2).sum(axis=1)
        )
        nearest_ids = [
            i for i in np.argsort(distances, kind="stable").tolist() if i != query_id
        ][:k]
        result += [
            (query_id, rank, i, float(distances[i]))
            for rank, i in enumerate(nearest_ids, 1)
        ]
    return result


@pytest.mark.parametrize("block_values", [1 << 22, 64 * 900])
def test_matches_brute_force_with_duplicates_ties_and_mixed_scales(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr(neighbours, "_MERGED_AT_ONCE", 3)
    monkeypatch.setattr(neighbours, "_TILE_CANDIDATES", 256)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 12)) * 10.0 ** rng.integers(-3, 4, (4500, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = rng.integers(1, 3, vectors[1::9].shape)
    vectors[4::9] = 5 + rng.normal(size=vectors[4::9].shape) / 10**5
    vectors = vectors.astype(np.float32)
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, block_values
    )
    assert_same_rows(
        collect_sorted_rows(result),
        brute_force_neighbours(vectors, range(0, 4500, 4), 5),
    )


def test_quantisation_error_bounds_hold_and_are_tight():
    vectors = np.random.default_rng(2).normal(size=(300, 64)).astype(np.float32)
    (tile,) = neighbours._quantise_vectors(np.arange(300), vectors, 300, np.zeros(64))
    exact_distances = np.linalg.norm(vectors[:, None].astype(float) - vectors, axis=2)
    error_bounds = tile.errors[:, None] + tile.errors
    assert (
        tile.codes.dtype == np.int8
        and error_bounds.max() < 0.02 * exact_distances.mean()
    )
    assert (
        np.abs(neighbours._estimate_distances(tile, tile) - exact_distances)
        <= error_bounds
    ).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (2, [9.0, 9.0]),
        (3, [1.0, -3.0]),
    ]
    rows += [(None, [1.0, 0.5]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_rows(
        neighbours.nearest_neighbours(vectors_df, vectors_df)
    ) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 3.0)],
        *[(2, 1, 1, 3.0), (2, 2, 3, 6.0)],
        *[(3, 1, 1, 3.0), (3, 2, 2, 6.0)],
    ]


@pytest.mark.parametrize("asking, stored", [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_handles_empty_tables(spark, asking, stored):
    input_dfs = (create_df(spark, rows, VECTORS_SCHEMA) for rows in (asking, stored))
    assert neighbours.nearest_neighbours(*input_dfs).collect() == []


def test_query_has_full_recall(spark, city_dir):
    result = queries.embedding_neighbours(spark, city_dir)
    assert assert_matches_sql(result, city_dir, sql.EMBEDDING_NEIGHBOURS) == 50
