import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)
from tests.support import get_final_plan, sort_rows, collect_sorted_rows, settings
from wayfold.llm import queries, simhash
from wayfold.operators.components import connected_components


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = np.minimum(new_labels, labels)
    return labels


def build_adjacency_matrix(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def brute_force_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(build_adjacency_matrix(fingerprints, 4))
    member_ids = [
        [d for (d, _), g in zip(rows, groups) if g == group and d is not None]
        for group in groups
    ]
    return sort_rows(
        (row[0], fp, min(ids, default=None))
        for row, fp, ids in zip(rows, fingerprints, member_ids)
    )


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(0, 512), (4, 512), (4, 16), (7, 64)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(300)]]
    for _ in range(1200):
        base_fingerprint = (
            fingerprints[2] if rng.random() < 0.4 else rng.choice(fingerprints)
        )
        flipped_bits = rng.sample(range(64), rng.randint(0, 8))
        fingerprints.append(base_fingerprint ^ sum(1 << bit for bit in flipped_bits))
    rows = [
        (signed_fp,)
        for signed_fp in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ]
    fingerprints_df = create_df(spark, rows, "fingerprint bigint")
    edges = collect_sorted_rows(
        simhash.link_fingerprints(fingerprints_df, max_distance, tile_rows)
    )

    distinct_fps = np.unique(np.array(fingerprints, np.uint64))
    endpoints = np.searchsorted(
        distinct_fps, np.array(edges, np.int64).reshape(-1, 2).view(np.uint64)
    )
    adjacency = np.eye(len(distinct_fps), dtype=bool)
    adjacency[endpoints[:, 0], endpoints[:, 1]] = adjacency[
        endpoints[:, 1], endpoints[:, 0]
    ] = True
    assert np.array_equal(
        reference_components(adjacency),
        reference_components(build_adjacency_matrix(distinct_fps, max_distance)),
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    """All 4,096 variants of twelve bits share four buckets, each split into 64 shards."""
    edges = simhash.link_fingerprints(
        spark.range(4096).toDF("fingerprint"), 4, tile_rows=64
    )
    assert collect_sorted_rows(
        connected_components(edges).select("size").distinct()
    ) == [(4096,)]
    assert edges.count() < 10 * 4096


@pytest.mark.parametrize("count", [10**3, 10**7, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(count):
    rng = random.Random(1)
    masks = simhash._build_bucket_masks(count, 4, 256)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert count >> min((mask % 2**64).bit_count() for mask in masks) <= 512


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    text = prose(rng, 300)
    rows = [
        *make_edge_case_rows(rng),
        (5, text),
        (3, text + " x"),
        (None, text),
        (6, "Ab\vc"),
        (7, "aB c"),
    ]
    docs = create_documents_df(spark, rows)
    expected = brute_force_groups(rows)
    groups = collect_sorted_rows(simhash.near_duplicate_groups(docs))
    assert (
        sort_rows(
            (doc_id, signed_fp % 2**64, group_id)
            for doc_id, signed_fp, group_id in groups
        )
        == expected
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, 3, 6, 9000, 9003, 9004, 9004, 9005, 9006]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_deduplication_shuffles_text_once(spark, city_dir):
    docs = queries.read_table(spark, city_dir, "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(simhash.drop_near_duplicates(docs))
    assert (
        plan.count("Exchange hashpartitioning(doc_key") == 2
    ), "the texts, and the keys to keep"


def test_handles_empty_table(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, city_dir):
    expected = brute_force_groups(
        read_stored_rows(city_dir, "documents", "doc_id", "text")
    )
    result = collect_sorted_rows(queries.near_duplicates(spark, city_dir))
    assert result == [
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    ]
