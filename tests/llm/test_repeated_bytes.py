import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)
from tests.support import sort_rows, collect_sorted_rows
from wayfold.llm import queries
from wayfold.llm.batches import offsets
from wayfold.llm.repeated_bytes import remove_repeated_bytes
from wayfold.llm.suffix_array import (
    build_lcp_array,
    find_equal_windows,
    build_suffix_array,
)


def brute_force_dedup(rows, window):
    bodies = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(b[pos : pos + window]) for pos in range(len(b) - window + 1)]
        for b in bodies
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    result = []
    for (doc_id, _), body, doc_hashes in zip(rows, bodies, window_hashes, strict=True):
        duplicate_mask = np.zeros(len(body), bool)
        for pos, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[pos : pos + window] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        result.append(
            (
                doc_id,
                list(map(tuple, spans)),
                np.frombuffer(body, "u1")[~duplicate_mask].tobytes(),
            )
        )
    return sort_rows(result)


def join_random_substrings(rng, source, max_length):
    starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 4))]
    return "".join(
        source[start : start + rng.randint(1, max_length)] for start in starts
    )


def test_suffix_array_matches_naive_sort():
    rng = random.Random(1)
    cases = [
        list(sequence)
        for length in range(8)
        for sequence in product((-1, 0, 5), repeat=length)
    ]
    cases += [rng.choices(range(rng.randint(1, 4)), k=60) * 3 for _ in range(100)]
    for symbols in cases:
        suffix_array = build_suffix_array(symbols)
        assert suffix_array == sorted(
            range(len(symbols)), key=lambda pos: symbols[pos:]
        )
        for curr, prev, lcp in zip(
            suffix_array[1:], suffix_array, build_lcp_array(symbols, suffix_array)[1:]
        ):
            assert symbols[curr : curr + lcp] == symbols[prev : prev + lcp]
            assert symbols[curr : curr + lcp + 1] != symbols[prev : prev + lcp + 1]


@pytest.mark.parametrize("window", [2, 3, 7, 13, 40, 400])
def test_links_each_group_of_equal_windows_into_one_chain(window):
    rng = random.Random(window)
    for alphabet in ("a", "ab", "\x00b", "abcdefgh") * 8:
        source = "".join(rng.choices(alphabet, k=4 * window))
        num_segments = rng.randint(1, 9)
        segments = [
            join_random_substrings(rng, source, 3 * window).encode()
            for _ in range(num_segments)
        ]
        data, boundaries = b"".join(segments), offsets(list(map(len, segments)))
        starts = [
            pos
            for a, b in zip(boundaries, boundaries[1:])
            for pos in range(a, b - window + 1)
        ]
        counts = Counter(data[pos : pos + window] for pos in starts)
        links = [
            pair
            for batch in find_equal_windows(data, boundaries, window)
            for pair in zip(*batch)
        ]
        assert all(data[a : a + window] == data[b : b + window] for a, b in links)
        duplicate_starts = {
            pos for pos in starts if counts[data[pos : pos + window]] > 1
        }
        assert {pos for link in links for pos in link} == duplicate_starts
        assert len({second for _, second in links}) == len(starts) - len(counts)


@pytest.mark.parametrize("window, copies_per_route", [(12, 256), (50, 2), (400, 8)])
def test_matches_brute_force_regardless_of_partitioning(
    spark, window, copies_per_route
):
    rng = random.Random(window)
    source = prose(rng, window // 2)
    passage = prose(rng, 9)[: window + 9]
    texts = [join_random_substrings(rng, source, 2 * window) for _ in range(80)]
    texts += [prose(rng, 1) + passage + prose(rng, 1) for _ in range(100)]
    texts += [
        "x" * 9000,
        "y" * window,
        "z" * (window + 1),
        "äb" * 5000,
        "q" * (window - 1),
    ]
    rows = [*enumerate(texts), (999, "q" * (window - 1))]
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), window, copies_per_route
    )
    assert collect_sorted_rows(
        result, "doc_id", "removed", "kept"
    ) == brute_force_dedup(rows, window)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(random.Random(2))
    rows += [(None, rows[3][1][-700:]), (9004, rows[3][1][300_000:300_450])]
    result = remove_repeated_bytes(create_documents_df(spark, rows))
    expected = [(*row, "extra") for row in brute_force_dedup(rows, 400)]
    assert collect_sorted_rows(result, "doc_id", "removed", "kept", "start") == expected


def test_handles_empty_table(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, city_dir):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_dedup(
        read_stored_rows(city_dir, "documents", "doc_id", "text"), 400
    ):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, num_removed + len(kept_bytes), num_removed, len(spans), digest)
        )
    assert collect_sorted_rows(queries.repeated_bytes(spark, city_dir)) == expected
