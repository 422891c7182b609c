import random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from wayfold.llm import queries
from wayfold.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_best_match(pattern, text):
    """Return the best substring match's edit distance and end offset, by dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.randint(1, 90))
        text = rng.choices(range(3), k=rng.randint(0, 120))
        assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize(
    "error_rate, block_bytes", [(0, 10**6), (0.2, 10**6), (0.34, 250)]
)
def test_matches_brute_force(spark, error_rate, block_bytes):
    rng = random.Random(2)
    items = [rng.choices("abcde", k=rng.randint(3, 25)) for _ in range(12)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(6)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abx", k=rng.randint(0, 1)
            )
        prefix, suffix = (rng.choices("abcde", k=rng.choice([0, 20])) for _ in range(2))
        texts.append(prefix + words + suffix)

    expected = []
    for doc_id, words in enumerate(texts):
        candidates = [
            (*reference_best_match(item, words), item_id)
            for item_id, item in enumerate(items)
        ]
        matches = [
            (edits, i, 2 * end - 1)
            for edits, end, i in candidates
            if edits <= int(error_rate * len(items[i]))
        ]
        expected.append((doc_id, sorted(matches)))
    docs = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    benchmark = create_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)], BENCHMARK_SCHEMA
    )
    result = find_contamination(docs, benchmark, error_rate, block_bytes=block_bytes)
    assert collect_sorted_rows(result, "doc_id", "matches") == expected


def test_handles_edge_case_rows_and_contamination_at_end_of_long_text(spark):
    rng = random.Random(3)
    item, null_id_item, clean_rows = (
        prose(rng, 3),
        prose(rng, 3),
        make_edge_case_rows(rng),
    )
    benchmark = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "ba"),
        (None, null_id_item),
    ]
    contaminated_rows = [
        (1, prose(rng, 9000) + item.upper().replace(" ", ",\n")),
        (None, null_id_item),
    ]
    clean_rows += [(2, item[: len(item) // 2]), (3, item[len(item) // 2 :])]
    docs = create_documents_df(spark, clean_rows + contaminated_rows)
    filtered_df = drop_contaminated(docs, create_df(spark, benchmark, BENCHMARK_SCHEMA))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "matches") == sort_rows(
        (*r, "extra") for r in clean_rows
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b c")]), ([(1, "a b c")], [])])
def test_handles_empty_tables(spark, rows, items):
    filtered_df = drop_contaminated(
        create_documents_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows


def test_query_finds_all_verbatim_items_without_shuffle(spark, city_dir):
    items = read_stored_rows(city_dir, "benchmark", "item_id", "text")
    docs = read_stored_rows(city_dir, "documents", "doc_id", "text")
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    result = queries.benchmark_leaks(spark, city_dir)
    detected = {
        (doc_id, match[1])
        for doc_id, *_, matches in collect_sorted_rows(result)
        for match in matches
    }
    assert verbatim and verbatim <= detected and len(detected) < 1.2 * len(verbatim)
    assert "Exchange" not in get_physical_plan(result)
