import random
import re

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    random_sentence,
    read_stored_rows,
)
from tests.support import sort_rows, collect_sorted_rows
from wayfold.llm import queries
from wayfold.llm.sentence_spans import (
    MinRunLength,
    drop_repeated_sentences,
    remove_repeated_sentences,
)


def brute_force_dedup(rows, min_length):
    """Remove previously seen sentence spans by checking every span of every length."""
    seen, result = set(), []
    for doc_id, sentences in sorted(rows):
        sentence_words, removed_indices = [
            re.findall(r"\w+", text.lower()) for text in sentences
        ], set()
        for start in range(len(sentence_words)):
            for end in range(start + 1, len(sentence_words) + 1):
                span = tuple(
                    word for words in sentence_words[start:end] for word in words
                )
                meets_minimums = (
                    end - start >= min_length.sentences
                    and len(span) >= min_length.words
                )
                if meets_minimums or len(span) >= min_length.ample_words:
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        result.append(
            (
                doc_id,
                "".join(
                    text for i, text in enumerate(sentences) if i not in removed_indices
                ),
            )
        )
    return result


@pytest.mark.parametrize("length", [MinRunLength(), MinRunLength(2, 1, 1000)])
def test_matches_brute_force(spark, length):
    rng = random.Random(1)
    sentence_pool = [
        random_sentence(rng, num_words)
        for num_words in (1, 1, 2, 3, 6, 8, 9, 12, 19, 25, 45)
    ]
    samples = [rng.choices(sentence_pool, k=rng.randrange(14)) for _ in range(150)]
    rows = [
        (doc_id, [text + rng.choice(" \n") for text in sample])
        for doc_id, sample in enumerate(samples)
    ]
    docs = create_documents_df(
        spark, [(doc_id, "".join(sentences)) for doc_id, sentences in rows]
    )
    result = collect_sorted_rows(
        remove_repeated_sentences(docs, length), "doc_id", "text"
    )
    assert result == brute_force_dedup(rows, length)


def test_deduplication_ignores_case_and_punctuation(spark):
    rows = [
        (1, "One two. Three 3.5 four! 五六。End."),
        (2, '😀 New. "ONE, two."\n(Three 3.5 four?) 五六。Own.'),
    ]
    result = remove_repeated_sentences(
        create_documents_df(spark, rows), MinRunLength(3, 1, 100)
    )
    assert collect_sorted_rows(result, "text", "removed") == [
        (rows[0][1], []),
        ("😀 New. Own.", [(7, 40)]),
    ]


def test_detects_sentence_boundaries_with_trailing_markup(spark):
    rows = [
        (1, "One two. Three four? Five six."),
        (2, """**New.** _One two._ ("Three four?") **Five six.**** Own."""),
        (3, "One two.**Three four?**Five six.**More."),
    ]
    result = remove_repeated_sentences(
        create_documents_df(spark, rows), MinRunLength(3, 1, 100)
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        rows[0],
        (2, "**New.** Own."),
        rows[2],
    ]


def test_handles_edge_case_rows_and_passage_shared_by_most_documents(spark):
    rng = random.Random(2)
    passage = prose(rng)
    edge_case_rows = make_edge_case_rows(rng)
    unique_parts = {
        doc_id: (prose(rng, 2) + " ", prose(rng, 2)) for doc_id in [*range(300), None]
    }
    rows = [
        (doc_id, f"{prefix}{passage} {suffix}")
        for doc_id, (prefix, suffix) in unique_parts.items()
    ]
    expected = [
        rows[0],
        *[
            (doc_id, "".join(unique_parts[doc_id]))
            for doc_id in unique_parts
            if doc_id != 0
        ],
        *edge_case_rows,
    ]
    docs = create_documents_df(spark, [*rows, *edge_case_rows, (500, passage)])
    result = drop_repeated_sentences(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text", "removed") == sort_rows(
        (*r, "extra") for r in expected
    )


def test_handles_empty_table(spark):
    assert remove_repeated_sentences(create_documents_df(spark, [])).collect() == []


def test_query_empties_later_duplicates_and_leaves_most_documents_unchanged(
    spark, city_dir
):
    result = {
        doc_id: text
        for doc_id, _, _, text in collect_sorted_rows(
            queries.repeated_sentences(spark, city_dir)
        )
    }
    rows = sorted(read_stored_rows(city_dir, "documents", "doc_id", "text"))
    seen = set()
    for doc_id, text in rows:
        assert result[doc_id] == "" or text not in seen or len(text.split()) < 80
        seen.add(text)
    assert sum(result[doc_id] == text for doc_id, text in rows) > 0.75 * len(rows)
