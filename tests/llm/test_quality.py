import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)
from tests.support import collect_sorted_rows
from wayfold.llm import quality, queries

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(chance):
    """Generate low-quality text: all caps, a navigation menu or a repeated phrase."""
    text = prose(chance)
    words = text.split()
    variants = (
        text.upper().replace(" ", "!! "),
        " | ".join(words),
        " ".join(words[:4] * 9),
    )
    return chance.choice(variants)


def test_classifies_held_out_documents_accurately(spark, city_dir):
    labels = dict(read_stored_rows(city_dir, "labels", "doc_id", "quality"))
    result = collect_sorted_rows(queries.quality_scores(spark, city_dir))
    assert len(result) == 1000
    assert all(
        0 <= score <= 1 and accepted == (score >= 0.7) for *_, score, accepted in result
    )
    correct = [
        labels[doc_id] == accepted
        for doc_id, held_out, _, accepted in result
        if held_out and doc_id in labels
    ]
    assert len(correct) > 80 and np.mean(correct) > 0.96


def test_pairwise_fit_recovers_latent_scores():
    rng = np.random.default_rng(1)
    features = rng.random((400, 18))
    latent_scores = 6 * features[:, 0] - 8 * np.abs(features[:, 1] - 0.5)
    first, second = rng.integers(400, size=(2, 20_000))
    first_wins = rng.random(20_000) < 1 / (
        1 + np.exp(latent_scores[second] - latent_scores[first])
    )
    better = np.where(first_wins, first, second)
    worse = np.where(first_wins, second, first)
    strengths = quality.fit_pairs(features, better, worse).rate(features)
    assert np.corrcoef(strengths, latent_scores)[0, 1] > 0.98


def test_corpus_quantile_sets_threshold(spark):
    rng = random.Random(2)
    pairs = [(prose(rng), junk(rng)) for _ in range(60)] + [("Ba.", None)]
    ranker = quality.fit_preferences(
        create_df(spark, pairs, "better string, worse string")
    )
    docs = create_documents_df(
        spark,
        [(doc_id, (junk if doc_id < 25 else prose)(rng)) for doc_id in range(100)],
    )
    min_threshold, p25_threshold = quality.strength_quantiles(docs, ranker, [0, 0.25])
    result = collect_sorted_rows(
        quality.score_quality(docs, ranker, p25_threshold), "doc_id", "accepted"
    )
    assert result == [(doc_id, doc_id >= 25) for doc_id in range(100)]
    assert (
        quality.score_quality(docs, ranker, min_threshold).filter("accepted").count()
        == 100
    )


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark):
    rng = random.Random(3)
    rows = [(doc_id, (prose if doc_id % 3 else junk)(rng)) for doc_id in range(90)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (1, 1),
        (None, 0),
        (9003, None),
    ]
    docs = create_documents_df(spark, rows + make_edge_case_rows(rng))
    labels = create_df(spark, labels, LABELS_SCHEMA)
    scored_df = quality.score_quality(docs, *quality.fit_quality(docs, labels))
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(scores) == 101 and dict(scores)[9000] == dict(scores)[9001]
    assert len({score for doc_id, score in scores if doc_id == 9005}) == 1
    assert all(
        (dict(scores)[doc_id] >= 0.7) == (doc_id % 3 > 0) for doc_id in range(90)
    )

    filtered_df = quality.drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "Score") == [
        (doc_id, "extra") for doc_id, score in scores if score >= 0.7
    ]


@pytest.mark.parametrize("rows", [[], [(1, "Ba de."), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    filtered_df = quality.drop_low_quality(
        create_documents_df(spark, rows), create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == rows
