import random

import numpy as np

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)
from tests.support import collect_sorted_rows
from wayfold.llm import queries, toxicity

LABELS_SCHEMA = "doc_id bigint, label int"

# Fictional insults and group names.
INSULTS = ("grumkin", "snarfle")
GROUPS = ("zorblings", "quaxians")


def test_recall_and_precision_on_held_out_documents(spark, city_dir):
    data_dir = city_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    result = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    assert len(result) == 10_000
    assert all(
        0 <= score <= 1 and toxic == (score >= 0.5) for *_, score, toxic in result
    )
    y_true, y_pred = np.array(
        [
            (labels[doc_id], toxic)
            for doc_id, held_out, _, toxic in result
            if held_out and doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_true[y_pred == 1].mean() > 0.95


def test_pairwise_interactions_outperform_linear_model():
    """Each insult is toxic only when it co-occurs with one specific group."""
    rng = random.Random(1)
    insult_ids, group_ids = np.random.default_rng(1).integers(2, size=(2, 1600))
    texts = [
        f"{INSULTS[i]} {prose(rng, 1)} {GROUPS[g]}"
        for i, g in zip(insult_ids, group_ids)
    ]
    terms = toxicity.hashed_terms(texts)
    labels = insult_ids == group_ids

    def evaluate_accuracy(factors):
        model = toxicity.fit_terms(
            terms[:1200], labels[:1200], max_terms=128, factors=factors
        )
        return np.mean((model.probabilities(terms[1200:]) >= 0.5) == labels[1200:])

    assert evaluate_accuracy(factors=8) > 0.97
    assert evaluate_accuracy(factors=0) < 0.8


def test_distinguishes_frequent_insults_from_occasional_mentions():
    rng = random.Random(4)
    labels = np.arange(600) % 3 == 0
    texts = [f"{prose(rng, 3)} {'Grumkin! ' * (3 if toxic else 1)}" for toxic in labels]
    terms = toxicity.hashed_terms([*texts, f"Grumkin. {prose(rng, 500)} Grumkin."])
    model = toxicity.fit_terms(terms[:400], labels[:400], max_terms=128, factors=8)
    assert (model.probabilities(terms[400:]) >= 0.5).tolist() == [*labels[400:], False]


def test_score_matches_explicit_pairwise_sum():
    terms = toxicity.hashed_terms(["one two three", ""])
    buckets = terms[0].values.to_numpy()
    rng = np.random.default_rng(2)
    weights = rng.normal(size=len(buckets))
    vectors = rng.normal(size=(len(buckets), 3)) / 3
    log_odds = np.array(
        [0.5 + weights.sum() + np.triu(vectors @ vectors.T, 1).sum(), 0.5]
    )
    model = toxicity.FactorizationMachine(buckets, 0.5, weights, vectors)
    assert np.allclose(model.probabilities(terms), 1 / (1 + np.exp(-log_odds)))


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, prose(rng, 2) + " Grumkin!" * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    rows += [*make_edge_case_rows(rng), (7000, prose(rng, 5000) + " grumkin")]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (4, 1),
        (None, 1),
        (9003, None),
    ]
    docs_df = create_documents_df(spark, rows)
    model = toxicity.fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    result = collect_sorted_rows(
        toxicity.score_toxicity(docs_df, model), "doc_id", "toxic", "label"
    )
    assert len(result) == len(rows) and {extra for *_, extra in result} == {"extra"}
    assert [doc_id for doc_id, toxic, _ in result if toxic] == [*range(0, 400, 4), 7000]


def test_empty_training_set_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(create_documents_df(spark, []), model).count() == 0
    assert (
        not toxicity.score_toxicity(create_documents_df(spark, [(1, "a")]), model)
        .first()
        .toxic
    )
