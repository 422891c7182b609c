"""A toxicity classifier: a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a latent vector. A text's log-odds are the sum of its term weights
and the pairwise dot products of their vectors. These interactions let the model learn that an
insult is toxic when a group is mentioned and harmless otherwise, which a linear model cannot do.
The terms of a text are its distinct words and word stems, regardless of position. A frequently
repeated term adds a second feature, so that heavy use can weigh more than a passing mention.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayfold.llm.batches import chunk_by_size, to_list_array, map_texts, run_start_mask
from wayfold.llm.documents import collect_labelled_sample
from wayfold.llm.words import TokenizedTexts, mix64

TOXICITY_THRESHOLD = 0.5

_HASH_BITS = 22
_BUCKET_MASK = (1 << _HASH_BITS) - 1
_STEM_LENGTH = 4

# A word or stem is frequent in a text if it repeats and occurs at least once per this many words.
_LENGTH_SCALE_WORDS = 200

_BATCH_ROWS = 256
_TRAINING_STEPS = 1000
_LEARNING_RATE = 1.0

# Lasso penalties on a term's weight and vector norm, before division by the number of documents.
_WEIGHT_PRIOR = 0.02
_VECTOR_PRIOR = 3.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters for the hash buckets in `terms`; all other buckets are ignored."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, term_lists: pa.ListArray) -> np.ndarray:
        row_indices, term_indices = _find_occurrences(term_lists, self.terms)

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, values[term_indices], len(term_lists))

        adjusted_weights = self.weights - (self.vectors**2).sum(axis=1) / 2
        interactions = sum(sum_by_row(factor) ** 2 for factor in self.vectors.T) / 2
        return _logistic(self.bias + sum_by_row(adjusted_weights) + interactions)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2048,
    factors: int = 8,
) -> FactorizationMachine:
    """Train on at most `max_examples` documents with `labels` (`doc_id`, `label`; 1 is toxic).

    At most `max_terms` hash buckets are used as features. With `factors` set to 0 the model is
    linear. If there are no toxic examples, it classifies every text as non-toxic.
    """
    terms = map_texts(hashed_terms, "array<int>", "text")
    sample = collect_labelled_sample(docs, labels, terms, max_examples)
    is_toxic = sample["label"].to_numpy() == 1
    return fit_terms(sample["features"].combine_chunks(), is_toxic, max_terms, factors)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `toxic`, true if `score` >= 0.5.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty
    text has no terms and is scored from the bias alone.
    """
    score = map_texts(
        lambda texts: pa.array(model.probabilities(hashed_terms(texts))),
        "double",
        "text",
    )
    return docs.withColumn("score", score).withColumn(
        "toxic", col("score") >= TOXICITY_THRESHOLD
    )


def hashed_terms(texts: list[str]) -> pa.ListArray:
    """Return the distinct hash buckets of each text's terms, in ascending order."""
    words = TokenizedTexts(texts)
    stems = ~words.prefix_hashes(np.minimum(words.ends, words.starts + _STEM_LENGTH))
    keys, counts = np.unique(
        _keys(words.owner, np.stack([words.hashes, stems])), return_counts=True
    )
    text_lengths = np.diff(words.edges)[keys >> _HASH_BITS]
    frequent_keys = keys[(counts > 1) & (counts * _LENGTH_SCALE_WORDS >= text_lengths)]
    repetition_keys = _keys(
        frequent_keys >> _HASH_BITS,
        mix64((frequent_keys & _BUCKET_MASK).view(np.uint64)),
    )
    keys = np.sort(np.concatenate([keys, repetition_keys]))
    keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _HASH_BITS)
    return to_list_array(offsets, (keys & _BUCKET_MASK).astype(np.int32))


def _keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack text indices and hash buckets into keys that sort by text, then by bucket."""
    return text_indices << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).astype(np.int64)


def fit_terms(
    term_lists: pa.ListArray, is_toxic: np.ndarray, max_terms: int, factors: int
) -> FactorizationMachine:
    """Minimise logistic loss with lasso penalties using mini-batch proximal AdaGrad."""
    if not is_toxic.any():
        return FactorizationMachine(
            np.zeros(0, int), -5.0, np.zeros(0), np.zeros((0, factors))
        )
    terms, penalty_scales = _select_terms(term_lists, is_toxic, max_terms)
    packed_features = _presence_bits(term_lists, terms)
    rng = np.random.default_rng(0)
    bias = np.log([is_toxic.sum() / ((~is_toxic).sum() + 1)], dtype=np.float32)
    weights = np.zeros(len(terms), np.float32)
    vectors = rng.normal(0, 0.01, (len(terms), factors)).astype(np.float32)
    optimizers = [
        _AdaGrad(bias[:, None], _LEARNING_RATE, 0),
        _AdaGrad(
            weights[:, None],
            _LEARNING_RATE,
            _WEIGHT_PRIOR * penalty_scales[:, None] / len(is_toxic),
        ),
        _AdaGrad(vectors, _LEARNING_RATE / 5, _VECTOR_PRIOR / len(is_toxic)),
    ]
    for _ in range(_TRAINING_STEPS):
        batch_indices = rng.choice(
            len(is_toxic), min(_BATCH_ROWS, len(is_toxic)), replace=False
        )
        batch = np.unpackbits(
            packed_features[batch_indices], axis=1, count=len(terms)
        ).astype(np.float32)
        factor_sums = batch @ vectors
        adjusted_weights = weights - (vectors**2).sum(axis=1) / 2
        log_odds = bias + batch @ adjusted_weights + (factor_sums**2).sum(axis=1) / 2
        errors = (_logistic(log_odds) - is_toxic[batch_indices]) / len(batch_indices)
        weight_grad = (errors @ batch)[:, None]
        vector_grad = batch.T @ (errors[:, None] * factor_sums) - weight_grad * vectors
        gradients = (errors.sum().reshape(1, 1), weight_grad, vector_grad)
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.step(gradient)
    return FactorizationMachine(
        terms, float(bias[0]), weights.astype(float), vectors.astype(float)
    )


class _AdaGrad:
    """Proximal AdaGrad: updates `values` in place and shrinks each row's L2 norm towards zero."""

    def __init__(
        self, values: np.ndarray, learning_rate: float, penalty: float | np.ndarray
    ):
        self.values = values
        self.rate = learning_rate
        self.penalty = penalty
        self.squares = np.full((len(values), 1), 1e-6)

    def step(self, gradient: np.ndarray) -> None:
        self.squares += (gradient**2).sum(axis=1, keepdims=True)
        step_sizes = self.rate / np.sqrt(self.squares)
        self.values -= step_sizes * gradient
        norms = np.linalg.norm(self.values, axis=1, keepdims=True) + 1e-12
        self.values *= np.maximum(0, 1 - step_sizes * self.penalty / norms)


def _select_terms(
    term_lists: pa.ListArray, is_toxic: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets selected as features and a weight penalty multiplier for each.

    Most are selected by association with toxic texts; a stronger association lowers the penalty.
    An eighth are selected by document frequency, because a term may matter only in interactions.
    """
    doc_counts, toxic_doc_counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for rows in chunk_by_size(term_lists.value_lengths().to_numpy(), 1 << 20):
        chunk = term_lists[rows]
        for counts, lists in (
            (doc_counts, chunk),
            (toxic_doc_counts, chunk.filter(is_toxic[rows])),
        ):
            np.add.at(counts, lists.flatten().to_numpy(), np.int32(1))
    candidates = np.flatnonzero(doc_counts > 1)
    doc_freq = doc_counts[candidates]
    toxic_freq = toxic_doc_counts[candidates]
    base_rate = is_toxic.sum() / (len(is_toxic) + 1)
    llr = (toxic_freq > doc_freq * base_rate) * sum(
        count * np.log(np.maximum(count, 1) / (doc_freq * class_prior))
        for count, class_prior in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    most_frequent = np.argsort(-doc_freq, kind="stable")[: max_terms // 8]
    most_predictive = np.argsort(-llr, kind="stable")[: max_terms - len(most_frequent)]
    selected = np.union1d(most_frequent, most_predictive)
    # With this many terms, one reaches a log-likelihood ratio of about `chance_llr` by chance.
    chance_llr = np.log(len(candidates) + 1)
    return candidates[selected], 1 + 100 * _logistic(chance_llr - llr[selected])


def _presence_bits(term_lists: pa.ListArray, terms: np.ndarray) -> np.ndarray:
    """Return a bit-packed matrix with one row per text, marking which of `terms` it contains."""
    packed = []
    for start in range(0, len(term_lists), _BATCH_ROWS):
        batch = term_lists[start : start + _BATCH_ROWS]
        present = np.zeros((len(batch), len(terms)), bool)
        present[_find_occurrences(batch, terms)] = True
        packed.append(np.packbits(present, axis=1))
    return np.concatenate(packed)


def _find_occurrences(
    term_lists: pa.ListArray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of each occurrence of `terms`, which must be sorted."""
    buckets = term_lists.flatten().to_numpy()
    match_indices = np.flatnonzero(np.isin(buckets, terms, kind="table"))
    row_ends = np.cumsum(term_lists.value_lengths().to_numpy())
    return np.searchsorted(row_ends, match_indices, side="right"), np.searchsorted(
        terms, buckets[match_indices]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
