"""A document quality filter trained on pairwise preferences with the Bradley-Terry model.

Each text has a latent *strength*, and the probability that one text is preferred to another is the
logistic function of their strength difference. Strength is linear in the text's features, so
training is logistic regression on feature differences. Pairwise differences give no absolute
decision boundary, so the threshold is a quantile of the strengths across the corpus.
"""

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, explode, floor, xxhash64

from wayfold.llm.batches import (
    chunk_by_size,
    to_list_array,
    map_texts,
    parent_indices,
    run_start_mask,
)
from wayfold.llm.documents import collect_labelled_sample
from wayfold.llm.words import TokenizedTexts, ngram_hashes

ACCEPTANCE_THRESHOLD = 0.7

_CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "line",
    "stop",
    "shout",
    "comma",
    "symbol",
)
_NUM_TEXT_STATS = len(_CHARACTER_KINDS) + 9
_KNOT_QUANTILES = (0, 0.01, 0.04, 0.15, 0.5, 0.85, 0.96, 0.99, 1)
_NUM_PREFERENCE_PAIRS = 50_000
_QUANTILE_STEPS = 2000
_BINS_PER_UNIT = 100


@dataclass(frozen=True)
class QualityRanker:
    """A ranker that models strength as a sum of piecewise linear functions of text statistics."""

    knots: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        return map_texts(
            lambda texts: pa.array(self.rate(compute_text_stats(texts))), "double", text
        )

    def rate(self, stats: np.ndarray) -> np.ndarray:
        return (_piecewise_linear_features(stats, self.knots) * self.weights).sum(
            axis=1
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_examples: int = 30_000,
) -> tuple[QualityRanker, float]:
    """Fit a ranker on `labels` (`doc_id`, `label`; 1 is good) and select a threshold for `docs`.

    Every positive example is treated as preferred to every negative one; at most `max_examples`
    labelled documents are used. The threshold rejects the lowest-scoring `reject_fraction` of all
    documents, which defaults to the fraction that misclassifies the fewest labelled documents.
    If either class is missing there are no preference pairs, so all documents tie and are accepted.
    """
    sample = collect_labelled_sample(
        docs, labels, _text_stats_column("text"), max_examples
    )
    stats = _to_stats_matrix(sample["features"])
    is_positive = sample["label"].to_numpy() == 1
    ranker = fit_pairs(stats, *_sample_preference_pairs(is_positive))
    if reject_fraction is not None:
        (threshold,) = strength_quantiles(docs, ranker, [reject_fraction])
    else:
        quantiles = strength_quantiles(
            docs, ranker, np.linspace(0, 1, _QUANTILE_STEPS + 1)
        )
        threshold = _find_best_threshold(quantiles, ranker.rate(stats), is_positive)
    return ranker, float(threshold)


def fit_preferences(pairs: DataFrame, max_pairs: int = 50_000) -> QualityRanker:
    """Fit a ranker on at most `max_pairs` preference pairs of `better` and `worse` texts."""
    sample = pairs.orderBy(xxhash64("better", "worse")).limit(max_pairs)
    texts = sample.select(explode(array("better", "worse")).alias("text"))
    stats = _to_stats_matrix(texts.select(_text_stats_column("text")).toArrow()[0])
    return fit_pairs(stats, *np.arange(len(stats)).reshape(-1, 2).T)


def strength_quantiles(
    docs: DataFrame, ranker: QualityRanker, fractions: list[float]
) -> np.ndarray:
    """For each fraction, return the highest threshold rejecting at most that fraction of `docs`.

    Uses a histogram of all documents with a bin width of 0.01. Features lie in [0, 1], so the
    weights bound the number of bins. A threshold never splits the documents within a bin.
    """
    bin_counts = docs.groupBy(
        floor(ranker.strength("text") * _BINS_PER_UNIT).alias("bin")
    ).count()
    histogram = bin_counts.toArrow().sort_by("bin")
    if not len(histogram):
        return np.zeros(len(fractions))
    bins = histogram["bin"].to_numpy()
    counts = histogram["count"].to_numpy()
    thresholds = np.append(bins[0] - 1, (bins[:-1] + 1 + bins[1:]) / 2) / _BINS_PER_UNIT
    fraction_below = (np.cumsum(counts) - counts) / counts.sum()
    return thresholds[np.searchsorted(fraction_below, fractions, side="right") - 1]


def score_quality(
    docs: DataFrame, ranker: QualityRanker, threshold: float
) -> DataFrame:
    """Add a `score` between 0 and 1, and an `accepted` flag for scores of at least 0.7.

    The score increases with strength and equals 0.7 at `threshold`. It depends only on the full
    text: null is treated as empty, and identical texts and duplicate rows get the same score.
    """
    scored = docs.withColumn("score", _quality_score(ranker, threshold))
    return scored.withColumn("accepted", col("score") >= ACCEPTANCE_THRESHOLD)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `fit_quality` and return the rows that `score_quality` would accept, unchanged."""
    return docs.filter(
        _quality_score(*fit_quality(docs, labels)) >= ACCEPTANCE_THRESHOLD
    )


def _quality_score(ranker: QualityRanker, threshold: float) -> Column:
    odds_against = (1 - ACCEPTANCE_THRESHOLD) / ACCEPTANCE_THRESHOLD
    return 1 / (1 + odds_against * exp(float(threshold) - ranker.strength("text")))


def fit_pairs(
    stats: np.ndarray,
    better_idx: np.ndarray,
    worse_idx: np.ndarray,
    reg_param: float = 0.2,
) -> QualityRanker:
    """Minimise the pairwise logistic loss over rows of `stats` using Newton's method.

    `reg_param` is the weight of the ridge (L2) penalty, expressed as a number of documents.
    """
    train_stats = stats if len(stats) else np.zeros((1, _NUM_TEXT_STATS))
    knots = np.quantile(train_stats, _KNOT_QUANTILES, axis=0).T
    features = _piecewise_linear_features(stats, knots)
    weights = np.zeros(features.shape[1])
    ridge = reg_param * max(1, len(better_idx)) / len(train_stats)
    for _ in range(50):
        gradient = ridge * weights
        hessian = ridge * np.eye(len(weights))
        for chunk in chunk_by_size(np.ones(len(better_idx), int), 4096):
            differences = features[better_idx[chunk]] - features[worse_idx[chunk]]
            misrank_prob = (1 - np.tanh(differences @ weights / 2)) / 2
            gradient -= misrank_prob @ differences
            scaled = differences * np.sqrt(misrank_prob * (1 - misrank_prob))[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return QualityRanker(knots, weights)


def compute_text_stats(texts: list[str]) -> np.ndarray:
    """Compute language-agnostic character, word and repetition statistics, one row per text."""
    words = TokenizedTexts(texts)
    num_texts = len(texts)
    num_classes = len(_CHARACTER_KINDS)
    char_classes = words.classify(
        lambda char: _CHARACTER_KINDS.index(_classify_character(char)), np.uint8
    )
    char_counts = np.bincount(
        parent_indices(words.origins) * num_classes + char_classes[1:],
        minlength=num_texts * num_classes,
    )
    word_counts = np.diff(words.edges)
    word_lengths = words.ends - words.starts

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner, values, num_texts) / np.maximum(word_counts, 1)

    def compute_repetition_ratios(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's duplicate ratios for all n-grams and for its most frequent n-gram."""
        hashes = ngram_hashes(words.hashes, n)
        text_idx = words.owner[: len(hashes)]
        keys = text_idx << 40 | (hashes >> 24).astype(np.int64)
        keys, counts = np.unique(
            keys[text_idx == words.owner[n - 1 :]], return_counts=True
        )
        max_repeats = np.zeros(num_texts, int)
        np.maximum.at(max_repeats, keys >> 40, counts - 1)
        return np.array(
            [np.bincount(keys >> 40, counts - 1, num_texts), max_repeats]
        ) / (word_counts + 1)

    ratios = np.column_stack(
        [
            char_counts.reshape(num_texts, num_classes)
            / np.diff(words.origins)[:, None],
            average_over_words(word_lengths <= 3),
            average_over_words(word_lengths > 15),
            average_over_words(~run_start_mask(words.hashes, words.owner)),
            *compute_repetition_ratios(1),
            compute_repetition_ratios(4)[0],
        ]
    )
    has_terminal_punct = char_classes[words.origins[1:] - 2] == _CHARACTER_KINDS.index(
        "stop"
    )
    return np.column_stack(
        [
            np.sqrt(ratios),
            *np.log1p([average_over_words(word_lengths), word_counts]),
            has_terminal_punct,
        ]
    )


def _classify_character(char: str) -> str:
    for char_class, members in (
        ("line", "\n"),
        ("stop", ".?。।"),
        ("shout", "!"),
        ("comma", ",;，、"),
    ):
        if char in members:
            return char_class
    if unicodedata.category(char)[0] in "LM":
        return "upper" if char.isupper() else "lower"
    return "digit" if char.isdigit() else "space" if char.isspace() else "symbol"


def _text_stats_column(text_col: str) -> Column:
    def compute_batch_stats(texts: list[str]) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * _NUM_TEXT_STATS,
            compute_text_stats(texts).ravel(),
        )

    return map_texts(compute_batch_stats, "array<double>", text_col)


def _to_stats_matrix(stats_lists: pa.ChunkedArray) -> np.ndarray:
    return (
        stats_lists.combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TEXT_STATS)
    )


def _piecewise_linear_features(stats: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as its relative position in each knot interval, clipped to [0, 1]."""
    widths = np.diff(knots)
    scaled = (stats[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, math.inf
    )
    return scaled.clip(0, 1).reshape(len(stats), widths.size)


def _sample_preference_pairs(is_positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample random (positive, negative) index pairs, using each class's examples evenly."""
    class_indices = (np.flatnonzero(is_positive), np.flatnonzero(~is_positive))
    rng = np.random.default_rng(0)
    num_pairs = min(
        max(_NUM_PREFERENCE_PAIRS, len(is_positive)),
        len(class_indices[0]) * len(class_indices[1]),
    )
    return tuple(
        rng.permutation(np.resize(indices, num_pairs)) for indices in class_indices
    )


def _find_best_threshold(
    thresholds: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> float:
    """Return the threshold with the fewest misclassifications; ties go to the most central one."""
    false_negatives, true_negatives = (
        np.searchsorted(np.sort(strengths[mask]), thresholds)
        for mask in (is_positive, ~is_positive)
    )
    errors = false_negatives - true_negatives
    best = thresholds[errors == errors.min()]
    return best[np.abs(best - (best[0] + best[-1]) / 2).argmin()]
