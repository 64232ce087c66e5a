"""Sparse logistic regression on the word unigrams and bigrams of a paragraph.

A paragraph may declare several licences, so each family has its own one-vs-rest classifier. An
additional classifier predicts the unknown class: the paragraph declares none of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import islice, product

import numpy as np

from kinrisk.llm.licenses.examples import generate_synthetic_notices
from kinrisk.llm.licenses.words import STOP_WORDS, ngrams, tokenize

UNKNOWN = "unknown"
HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LicenseModel:
    """Linear model of calibrated per-class log odds: ``bias`` plus each present n-gram's ``weights``.

    The unknown class comes first.
    """

    classes: tuple[str, ...]
    bias: list[float]
    weights: dict[str, list[float]]

    @property
    def cue_words(self) -> list[str]:
        """The non-stop words of all n-grams that have a positive weight for any family."""
        grams = (gram for gram, weights in self.weights.items() if max(weights[1:]) > 0)
        return sorted({word for gram in grams for word in gram.split()} - STOP_WORDS)


def train_license_model(
    examples: Iterable[tuple[str, Collection[str]]] | None = None,
    max_examples: int = 10_000,
    l1_penalty: float = 2e-5,
) -> LicenseModel:
    """Train on at most ``max_examples`` (paragraph, families) pairs; families may be empty.

    Every fifth example is held out to calibrate the probabilities, with one temperature and shift
    for the unknown class and one for the families. Synthetic notices are used by default.

    Args:
        examples: Labelled paragraphs, in random order.
        max_examples: Maximum sample size, since training runs on a single machine.
        l1_penalty: L1 regularization strength, which prunes uninformative n-grams from the model.
    """
    sample = list(
        islice(
            generate_synthetic_notices() if examples is None else examples, max_examples
        )
    )
    families = sorted({family for _, label_set in sample for family in label_set})
    sample_grams = [ngrams(tokenize(text or "")) for text, _ in sample]
    counts = Counter(gram for grams in sample_grams for gram in grams)
    count_threshold = max(3, len(sample) // 1000)
    vocabulary = (
        g
        for g, n in counts.items()
        if n > count_threshold and not STOP_WORDS >= set(g.split())
    )
    feature_index = {gram: i for i, gram in enumerate(vocabulary, start=1)}
    features = np.zeros((len(sample), len(feature_index) + 1), np.float32)
    for row, grams in enumerate(sample_grams):
        features[
            row, [0, *(feature_index[gram] for gram in grams if gram in feature_index)]
        ] = 1
    labels = np.float32(
        [
            [not label_set, *(name in label_set for name in families)]
            for _, label_set in sample
        ]
    )

    holdout_mask = np.arange(len(sample)) % HOLDOUT_INTERVAL == 0
    weights = _fit(features[~holdout_mask], labels[~holdout_mask], l1_penalty).astype(
        float
    )
    scores = features[holdout_mask] @ weights
    for classes in slice(0, 1), slice(1, None):
        scale, shift = _calibrate(scores[:, classes], labels[holdout_mask, classes])
        weights[:, classes] *= scale
        weights[0, classes] += shift
    weight_rows = weights.round(3).tolist()
    nonzero_weights = {
        gram: weight_rows[i] for gram, i in feature_index.items() if any(weight_rows[i])
    }
    return LicenseModel((UNKNOWN, *families), weight_rows[0], nonzero_weights)


def _fit(features: np.ndarray, targets: np.ndarray, l1_penalty: float) -> np.ndarray:
    """Fit weights with mini-batch proximal AdaGrad. Row 0 is the bias, which is not penalized."""
    epochs, batch_size, learning_rate = 25, 250, 1.0
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    prior = (targets.sum(axis=0) + 1) / (len(targets) + 2)
    weights[0], squared_grad_sum = np.log(prior / (1 - prior)), np.full_like(
        weights, 1e-5
    )
    for _, start in product(range(epochs), range(0, len(targets), batch_size)):
        x_batch = features[start : start + batch_size]
        y_batch = targets[start : start + batch_size]
        gradients = (
            x_batch.T
            @ ((1 + np.tanh(x_batch @ weights / 2)) / 2 - y_batch)
            / batch_size
        )
        squared_grad_sum += gradients**2
        step_sizes = learning_rate / np.sqrt(squared_grad_sum)
        weights -= step_sizes * gradients
        weights[1:] -= weights[1:].clip(
            -l1_penalty * step_sizes[1:], l1_penalty * step_sizes[1:]
        )
    return weights


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the score scale and shift that minimize log loss."""

    def log_loss(params: tuple[float, float]) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * (params[0] * scores + params[1])
        ).mean()

    return min(product(np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 17)), key=log_loss)
