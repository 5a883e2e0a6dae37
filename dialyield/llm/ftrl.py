"""Text feature hashing and FTRL-proximal logistic regression. Runs on executors."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialyield.llm.text_arrays import (
    HashIndex,
    combine_hashes,
    split_alphanumeric_words,
    run_starts,
    sort_and_deduplicate_runs,
    span_hashes,
)

# Additive smoothing: every count gets one pseudo-example, of which this fraction is positive.
_PRIOR = 0.1


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings for lower-cased text. Features are binary, with 32-bit hashes."""

    # Word offsets from the start of each n-gram: unigrams, bigrams and one-word skip-grams.
    grams: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    stem_bytes: int = (
        4  # word prefixes of this length are features too, so inflections share weight
    )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature hashes, possibly with duplicates, and per-text offsets."""
        words = split_alphanumeric_words(pc.utf8_lower(texts))
        hashes = words.hashes()
        remaining = words.words_left()
        stem_ends = np.minimum(words.ends, words.starts + self.stem_bytes)
        features = np.empty((len(hashes), len(self.grams) + 1), np.uint32)
        features[:, 0] = stems = combine_hashes(
            0, span_hashes(words.data, words.starts, stem_ends)
        )
        for ngram_type, offsets in enumerate(self.grams, 1):
            ngrams = combine_hashes(
                ngram_type, *(np.roll(hashes, -offset) for offset in offsets)
            )
            features[:, ngram_type] = np.where(remaining > offsets[-1], ngrams, stems)
        return features.ravel(), words.bounds * features.shape[1]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal learner (McMahan et al., 2013) with the standard hyperparameters."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 4
    min_documents: int = 2  # features with a lower document frequency are dropped

    def fit(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit the model; return the features with nonzero weight, their weights and the intercept.

        Each batch holds feature hashes, per-text offsets and labels.

        Features are scaled by their absolute log-count ratio between the classes (Wang and Manning,
        2012), so one discriminative word is not outweighed by thousands of others in a long text.
        """
        examples, labels = [], []
        for features, offsets, batch_labels in batches:
            features, offsets = sort_and_deduplicate_runs(features, offsets)
            examples += np.split(features, offsets[1:-1])
            labels.append(batch_labels)
        labels = np.concatenate(labels)
        sizes = np.array([len(row) for row in examples])
        vocab = self._admitted(np.concatenate(examples))
        index, (counts, positive_counts) = HashIndex(vocab), np.zeros((2, len(vocab)))
        for row, label in enumerate(labels):
            _, active = index.find(examples[row])
            counts[active] += 1
            positive_counts[active] += label
            examples[row] = active.astype(np.int32)
        log_ratios = log_odds(positive_counts, counts) - log_odds(
            sizes @ labels, sizes.sum()
        )
        feature_values = (np.abs(log_ratios) / 4).astype(np.float32)

        z, n = np.zeros((2, len(vocab)), np.float32)
        intercept = float(log_odds(labels.sum(), len(labels)))
        intercept_n = 0.0
        for epoch in range(self.epochs):
            for row in np.random.default_rng(epoch).permutation(len(labels)):
                active = examples[row].astype(np.intp)
                x = feature_values[active]
                old_z = z[active]
                old_n = n[active]
                weights = self._weights(old_z, old_n)
                error = float(sigmoid(intercept + weights @ x) - labels[row])
                n[active] = new_n = old_n + np.square(error * x)
                z[active] = (
                    old_z
                    + error * x
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
                intercept_n += error * error
                intercept -= self.alpha * error / (self.beta + math.sqrt(intercept_n))
        weights = self._weights(z, n) * feature_values
        return vocab[weights != 0], weights[weights != 0], intercept

    def _admitted(self, features: np.ndarray) -> np.ndarray:
        features.sort()
        shifted = features[self.min_documents - 1 :]
        frequent = shifted[shifted == features[: len(shifted)]]
        return frequent[run_starts(frequent)]

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights: zero until ``|z|`` exceeds ``l1``; learning rates decay with ``n``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def log_odds(positive_count, total_count):
    """Compute smoothed log odds from counts."""
    return np.log(
        (positive_count + _PRIOR) / (total_count - positive_count + 1 - _PRIOR)
    )


def sigmoid(logits):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
