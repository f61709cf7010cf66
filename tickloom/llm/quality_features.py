"""A logistic regression classifier over language-independent text features."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm import arrays

REPEAT_NGRAM_SIZES = (1, 2, 3, 8)

_BYTE_GROUPS = [
    *(group.encode() for group in (string.ascii_uppercase, string.digits, " ", "\n")),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    *(char.encode() for char in string.punctuation),
]
_BYTE_GROUP_MEMBERSHIP = np.array(
    [[byte in group for group in _BYTE_GROUPS] for byte in range(256)], float
)


def features(texts: pa.Array) -> np.ndarray:
    """Extract length, word length, character distribution and repetition features for each text."""
    words = arrays.Words(texts)
    hashes = words.hashes()
    text_ids = arrays.row_indices(words.offsets)
    n_words = np.maximum(words.counts, 1)
    bounds = pairwise(words.text_offsets.tolist())
    histograms = np.array(
        [np.bincount(words.data[a:b], minlength=256) for a, b in bounds]
    )
    byte_fractions = (
        histograms
        @ _BYTE_GROUP_MEMBERSHIP
        / np.maximum(np.diff(words.text_offsets), 1)[:, None]
    )
    adjacent_repeats = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    return np.column_stack(
        [
            np.log(n_words) / 10,
            np.log1p(
                np.bincount(text_ids, words.ends - words.starts, len(texts)) / n_words
            )
            / 3,
            np.sqrt(byte_fractions),
            np.bincount(adjacent_repeats, minlength=len(texts)) / n_words,
            *(
                _count_repeated_ngrams(words, hashes, n) / n_words
                for n in REPEAT_NGRAM_SIZES
            ),
        ]
    )


def _count_repeated_ngrams(
    words: arrays.Words, hashes: np.ndarray, n: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one."""
    counts = np.maximum(words.counts - n + 1, 0)
    ngram_hashes = arrays.rolling_hashes(
        hashes, arrays.concat_ranges(words.offsets[:-1], counts), n
    )
    _, distinct_offsets = arrays.distinct_per_row(
        ngram_hashes, arrays.lengths_to_offsets(counts)
    )
    return counts - np.diff(distinct_offsets)


@dataclass(frozen=True)
class TextClassifier:
    """Linear model that maps text features to a log likelihood ratio of good to bad quality."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    @classmethod
    def fit(
        cls, feature_matrix: np.ndarray, labels: np.ndarray, penalty: float = 0.02
    ) -> "TextClassifier":
        """Fit ridge logistic regression by Newton's method on the output of :func:`features`."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        design = np.column_stack([feature_matrix, np.ones(len(feature_matrix))])
        ridge = penalty * np.eye(design.shape[1])

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights + prior
            log_loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            return log_loss + weights @ ridge @ weights / 2

        weights = np.zeros(design.shape[1])
        for _ in range(50):
            probs = 0.5 + 0.5 * np.tanh((design @ weights + prior) / 2)
            hessian = design.T * (probs * (1 - probs)) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + ridge @ weights
            )
            if np.abs(step).max() < 1e-5:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        return cls(weights[:-1], float(weights[-1]), prior)

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return the log likelihood ratio of good to bad quality for each text."""
        return pa.array(features(texts) @ self.weights + self.intercept)
