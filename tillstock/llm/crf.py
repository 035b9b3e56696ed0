"""A binary linear-chain conditional random field (CRF) for tagging spans of words.

A label sequence's score is the sum of the emission scores of its positive words, plus ``coupling``
for each adjacent positive pair. With two labels, that weight and the emission bias replace the
transition matrix.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillstock.llm.words import STRIDE, Words, mix64

PREFIX_BYTES = (11, 10, 9, 8, 7, 6, 5, 4, 3)

_EMISSION_LIMIT = 40.0


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of feature hashes per distinct word, and the row index of each occurrence.

    Features are ordered from specific to general: the full word, then progressively shorter
    prefixes, which generalise to other inflections. Only proper prefixes are used, so a stem can be
    flagged even if the standalone word with that spelling is not. Missing features are 0.
    """
    word_ids, word_hashes = pd.factorize(words.hashes())
    example_idx = np.empty(len(word_hashes), np.int64)
    example_idx[word_ids] = np.arange(len(word_ids))
    prefix_hashes = [
        mix64(words.leading(n_bytes, example_idx) + STRIDE)
        * (words.length[example_idx] > n_bytes)
        for n_bytes in PREFIX_BYTES
    ]
    return np.column_stack([word_hashes, *prefix_hashes]).view(np.int64), word_ids


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with per-feature weights, a bias, and a weight for adjacent positive labels."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls, words: Words, labels: np.ndarray, penalty: float = 0.2
    ) -> "SpanTagger":
        """Fit by maximum likelihood, with an L2 regularisation term scaled by ``penalty / 2``."""
        feature_table, word_ids = word_features(words)
        row_idx, _ = np.nonzero(feature_table)
        feature_idx, features = pd.factorize(feature_table[feature_table != 0])
        has_previous = _has_previous_word(words.bounds)
        observed_counts = np.bincount(word_ids[labels], minlength=len(feature_table))
        observed_pairs = np.count_nonzero(labels & np.roll(labels, 1) & has_previous)
        # The prior assumes zero feature weights and rare positive labels.
        prior = np.r_[
            np.zeros(len(features)),
            np.log((labels.sum() + 1) / (len(labels) + 1000)),
            0,
        ]

        def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
            bias, coupling = theta[-2:]
            emissions = (
                np.bincount(row_idx, theta[feature_idx], len(feature_table)) + bias
            )
            marginals, expected_pairs, log_z = forward_backward(
                emissions[word_ids], coupling, has_previous
            )
            residuals = (
                np.bincount(word_ids, marginals, len(feature_table)) - observed_counts
            )
            feature_gradient = np.bincount(
                feature_idx, residuals[row_idx], len(features)
            )
            gradient = np.r_[
                feature_gradient, residuals.sum(), expected_pairs - observed_pairs
            ]
            nll = (
                log_z
                - _clip_emissions(emissions) @ observed_counts
                - _clip_emissions(coupling) * observed_pairs
            )
            delta = theta - prior
            return nll + penalty / 2 * delta @ delta, gradient + penalty * delta

        theta = minimise(loss, prior)
        return cls(pd.Index(features), theta[:-2], theta[-2], theta[-1])

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of a positive label, given its full text."""
        feature_table, word_ids = word_features(words)
        feature_idx = self.features.get_indexer(feature_table.ravel()).reshape(
            feature_table.shape
        )
        emissions = np.r_[self.weights, 0.0][feature_idx].sum(axis=1) + self.bias
        return forward_backward(
            emissions[word_ids], self.coupling, _has_previous_word(words.bounds)
        )[0]


def _clip_emissions(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -_EMISSION_LIMIT, _EMISSION_LIMIT)


def _has_previous_word(bounds: np.ndarray) -> np.ndarray:
    has_previous = np.ones(bounds[-1] + 1, bool)
    has_previous[bounds] = False
    return has_previous[:-1]


def forward_backward(
    emissions: np.ndarray, coupling: float, has_previous: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the marginals, expected count of adjacent positive pairs, and log partition function.

    Sequences are concatenated; ``has_previous`` is false for the first word of each.
    """
    unary = np.exp(_clip_emissions(emissions))
    pairwise = np.exp(_clip_emissions(coupling))
    forward = unary * _propagate_messages(unary, pairwise, has_previous)
    odds = (
        forward
        * _propagate_messages(unary[::-1], pairwise, np.roll(has_previous, -1)[::-1])[
            ::-1
        ]
    )
    marginals = odds / (1 + odds)
    previous_odds = pairwise * np.roll(forward, 1) * has_previous
    return (
        marginals,
        marginals @ (previous_odds / (1 + previous_odds)),
        np.log1p(forward).sum(),
    )


def _propagate_messages(
    unary: np.ndarray, pairwise: float, has_previous: np.ndarray
) -> np.ndarray:
    """Compute the factor by which the preceding words in a sequence scale each word's odds.

    The recurrence is vectorised over all words, then reapplied to the successors of words whose
    message changed. This converges to the result of a sequential pass in a few iterations,
    regardless of sequence length.
    """
    messages = np.ones(len(unary))
    has_next = np.r_[has_previous[1:], False]
    senders = np.flatnonzero(has_next)
    while senders.size:
        odds = unary[senders] * messages[senders]
        new_messages = (1 + pairwise * odds) / (1 + odds)
        receivers = senders + 1
        changed = np.abs(new_messages - messages[receivers]) > 1e-9 * new_messages
        messages[receivers] = new_messages
        senders = receivers[changed & has_next[receivers]]
    return messages


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    theta: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a convex ``loss``, which returns its value and gradient, by backtracking L-BFGS."""
    value, gradient = loss(theta)
    history = []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        for _ in range(30):
            new_value, new_gradient = loss(theta + direction)
            if new_value < value + 1e-4 * gradient @ direction:
                break
            direction /= 2
        else:
            break
        history = [*history[-5:], (direction, new_gradient - gradient)]
        theta = theta + direction
        value = new_value
        gradient = new_gradient
    return theta
