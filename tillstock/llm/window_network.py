"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one ``tanh`` layer. The output is an exact hierarchical softmax: one
softmax over classes and one within the token's class.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillstock.llm.ragged import offsets_from_sizes, segment_ids

_TOKEN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed as one flat vector, which is easy to average.

    The context is ``radius`` tokens on each side; the vocabulary has ``n_classes * class_size``.
    """

    radius: int = 2
    embedding: int = 12
    hidden: int = 16
    n_classes: int = 64
    class_size: int = 64

    def __post_init__(self):
        if self.n_tokens >= 1 << 16:
            raise ValueError("tokens must fit in 16 bits")

    @property
    def n_tokens(self) -> int:
        """The vocabulary size. Token IDs are below this value, which is also the padding ID."""
        return self.n_classes * self.class_size

    def _shapes(self) -> list[tuple[int, ...]]:
        """Return shapes: embeddings, hidden weights and bias, and both outputs (bias last)."""
        return [
            (self.n_tokens + 1, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden,),
            (self.n_classes, self.hidden + 1),
            (self.n_classes, self.class_size, self.hidden + 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        spans = pairwise(offsets_from_sizes([np.prod(shape) for shape in shapes]))
        return [
            weights[slice(*span)].reshape(shape)
            for span, shape in zip(spans, shapes, strict=True)
        ]

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return weights that predict the add-one smoothed unigram distribution of ``counts``."""
        weights = np.zeros(sum(map(np.prod, self._shapes())), np.float32)
        embeddings, w_hidden, _, w_class, w_member = self._layers(weights)
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        w_hidden[:] = rng.normal(0, len(w_hidden) ** -0.5, w_hidden.shape)
        smoothed = (counts + 1.0).reshape(self.n_classes, self.class_size)
        w_class[:, -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        w_member[:, :, -1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return weights

    def neighbours(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context window within its text, excluding the token itself."""
        positions = np.arange(len(tokens)) + self.radius * (segment_ids(offsets) + 1)
        padded = np.full(
            len(tokens) + self.radius * len(offsets), self.n_tokens, np.uint16
        )
        padded[positions] = tokens
        shifts = [shift for shift in range(-self.radius, self.radius + 1) if shift]
        return np.column_stack([padded[positions + shift] for shift in shifts])

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each token's probability given its context."""
        layers = self._layers(weights)
        result = np.empty(len(tokens))
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            rows = start + tokens[start : start + _TOKEN_BATCH_SIZE].argsort(
                kind="stable"
            )
            *_, class_probs, member_probs = _forward(
                layers, contexts[rows], tokens[rows]
            )
            (classes, members), idx = np.divmod(
                tokens[rows], self.class_size
            ), np.arange(len(rows))
            result[rows] = np.log(class_probs[classes, idx]) + np.log(
                member_probs[members, idx]
            )
        return result

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of a batch of tokens."""
        order = tokens.argsort(kind="stable")
        contexts, tokens = contexts[order], tokens[order]
        layers = self._layers(weights)
        gradient = np.zeros_like(weights)
        _, w_hidden, _, w_class, w_member = layers
        d_embeddings, d_w_hidden, d_bias, d_w_class, d_w_member = self._layers(gradient)

        inputs, hidden, class_error, member_error = _forward(layers, contexts, tokens)
        (classes, members), idx = np.divmod(tokens, self.class_size), np.arange(
            len(tokens)
        )
        class_error[classes, idx] -= 1
        member_error[members, idx] -= 1
        d_w_class[:] = class_error @ hidden.T
        d_hidden = w_class.T @ class_error
        for class_id, span in _class_slices(tokens, self.n_classes, self.class_size):
            d_w_member[class_id] = member_error[:, span] @ hidden[:, span].T
            d_hidden[:, span] += w_member[class_id].T @ member_error[:, span]
        d_hidden = d_hidden[:-1] * (1 - hidden[:-1] ** 2)
        d_w_hidden[:], d_bias[:] = (d_hidden @ inputs).T, d_hidden.sum(axis=1)
        d_inputs = (w_hidden @ d_hidden).reshape(2 * self.radius, self.embedding, -1)
        for token_ids, d_input in zip(
            contexts.T.astype(np.intp, order="C"), d_inputs, strict=True
        ):
            for d_dimension, values in zip(d_embeddings.T, d_input, strict=True):
                np.add.at(d_dimension, token_ids, values)
        return gradient / len(tokens)


def _class_slices(
    sorted_tokens: np.ndarray, n_classes: int, size: int
) -> list[tuple[int, slice]]:
    offsets = sorted_tokens.searchsorted(np.arange(n_classes + 1) * size).tolist()
    return [
        (i, slice(*span))
        for i, span in enumerate(pairwise(offsets))
        if span[0] < span[1]
    ]


def _forward(
    layers: list[np.ndarray], contexts: np.ndarray, sorted_tokens: np.ndarray
) -> tuple:
    """Return the inputs, then the hidden activations and both softmaxes (one column per token)."""
    embeddings, w_hidden, bias, w_class, w_member = layers
    inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.ones((len(bias) + 1, len(inputs)), inputs.dtype)
    np.tanh(w_hidden.T @ inputs.T + bias[:, None], out=hidden[:-1])
    member_logits = np.empty((w_member.shape[1], len(inputs)), inputs.dtype)
    for class_id, span in _class_slices(sorted_tokens, *w_member.shape[:2]):
        np.matmul(w_member[class_id], hidden[:, span], out=member_logits[:, span])
    return inputs, hidden, _softmax(w_class @ hidden), _softmax(member_logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a column-wise softmax in place. Clipping keeps probabilities finite and positive."""
    np.exp(logits.clip(-40, 40, out=logits), out=logits)
    logits *= 1 / (np.ones(len(logits), logits.dtype) @ logits)
    return logits


class Adam:
    """Weights and the state of the Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights.copy()
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update to the weights."""
        self.steps += 1
        # The epsilons stop the moments of zero-gradient weights from decaying into slow subnormals.
        self.mean += 0.1 * (gradient - self.mean) + 1e-20
        self.square += 0.01 * (gradient * gradient - self.square) + 1e-14
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.weights -= step_size * self.mean / np.sqrt(self.square)
