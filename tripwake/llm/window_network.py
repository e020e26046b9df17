"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The output is a hierarchical softmax: a token id is
split into digits, and each digit is predicted from the hidden state, gated by the preceding
digits. Every node uses the corpus frequencies as its prior, so an untrained network equals the
unigram model, and the token probabilities always sum to one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_DIGIT_BITS = 5
_BRANCHES = 2**_DIGIT_BITS
_MAX_LOGIT = 25
_DENSE_LEARNING_RATE = 0.004
_SPARSE_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: `radius` context tokens per side, `embedding` size and `hidden` units.

    Out-of-vocabulary tokens are hashed into one of `buckets` additional embeddings.
    """

    radius: int = 2
    embedding: int = 8
    hidden: int = 16
    buckets: int = 2**15


class WindowNetwork:
    """Masked-token model. Token ids index `counts`, and id `len(counts)` marks a text boundary.

    Hash bucket ids follow. They have distinct context embeddings but are predicted as a single
    class, the last entry of `counts`.
    """

    def __init__(
        self, shape: NetworkShape, counts: np.ndarray, weights: np.ndarray | None = None
    ):
        n_levels = max(1, math.ceil((len(counts) - 1).bit_length() / _DIGIT_BITS))
        self._shifts = _DIGIT_BITS * np.arange(n_levels)[::-1, None]
        self._first_nodes = (_BRANCHES ** np.arange(n_levels)[:, None] - 1) // (
            _BRANCHES - 1
        )
        self._offsets = np.delete(
            np.arange(-shape.radius, shape.radius + 1), shape.radius
        )
        self._last_class = len(counts) - 1

        self.shares = np.pad(
            counts / counts.sum(), (0, _BRANCHES**n_levels - len(counts))
        )
        subtree_probs = [
            self.shares.reshape(_BRANCHES ** (level + 1), -1)
            for level in range(n_levels)
        ]
        branch_probs = np.concatenate(
            [probs.sum(axis=1) for probs in subtree_probs]
        ).reshape(-1, _BRANCHES)
        self.node_shares = branch_probs.sum(axis=1)
        bucket_probs = np.full(
            shape.buckets, self.shares[self._last_class] / shape.buckets
        )
        self.embedding_shares = np.concatenate(
            (self.shares[: len(counts)], [1], bucket_probs)
        )
        self._prior = (
            branch_probs / np.maximum(self.node_shares, 1e-300)[:, None]
        ).astype(np.float32)

        param_shapes = [
            (len(self.embedding_shares), shape.embedding),
            (len(branch_probs), shape.hidden),
            (2 * shape.radius * shape.embedding, shape.hidden),
            (shape.hidden,),
            (n_levels, shape.hidden, _BRANCHES),
        ]
        ends = np.cumsum([math.prod(dims) for dims in param_shapes])
        self.weights = np.zeros(ends[-1], np.float32)
        params = map(np.reshape, np.split(self.weights, ends[:-1]), param_shapes)
        self.embeddings, self.gates, self.mixing, self.bias, self.output = params
        if weights is None:
            rng = np.random.default_rng(0)
            self.embeddings[:] = rng.normal(0, 0.1, self.embeddings.shape)
            self.mixing[:] = rng.normal(
                0, 2 / math.sqrt(len(self.mixing)), self.mixing.shape
            )
            self.gates[:] = 1
        else:
            self.weights[:] = weights

    def _forward(self, tokens: np.ndarray, positions: np.ndarray) -> tuple:
        contexts = tokens.take(positions[:, None] + self._offsets)
        targets = tokens.take(positions)
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ self.mixing + self.bias)

        paths = np.minimum(targets, self._last_class) >> self._shifts
        nodes = self._first_nodes + (paths >> _DIGIT_BITS)
        target_indices = _BRANCHES * np.arange(paths.size).reshape(paths.shape) + (
            paths & (_BRANCHES - 1)
        )
        gates = self.gates.take(nodes, axis=0)
        gated = gates * hidden
        scores = gated @ self.output
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores *= self._prior.take(nodes, axis=0)
        normalizers = scores @ np.ones(_BRANCHES, np.float32)
        return (
            scores,
            normalizers,
            target_indices,
            (contexts, inputs, hidden, nodes, gates, gated),
        )

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position, given only its context."""
        scores, normalizers, target_indices, _ = self._forward(tokens, positions)
        return np.log(scores.take(target_indices) / normalizers).sum(
            axis=0, dtype=np.float64
        )

    def gradients(self, tokens: np.ndarray, positions: np.ndarray) -> tuple[list, list]:
        """Compute the gradients of the total negative log-likelihood.

        Returns sparse (rows, values) pairs for `embeddings` and `gates`, and dense arrays otherwise.
        """
        grad_logits, normalizers, target_indices, state = self._forward(
            tokens, positions
        )
        contexts, inputs, hidden, nodes, gates, gated = state
        grad_logits *= (1 / normalizers)[..., None]
        grad_logits.reshape(-1)[target_indices] -= 1
        grad_gated = grad_logits @ np.ascontiguousarray(self.output.swapaxes(1, 2))
        grad_hidden = (grad_gated * gates).sum(axis=0) * (1 - hidden * hidden)
        sparse_grads = [
            (contexts, grad_hidden @ self.mixing.T),
            (nodes, grad_gated * hidden),
        ]
        grad_bias = np.ones(len(positions), np.float32) @ grad_hidden
        return sparse_grads, [
            inputs.T @ grad_hidden,
            grad_bias,
            gated.swapaxes(1, 2) @ grad_logits,
        ]


class Trainer:
    """Mini-batch trainer using RMSProp for dense parameters and plain SGD for sparse ones."""

    def __init__(self, network: WindowNetwork, batch_tokens: int = 1024):
        self.network = network
        self._batch_tokens = batch_tokens
        self._steps = 0
        self._dense = [network.mixing, network.bias, network.output]
        self._squares = [np.zeros_like(param) for param in self._dense]
        # Rows shared by many tokens in a batch get a lower learning rate to keep the summed update stable.
        self._rates = [
            (-_SPARSE_LEARNING_RATE / (1 + frequencies * batch_tokens / 16)).astype(
                np.float32
            )
            for frequencies in (network.embedding_shares, network.node_shares)
        ]
        self._random = np.random.default_rng(0)

    def learn(self, tokens: np.ndarray, positions: np.ndarray) -> None:
        """Train for one epoch over `positions`, in random order."""
        positions = self._random.permutation(positions)
        for start in range(0, len(positions), self._batch_tokens):
            batch = positions[start : start + self._batch_tokens]
            sparse_grads, dense_grads = self.network.gradients(tokens, batch)
            sparse_params = self.network.embeddings, self.network.gates
            for param, rates, (rows, values) in zip(
                sparse_params, self._rates, sparse_grads
            ):
                width, rows = param.shape[1], rows.ravel()
                updates = values.reshape(-1, width).T * rates.take(rows)
                flat_indices = rows * width + np.arange(width)[:, None]
                np.add.at(param.reshape(-1), flat_indices.ravel(), updates.ravel())
            self._steps += 1
            for param, mean_square, grad in zip(
                self._dense, self._squares, dense_grads
            ):
                mean_square += (grad * grad - mean_square) / min(self._steps, 100)
                param -= _DENSE_LEARNING_RATE * grad / (np.sqrt(mean_square) + 1e-6)
