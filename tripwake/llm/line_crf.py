"""A linear-chain conditional random field that labels each line of a text bad (0) or good (1).

A labelling's score sums the *emission score* of each good line, a linear function of its own and
its adjacent lines' features, plus a *coupling* weight for each adjacent pair with the same label.
A text's quality is the length-weighted mean of its lines' marginal probabilities of being good.

Labels are only available for whole texts. The line labels are therefore latent, and training
minimises the cross-entropy of the text quality scores, so a good text can still contain bad lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tripwake.llm.line_features import FEATURES, Lines
from tripwake.llm.texts import segment_ids

_MAX_LOG_ODDS = 30.0
_EPSILON = 1e-5
# Assumed fraction of incorrect labels. Keeps a few mislabelled texts from distorting the model.
_LABEL_NOISE = 0.01


def _forward_messages(
    emissions: np.ndarray, coupling: float, position: np.ndarray
) -> np.ndarray:
    """Run the forward pass: return each line's log-odds of being good given the preceding lines.

    The cumulative product of 2x2 matrices is computed with a parallel prefix scan, so a text of
    n lines takes log n steps. `position` is each line's index within its text.
    """
    good = 1 / (1 + np.exp(-emissions))
    switch = np.where(position == 0, 1, np.exp(-coupling))
    products = np.stack((1 - good, switch * good, switch * (1 - good), good))
    stride, active = 1, np.flatnonzero(position >= 1)
    while len(active):
        (a, b, c, d), (e, f, g, h) = (
            products.take(active - n, axis=1) for n in (stride, 0)
        )
        product = np.stack((a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h))
        products[:, active] = product / product.sum(axis=0)
        stride *= 2
        active = active[position[active] >= stride]
    bad, good = np.roll(products[:2], 1, axis=1)
    return np.log((good + switch * bad) / (bad + switch * good))


def compute_marginals(
    emissions: np.ndarray, coupling: float, bounds: np.ndarray
) -> np.ndarray:
    """Compute each line's probability of being good with the forward-backward algorithm."""
    emissions = emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    coupling = float(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    text_ids = segment_ids(bounds)
    line_ids = np.arange(len(emissions))
    forward = _forward_messages(emissions, coupling, line_ids - bounds[text_ids])
    backward = _forward_messages(
        emissions[::-1], coupling, (bounds[text_ids + 1] - 1 - line_ids)[::-1]
    )[::-1]
    return 1 / (1 + np.exp(-(forward + emissions + backward)))


def _context_features(lines: Lines) -> np.ndarray:
    """Concatenate the bias term and features of the current, previous and next lines."""
    current = np.column_stack((np.ones(len(lines.features)), lines.features))
    text_ids = segment_ids(lines.bounds)
    same_text = (text_ids[1:] == text_ids[:-1])[:, None]
    before = np.zeros_like(current)
    after = np.zeros_like(current)
    before[1:], after[:-1] = current[:-1] * same_text, current[1:] * same_text
    return np.hstack((current, before, after))


def _length_weights(lines: Lines) -> np.ndarray:
    text_ids = segment_ids(lines.bounds)
    return lines.lengths / np.bincount(text_ids, lines.lengths)[text_ids]


@dataclass(frozen=True)
class LineCrf:
    weights: np.ndarray
    coupling: float

    @classmethod
    def untrained(cls) -> LineCrf:
        """Return the prior model, which favours good lines and agreement between neighbours."""
        return cls(np.pad([2.0], (0, 3 * (len(FEATURES) + 1) - 1)), 1.0)

    def line_marginals(self, lines: Lines) -> np.ndarray:
        return compute_marginals(
            _context_features(lines) @ self.weights, self.coupling, lines.bounds
        )

    @staticmethod
    def qualities(lines: Lines, marginals: np.ndarray) -> np.ndarray:
        """Return each text's length-weighted mean marginal, or 0 for a text with no lines."""
        weighted = marginals * _length_weights(lines)
        return np.bincount(
            segment_ids(lines.bounds), weighted, len(lines.bounds) - 1
        ).clip(0.0, 1.0)

    @classmethod
    def fit(cls, lines: Lines, labels: np.ndarray, penalty: float = 0.05) -> LineCrf:
        """Fit to one label per text, with an L2 `penalty` on deviation from the untrained model.

        Text-level labels favour a model that gives all lines the same label, so the neighbours'
        feature weights and the coupling are regularised more strongly than a line's own weights.
        """
        prior = cls.untrained()
        prior = np.append(prior.weights, prior.coupling)
        n_features = len(FEATURES) + 1
        penalties = penalty * np.repeat([1, 20, 400], [n_features, 2 * n_features, 1])
        params = _minimise_bfgs(
            make_loss_function(lines, labels, prior, penalties), prior
        )
        return cls(params[:-1], float(params[-1]))


def make_loss_function(
    lines: Lines, labels: np.ndarray, prior: np.ndarray, penalty: np.ndarray | float
) -> Callable:
    """Build a function from the parameters (weights, then coupling) to the loss and gradient."""
    inputs = _context_features(lines)
    line_weights = _length_weights(lines)
    text_ids = segment_ids(lines.bounds)
    sign = np.where(labels == 1, 1, -1) * (1 - 2 * _LABEL_NOISE)

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ params[:-1]
        coupling = params[-1]
        marginals = compute_marginals(emissions, coupling, lines.bounds)
        likelihood = 0.5 + sign * (
            np.bincount(text_ids, marginals * line_weights, len(labels)) - 0.5
        )
        quality_grad = (-sign / likelihood)[text_ids]
        # The Jacobian of the marginals with respect to the emissions is a covariance matrix, hence
        # symmetric: one finite difference along the line weights gives each line's effect on its
        # text's quality (Domke, 2010).
        emission_diff = (
            compute_marginals(
                emissions + _EPSILON * line_weights, coupling, lines.bounds
            )
            - marginals
        )
        coupling_diff = (
            compute_marginals(emissions, coupling + _EPSILON, lines.bounds) - marginals
        )
        gradient = np.append(
            (quality_grad * emission_diff) @ inputs,
            quality_grad @ (line_weights * coupling_diff),
        )
        deviation = params - prior
        loss = -np.log(likelihood).sum() + penalty / 2 * deviation @ deviation
        return loss, gradient / _EPSILON + penalty * deviation

    return compute_loss


def _minimise_bfgs(
    loss_fn: Callable, params: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Run BFGS with backtracking until five steps' relative improvement is within `tolerance`."""
    loss, gradient = loss_fn(params)
    inv_hessian, history = np.eye(len(params)), [loss]
    while len(history) <= 5 or history[-6] - loss > tolerance * max(loss, 1):
        step = -inv_hessian @ gradient
        step /= max(1, np.linalg.norm(step) / 2)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 3
            if np.linalg.norm(step) < 1e-9:
                return params
        gradient_diff = trial[1] - gradient
        if (curvature := step @ gradient_diff) > 1e-12:
            projection = np.eye(len(params)) - np.outer(step, gradient_diff) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (loss, gradient) = params + step, trial
        history.append(loss)
    return params
