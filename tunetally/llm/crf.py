"""A linear-chain conditional random field (CRF) with binary labels.

Sequences are concatenated into one array, and ``is_first`` marks the start of each. An item's emission score for
label 1 is a linear function of its own features and those of the previous and next items.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Clip log-odds so that exp() cannot overflow. Probabilities saturate well before this bound.
_MAX_LOG_ODDS = 60


@dataclass(frozen=True, eq=False)
class ChainCrf:
    weights: np.ndarray
    """Emission weights: one row per feature, with columns for the previous, current and next item."""
    transitions: np.ndarray
    """Transition scores, indexed by previous label and next label."""

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_first: np.ndarray,
        l2_reg: float = 1.0,
        max_iter: int = 60,
    ) -> ChainCrf:
        """Fit the model by maximising the conditional log-likelihood with L2 regularisation of strength ``l2_reg``."""
        non_first = np.flatnonzero(~is_first)
        observed = np.bincount(
            2 * labels[non_first - 1] + labels[non_first], minlength=4
        ).reshape(2, 2)

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[4:].reshape(-1, 3), parameters[:4].reshape(2, 2))

        def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            emissions = model.evidence(features, is_first)
            marginals, expected, log_partition = forward_backward(
                emissions, model.transitions, is_first
            )
            loss = (
                log_partition
                - emissions @ labels
                - (observed * model.transitions).sum()
            )
            errors = np.zeros((len(labels), 3))
            errors[:, 1] = marginals - labels
            errors[non_first - 1, 0], errors[non_first, 2] = (
                errors[non_first, 1],
                errors[non_first - 1, 1],
            )
            gradient = np.concatenate(
                [(expected - observed).ravel(), (features.T @ errors).ravel()]
            )
            return (
                loss + l2_reg * parameters @ parameters / 2,
                gradient + l2_reg * parameters,
            )

        return build_model(
            _minimize_lbfgs(compute_loss, np.zeros(4 + 3 * features.shape[1]), max_iter)
        )

    def evidence(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        prev_scores, emissions, next_scores = (features @ self.weights).T.copy()
        emissions[1:] += prev_scores[:-1] * ~is_first[1:]
        emissions[:-1] += next_scores[1:] * ~is_first[1:]
        return emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        return forward_backward(
            self.evidence(features, is_first), self.transitions, is_first
        )[0]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals for label 1, the expected transition counts and the log partition function."""
    odds = np.exp(emissions)
    potentials = np.exp(transitions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    forward = _forward_probabilities(odds, potentials, is_first)
    backward = _forward_probabilities(
        odds[::-1], potentials.T, np.roll(is_first, -1)[::-1]
    )[:, ::-1]
    messages = np.where(is_first, 1, potentials.T @ np.roll(forward, 1, axis=1))
    joint = messages * backward
    normalizer = joint.sum(axis=0)
    expected = potentials * (
        np.roll(forward, 1, axis=1) @ (backward * ~is_first / normalizer).T
    )
    return (
        joint[1] / normalizer,
        expected,
        float(np.log(messages[0] + messages[1] * odds).sum()),
    )


def _forward_probabilities(
    odds: np.ndarray, potentials: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return each item's label distribution, given its sequence up to and including that item.

    The forward recursion is a cumulative product of 2 x 2 matrices, computed as a parallel prefix scan, so a million
    items take twenty steps. The first matrix of each sequence has identical rows, which resets the state.
    """
    products = np.where(is_first, 1, potentials[:, :, None])
    products[:, 1] *= odds
    max_length = np.diff(np.flatnonzero(is_first), append=len(odds)).max(initial=0)
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, stride:], stride = (
            combined / combined.sum(axis=(0, 1)),
            2 * stride,
        )
    return products.sum(axis=0) / products.sum(axis=(0, 1))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex function by L-BFGS with backtracking line search. ``loss_fn`` returns (loss, gradient)."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (decrease := -gradient @ direction) > 1e-8 and (
            trial := loss_fn(x + direction)
        )[0] > loss - decrease / 1e4:
            direction = direction / 2
        if decrease <= 1e-8:
            break
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
