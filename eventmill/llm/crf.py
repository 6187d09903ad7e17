"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from eventmill.llm.arrays import segment_offsets, segment_positions


@dataclass
class LinearChainCRF:
    """CRF with feature weights for the current, previous and next element, and a 2x2 ``transitions`` matrix.

    At sequence boundaries, the element's own features are used in place of the missing neighbour's.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1 given its sequence. Sequences must be non-empty."""
        emissions = self.emissions(features, lengths)
        return _sigmoid(sum(self.messages(emissions, lengths)) - emissions)

    def emissions(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's emission score for label 1 relative to label 0."""
        return np.take_along_axis(
            features @ self.weights, _neighbour_indices(lengths), axis=0
        ).sum(axis=1)

    def messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log odds of label 1. Both include the element's own emission score."""
        backward = _forward_pass(emissions[::-1], lengths[::-1], self.transitions.T)[
            ::-1
        ]
        return _forward_pass(emissions, lengths, self.transitions), backward


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF to 0/1 ``labels`` by minimising the negative log-likelihood plus ``penalty * ||params||^2 / 2``."""
    neighbours = _neighbour_indices(lengths)
    non_first_idx = np.flatnonzero(segment_positions(lengths) > 0)
    observed = np.bincount(
        2 * labels[non_first_idx - 1] + labels[non_first_idx], minlength=4
    ).reshape(2, 2)

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[4:].reshape(-1, 3), params[:4].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        emissions = model.emissions(features, lengths)
        transitions = model.transitions
        forward, backward = model.messages(emissions, lengths)
        log_partition = np.logaddexp(
            transitions[0, 0], forward[non_first_idx - 1] + transitions[1, 0]
        ).sum()
        log_partition += np.logaddexp(
            0, forward[segment_offsets(lengths)[1:] - 1]
        ).sum()
        loss = (
            log_partition
            - emissions @ labels
            - (transitions * observed).sum()
            + penalty * params @ params / 2
        )

        pair_scores = transitions.reshape(4, 1) + np.outer(
            [0, 0, 1, 1], forward[non_first_idx - 1]
        )
        pair_scores += np.outer([0, 1, 0, 1], backward[non_first_idx])
        expected = np.exp(pair_scores - np.logaddexp.reduce(pair_scores, axis=0)).sum(
            axis=1
        )
        errors = _sigmoid(forward + backward - emissions) - labels
        errors_by_offset = np.column_stack(
            [np.bincount(indices, errors, len(errors)) for indices in neighbours.T]
        )
        gradient = np.concatenate(
            [expected - observed.ravel(), (features.T @ errors_by_offset).ravel()]
        )
        return loss, gradient + penalty * params

    return build_model(
        _minimise_lbfgs(loss_and_gradient, np.zeros(4 + 3 * features.shape[1]))
    )


def _neighbour_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the (current, previous, next) indices for each element, clamped to its sequence boundaries."""
    is_first = segment_positions(lengths) == 0
    indices = np.arange(len(is_first))
    return np.column_stack(
        [indices, indices - ~is_first, indices + ~np.roll(is_first, -1)]
    )


def _forward_pass(
    emissions: np.ndarray, lengths: np.ndarray, trans: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm on all sequences at once. With two labels, each message is one log-odds value."""
    log_odds = emissions.astype(float)
    idx = segment_offsets(lengths)[:-1] + 1
    ends = segment_offsets(lengths)[1:]
    while (active := idx < ends).any():
        idx, ends = idx[active], ends[active]
        prev = log_odds[idx - 1]
        log_odds[idx] += np.logaddexp(trans[0, 1], prev + trans[1, 1]) - np.logaddexp(
            trans[0, 0], prev + trans[1, 0]
        )
        idx = idx + 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 150
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` returning (loss, gradient)."""
    loss, gradient = objective(params)
    history = deque(maxlen=30)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= 1e-4 * max(1, loss):
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
