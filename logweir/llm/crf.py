"""A linear-chain conditional random field with binary labels.

See Sutton and McCallum, "An Introduction to Conditional Random Fields" (2012). Sequences are
processed in batches: their items are concatenated, and ``offsets`` marks the sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from logweir.llm.arrays import offsets_to_parent_indices


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF with feature ``weights`` for label 1 and ``transitions`` scores per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 0.01,
    ) -> ChainCrf:
        """Maximise the log-likelihood minus ``l2_penalty`` times half the squared L2 norm."""
        pair_starts = np.flatnonzero(np.diff(offsets_to_parent_indices(offsets)) == 0)
        pair_counts = np.bincount(
            2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
        )
        observed = np.concatenate([labels @ features, pair_counts])

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            scores, forward, backward = model._messages(features, offsets)
            log_z = np.logaddexp(*(forward + backward).T)
            suffix_scores = (scores + backward)[pair_starts + 1] - log_z[
                pair_starts, None
            ]
            pair_probs = np.exp(
                forward[pair_starts, :, None]
                + model.transitions
                + suffix_scores[:, None, :]
            )
            positive_probs = np.exp(forward[:, 1] + backward[:, 1] - log_z)
            expected = np.concatenate(
                [positive_probs @ features, pair_probs.sum(axis=0).ravel()]
            )
            nll = log_z[offsets[:-1]].sum() - params @ observed
            return (
                nll + l2_penalty * params @ params / 2,
                expected - observed + l2_penalty * params,
            )

        # Treating the items as independent gives a good initial approximation of the Hessian.
        hessian = np.diag(np.full(len(observed), l2_penalty + len(pair_starts) / 4))
        hessian[:-4, :-4] = features.T @ features / 4 + l2_penalty * np.eye(
            features.shape[1]
        )
        best_params = _minimise_bfgs(loss_and_grad, np.linalg.inv(hessian))
        return cls(best_params[:-4], best_params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        _, forward, backward = self._messages(features, offsets)
        log_score_0, log_score_1 = (forward + backward).T
        return np.exp(log_score_1 - np.logaddexp(log_score_0, log_score_1))

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the unary scores and the forward and backward messages, all in log space."""
        scores = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = scores.copy()
        backward = np.zeros_like(scores)
        order = np.argsort(-np.diff(offsets))
        starts = offsets[:-1][order]
        ends = offsets[1:][order] - 1
        steps = np.arange(1, (ends - starts).max(initial=0) + 1)
        for step, num_active in zip(
            steps, np.searchsorted(starts - ends, -steps, side="right")
        ):
            fwd_idx = starts[:num_active] + step
            bwd_idx = ends[:num_active] - step
            forward[fwd_idx] += _propagate_log_sums(
                forward[fwd_idx - 1], self.transitions
            )
            suffix_scores = backward[bwd_idx + 1] + scores[bwd_idx + 1]
            backward[bwd_idx] = _propagate_log_sums(suffix_scores, self.transitions.T)
        return scores, forward, backward


def _propagate_log_sums(log_sums: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(
        log_sums[:, :1] + transitions[0], log_sums[:, 1:] + transitions[1]
    )


def _minimise_bfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inv_hessian: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Minimise a strictly convex loss with BFGS from zero, given an initial inverse Hessian."""
    params = np.zeros(len(inv_hessian))
    loss, grad = loss_and_grad(params)
    for _ in range(max_iter):
        step = -inv_hessian @ grad
        if -grad @ step <= 1e-6 * (1 + abs(loss)):
            break
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        grad_delta = trial[1] - grad
        if (curvature := step @ grad_delta) <= 0:
            break
        correction = np.eye(len(params)) - np.outer(step, grad_delta) / curvature
        inv_hessian = (
            correction @ inv_hessian @ correction.T + np.outer(step, step) / curvature
        )
        params, (loss, grad) = params + step, trial
    return params
