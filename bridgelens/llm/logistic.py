"""Sparse logistic regression with a counterfactual logit pairing penalty."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SWEEPS = 200
_FULL_SWEEP_EVERY = 10
_TOLERANCE = 1e-3
_PRIOR_SHARE = 0.05


@dataclass(frozen=True)
class Penalties:
    """Regularization strengths for L1, L2 and the squared differences between paired logits."""

    lasso: float = 0.3
    ridge: float = 0.3
    counterfactual: float = 1.0


@dataclass(frozen=True)
class SparseRows:
    """A column-major sparse matrix of +1, -1 and 0, with row frequencies in `counts`."""

    counts: np.ndarray
    rows: list[np.ndarray]
    signs: list[np.ndarray]

    @classmethod
    def of(
        cls, width: int, counts: pa.ChunkedArray, *index_lists: pa.ChunkedArray
    ) -> "SparseRows":
        """Build a matrix from per-row column indices: one list for +1, optionally one for -1."""
        entries = []
        for sign, chunks in zip((1, -1), index_lists, strict=False):
            indices = chunks.combine_chunks()
            rows = pc.list_parent_indices(indices).to_numpy()
            columns = indices.flatten().to_numpy()
            entries.append(np.stack([rows, columns, np.full(len(rows), sign)]))
        entries = np.hstack(entries)
        rows, columns, signs = entries[:, np.argsort(entries[1], kind="stable")]
        offsets = np.searchsorted(columns, np.arange(width))
        return cls(
            counts.to_numpy(), np.split(rows, offsets)[1:], np.split(signs, offsets)[1:]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    differences: SparseRows,
    penalties: Penalties,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by cyclic coordinate descent with damped Newton steps.

    A pseudo-observation with no features and a label near 0 keeps the bias finite, and makes it
    negative when there are no training examples.
    """
    weights, bias = np.zeros(len(examples.rows)), 0.0
    scores = np.zeros(len(labels))
    logit_diffs = np.zeros(len(differences.counts))

    def log_loss_derivatives(rows) -> tuple[float, float]:
        probs = sigmoid(scores[rows] + bias)
        counts = examples.counts[rows]
        return counts @ (probs - labels[rows]), counts @ (probs * (1 - probs))

    for sweep in range(_MAX_SWEEPS):
        gradient, hessian = log_loss_derivatives(slice(None))
        gradient += sigmoid(bias) - _PRIOR_SHARE
        max_step = np.clip(-gradient / (hessian + 0.25), -1, 1)
        bias += max_step

        is_full_sweep = sweep % _FULL_SWEEP_EVERY == 0
        for column in range(len(weights)) if is_full_sweep else weights.nonzero()[0]:
            pairs = differences.rows[column]
            signs = differences.signs[column]
            pair_weights = penalties.counterfactual * differences.counts[pairs]
            gradient, hessian = log_loss_derivatives(examples.rows[column])
            gradient += penalties.lasso + penalties.ridge * weights[column]
            gradient += pair_weights @ (signs * logit_diffs[pairs])
            hessian += penalties.ridge + pair_weights.sum() + 1e-9
            step = min(max(-gradient / hessian, -weights[column], -1), 1)
            weights[column] += step
            scores[examples.rows[column]] += step
            logit_diffs[pairs] += step * signs
            max_step = max(abs(max_step), abs(step))
        if is_full_sweep and abs(max_step) < _TOLERANCE:
            break
    return weights, float(bias)
