"""A factorisation machine (Rendle, ICDM 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelake.llm.arrays import counts_to_offsets, segment_sums

_BATCH_ROWS = 64
_INIT_SCALE = 0.01
# Adam's decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MOMENTUM = 0.9
_SQUARES_MOMENTUM = 0.99
_EPSILON = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``slots`` (feature indices) and ``values``."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Array) -> SparseRows:
        """Build sparse rows from Arrow lists of ``(slot, value)`` structs."""
        slots, values = (field.to_numpy() for field in rows.flatten().flatten())
        return cls(
            counts_to_offsets(pc.list_value_length(rows).to_numpy()), slots, values
        )


def initial_parameters(num_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialise one row per feature: a zero linear weight followed by ``rank`` random latent factors."""
    parameters = (
        np.random.default_rng(seed)
        .normal(0, _INIT_SCALE, (num_features, 1 + rank))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    return parameters


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.slots, axis=0) * rows.values[:, None]
    sums = segment_sums(terms, rows.offsets)
    sum_of_squares = segment_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
    )
    # Compute all pairwise feature interactions in linear time as (square of the sum - sum of squares) / 2.
    margins = (
        sums[:, 0].astype(np.float64)
        + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    )
    return (1 + np.tanh(margins / 2)) / 2, terms, sums


def probabilities(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Predict the probability of class 1 for each row."""
    return _forward(parameters, rows)[0]


def gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    predictions, terms, sums = _forward(parameters, rows)
    row_indices = np.repeat(np.arange(len(labels)), np.diff(rows.offsets))
    grads = sums[row_indices] - terms
    grads[:, 0] = 1
    grads *= ((predictions - labels)[row_indices] * rows.values / len(labels))[:, None]
    return np.column_stack(
        [np.bincount(rows.slots, grad, len(parameters)) for grad in grads.T]
    ).astype(np.float32)


def train_adam(
    parameters: np.ndarray,
    rows: pa.Array,
    labels: np.ndarray,
    penalty: np.ndarray,
    steps: int,
    lr: float,
    seed: int,
) -> np.ndarray:
    """Run Adam for ``steps`` mini-batches with a per-feature L2 penalty, and return the updated parameters."""
    rng = np.random.default_rng(seed)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(labels), min(_BATCH_ROWS, len(labels)), replace=False
        )
        grad = gradient(
            parameters,
            SparseRows.from_arrow(rows.take(batch_indices)),
            labels[batch_indices],
        )
        grad += penalty[:, None] * parameters
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SQUARES_MOMENTUM) * (grad * grad - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SQUARES_MOMENTUM**step)) + _EPSILON
        parameters = (
            parameters - lr / (1 - _MOMENTUM**step) * first_moment / denominator
        )
    return parameters
