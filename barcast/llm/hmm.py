"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Each task vectorizes the recursions over many sequences, so arrays are indexed `[state, sequence]`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barcast.llm.ragged import Ragged, order_by_length_desc


class Chain(NamedTuple):
    """Initial-state, transition and emission probabilities of an HMM, or their expected counts."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def to_table(self) -> np.ndarray:
        """Stack the three arrays column-wise into a matrix with one row per state."""
        return np.column_stack(self)

    @classmethod
    def from_table(cls, table: np.ndarray) -> "Chain":
        initial, transition, emission = np.hsplit(table, [1, 1 + len(table)])
        return cls(initial.ravel(), transition.copy(), emission.copy())


def log10_likelihoods(chain: Chain, sequences: Ragged) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
    order, batch_sizes = order_by_length_desc(sequences.lengths)
    log_probs = np.zeros(len(order))
    for _, _, _, scale in _forward(chain, sequences, order, batch_sizes):
        log_probs[: len(scale)] += np.log10(scale)
    return log_probs[np.argsort(order)]


def expected_counts(chain: Chain, sequences: Ragged) -> Chain:
    """Compute expected initial, transition and emission counts (E-step) for non-empty sequences."""
    steps = list(_forward(chain, sequences, *order_by_length_desc(sequences.lengths)))
    transitions = np.zeros(chain.transition.shape)
    weighted_beta = chain.transition[:, :0]
    for _, alpha, likelihood, scale in reversed(steps):
        num_active = weighted_beta.shape[1]
        transitions += alpha[:, :num_active] @ weighted_beta.T
        beta = chain.transition @ weighted_beta
        alpha[:, :num_active] *= beta
        weighted_beta = likelihood / scale
        weighted_beta[:, :num_active] *= beta
    symbols = np.concatenate([step[0] for step in steps], dtype=np.intp)
    posterior = np.hstack([step[1] for step in steps])
    emissions = [
        np.bincount(symbols, weights, chain.emission.shape[1]) for weights in posterior
    ]
    return Chain(
        steps[0][1].sum(axis=1), transitions * chain.transition, np.array(emissions)
    )


def _forward(
    chain: Chain, sequences: Ragged, order: np.ndarray, batch_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's symbols, P(state | symbols so far), P(symbol | state) and scale factor."""
    starts = sequences.bounds[order]
    prior = chain.initial[:, None]
    for step, batch_size in enumerate(batch_sizes):
        symbols = sequences.values[step:].take(starts[:batch_size])
        likelihood = chain.emission.take(symbols, axis=1)
        alpha = prior[:, :batch_size] * likelihood
        scale = alpha.sum(axis=0)
        alpha /= scale
        prior = chain.transition.T @ alpha
        yield symbols, alpha, likelihood, scale
