"""Forward and backward algorithms for a hidden Markov model, vectorized over a batch of sequences.

A batch is an array of concatenated symbol sequences plus their lengths. Step t processes the t-th
symbol of every active sequence. Sequences are sorted longest first, so active ones form a prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class HiddenMarkovModel:
    """A hidden Markov model defined by its start, transition and emission probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with noisy emissions and sticky states, so they specialize on long spans."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (n_states, len(frequencies))
        )
        transition = 0.95 * np.eye(n_states) + 0.05 / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transition,
            _normalize_counts(frequencies * noise),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_prior: np.ndarray
    ) -> "HiddenMarkovModel":
        """Re-estimate from summed ``expected_counts``, adding pseudocounts to avoid zeros."""
        start, transition, emission = np.split(counts, [1, 1 + len(counts)], axis=1)
        return cls(
            *map(
                _normalize_counts,
                (start[:, 0] + 0.5, transition + 0.5, emission + symbol_prior),
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood from the forward scaling factors."""
        sorted_log_probs = np.zeros(len(lengths))
        for _, _, scale in self._forward(symbols, lengths):
            sorted_log_probs[: len(scale)] += np.log10(scale)
        return sorted_log_probs[np.argsort(_argsort_by_length_desc(lengths))]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return Baum-Welch counts with one row per state: starts, transitions, then emissions."""
        n_states, n_symbols = self.emission.shape
        transitions = np.zeros((n_states, n_states))
        weighted_beta = np.zeros((n_states, 0))
        steps = list(self._forward(symbols, lengths))
        for observed, belief, scale in reversed(steps):
            n_continuing = weighted_beta.shape[1]
            transitions += belief[:, :n_continuing] @ weighted_beta.T
            beta = self.transition @ weighted_beta
            weighted_beta = self.emission.take(observed, axis=1) / scale
            weighted_beta[:, :n_continuing] *= beta
            belief[:, :n_continuing] *= beta
        observed = np.concatenate([observed for observed, _, _ in steps]).astype(
            np.intp
        )
        emissions = [
            np.bincount(
                observed,
                np.concatenate([belief[state] for _, belief, _ in steps]),
                n_symbols,
            )
            for state in range(n_states)
        ]
        starts = steps[0][1].sum(axis=1, keepdims=True)
        return np.hstack([starts, transitions * self.transition, emissions])

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's observed symbols, filtered state probabilities and scaling factors."""
        offsets = (np.cumsum(lengths) - lengths)[_argsort_by_length_desc(lengths)]
        predicted = np.repeat(self.start[:, None], len(lengths), axis=1)
        for step, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            observed = symbols[offsets[:n_active] + step]
            belief = self.emission.take(observed, axis=1)
            belief *= predicted[:, :n_active]
            scale = belief.sum(axis=0)
            belief /= scale
            predicted = self.transition.T @ belief
            yield observed, belief, scale


def _argsort_by_length_desc(lengths: np.ndarray) -> np.ndarray:
    return np.argsort(-lengths, kind="stable")


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
