"""Hidden Markov model forward-backward algorithm for the sequences in a single task.

Each time step is vectorised across all sequences. Forward probabilities are scaled to sum to 1 at
every step to prevent underflow, and the product of the scales is the exact likelihood (Rabiner,
"A tutorial on hidden Markov models", 1989).
"""

from typing import NamedTuple

import numpy as np

from spotwatt.llm.batches import concat_ranges, sizes_to_offsets, segment_sums

# Expected counts are one matrix with a column per state. The first row holds initial-state counts,
# followed by a row of transition counts per source state and a row of emission counts per symbol.
Counts = np.ndarray


class PackedSequences:
    """Sequences packed in time-major order: all first symbols, then all second symbols, and so on.

    They are sorted longest first, so each step's active sequences are a prefix of the previous step's.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        position = concat_ranges(lengths)
        steps = sizes_to_offsets(np.bincount(position))
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.offsets, self.steps = offsets, steps.tolist()
        self.slot = steps[position] + np.repeat(rank, lengths)
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[self.slot] = symbols


class HiddenMarkovModel(NamedTuple):
    """HMM parameters: ``initial[state]``, ``transition[state, next_state]``, ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def near(cls, unigram: np.ndarray, n_states: int, seed: int) -> "HiddenMarkovModel":
        """Initialise a model with a self-transition bias and randomly perturbed unigram emissions."""
        rng = np.random.default_rng(seed)
        transition = rng.gamma(2, size=(n_states, n_states)) + n_states * np.eye(
            n_states
        )
        emission = unigram[:, None] * rng.gamma(2, size=(len(unigram), n_states))
        return cls(
            _normalize(np.ones(n_states), 0),
            _normalize(transition, 1),
            _normalize(emission, 0),
        )

    @classmethod
    def from_counts(
        cls, counts: Counts, emission_prior: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step, with smoothing to avoid zero probabilities."""
        n_states = counts.shape[1]
        state_probs = _normalize(counts[: n_states + 1] + 1 / n_states, 1)
        emission = _normalize(counts[n_states + 1 :] + emission_prior[:, None], 0)
        return cls(state_probs[0], state_probs[1:], emission)

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        scales = np.empty(len(sequences.symbols))
        for start, end, _, scale in self._forward(sequences):
            scales[start:end] = scale
        return segment_sums(np.log10(scales)[sequences.slot], sequences.offsets)

    def expected_counts(self, sequences: PackedSequences) -> Counts:
        """Run the Baum-Welch E-step and return the expected counts."""
        n_states = len(self.initial)
        steps = sequences.steps
        state_probs = np.empty((len(sequences.symbols), n_states), np.float32)
        scales = np.empty((len(sequences.symbols), 1), np.float32)
        model_f32 = HiddenMarkovModel(*(param.astype(np.float32) for param in self))
        for start, end, forward, scale in model_f32._forward(sequences):
            state_probs[start:end], scales[start:end, 0] = forward, scale

        transition_weights = np.zeros((n_states, n_states))
        backward = state_probs[:0]
        for prev_start, start, end in zip(steps[-3::-1], steps[-2::-1], steps[::-1]):
            weighted_backward = (
                model_f32.emission.take(sequences.symbols[start:end], axis=0)
                / scales[start:end]
            )
            weighted_backward[: len(backward)] *= backward
            prev_probs = state_probs[prev_start : prev_start + end - start]
            transition_weights += prev_probs.T @ weighted_backward
            backward = weighted_backward @ model_f32.transition.T
            prev_probs *= backward

        initial_counts = state_probs[: len(sequences.offsets) - 1].sum(axis=0)
        emission_counts = [
            np.bincount(sequences.symbols, posterior, len(self.emission))
            for posterior in state_probs.T
        ]
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _forward(self, sequences: PackedSequences):
        """Yield each time step's start and end offsets, scaled forward probabilities and scales."""
        predicted = self.initial[None, :]
        ones = np.ones_like(self.initial)
        for start, end in zip(sequences.steps, sequences.steps[1:]):
            forward = self.emission.take(sequences.symbols[start:end], axis=0)
            forward *= predicted[: end - start]
            scale = forward @ ones
            forward /= scale[:, None]
            yield start, end, forward, scale
            predicted = forward @ self.transition


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
