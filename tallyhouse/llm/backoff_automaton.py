"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each history seen in training has a state, and the root represents the empty history. Each observed
n-gram is an arc from its history, weighted by its log-probability. If a state has no arc for a
word, its failure arc applies the backoff weight and drops the oldest word from the history.

Probabilities use two-stage smoothing (Zhai and Lafferty, 2002) down to add-one unigrams::

    P(w | h) = (1 - reserve) * (c(h w) + prior * P(w | h')) / (c(h) + prior) + reserve * P(w | h')

This needs only the counts of ``h w`` and ``h``, so the sub-automaton reachable by a batch of texts
is built from the counts of that batch's n-grams and gives exactly the same scores as the full model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

END_TOKEN = 0
"""End-of-text token ID. When used as a history, it marks the start of the next text."""

_ROOT_STATE = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class SmoothingConfig:
    """Hyperparameters of the n-gram model.

    Attributes:
        order: Maximum n-gram length.
        prior: Dirichlet prior strength, as a pseudo-count for the lower-order estimate.
        reserve: Interpolation weight of the lower-order estimate, independent of the history count.
    """

    order: int = 3
    prior: float = 1000.0
    reserve: float = 0.3

    def __post_init__(self):
        if self.order < 1 or self.prior <= 0 or not 0 <= self.reserve <= 1:
            raise ValueError(
                "The order and the prior must be positive, and the reserve a share."
            )


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a batch of texts, sorted by history and word.

    Attributes:
        histories: Index of each n-gram's prefix (last word removed) among the (n-1)-grams.
        suffixes: Index of each n-gram's suffix (first word removed) among the (n-1)-grams.
        words: Last word of each n-gram.
        at: Index of the n-gram ending at each token, or -1 if too close to the start of its text.
    """

    histories: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    at: np.ndarray


def extract_ngrams(tokens: np.ndarray, order: int) -> list[NGrams]:
    """Extract n-grams from texts that use contiguous token IDs and each end in ``END_TOKEN``."""
    vocab_size = tokens.max() + 1
    zeros = np.zeros(vocab_size, np.int64)
    levels = [NGrams(zeros, zeros, np.arange(vocab_size), tokens)]
    for length in range(2, order + 1):
        histories = np.roll(levels[-1].at, 1)
        if length > 2:
            histories[np.roll(tokens, 1) == END_TOKEN] = -1
        ends = np.flatnonzero(histories >= 0)
        keys, inverse = np.unique(
            histories[ends] * vocab_size + tokens[ends], return_inverse=True
        )
        ngram_ids = np.full(len(tokens), -1)
        suffixes = np.empty(len(keys), np.int64)
        ngram_ids[ends], suffixes[inverse] = inverse, levels[-1].at[ends]
        levels.append(
            NGrams(keys // vocab_size, suffixes, keys % vocab_size, ngram_ids)
        )
    return levels


class BackoffAutomaton:
    """Weighted automaton built from a set of n-grams and their training counts.

    State 0 is the root, followed by the n-grams ordered by length. Unseen n-grams are unreachable.
    """

    def __init__(
        self,
        levels: list[NGrams],
        counts: list[np.ndarray],
        normalizer: int,
        smoothing: SmoothingConfig,
    ):
        """``normalizer`` is the add-one denominator: training token count + vocabulary size + 1."""
        self.order = len(levels)
        self.vocabulary = len(levels[0].words)
        state_offsets = 1 + lengths_to_offsets([len(level.words) for level in levels])

        probabilities = (counts[0] + 1) / normalizer
        seen_history = (counts[0] > 0) & (self.order > 1)
        targets = np.where(
            seen_history, state_offsets[0] + levels[0].words, _ROOT_STATE
        )
        arcs = [(levels[0].words, probabilities, targets)]
        failure_arcs = [(np.ones(1), np.full(1, _ROOT_STATE))]
        for index, level in enumerate(levels[1:], 1):
            count_weights = (1 - smoothing.reserve) / (
                counts[index - 1] + smoothing.prior
            )
            backoffs = smoothing.reserve + smoothing.prior * count_weights
            suffix_offset = state_offsets[index - 2] if index > 1 else _ROOT_STATE
            failure_arcs.append((backoffs, suffix_offset + levels[index - 1].suffixes))

            seen = counts[index] > 0
            backoff_probs = backoffs[level.histories] * probabilities[level.suffixes]
            probabilities = (
                counts[index] * count_weights[level.histories] + backoff_probs
            )
            ngram_states = state_offsets[index] + np.arange(len(seen))
            is_history = seen & (level.words != END_TOKEN) & (index + 1 < self.order)
            targets = np.where(is_history, ngram_states, targets[level.suffixes])
            labels = (
                state_offsets[index - 1] + level.histories
            ) * self.vocabulary + level.words
            arcs.append((labels[seen], probabilities[seen], targets[seen]))

        self.labels, weights, self.targets = map(np.concatenate, zip(*arcs))
        backoffs, self.failures = map(np.concatenate, zip(*failure_arcs))
        self.weights = np.log10(weights)
        self.backoffs = np.log10(backoffs)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and log10 probabilities."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            labels = current_states * self.vocabulary + words[pending]
            arcs = np.minimum(
                np.searchsorted(self.labels, labels), len(self.labels) - 1
            )
            has_arc = self.labels[arcs] == labels
            weights[pending] += np.where(
                has_arc, self.weights[arcs], self.backoffs[current_states]
            )
            states[pending] = np.where(
                has_arc, self.targets[arcs], self.failures[current_states]
            )
            pending = pending[~has_arc]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Score tokens from left to right and return the log10 probability of each.

        A state depends only on the last ``order - 1`` tokens, so the sequence is split into
        vectorized lanes. Each lane first consumes that many preceding tokens to warm up its state.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT_STATE)
        step_weights = []
        for offset in range(1 - self.order, _LANE_TOKENS):
            states, weights = self.step(
                states, tokens.take(starts + offset, mode="wrap")
            )
            step_weights.append(weights)
        return np.stack(step_weights[self.order - 1 :], axis=1).ravel()[: len(tokens)]
