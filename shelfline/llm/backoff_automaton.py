"""An n-gram model represented as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training. Every word observed after that history has an arc, weighted by its log10
probability, to the longest known suffix of the extended history. Any other word follows the failure arc, which drops
the oldest word of the history and applies the backoff weight. The empty history has an arc for every word.

Tokens are integer ids. A token stream contains complete documents, each delimited by `START` and `END`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from shelfline.llm.hashing import mix64

START, END = 0, 1

_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) of n-grams up to `order`, backing off to add-one unigrams.

    Let h' be the history h without its oldest word, and c the training count:

        P(w | h) = (1 - reserve) * (c(h w) + prior_mass * P(w | h')) / (c(h) + prior_mass) + reserve * P(w | h')

    This sums to one using only counts, so the successors of a frequent word never need to be grouped together.
    """

    order: int = 3
    prior_mass: float = 2.0
    reserve: float = 0.6

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior_mass <= 0 or not 0 <= self.reserve <= 1:
            raise ValueError(
                "order and prior_mass must be positive, and reserve lie between 0 and 1"
            )


def ngram_keys(
    word_hashes: np.ndarray, tokens: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of all n-grams for n = 1, 2, ... `word_hashes` is indexed by token id."""
    positions = np.arange(len(tokens), dtype=np.int32)
    keys = word_hashes[tokens]
    while True:
        yield positions, keys
        can_extend = tokens[positions] != END
        positions = positions[can_extend] + 1
        keys = mix64(mix64(~keys[can_extend]) + word_hashes[tokens[positions]])


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton with arcs sorted by `state * n_words + word` and failure arcs indexed by state."""

    order: int
    n_words: int
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def covering(
        cls,
        word_hashes: np.ndarray,
        tokens: np.ndarray,
        counts: Iterable[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the subset of the model that is reachable from a token stream.

        `counts` yields one array per order: the training counts of the stream's distinct n-grams, sorted by hash.
        """
        counts = iter(counts)
        ngrams_by_order = ngram_keys(word_hashes, tokens)
        next(ngrams_by_order)
        # For the current order, track the id of the n-gram ending at each position, plus each n-gram's count,
        # probability, last word, source state (its history) and suffix state (the n-gram without its oldest word).
        ngram_ids = tokens
        count = next(counts)
        probability = unigram_probs
        word = np.arange(len(word_hashes))
        source_state = suffix_state = np.full(len(word_hashes), _ROOT, np.int32)
        arcs = []
        failure_arcs = [(np.array([_ROOT], np.int32), np.zeros(1))]
        n_states = 1
        for n in range(1, smoothing.order + 1):
            is_state = (count > 0) & (n < smoothing.order)
            state = np.where(
                is_state,
                n_states + np.cumsum(is_state, dtype=np.int32) - 1,
                suffix_state,
            )
            has_arc = (count > 0) | (n == 1)
            key = (
                source_state[has_arc].astype(np.int64) * len(word_hashes)
                + word[has_arc]
            )
            arcs.append((key, state[has_arc], np.log10(probability[has_arc])))
            if n == smoothing.order:
                break
            count_weight = (1 - smoothing.reserve) / (count + smoothing.prior_mass)
            backoff = smoothing.reserve + smoothing.prior_mass * count_weight
            failure_arcs.append((suffix_state[is_state], np.log10(backoff[is_state])))
            n_states += int(is_state.sum())

            next_ngram_ids, end_positions = _assign_ngram_ids(
                *next(ngrams_by_order), len(tokens)
            )
            history_ids = ngram_ids[end_positions - 1]
            suffix_ids = ngram_ids[end_positions]
            ngram_ids = next_ngram_ids
            count = next(counts)
            word = tokens[end_positions]
            source_state = state[history_ids]
            suffix_state = state[suffix_ids]
            probability = (
                count * count_weight[history_ids]
                + backoff[history_ids] * probability[suffix_ids]
            )

        # State ids increase with n-gram order, so sorting the arcs within each order sorts them globally.
        tables = zip(*map(_sort_by_first_column, arcs), strict=True), zip(
            *failure_arcs, strict=True
        )
        return cls(
            smoothing.order,
            len(word_hashes),
            *(np.concatenate(column) for table in tables for column in table)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in one left-to-right pass. `START` tokens get a weight of 0.

        The stream is split into lanes for vectorized traversal. A state depends only on the last `order - 1` tokens,
        so each lane reads that much preceding context first to reach the same state as a sequential scan.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=START
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT, np.int64)
        weights = np.stack(
            [self._step(states, column) for column in lanes.T][overlap:], axis=1
        ).ravel()[: len(tokens)]
        weights[tokens == START] = 0
        return weights

    def _step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one word, backing off until an arc matches. Return each lane's total weight."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = states[pending] * self.n_words + word_ids[pending]
            arc_indices = np.minimum(
                np.searchsorted(self.arc_keys, lookup_keys), len(self.arc_keys) - 1
            )
            has_arc = self.arc_keys[arc_indices] == lookup_keys
            matched = pending[has_arc]
            arc_indices = arc_indices[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arc_indices]
            states[matched] = self.arc_targets[arc_indices]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights


def _assign_ngram_ids(
    positions: np.ndarray, keys: np.ndarray, n_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to distinct n-grams in hash order. Return the id at each end position and one end position per id."""
    unique_keys, ids = np.unique(keys, return_inverse=True)
    id_by_position = np.zeros(n_tokens, np.int32)
    position_by_id = np.empty(len(unique_keys), np.int32)
    id_by_position[positions], position_by_id[ids] = ids, positions
    return id_by_position, position_by_id


def _sort_by_first_column(columns: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    sort_indices = np.argsort(columns[0])
    for column in columns:
        column[:] = column[sort_indices]
    return columns
