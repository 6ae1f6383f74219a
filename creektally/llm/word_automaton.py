"""An Aho-Corasick automaton over word IDs, stored in three arrays.

Each state takes 16 bytes. States are numbered in breadth-first order, so the sorted edge list also
indexes the states: edge n leads to state n. The root state and the ID of unknown words are both 0.
Each known word transitions from the root to the state that matches its ID.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Texts are split into lanes (chunks) of this many words, which advance in vectorized steps.
LANE_WORDS = 96


class WordAutomaton(NamedTuple):
    """Finds all occurrences of a set of word sequences in one pass.

    Attributes:
        alphabet: The alphabet size, equal to the maximum word ID plus 1.
        edges: Each state's incoming edge, encoded as ``parent * alphabet + word_id``.
        fallback: Each state's failure link, pointing to the state of its longest proper suffix.
        output: The terminal state of the longest pattern ending at each state, or 0 if none.
        levels: The first state at each depth, starting at depth 1.
    """

    alphabet: int
    edges: np.ndarray
    fallback: np.ndarray
    output: np.ndarray
    levels: np.ndarray

    def occurrences(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield match end positions and the patterns ending there, longest matches first."""
        pattern_states = self.output[self._states(word_ids)]
        positions = np.arange(len(word_ids))
        while len(match_indices := np.flatnonzero(pattern_states)):
            positions = positions[match_indices]
            pattern_states = pattern_states[match_indices]
            yield positions, pattern_states
            pattern_states = self.output[self.fallback[pattern_states]]

    def lengths(self, pattern_states: np.ndarray) -> np.ndarray:
        """Return the number of words in each pattern."""
        return np.searchsorted(self.levels, pattern_states, "right")

    def advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until an edge matches."""
        next_states = word_ids.astype(np.int32)
        pending = np.flatnonzero((states > 0) & (word_ids > 0))
        states = states[pending]
        while len(pending):
            edge_keys = states * np.int64(self.alphabet) + word_ids[pending]
            candidates = self.edges.searchsorted(edge_keys, "right") - 1
            has_edge = self.edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            states = self.fallback[states] * ~has_edge
            pending = pending[states > 0]
            states = states[states > 0]
        return next_states

    def _states(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state after each word. Lane overlap need only cover the longest pattern."""
        overlap = len(self.levels) - 1
        num_lanes = len(word_ids) // LANE_WORDS + 1
        padded = np.pad(word_ids, (overlap, num_lanes * LANE_WORDS - len(word_ids)))
        steps = sliding_window_view(padded, overlap + LANE_WORDS)[::LANE_WORDS].T.copy()
        for step in range(1, len(steps)):
            steps[step] = self.advance(steps[step - 1], steps[step])
        return steps[overlap:].T.ravel()[: len(word_ids)]


def build_automaton(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[WordAutomaton, np.ndarray]:
    """Return an automaton for slices of the 1-based ``word_ids`` and each one's terminal state."""
    alphabet_size = int(word_ids.max(initial=0)) + 1
    edges = [np.arange(alphabet_size)]
    level_ends = [alphabet_size]
    pattern_states = word_ids[starts].astype(np.int64)
    for depth in range(1, lengths.max(initial=0)):
        active_indices = np.flatnonzero(lengths > depth)
        edge_keys = (
            pattern_states[active_indices] * alphabet_size
            + word_ids[starts[active_indices] + depth]
        )
        level, state_offsets = np.unique(edge_keys, return_inverse=True)
        pattern_states[active_indices] = level_ends[-1] + state_offsets
        edges.append(level)
        level_ends.append(level_ends[-1] + len(level))

    edges = np.concatenate(edges)
    failure_links, output = np.zeros((2, len(edges)), np.int32)
    output[pattern_states] = pattern_states
    automaton = WordAutomaton(
        alphabet_size, edges, failure_links, output, np.array([1, *level_ends[:-1]])
    )
    for level in map(slice, level_ends, level_ends[1:]):
        parents, last_word_ids = np.divmod(edges[level], alphabet_size)
        failure_links[level] = automaton.advance(failure_links[parents], last_word_ids)
        output[level] = np.maximum(output[level], output[failure_links[level]])
    return automaton, pattern_states
