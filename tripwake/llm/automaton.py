"""Aho-Corasick automaton (1975) over integer word IDs, using 16 bytes per state."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tripwake.llm.texts import lengths_to_bounds

_DEPTHS_PER_LANE = 8


class Automaton:
    """Multi-pattern matcher for the slices of `symbols` defined by `starts` and `lengths`.

    Symbol IDs start at 1; in input text, 0 represents any out-of-vocabulary symbol. States are
    numbered breadth-first from the root (0), so their incoming edges, encoded as
    `state << 32 | symbol`, are in ascending order. `finals` holds each pattern's final state.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._depth = int(lengths.max(initial=1))
        self._build_trie(symbols, starts, lengths)
        self._failure = np.zeros(len(self._edges), np.int32)
        # Output links: the deepest final state on each state's failure chain, including itself.
        self._output = np.zeros(len(self._edges), np.int32)
        self._output[self.finals] = self.finals
        for start, end in pairwise(self._levels[2:]):
            edges = self._edges[start:end]
            output = self._output[start:end]
            failure = self._step(self._failure[edges >> 32], edges & 0xFFFFFFFF)
            self._failure[start:end] = failure
            np.maximum(output, self._output[failure], out=output)

    def _build_trie(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.finals, levels = np.zeros(len(starts), np.int64), [np.array([-1])]
        for depth in range(self._depth):
            active = np.flatnonzero(lengths > depth)
            edge_keys = self.finals[active] << 32 | symbols[starts[active] + depth]
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.finals[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._edges, self._levels = np.concatenate(levels), lengths_to_bounds(
            list(map(len, levels))
        )
        self._from_root = np.zeros(symbols.max(initial=0) + 1, np.int32)
        self._from_root[levels[1]] = 1 + np.arange(len(levels[1]))

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and final state of every pattern match."""
        finals = self._output[self._states(text)]
        last_pos = np.flatnonzero(finals)
        matches = [(last_pos, finals := finals[last_pos])]
        while len(last_pos):
            suffix_states = self._output[self._failure[finals]]
            last_pos = last_pos[suffix_states > 0]
            finals = suffix_states[suffix_states > 0]
            matches.append((last_pos, finals))
        last_pos, finals = np.concatenate(matches, axis=1)
        lengths = np.searchsorted(self._levels, finals, "right") - 1
        return last_pos + 1 - lengths, last_pos + 1, finals

    def _states(self, text: np.ndarray) -> np.ndarray:
        """Return the automaton state after each symbol.

        A state never depends on more symbols than the longest pattern has, so the text is split
        into lanes that overlap by that much context and are advanced in vectorised steps.
        """
        overlap = self._depth - 1
        lane_size = _DEPTHS_PER_LANE * self._depth
        n_lanes = -(-len(text) // lane_size)
        padded = np.pad(text, (overlap, n_lanes * lane_size - len(text)))
        visited = np.empty((overlap + lane_size, n_lanes), np.int32)
        states = np.zeros(n_lanes, np.int32)
        for offset in range(overlap + lane_size):
            visited[offset] = states = self._step(
                states, padded[offset::lane_size][:n_lanes]
            )
        return visited[overlap:].T.ravel()[: len(text)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until an edge matches."""
        next_states = self._from_root[symbols]
        lanes = np.flatnonzero((states > 0) & (symbols > 0))
        states = states[lanes]
        while len(lanes):
            edge_keys = states.astype(np.int64) << 32 | symbols[lanes]
            candidate_states = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[candidate_states] == edge_keys
            next_states[lanes[has_edge]] = candidate_states[has_edge]
            states = np.where(has_edge, 0, self._failure[states])
            lanes = lanes[states > 0]
            states = states[states > 0]
        return next_states
