"""Cross-parsing: greedily split texts into the longest phrases that occur in an exemplar text."""

from __future__ import annotations

import numpy as np

_LANE_BYTES = 256
_WARMUP_BYTES = 48


class SuffixAutomaton:
    """The suffix automaton of an exemplar text, stored as a transition table in which a mismatch starts a new phrase.

    State 0 is the root, and symbol 0 represents any byte missing from the exemplar. The states after the root are
    copies of its children, entered only on the first byte of a phrase, so the state id identifies phrase starts.
    """

    def __init__(self, exemplar: bytes):
        alphabet = sorted(set(exemplar))
        self._symbols = np.zeros(256, np.uint16)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._first_states = state_offset = len(alphabet)
        root_transitions, *other_transitions = _build_transitions(
            self._symbols[list(exemplar)].tolist()
        )
        n_states = 1 + state_offset + len(other_transitions)
        self.table = np.tile(
            np.arange(state_offset + 1, dtype=np.min_scalar_type(n_states)),
            (n_states, 1),
        )
        for state, transitions in enumerate(other_transitions, state_offset + 1):
            for symbol, target in transitions.items():
                self.table[state, symbol] = state_offset + target
        for symbol, target in root_transitions.items():
            self.table[symbol] = self.table[state_offset + target]

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a phrase, which is either the longest match or a single unknown byte.

        The data is parsed speculatively in parallel lanes. Each lane starts from a predicted end state of the previous
        lane and is reparsed until that prediction is correct, so the result equals that of a sequential parse.
        """
        lanes = np.resize(data, (len(data) // _LANE_BYTES + 1, _LANE_BYTES))
        symbols_by_step = self._symbols.take(np.ascontiguousarray(lanes.T))
        is_phrase_start = np.empty(symbols_by_step.shape, bool)
        end_states, _ = self._walk(
            np.zeros(len(lanes), self.table.dtype), symbols_by_step[-_WARMUP_BYTES:]
        )
        start_states = np.full(len(lanes), -1)
        while len(
            stale_lanes := np.flatnonzero(
                start_states != (start_states := np.append(0, end_states[:-1]))
            )
        ):
            lane_idx = stale_lanes if len(stale_lanes) < len(lanes) else slice(None)
            end_states[lane_idx], is_phrase_start[:, lane_idx] = self._walk(
                start_states[lane_idx], symbols_by_step[:, lane_idx]
            )
        return is_phrase_start.T.ravel()[: len(data)]

    def _walk(
        self, states: np.ndarray, symbols_by_step: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        flat_table = self.table.ravel()
        n_symbols = np.intp(self.table.shape[1])
        is_phrase_start = np.empty(symbols_by_step.shape, bool)
        for step, symbols in enumerate(symbols_by_step):
            states = flat_table.take(states * n_symbols + symbols)
            is_phrase_start[step] = states <= self._first_states
        return states, is_phrase_start


def _build_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build the per-state transitions of the minimal suffix automaton, using the online algorithm of Blumer et al."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
