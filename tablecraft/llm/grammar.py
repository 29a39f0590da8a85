"""Infer a probabilistic automaton from example tokens by state merging (ALERGIA, Carrasco and Oncina).

Each state predicts the next character or the end of the token. Transitions depend only on the character class.
Otherwise, the counts in a prefix tree over random keys would become too sparse after two characters.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable

import numpy as np

ALPHABET = string.digits + string.ascii_letters + "+/_-"

_END_SYMBOL = "\0"
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/",
    "_",
    "-",
    _END_SYMBOL,
)
_CHAR_TO_CLASS = {
    char: char_class for char_class, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_MIN_VECTORIZED_TOKENS = 32


class _State:
    """An automaton state, with counts of the next character or end symbol and a transition per character class."""

    def __init__(self) -> None:
        self.counts: Counter[str] = Counter()
        self.children: dict[int, _State] = {}

    def shares(self) -> Counter[str | int]:
        """Return the relative frequency of each character and each character class."""
        frequencies = Counter()
        total = self.counts.total()
        for char, count in self.counts.items():
            frequencies[char] = count / total
            frequencies[_CHAR_TO_CLASS[char]] += count / total
        return frequencies


class ProbabilisticAutomaton:
    """A probabilistic automaton learned from tokens over :data:`ALPHABET`.

    Two states are not merged if the Hoeffding test distinguishes their suffix distributions at the ``significance``
    level. Each state reserves probability mass for unseen characters equal to the fraction of its observations
    that are singletons (the Good-Turing estimate), and at least ``min_novelty``.
    """

    def __init__(
        self,
        tokens: Iterable[str],
        significance: float = 0.01,
        min_novelty: float = 1e-9,
    ):
        states = _merge_states(
            _build_prefix_tree(tokens), math.sqrt(math.log(2 / significance) / 2)
        )
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        self.n_states = len(states)
        self._next = np.zeros(len(states) * 128, np.intp)
        self._bits = np.full(len(states) * 128, -np.inf)
        for state, state_id in state_ids.items():
            for char, probability in _smoothed_probabilities(
                state, min_novelty
            ).items():
                index = state_id * 128 + ord(char)
                self._next[index] = (
                    state_ids[state.children.get(_CHAR_TO_CLASS[char], state)] * 128
                )
                self._bits[index] = math.log2(probability)

    def log2_likelihood(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the base-2 log probability of each token ``data[start:end]``.

        Tokens are sorted longest first and scored in vectorized steps. The last few, which can be megabytes of
        encoded file data, are finished in a scalar loop, since a vectorized step costs as much for them as for dozens.
        """
        order = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[order], ends[order]
        states = np.zeros(len(order), np.intp)
        scores = np.zeros(len(order))
        for step, n_active in enumerate(
            len(order) - np.cumsum(np.bincount(ends - starts))
        ):
            if n_active < _MIN_VECTORIZED_TOKENS:
                suffixes = (
                    data[starts[i] + step : ends[i]].tobytes() for i in range(n_active)
                )
                self._finish(suffixes, states, scores)
                break
            indices = states[:n_active] + data[starts[:n_active] + step]
            scores[:n_active] += self._bits[indices]
            states[:n_active] = self._next[indices]
        scores[order] = scores + self._bits[states + ord(_END_SYMBOL)]
        return scores

    def _finish(
        self, suffixes: Iterable[bytes], states: np.ndarray, scores: np.ndarray
    ) -> None:
        """Score each remaining token suffix, updating the leading entries of ``states`` and ``scores`` in place."""
        transitions = self._next.tolist()
        log_probs = self._bits.tolist()
        for i, suffix in enumerate(suffixes):
            state, score = int(states[i]), float(scores[i])
            for byte in suffix:
                score += log_probs[state + byte]
                state = transitions[state + byte]
            states[i], scores[i] = state, score


def _build_prefix_tree(tokens: Iterable[str]) -> _State:
    root = _State()
    for token in tokens:
        state = root
        for char in token:
            state.counts[char] += 1
            if (char_class := _CHAR_TO_CLASS[char]) not in state.children:
                state.children[char_class] = _State()
            state = state.children[char_class]
        state.counts[_END_SYMBOL] += 1
    return root


def _merge_states(root: _State, bound_factor: float) -> list[_State]:
    """Run red-blue state merging on the prefix tree and return the final (red) states.

    Frontier (blue) states are processed most frequent first. Each is merged into a compatible red state, or
    promoted to red if there is none.
    """
    red_states = {root: None}
    while frontier := [
        (s, label, child)
        for s in red_states
        for label, child in s.children.items()
        if child not in red_states
    ]:
        parent, label, child = max(frontier, key=lambda edge: edge[2].counts.total())
        if candidates := [
            state for state in red_states if _is_compatible(state, child, bound_factor)
        ]:
            parent.children[label] = max(
                candidates, key=lambda state: _log_likelihood(state, child)
            )
            _fold_subtree(parent.children[label], child)
        else:
            red_states[child] = None
    return list(red_states)


def _is_compatible(state: _State, subtree: _State, bound_factor: float) -> bool:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        bound = bound_factor * (
            target.counts.total() ** -0.5 + source.counts.total() ** -0.5
        )
        if bound >= 1:
            continue
        differences = target.shares()
        differences.subtract(source.shares())
        if max(map(abs, differences.values())) > bound:
            return False
        stack += [
            (target.children[label], child)
            for label, child in source.children.items()
            if label in target.children
        ]
    return True


def _log_likelihood(state: _State, other: _State) -> float:
    """Return the log likelihood of the counts in ``other`` under the distribution of ``state``."""
    probabilities = _smoothed_probabilities(state, 1e-3)
    return sum(
        count * math.log(probabilities[char]) for char, count in other.counts.items()
    )


def _fold_subtree(state: _State, subtree: _State) -> None:
    """Merge a subtree's counts into the states reached from ``state`` by the same transitions."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for label, child in source.children.items():
            if label in target.children:
                stack.append((target.children[label], child))
            else:
                target.children[label] = child


def _smoothed_probabilities(state: _State, min_novelty: float) -> dict[str, float]:
    total = state.counts.total()
    unseen_mass = (
        max(min_novelty, list(state.counts.values()).count(1) / total) if total else 1.0
    )
    return {
        c: (1 - unseen_mass) * state.counts[c] / max(total, 1)
        + unseen_mass / len(_CHAR_TO_CLASS)
        for c in _CHAR_TO_CLASS
    }
