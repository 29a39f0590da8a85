"""A double-array trie over byte strings, with vectorized search from many start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers.

    State ``s`` transitions to ``base[s] + b`` on byte ``b`` if ``check[base[s] + b] == s``. State 0 is the root.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        bases, parents, values = {}, {}, {}
        occupied = bytearray(b"\x01")
        queue = deque([(0, 0, sorted(entries))])
        search_start = 0
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[state] = entries[keys.pop(0)]
            children = {
                label: list(child_keys)
                for label, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # A single child fits any free slot. Multi-child states skip the range where earlier ones did not fit.
            bases[state] = _allocate_base(
                occupied, list(children), search_start if len(children) > 1 else 0
            )
            if len(children) > 1:
                search_start = bases[state]
            for label, child_keys in children.items():
                parents[bases[state] + label] = state
                queue.append((bases[state] + label, depth + 1, child_keys))
        self.base, self.check, self.value = (
            _to_dense_array(sparse, len(occupied) + 256, fill_value)
            for sparse, fill_value in ((bases, 0), (parents, -1), (values, -1))
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key in ``data`` with ``end <= limits[start]``, shortest first."""
        starts = ends = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        results = [(starts[:0], ends[:0], states[:0])]
        while len(starts):
            next_states = self.base[states] + data[ends]
            has_transition = self.check[next_states] == states
            starts = starts[has_transition]
            ends = ends[has_transition] + 1
            states = next_states[has_transition]
            values = self.value[states]
            is_key = values >= 0
            results.append((starts[is_key], ends[is_key], values[is_key]))
            below_limit = ends < limits[starts]
            starts = starts[below_limit]
            ends = ends[below_limit]
            states = states[below_limit]
        return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))


def _allocate_base(occupied: bytearray, labels: list[int], base: int) -> int:
    """Return the first base at or after ``base`` with a free slot for every label, and mark those slots occupied."""
    occupied.extend(bytes(max(0, occupied.rfind(1) + 513 - len(occupied))))
    while True:
        base = occupied.find(0, base + labels[0]) - labels[0]
        if not any(occupied[base + label] for label in labels):
            break
        base += 1
    for label in labels:
        occupied[base + label] = 1
    return base


def _to_dense_array(sparse: dict[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value, np.int32)
    array[list(sparse)] = list(sparse.values())
    return array
