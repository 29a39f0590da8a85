"""Signature trees over token sets, with a dual-tree traversal for set similarity joins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

_FAN_OUT = 4
_MAX_WORDS_PER_BATCH = 1 << 19


def build_shared_token_bitmaps(token_sets: pa.ListArray) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, with one bit per token that occurs in at least two sets.

    Bits never collide, so the popcount of the AND of two bitmaps is the exact intersection size.
    """
    token_codes = token_sets.flatten().dictionary_encode().indices.to_numpy()
    set_indices = token_sets.value_parent_indices().to_numpy()
    is_shared = np.bincount(token_codes) > 1
    shared_mask = is_shared[token_codes]
    bit_indices = (np.cumsum(is_shared) - 1)[token_codes[shared_mask]]
    n_words = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(token_sets) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        set_indices[shared_mask] * n_words + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps.reshape(len(token_sets), n_words)


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth. Each stores the OR of its subtree's bitmaps and the minimum and maximum set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> _TreeLevel:
        group_starts = np.arange(0, len(self), _FAN_OUT)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


class SignatureTree:
    """A balanced tree whose leaves are the sets at ``set_indices``, sorted so that similar sets are adjacent."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, set_indices: np.ndarray):
        # Bits are assigned in order of first token occurrence, so sets that share tokens start in the same word.
        first_nonzero_word = (bitmaps[set_indices] != 0).argmax(axis=1)
        self._members = set_indices[
            np.lexsort((sizes[set_indices], first_nonzero_word))
        ]
        self._levels = [
            _TreeLevel(
                bitmaps[self._members], sizes[self._members], sizes[self._members]
            )
        ]
        while len(self._levels[-1]) > _FAN_OUT:
            self._levels.append(self._levels[-1].parents())

    def join(
        self, other: SignatureTree, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs of sets with a Jaccard similarity of at least ``threshold``, in batches.

        Both trees are traversed together, and a node pair is pruned as soon as the upper bound on its overlap
        is too small. The bound is exact at the leaves. A self-join yields each pair once.
        """
        batch_size = max(
            1,
            _MAX_WORDS_PER_BATCH // max(_FAN_OUT**2, self._levels[0].bitmaps.shape[1]),
        )
        top_level_pairs = np.indices(
            (len(self._levels[-1]), len(other._levels[-1]))
        ).reshape(2, -1)
        stack = [(len(self._levels) - 1, len(other._levels) - 1, *top_level_pairs)]
        while stack:
            left_height, right_height, left, right = stack.pop()
            if len(left) > batch_size:
                stack.append(
                    (left_height, right_height, left[batch_size:], right[batch_size:])
                )
                left = left[:batch_size]
                right = right[:batch_size]
            left_level = self._levels[left_height]
            right_level = other._levels[right_height]
            is_valid = (left < len(left_level)) & (right < len(right_level))
            if other is self:
                is_valid &= left <= right if left_height else left < right
            left, right = _may_link(
                left_level, left[is_valid], right_level, right[is_valid], threshold
            )
            if not len(left):
                continue
            if left_height == right_height == 0:
                yield self._members[left], other._members[right]
                continue
            left_fan_out, right_fan_out = (
                _FAN_OUT if height else 1 for height in (left_height, right_height)
            )
            left_offsets, right_offsets = np.indices(
                (left_fan_out, right_fan_out)
            ).reshape(2, -1)
            child_pairs = (left[:, None] * left_fan_out + left_offsets).ravel(), (
                right[:, None] * right_fan_out + right_offsets
            ).ravel()
            stack.append(
                (max(left_height - 1, 0), max(right_height - 1, 0), *child_pairs)
            )


def _may_link(
    ours: _TreeLevel,
    left: np.ndarray,
    theirs: _TreeLevel,
    right: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs whose upper bound on Jaccard similarity meets the threshold."""
    max_overlap = np.bitwise_count(ours.bitmaps[left] & theirs.bitmaps[right]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        max_overlap, np.minimum(ours.largest[left], theirs.largest[right])
    )
    union_size = (
        np.maximum(ours.smallest[left], max_overlap)
        + np.maximum(theirs.smallest[right], max_overlap)
        - max_overlap
    )
    is_candidate = (
        max_overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return left[is_candidate], right[is_candidate]
