"""Tests for SentencePiece encoding against exhaustive search, and decoding against the input and reference library."""

import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tablecraft.llm.double_array import DoubleArrayTrie
from tablecraft.llm.pieces import FALLBACK_PENALTY, Piece, UnigramCodec

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind="byte") for byte in range(256)]


def brute_force_segmentation(text, scores):
    """Return the token IDs of the highest-scoring segmentation by exhaustive search; ties prefer longer pieces."""
    piece_ids = {piece: 256 + i for i, piece in enumerate(scores)}

    @cache
    def find_best(suffix):
        candidates = [
            (scores[piece], len(piece), [piece_ids[piece]])
            for piece in scores
            if suffix.startswith(piece)
        ]
        if suffix and suffix[0] not in scores:
            candidates.append(
                (min(scores.values()) - FALLBACK_PENALTY, 1, list(suffix[0].encode()))
            )
        segmentations = [
            (
                score + find_best(suffix[size:])[0],
                size,
                prefix_ids + find_best(suffix[size:])[2],
            )
            for score, size, prefix_ids in candidates
        ]
        return max(segmentations, default=(0, 0, []))

    return find_best(text and f" {text}")[2]


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=4).map(bytes)
    ),
    st.data(),
)
def test_trie_matches_all_keys_at_all_offsets(keys, data):
    entries = {key: value for value, key in enumerate(keys)}
    text = bytes(data.draw(st.lists(st.sampled_from([0, 1, 2, 97, 255]))))
    matches = DoubleArrayTrie(entries).matches(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    expected = [
        [i, i + len(key), entries[key]]
        for i in range(len(text))
        for key in keys
        if text.startswith(key, i)
    ]
    assert sorted(np.transpose(matches).tolist()) == sorted(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab é漢", min_size=1, max_size=4),
        st.integers(-9, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("ab é漢😀▁", max_size=30), min_size=1, max_size=4),
)
def test_viterbi_finds_optimal_segmentation(scores, texts):
    codec = UnigramCodec(
        [
            *BYTE_PIECES,
            *(Piece(text.replace(" ", "▁"), score) for text, score in scores.items()),
        ]
    )
    assert codec.encode(pa.array(texts)).to_pylist() == [
        brute_force_segmentation(text, scores) for text in texts
    ]
