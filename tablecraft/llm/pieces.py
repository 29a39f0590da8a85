"""SentencePiece tokenization: unigram Viterbi encoding with byte fallback, and lossless decoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tablecraft.errors import ConfigError
from tablecraft.llm.arrays import (
    from_byte_buffer,
    encode_in_parts,
    get_lengths,
    build_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    records,
)
from tablecraft.llm.double_array import DoubleArrayTrie
from tablecraft.llm.frames import (
    column,
    apply_in_chunks,
    to_valid_utf8,
    with_struct_fields,
)

SPACE_MARKER = "\u2581"
UNKNOWN_SURFACE = " \u2047 "
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Byte pieces use the format ``<0x0A>``."""

    text: str
    score: float = 0.0
    kind: Literal["normal", "byte", "control", "unknown"] = "normal"

    @property
    def surface(self) -> bytes:
        """The bytes that this piece decodes to."""
        if self.kind == "byte":
            return bytes([int(self.text[1:-1], 16)])
        surface_by_kind = {
            "normal": self.text.replace(SPACE_MARKER, " "),
            "control": "",
            "unknown": UNKNOWN_SURFACE,
        }
        return surface_by_kind[self.kind].encode()


def read_pieces(path: str) -> list[Piece]:
    """Read the vocabulary of a SentencePiece model file, ordered by id, with log-probability scores.

    A unigram model provides its own log probabilities. A BPE model only has integer merge ranks, so its
    pieces are assigned log probabilities by Zipf's law, based on their position in the vocabulary.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(weights / weights.sum())

    def get_kind(piece_id: int) -> str:
        if model.is_control(piece_id) or model.is_unused(piece_id):
            return "control"
        return (
            "byte"
            if model.is_byte(piece_id)
            else "unknown" if model.is_unknown(piece_id) else "normal"
        )

    return [Piece(model.id_to_piece(i), float(scores[i]), get_kind(i)) for i in ids]


def encode_pieces(
    docs: DataFrame,
    vocabulary: Sequence[Piece],
    *,
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``ids`` (the piece ids of its highest-scoring segmentation) and ``n_tokens``.

    A leading space is prepended; no other normalization is applied. A character without its own piece can fall back
    to byte pieces, at the minimum score minus a penalty. So does a literal space marker, and strings like ``</s>``
    are treated as plain text, so encoding is lossless. ``verify`` decodes the ids again and adds a ``round_trip``
    column. Ties between segmentations go to the one with the longer first piece.

    A null text gets null ids and an empty text gets an empty list; both have zero tokens. All rows and other
    columns are preserved, but columns named like the output columns are overwritten.
    """
    if len({piece.surface for piece in vocabulary if piece.kind == "byte"}) < 256:
        raise ConfigError("the vocabulary needs a byte piece for each of the 256 bytes")
    codec = UnigramCodec(vocabulary)

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        verification_fields = (
            {"round_trip": pc.equal(codec.decode(ids), texts).fill_null(True)}
            if verify
            else {}
        )
        return records(
            ids=ids, n_tokens=get_lengths(ids).astype(np.int64), **verification_fields
        )

    output_schema = "ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    return with_struct_fields(
        docs,
        apply_in_chunks(encode, to_valid_utf8(text_column), output_schema, 2 << 20),
    )


def decode_pieces(
    docs: DataFrame,
    vocabulary: Sequence[Piece],
    *,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each list of ids into ``text_column``, adding or replacing that column. A null list decodes to null.

    Space markers become spaces, and one leading space is stripped. Control pieces decode to an empty string, null
    and unknown ids to a double question mark, and invalid UTF-8 bytes to the replacement character.
    """
    ids = column(ids_column).cast("array<long>")
    return docs.withColumn(
        text_column,
        apply_in_chunks(UnigramCodec(vocabulary).decode, ids, "string", 1 << 20),
    )


class UnigramCodec:
    """Encodes and decodes texts, one Arrow batch at a time."""

    def __init__(self, vocabulary: Sequence[Piece]):
        surfaces = [piece.surface for piece in vocabulary]
        surface_to_id = {
            surfaces[i]: i
            for i, piece in enumerate(vocabulary)
            if piece.kind == "normal" and piece.text
        }
        byte_to_id = {
            surfaces[i][0]: i
            for i, piece in enumerate(vocabulary)
            if piece.kind == "byte"
        }
        self._trie = DoubleArrayTrie(surface_to_id)
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        # An extra sentinel id represents both byte-fallback characters and out-of-vocabulary ids.
        self._outside = len(vocabulary)
        min_score = min(
            (vocabulary[i].score for i in surface_to_id.values()), default=0.0
        )
        self._scores = np.array(
            [*(piece.score for piece in vocabulary), min_score - FALLBACK_PENALTY],
            np.float32,
        )
        self._surfaces = pa.array(
            [*surfaces, UNKNOWN_SURFACE.encode()], pa.large_binary()
        )
        # Every segmentation has a boundary between two characters that no piece spans, so it is safe to split there.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for surface in surface_to_id for pair in pairwise(surface)
        }:
            self._may_cut[byte_pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        ids = encode_in_parts(prefixed, self._may_cut, self._encode_parts)
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._outside), flat_ids, self._outside
        )
        data, offsets = to_byte_buffer(self._surfaces.take(lookup_ids))
        raw_texts = from_byte_buffer(
            data, offsets[lengths_to_offsets(get_lengths(ids))]
        ).to_pylist()
        texts = [raw.removeprefix(b" ").decode(errors="replace") for raw in raw_texts]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode each non-empty part by following its Viterbi path, vectorized across all parts."""
        data, offsets = to_byte_buffer(parts)
        part_ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        best_piece, best_end = self._viterbi(data, part_ends)
        ids = np.full(len(data), -1, np.int32)
        positions = offsets[:-1]
        while len(positions):
            ids[positions] = best_piece[positions]
            ends = best_end[positions]
            positions = ends[ends < part_ends[positions]]
        positions = np.flatnonzero(ids == self._outside)
        ends = best_end[positions]
        while len(positions):
            ids[positions] = self._byte_ids[data[positions]]
            has_next_byte = positions + 1 < ends
            positions = positions[has_next_byte] + 1
            ends = ends[has_next_byte]
        positions = np.flatnonzero(ids >= 0)
        return build_list_array(ids[positions], np.searchsorted(positions, offsets))

    def _viterbi(
        self, data: np.ndarray, part_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each character, return the id and end offset of the first piece on the best path to its part's end."""
        starts, ends, piece_ids = self._lattice(data, part_ends)
        distances = part_ends[starts] - starts
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        best_score = np.full(len(data) + 1, -np.inf)
        best_piece, best_end = np.zeros((2, len(data)), np.int32)
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(distances)).tolist()):
            edges = order[lo:hi]
            start = starts[edges]
            end = ends[edges]
            piece_id = piece_ids[edges]
            path_score = self._scores[piece_id] + np.where(
                end < part_ends[start], best_score[end], 0.0
            )
            np.maximum.at(best_score, start, path_score)
            np.maximum.at(best_end, start, end * (path_score == best_score[start]))
            is_best = end == best_end[start]
            best_piece[start[is_best]] = piece_id[is_best]
        return best_piece, best_end

    def _lattice(
        self, data: np.ndarray, part_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match, plus a fallback edge per character without its own piece."""
        starts, ends, piece_ids = self._trie.matches(data, part_ends)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        char_ends[starts[ends == char_ends[starts]]] = 0
        fallback_starts = np.flatnonzero(char_ends).astype(np.int32)
        fallback_ids = np.full(len(fallback_starts), self._outside, np.int32)
        return (
            np.append(starts, fallback_starts),
            np.append(ends, char_ends[fallback_starts]),
            np.append(piece_ids, fallback_ids),
        )
