"""Helpers for processing Arrow batches in tasks: size-bounded chunks, byte buffers and dictionary-encoded words."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def iter_bounded_ranges(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges of segments totalling at most ``max_size``. An oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )


def iter_chunks(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole strings or lists, so working memory scales with ``max_size`` rather than batch size."""
    for start, end in iter_bounded_ranges(
        lengths_to_offsets(get_lengths(values)), max_size
    ):
        yield values[start:end]


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte array and their offsets into it. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the data. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Split values into lists at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a batch of texts. Each code is an index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase ASCII letters, split on ASCII whitespace and encode the words. Null texts have no words."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(get_lengths(words)),
        )

    def padded(self, values: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's entry in ``values``, with ``padding`` zeros after every text, and the new offsets."""
        shifts = np.arange(len(self.offsets)) * padding
        padded = np.zeros(len(self.codes) + shifts[-1], values.dtype)
        padded[
            np.arange(len(self.codes)) + np.repeat(shifts[:-1], np.diff(self.offsets))
        ] = values[self.codes]
        return padded, self.offsets + shifts


def encode_in_parts(
    texts: pa.Array, can_split: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Tokenize texts by splitting them into parts and encoding each distinct part once.

    ``can_split[a, b]`` is true if splitting between bytes ``a`` and ``b`` does not change the tokenization.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = from_byte_buffer(data, boundaries).dictionary_encode()
    token_ids = encode(parts.dictionary).take(parts.indices)
    return build_list_array(
        token_ids.flatten(),
        token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )
