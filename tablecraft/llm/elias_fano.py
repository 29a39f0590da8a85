"""Elias-Fano encoding of a non-decreasing sequence, with random access through ``select``."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<qIIB"
_SAMPLE_INTERVAL = 256


@dataclass(frozen=True)
class EliasFano:
    """Stores n values spanning a range of u in about 2 + log2(u / n) bits each.

    Values are stored as offsets from ``first``. The low ``width`` bits of each offset are packed into ``low``. The
    high bits are unary-coded: offset i sets bit i + (offset >> width) of ``high``. ``samples`` holds the position
    of every 256th set bit.
    """

    first: int
    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode up to 2**30 signed 64-bit values."""
        values = np.asarray(values, np.int64)
        if len(values) > 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease, nor be more than 2**30")
        offsets = (values - values[:1]).view(np.uint64)
        width = max(
            0, (int(offsets.max(initial=0)) // max(len(values), 1)).bit_length() - 1
        )
        low = offsets[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)
        set_bits = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(set_bits.max(initial=-1) + 1, bool)
        high[set_bits] = True
        packed = (
            np.packbits(bits.astype(bool), bitorder="little") for bits in (low, high)
        )
        return cls(
            int(values[:1].sum()),
            len(values),
            width,
            *packed,
            set_bits[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, buffer: bytes | memoryview) -> tuple[EliasFano, memoryview]:
        """Deserialize :meth:`to_bytes` output from the start of ``buffer``. Return it with the remaining bytes."""
        first, count, high_bytes, width = struct.unpack_from(_HEADER_FORMAT, buffer)
        remaining = memoryview(buffer)[struct.calcsize(_HEADER_FORMAT) :]
        arrays = []
        for dtype, size in (
            ("u1", -(-count * width // 8)),
            ("u1", high_bytes),
            ("<u4", -(-count // _SAMPLE_INTERVAL)),
        ):
            arrays.append(np.frombuffer(remaining, dtype, size))
            remaining = remaining[arrays[-1].nbytes :]
        return cls(first, count, width, *arrays), remaining

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.first, self.count, len(self.high), self.width
        )
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the nearest samples."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"entries {start} to {stop} do not lie within {self.count}"
            )
        if start == stop:
            return np.zeros(0, np.int64)
        start_sample, n_skipped = divmod(start, _SAMPLE_INTERVAL)
        end_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else len(self.high) * 8
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_bits(self.high, start_bit, end_bit))[
                n_skipped : n_skipped + stop - start
            ]
        )
        upper = (set_bits - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.width
        )
        lower = _bits(self.low, start * self.width, stop * self.width).reshape(
            stop - start, self.width
        )
        offsets = upper | (lower << np.arange(self.width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return offsets.view(np.int64) + self.first


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
