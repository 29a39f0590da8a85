"""Tests for Elias-Fano encoding, and for token files against full-text tokenizer output."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tablecraft.llm.elias_fano import EliasFano

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20)).map(sorted))
def test_sorted_sequence_round_trips_through_serialization(values):
    sequence, remaining_bytes = EliasFano.from_bytes(
        EliasFano.encode(values).to_bytes() + b"next"
    )
    assert (
        sequence.select(0, len(values)).tolist() == values
        and remaining_bytes == b"next"
    )


def test_select_supports_random_access_and_encoding_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 5120))
    sequence = EliasFano.encode(values)
    assert [sequence.select(i, i + 1)[0] for i in range(len(values))] == values.tolist()
    assert (sequence.select(255, 1025) == values[255:1025]).all()
    assert len(sequence.to_bytes()) * 8 / len(values) < 2.2 + np.log2(
        values[-1] / len(values)
    )
    with pytest.raises(IndexError):
        sequence.select(5120, 5121)
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
