"""Track CSV quote state across the lines of a file block, within the task that reads the block.

In SQL, carrying state between rows requires a window function, which would shuffle and sort all of the text.
Each input line has two flags: whether it ends inside quotes when it starts outside them, and when it starts inside.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

BLOCK_SUMMARY_SCHEMA = """
    file string, block bigint, length bigint, from_outside boolean, from_inside boolean,
    records_from_outside bigint, records_from_inside bigint
"""
FRAGMENT_SCHEMA = """
    file string, block bigint, stretch bigint, record_no bigint, starts_quoted boolean, ends_quoted boolean, text string
"""

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each block's final quote state and the number of records ending in it, for both initial states."""
    for metadata, block_batches in groupby(
        _split_batches_by_block(batches), _get_block_metadata
    ):
        states = {"from_outside": False, "from_inside": True}
        record_counts = Counter()
        for lines in block_batches:
            for state_key, state in states.items():
                in_quotes = _compute_quote_states(lines, state)
                states[state_key] = bool(in_quotes[-1])
                record_counts[f"records_{state_key}"] += int((~in_quotes[1:]).sum())
        yield pa.RecordBatch.from_pylist([{**metadata, **states, **record_counts}])


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines into records, given each block's ``starts_quoted`` and ``first_record``.

    A record that spans a block or batch boundary is emitted as fragments, ordered by ``block`` and
    ``stretch`` (the index of the batch within its block).
    """
    for metadata, block_batches in groupby(
        _split_batches_by_block(batches), _get_block_metadata
    ):
        for batch_index, lines in enumerate(block_batches):
            if batch_index == 0:
                state = lines["starts_quoted"][0].as_py()
                record_no = lines["first_record"][0].as_py()
            in_quotes = _compute_quote_states(lines, state)
            offsets = np.concatenate(
                [[0], np.flatnonzero(~in_quotes[1:-1]) + 1, [len(lines)]]
            )
            batch_key = {
                "file": metadata["file"],
                "block": metadata["block"],
                "stretch": batch_index,
            }
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(value, len(offsets) - 1)
                        for name, value in batch_key.items()
                    },
                    "record_no": record_no + np.arange(len(offsets) - 1),
                    "starts_quoted": in_quotes[offsets[:-1]],
                    "ends_quoted": in_quotes[offsets[1:]],
                    "text": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, lines["text"]), "\n"
                    ),
                }
            )
            state = in_quotes[-1]
            record_no = record_no + (~in_quotes[1:]).sum()


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the Arrow batches at block boundaries."""
    for lines in batches:
        block_changed = pc.or_(
            *(
                pc.not_equal(lines[name][1:], lines[name][:-1])
                for name in ("file", "block")
            )
        )
        boundaries = np.flatnonzero(block_changed.to_numpy(zero_copy_only=False)) + 1
        yield from (
            lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])
        )


def _get_block_metadata(lines: pa.RecordBatch) -> dict[str, str | int]:
    return {name: lines[name][0].as_py() for name in ("file", "block", "length")}


def _compute_quote_states(lines: pa.RecordBatch, starts_quoted: bool) -> np.ndarray:
    """Return whether the text is inside quotes before the first line and after each line.

    A line preserves the state, toggles it, or resets it to a fixed value. The state after a line is therefore
    the value of the last reset (or the initial state), flipped once for each toggle since then.
    """
    from_outside, from_inside = (
        np.append(starts_quoted, lines[name].to_numpy(zero_copy_only=False))
        for name in ("from_outside", "from_inside")
    )
    toggle_counts = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_counts)), 0)
    )
    return (
        from_outside[last_reset] + toggle_counts - toggle_counts[last_reset]
    ) % 2 == 1
