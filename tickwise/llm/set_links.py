"""Rows grouped by index entry inside tasks, and parity bitmaps of sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BITMAP_BYTES = 256


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """For each of some classes of tokens, whether the set has an odd number of them."""
    bits = np.bincount((tokens % np.uint64(BITMAP_BYTES * 8)).astype(np.int64), minlength=BITMAP_BYTES * 8) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def _whole_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by entry, cut only between entries, and where each entry starts (and the end)."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        entry = held["entry"].to_numpy()
        before = np.flatnonzero(entry != entry[-1])
        if len(before):
            end = int(before[-1]) + 1
            yield held.slice(0, end), _starts(entry[:end])
            held = held.slice(end)
    if held is not None and held.num_rows:
        yield held, _starts(held["entry"].to_numpy())


def _starts(entry: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1], [True]]))
