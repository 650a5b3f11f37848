"""Texts of an Arrow batch as flat byte arrays, in blocks of bounded size, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
# The white space that separates words: space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Yields (rows, data, starts): a slice of a batch, its texts' UTF-8 bytes end to end, and each text's start.

    `starts` has one entry more than there are rows. A block holds at most `limit` bytes of text, or one
    text that is longer. A missing text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index("text")).cast(pa.large_string()).fill_null("")
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(text):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            yield batch.slice(row, stop - row), data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
            row = stop


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in a block, and for each text the number of words before it (one entry more)."""
    inside = ~IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = starts[:-1][np.diff(starts) > 0]
    opens[first] = inside[first]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[first[first > 0] - 1] = inside[first[first > 0] - 1]
    begin = np.flatnonzero(opens)
    return begin, np.flatnonzero(closes) + 1, np.searchsorted(begin, starts)


def word_names(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word that depends on its bytes alone: a sum of scrambled (position, byte) pairs."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    sizes = end - begin
    total = int(sizes.sum())
    first = np.cumsum(sizes) - sizes
    place = np.arange(total, dtype=np.int64) - np.repeat(first, sizes)
    letters = data[place + np.repeat(begin, sizes)]
    return mix64(np.add.reduceat(mix64((place.astype(np.uint64) << np.uint64(8)) + letters + np.uint64(1 << 60)), first)
                 + sizes.astype(np.uint64))
