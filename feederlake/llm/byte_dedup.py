"""Removing repeated byte strings, found through anchors that depend on a string's own content.

Every 400-byte string is anchored at the place inside it whose next 8 bytes have the smallest hash. Strings with
the same 64 bytes at their anchors form a group, and only members of one group are compared.

Defined results: missing texts are empty; matches never cross texts; every whole text is read; repeated rows
are repeats of each other; documents without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm.repeated_windows import (BLOCK_BYTES, Fingerprints, covered_units, pieces_by_anchor, repeated_windows,
                                             window_starts)
from feederlake.llm.text_blocks import text_blocks

WINDOW = 400
#: Bytes at an anchor that name its group.
PREFIX = 64
ORDER_BYTES = 8
#: Places handled at a time; their numbers fit in the low bits below.
STRETCH, PLACE_BITS = 1 << 20, 22


def byte_units(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, starts


def smallest_suffix(order: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among `width` values from each place on."""
    place = np.arange(len(order), dtype=np.uint64)
    low = (order >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place
    reach = 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    return (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def lyndon_pieces(units: np.ndarray, first: np.ndarray) -> tuple:
    """Pieces of windows by the smallest suffix that begins in each window."""
    prints, parts = Fingerprints(units), []
    start = window_starts(first, WINDOW)
    width = WINDOW - PREFIX + 1
    for begin in range(0, len(units), STRETCH):
        here = start[np.searchsorted(start, begin):np.searchsorted(start, begin + STRETCH)]
        if not len(here):
            continue
        at = np.arange(begin, int(here[-1]) + width)
        anchor = smallest_suffix(prints.of(at, at + ORDER_BYTES), width)[here - begin] + begin
        parts.append(pieces_by_anchor(anchor, prints.of(anchor, anchor + PREFIX), here, WINDOW, prints))
    return tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else pieces_by_anchor(start, start, start, WINDOW, prints)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept, the bytes outside repeated strings."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, BLOCK_BYTES):
            gone = covered_units(rows.column("spans"), starts, WINDOW)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            first = starts[:-1][np.diff(starts) > 0]
            opens[first] = gone[first]
            removed, spans = (np.append(0, np.cumsum(x))[starts] for x in (gone, opens))
            kept, ends = data[~gone], (starts - removed).tolist()
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(starts)), pa.array(np.diff(removed)), pa.array(np.diff(spans)),
                 pa.array([kept[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return repeated_windows(docs, WINDOW, np.uint8, byte_units, lyndon_pieces).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 400-byte strings removed from all documents of the folder; the rest as a digest."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
