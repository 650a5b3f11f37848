"""Finding every window of a fixed length that occurs more than once in a collection of texts.

An operator cuts each text's windows into pieces: neighbouring windows that share an anchor, a stretch of text
inside all of them that depends on a window's own content alone. Equal windows so have anchors of one name,
and only pieces whose anchor's name comes again can hold a repeat. Equal pieces are repeats as a whole; where
pieces of one name differ, their texts meet in one task, which compares them window by window. If these texts are
too large for a task, as around a passage that very many documents share, each window's fingerprint is counted
by itself, so that the work is spread over all tasks.

Copies of a piece in one block of texts are known to be repeats at once: only one of them goes on by name. So a
passage that a third of all documents share is one row per block, not one per document.

A piece is (name, extent, start, n): names of the anchor and of the text under all its windows, the first
window's place and the number of windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.llm.sorted_groups import whole_groups
from feederlake.llm.text_blocks import mix64, text_blocks
from feederlake.session import run_dir

BASE = 0x9E3779B97F4A7C15
#: Bytes of text, and windows, that a task works on at a time; a longer text or a larger group comes by itself.
BLOCK_BYTES = 1 << 19
BLOCK_WINDOWS = 1 << 19
#: Units of text up to which the differing pieces of one name meet in one task.
GROUP_UNITS = 1 << 21


#: What a block knows of its pieces: single there, the one that goes on for all its copies, or such a copy.
SINGLE, FIRST, COPY = 0, 1, 2


class Fingerprints:
    """64-bit names of any stretches of a sequence of units (bytes, or names of words), each from two look-ups."""

    of_byte = mix64(np.arange(256, dtype=np.uint64) + np.uint64(1 << 40))

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, units: np.ndarray):
        units = self.of_byte[units] if units.dtype == np.uint8 else units
        if len(self.powers) <= len(units):
            size = 2 * len(units) + 1024
            step = np.full(size, BASE, np.uint64)
            back = np.full(size, pow(BASE, -1, 2**64), np.uint64)
            step[0] = back[0] = 1
            Fingerprints.powers, Fingerprints.inverse = np.cumprod(step), np.cumprod(back)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.powers[:len(units)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def known_pieces(window: int, group_units: int) -> Callable:
    """Pieces whose name comes again. role 1: repeated as a whole; 0: to be compared; 2: repeated, and compared with.

    Parts of a large group don't know each other's pieces, so there every extent keeps one piece to compare with.
    `spread` marks all pieces of the names whose texts to compare may pass `group_units`.
    """
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, part in whole_groups(batches, "name", 500_000):
            rows = {c: table.column(c).to_numpy() for c in ("name", "extent", "doc_id", "start", "n", "copies")}
            # Copies that a block has settled are a group of their own.
            group = 2 * np.repeat(np.arange(len(starts) - 1), np.diff(starts)) + (rows["copies"] == COPY)
            order = np.lexsort((rows["extent"], group))
            extent, group, copies = rows["extent"][order], group[order], rows["copies"][order]
            fresh = np.append(True, (extent[1:] != extent[:-1]) | (group[1:] != group[:-1]))
            same = np.diff(np.append(np.flatnonzero(fresh), len(fresh)))[np.cumsum(fresh) - 1]
            kinds = np.bincount(group[fresh])[group]
            # A piece may be the only one of its extent here and still have copies in its own block.
            again = np.bincount(np.cumsum(fresh) - 1, copies != SINGLE)[np.cumsum(fresh) - 1] > 0
            role = np.where((same == 1) & ~again, 0, np.where(fresh & (part | (kinds > 1)) & (copies != COPY), 2, 1))
            units = np.bincount(group, np.where(role == 1, 0, rows["n"][order] + window - 1))[group]
            keep = part | again | (np.bincount(group)[group] > 1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(rows[c][order][keep]) for c in ("name", "doc_id", "start", "n")), pa.array(role[keep]),
                 pa.array((part | (units > group_units))[keep])], ["name", "doc_id", "start", "n", "role", "spread"])
    return known


def copies_in_block(name: np.ndarray, extent: np.ndarray) -> np.ndarray:
    """For each piece of a block SINGLE, FIRST or COPY."""
    out = np.full(len(name), SINGLE, np.int8)
    order = np.lexsort((extent, name))
    same = (name[order][1:] == name[order][:-1]) & (extent[order][1:] == extent[order][:-1])
    out[order[:-1][same]] = FIRST
    out[order[1:][same]] = COPY
    return out


def each_window(first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, step in the piece and place of every window, for pieces of `n` windows that begin at `first`."""
    piece, step = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return piece, step, first[piece] + step


def parts_by_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of pieces, about BLOCK_WINDOWS windows at a time."""
    for table, starts, _ in whole_groups(batches, "name"):
        upto = np.append(0, np.cumsum(table.column("n").to_numpy()))[starts]
        cuts = np.unique([*np.searchsorted(upto, np.arange(0, upto[-1], BLOCK_WINDOWS)), len(starts) - 1])
        for a, b in zip(starts[cuts].tolist(), starts[cuts[1:]].tolist(), strict=False):
            yield table.slice(a, b - a)


def equal_windows(window: int, unit: type) -> Callable:
    """Compares pieces of one name window by window; yields the repeated windows of role 0 as (doc_id, start, n)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in parts_by_windows(batches):
            name, doc, start, n, role = (table.column(c).to_numpy() for c in ("name", "doc_id", "start", "n", "role"))
            units = np.frombuffer(b"".join(table.column("units").to_pylist()), unit)
            piece, step, at = each_window(np.cumsum(n + window - 1) - (n + window - 1), n)
            print_ = mix64(Fingerprints(units).of(at, at + window) + name[piece].view(np.uint64))
            order = np.argsort(print_, kind="stable")
            equal = print_[order][1:] == print_[order][:-1]
            again = np.zeros(len(at), dtype=bool)
            again[order[1:][equal]] = again[order[:-1][equal]] = True
            again &= role[piece] == 0
            opens = again & ~np.append(False, again[:-1] & (piece[1:] == piece[:-1]))
            closes = again & ~np.append(again[1:] & (piece[1:] == piece[:-1]), False)
            begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
            yield pa.RecordBatch.from_arrays([pa.array(doc[piece[begin]]), pa.array(start[piece[begin]] + step[begin]),
                                              pa.array(end - begin + 1)], ["doc_id", "start", "n"])
    return compare


def repeated_windows(docs: DataFrame, window: int, unit: type, units_of: Callable, pieces_of: Callable) -> DataFrame:
    """doc_id, text and `spans` (start, n), the runs of repeated windows of every document.

    `units_of(data, starts)` gives the units of a block, of type `unit`, and each text's first one;
    `pieces_of(units, starts)` the pieces, with places counted in the block.
    """
    folder = run_dir(docs.sparkSession, "windows")
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, BLOCK_BYTES):
            units, first = units_of(data, starts)
            name, extent, start, n = pieces_of(units, first)
            text = np.searchsorted(first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), pa.array(extent.view(np.int64)), rows.column("doc_id").take(pa.array(text)),
                 pa.array((start - first[text]).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(copies_in_block(name, extent))],
                ["name", "extent", "doc_id", "start", "n", "copies"])

    def pieces_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, data, starts in text_blocks(batches, BLOCK_BYTES):
            units, first = units_of(data, starts)
            pieces = rows.column("pieces")
            text = np.repeat(np.arange(len(rows)), np.diff(pieces.offsets.to_numpy()))
            name, start, n, role = (pieces.flatten().field(k).to_numpy() for k in range(4))
            yield units, first[text] + start, rows.column("doc_id").take(pa.array(text)), name, start, n, role

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, begin, doc, name, start, n, role in pieces_in(batches):
            texts = [units[b:b + k + window - 1].tobytes() for b, k in zip(begin.tolist(), n.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name), doc, pa.array(start), pa.array(n), pa.array(role), pa.array(texts, pa.binary())],
                ["name", "doc_id", "start", "n", "role", "units"])

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, begin, doc, name, start, n, role in pieces_in(batches):
            piece, step, at = each_window(begin, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[piece]), pa.array(Fingerprints(units).of(at, at + window).view(np.int64)),
                 doc.take(pa.array(piece)), pa.array((start[piece] + step).astype(np.int32)), pa.array(role[piece] == 0)],
                ["name", "print", "doc_id", "start", "open"])

    def with_texts(pieces: DataFrame) -> DataFrame:
        return docs.join(pieces.groupBy("doc_id").agg(
            F.collect_list(F.struct("name", "start", "n", "role")).alias("pieces")), "doc_id")

    pieces = docs.mapInArrow(cut, "name long, extent long, doc_id long, start int, n int, copies byte")
    (pieces.repartition(F.when(F.col("copies") == COPY, F.xxhash64("doc_id", "start")).otherwise(F.col("name"))).sortWithinPartitions("name")
     .mapInArrow(known_pieces(window, GROUP_UNITS), "name long, doc_id long, start int, n int, role long, spread boolean")
     .write.parquet(f"{folder}/pieces"))
    known = docs.sparkSession.read.parquet(f"{folder}/pieces")
    compared = (with_texts(known.where("role <> 1 and not spread")).mapInArrow(
        fetch, "name long, doc_id long, start int, n int, role long, units binary")
        .repartition("name").sortWithinPartitions("name").mapInArrow(equal_windows(window, unit), "doc_id long, start long, n long"))
    spans = known.where("role > 0").select("doc_id", F.col("start").cast("long"), F.col("n").cast("long")).unionByName(compared)
    spread = known.where("role <> 1 and spread")
    if not spread.isEmpty():
        # Named twice rather than written: in one plan with the other joins, the texts are shuffled only once.
        windows = with_texts(spread).mapInArrow(name_windows, "name long, print long, doc_id long, start int, open boolean")
        again = windows.groupBy("name", "print").agg(F.count("*").alias("times")).where("times > 1")
        spans = spans.unionByName(windows.where("open").join(again, ["name", "print"], "left_semi").select(
            "doc_id", F.col("start").cast("long"), F.lit(1).cast("long").alias("n")))
    return docs.join(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans")), "doc_id", "left")


def covered_units(spans: pa.ListArray, first: np.ndarray, window: int) -> np.ndarray:
    """Which units of a block lie under a repeated window."""
    text = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()) if len(spans) else 0)
    start, n = (spans.flatten().field(k).to_numpy() for k in range(2))
    change = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(change, first[text] + start, 1)
    np.add.at(change, first[text] + start + n + window - 1, -1)
    return np.cumsum(change)[:-1] > 0


def pieces_by_anchor(anchor: np.ndarray, name: np.ndarray, start: np.ndarray, window: int, prints: Fingerprints) -> tuple:
    """Joins neighbouring windows of one anchor; `anchor` and `name` belong to the windows that begin at `start`."""
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)))
    n = np.diff(np.append(cut, len(start)))
    return name[cut], prints.of(start[cut], start[cut] + n - 1 + window), start[cut], n


def window_starts(first: np.ndarray, window: int) -> np.ndarray:
    """Places of a block at which a whole window of one text begins."""
    n = np.maximum(np.diff(first) - window + 1, 0)
    return np.repeat(first[:-1] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
