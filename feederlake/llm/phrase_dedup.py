"""Removing repeated word sequences, found by recompression.

The words of all texts are rewritten in rounds. First, runs of one word become one symbol; then, round by
round, neighbouring symbols pair up where a bit of the left one's name is 0 and a bit of the right one's is 1.
Runs and pairs are named by a hash of their parts, so every task gives equal parts equal names without asking
another. Inside equal stretches of text the symbols are equal, except near the ends: each symbol carries the
range of words that its making depended on. Every window of words is anchored at the highest symbol whose
range it holds; windows without one (inside long runs) stand for themselves.

Defined results: missing texts have no words; every whole text is read; repeated rows are repeats of each
other and lose all windows; documents without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm.repeated_windows import Fingerprints, covered_units, pieces_by_anchor, repeated_windows, window_starts
from feederlake.llm.text_blocks import mix64, text_blocks, word_names, word_spans

WINDOW = 35
ROUNDS = 8


def word_units(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin, end, first = word_spans(data, starts)
    return word_names(data, begin, end), first


def name_runs(names: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One symbol for each run of equal words; `ends` marks the first word of each text.

    Its range goes one word further on both sides, where the run could have gone on.
    """
    fresh = np.flatnonzero(ends | np.append(True, names[1:] != names[:-1]))
    stop = np.append(fresh[1:], len(names))
    return mix64(names[fresh] + (stop - fresh).astype(np.uint64)), fresh - 1, stop + 1


def name_pairs(names: np.ndarray, low: np.ndarray, high: np.ndarray, ends: np.ndarray, bit: int) -> tuple:
    """Merges each left symbol (bit 0) with a right one (bit 1) after it; `ends` marks each text's first symbol.

    A left symbol that stays depends on the one after it, and a right one on the one before it.
    """
    right = (names >> np.uint64(bit)) & np.uint64(1) == 1
    joined = np.append(~right[:-1] & right[1:] & ~ends[1:], False)
    after, before = np.append(high[1:], high[-1:] + 1), np.append(low[:1] - 1, low[:-1])
    low, high = np.where(right, np.minimum(low, before), low), np.where(right, high, np.maximum(high, after))
    # Beyond a text's end nothing can be known from inside a window.
    after_name = np.append(names[1:], np.uint64(0))
    names = np.where(joined, mix64(names * np.uint64(3) + mix64(after_name)), names)
    high = np.where(joined, after, high)
    stays = ~np.append(False, joined[:-1])
    return names[stays], low[stays], high[stays], ends[stays]


def recompressed_pieces(units: np.ndarray, first: np.ndarray) -> tuple:
    """Pieces of windows by the highest symbol inside each window."""
    start = window_starts(first, WINDOW)
    prints = Fingerprints(units)
    if not len(start):
        return pieces_by_anchor(start, start, start, WINDOW, prints)
    ends = np.zeros(len(units), dtype=bool)
    ends[first[:-1][np.diff(first) > 0]] = True
    names, low, high = name_runs(units, ends)
    ends = ends[low + 1]
    levels = [(low, high)]
    for bit in range(ROUNDS):
        names, low, high, ends = name_pairs(names, low, high, ends, bit)
        levels.append((low, high))
    anchor, name = -start - 1, np.zeros(len(start), np.uint64)
    open_ = np.arange(len(start))
    for level in range(ROUNDS, -1, -1):
        low, high = levels[level]
        at = np.minimum(np.searchsorted(low, start[open_]), len(low) - 1)
        inside = (low[at] >= start[open_]) & (high[at] <= start[open_] + WINDOW)
        found, at = open_[inside], at[inside]
        anchor[found] = at * (ROUNDS + 1) + level
        name[found] = prints.of(low[at], high[at]) + np.uint64(level)
        open_ = open_[~inside]
    name[open_] = prints.of(start[open_], start[open_] + WINDOW)
    return pieces_by_anchor(anchor, name, start, WINDOW, prints)


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and clean_text: the words outside repeated windows, joined by single spaces."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches):
            begin, end, first = word_spans(data, starts)
            gone = covered_units(rows.column("spans"), first, WINDOW)
            sizes = np.where(gone, 0, end - begin + 1)
            place = np.arange(int(sizes.sum())) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
            kept = np.append(data, np.uint8(32))[place]
            kept[np.cumsum(sizes)[~gone] - 1] = 32
            ends = np.append(0, np.cumsum(sizes))[first].tolist()
            text = [kept[a:max(a, b - 1)].tobytes().decode() for a, b in zip(ends, ends[1:], strict=False)]
            removed = np.append(0, np.cumsum(gone))[first]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(removed)),
                                              pa.array(text, pa.string())], ["doc_id", "n_words", "n_removed", "clean_text"])

    return repeated_windows(docs, WINDOW, np.uint64, word_units, recompressed_pieces).mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, clean_text string")


def unrepeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 35-word sequences removed from all documents of the folder; the rest as a digest."""
    cleaned = remove_repeated_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))
