"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are split into pieces by the vocabulary's pattern. The distinct pieces of a block are sorted into
matrices by length, one padded row per piece. In each round every row merges its leftmost pair of lowest
rank, found through a hash table of pairs, and closes the gap; rows without a pair leave the matrix.

Defined results: a missing text counts as empty and has no tokens; every text, of any length, is encoded
whole; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from feederlake.llm.text_blocks import mix64, text_blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
#: Pieces above this many bytes are rare and merge through a heap, whose cost grows only a little faster than they do.
MATRIX_BYTES = 256
#: Pieces that a task remembers between blocks.
REMEMBERED = 200_000


class BytePairs:
    """A vocabulary of byte strings by rank, and the hash table of the pairs that merge."""

    def __init__(self, lines: Iterable[bytes]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.tokens = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = {(ranks[t[:k]], ranks[t[k:]]): rank for t, rank in ranks.items()
                      for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        keys = np.array([(a << 32) | b for a, b in self.pairs], dtype=np.uint64)
        found = np.array(list(self.pairs.values()), dtype=np.int32)
        self.mask = np.uint64((1 << (max(4, len(keys)).bit_length() + 2)) - 1)
        self.keys = np.full(int(self.mask) + 1, 2**64 - 1, dtype=np.uint64)
        self.found = np.full(int(self.mask) + 1, NO_RANK, dtype=np.int32)
        slot, left = mix64(keys) & self.mask, np.arange(len(keys))
        self.probes = 0
        while len(left):  # a pair whose slot is taken tries the next one
            self.probes += 1
            free = left[self.keys[slot[left]] == np.uint64(2**64 - 1)]
            _, first = np.unique(slot[free], return_index=True)
            self.keys[slot[free[first]]], self.found[slot[free[first]]] = keys[free[first]], found[free[first]]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + np.uint64(1)) & self.mask

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; NO_RANK where it merges into none."""
        key = (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)
        slot = mix64(key) & self.mask
        out = np.where(self.keys[slot] == key, self.found[slot], NO_RANK)
        open_ = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] != np.uint64(2**64 - 1)))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + np.uint64(1)) & self.mask
            here = self.keys[slot[open_]]
            hit = here == key[open_]
            out[open_[hit]] = self.found[slot[open_[hit]]]
            open_ = open_[~hit & (here != np.uint64(2**64 - 1))]
        return out

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of pieces of similar length, each as little-endian 32-bit integers."""
        width = max(map(len, pieces))
        sizes = np.array([len(p) for p in pieces])
        letters = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.of_byte[letters]
        column = np.arange(width)
        ranks = np.full((len(pieces), width), NO_RANK, dtype=np.int32)
        ranks[:, :-1] = np.where(column[1:] < sizes[:, None], self.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel())
                                 .reshape(-1, width - 1), NO_RANK)
        out = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)  # the first of equal ranks
            merged = ranks[np.arange(len(rows)), at]
            done = merged == NO_RANK
            ready, step = ids[done].astype("<i4").tobytes(), 4 * ids.shape[1]
            for k, (row, size) in enumerate(zip(rows[done].tolist(), sizes[done].tolist(), strict=True)):
                out[row] = ready[k * step:k * step + 4 * size]
            go = ~done
            rows, ids, ranks, sizes, at, merged = rows[go], ids[go], ranks[go], sizes[go], at[go], merged[go]
            if not len(rows):
                break
            line = np.arange(len(rows))
            ids[line, at] = merged
            moved = np.minimum(column[None, :] + (column[None, :] > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, moved, 1), np.take_along_axis(ranks, moved, 1)
            sizes = sizes - 1
            right = at + 1 < sizes
            after = np.minimum(at + 1, width - 1)
            ranks[line, at] = np.where(right, self.rank(ids[line, at], ids[line, after]), NO_RANK)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.rank(ids[left, at[left] - 1], ids[left, at[left]])
            if width > 1 and sizes.max() < width:
                width = int(sizes.max())
                ids, ranks, column = ids[:, :width], ranks[:, :width], column[:width]
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before, pairs = list(range(1, n + 1)), list(range(-1, n - 1)), self.pairs
        heap = [(pairs[p], k, *p) for k, p in enumerate(zip(ids, ids[1:], strict=False)) if p in pairs]
        heapq.heapify(heap)
        while heap:
            rank, k, a, b = heapq.heappop(heap)
            r = after[k]
            if ids[k] != a or r >= n or ids[r] != b:
                continue
            ids[k], ids[r] = rank, -1
            after[k] = after[r]
            if after[k] < n:
                before[after[k]] = k
                if (p := (rank, ids[after[k]])) in pairs:
                    heapq.heappush(heap, (pairs[p], k, *p))
            if before[k] >= 0 and (p := (ids[before[k]], rank)) in pairs:
                heapq.heappush(heap, (pairs[p], before[k], *p))
        return np.array([x for x in ids if x >= 0], dtype="<i4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out = [b""] * len(pieces)
        by_length: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if len(piece) > MATRIX_BYTES:
                out[k] = self.merge_long(piece)
            else:
                by_length.setdefault((len(piece) + 3) // 4 if len(piece) <= 16 else 16 * len(piece).bit_length(), []).append(k)
        for places in by_length.values():
            for k, ids in zip(places, self.merge_rows([pieces[k] for k in places]), strict=True):
                out[k] = ids
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> BytePairs:
    """Built once in each Python worker."""
    return BytePairs(lines.splitlines())


def encode_texts(texts: list[str], pairs: BytePairs, known: dict[str, bytes]) -> list[np.ndarray]:
    """Token ids of every text; `known` carries pieces over from one call to the next."""
    split = regex.compile(PATTERN).findall
    pieces = [split(text) for text in texts]
    if len(known) > REMEMBERED:
        known.clear()
    new = list(set().union(*pieces) - known.keys())
    known.update(zip(new, pairs.encode_pieces([piece.encode() for piece in new]), strict=True))
    return [np.frombuffer(b"".join(map(known.__getitem__, found)), dtype="<i4") for found in pieces]


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, the token ids of the text, and the bytes that the ids decode to."""
    with open(vocabulary_file, "rb") as file:  # the tasks get its content, not its path
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, known = vocabulary(shared.value), {}
        for rows, data, starts in text_blocks(batches):
            ends = starts.tolist()
            texts = [data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:], strict=False)]
            ids = encode_texts(texts, pairs, known)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([pairs.decode(x) for x in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(x.values, dtype="<u4") for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                 pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in batch.column("decoded")])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_documents(docs, vocabulary_file).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes all documents of the folder by the vocabulary in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())
