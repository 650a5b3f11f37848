"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of a sample of labelled text. A document is parsed
into the longest phrases that each automaton knows; the language that needs the fewest phrases, weighted by
the bits that name a place in its sample, wins.

All texts of a block run through an automaton side by side, in segments, one table look-up per byte.

Defined results: texts that are missing or have no letter are `und` with score 0, and so is every text if
no labelled text exists; ties go to the language first by name; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm.labelled_sample import in_training, labelled_sample
from feederlake.llm.text_blocks import text_blocks

#: Labelled documents looked at, and bytes of text learned, for each language.
SAMPLE_DOCUMENTS = 64
SAMPLE_BYTES = 10_000
SEGMENT = 512
UNKNOWN = "und"
CLASSES = 64


def byte_classes() -> np.ndarray:
    """Bytes as letters: 0 is whatever is no letter, A-Z count as a-z; the rest are parts of other letters."""
    of = np.zeros(256, dtype=np.int32)
    for k in range(26):
        of[ord("a") + k] = of[ord("A") + k] = 1 + k
    for b in range(0x80, 0xC0):  # Latin capitals differ from small letters by this one bit
        of[b] = 27 + (b & 0x1F)
    for b in range(0xC0, 0x100):
        of[b] = 59 + b % 5
    return of


CLASS_OF = byte_classes()


def phrase_table(sample: np.ndarray) -> np.ndarray:
    """Next state for each state and class of the sample's suffix automaton, times two.

    Where a phrase can't grow, the entry leads to the first state of the next phrase and is odd.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    table = np.full((len(moves), CLASSES), -1, dtype=np.int32)
    for state, to in enumerate(moves):
        table[state, list(to)] = list(to.values())
    restart = np.maximum(table[0], 0) * 2 + 1
    return np.where(table >= 0, table * 2, restart).astype(np.int32).ravel()


def learn_languages(docs: DataFrame) -> dict[str, tuple[np.ndarray, float]]:
    """Phrase table and bits per phrase for every language with labelled text."""
    texts: dict[str, bytes] = {}
    for text, lang in labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), SAMPLE_DOCUMENTS):
        if len(texts.get(lang, b"")) < SAMPLE_BYTES and any(map(str.isalpha, text)):
            texts[lang] = texts.get(lang, b"") + text.encode() + b" "
    return {lang: (phrase_table(CLASS_OF[np.frombuffer(texts[lang][:SAMPLE_BYTES], np.uint8)]),
                   float(np.log2(min(len(texts[lang]), SAMPLE_BYTES) + 1))) for lang in sorted(texts)}


def count_phrases(letters: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases needed for each text of a block."""
    pieces = -(-np.diff(starts) // SEGMENT)
    text = np.repeat(np.arange(len(pieces)), pieces)
    begin = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
    size = np.minimum(starts[text + 1] - begin, SEGMENT)
    order = np.argsort(-size, kind="stable")
    begin, left = begin[order], np.searchsorted(-size[order], -np.arange(SEGMENT), side="left")
    state, phrases = np.zeros(len(text), np.int32), np.ones(len(text), np.int32)
    for step in range(SEGMENT):
        n = left[step]
        if not n:
            break
        to = table[(state[:n] >> 1) * CLASSES + letters[begin[:n] + step]]
        phrases[:n] += to & 1
        state[:n] = to
    return np.bincount(text[order], phrases, minlength=len(pieces))


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def identify_languages(docs: DataFrame, languages: Mapping[str, tuple[np.ndarray, float]]) -> DataFrame:
    """doc_id, lang_pred and score: how far the second language is behind, 0.5 for a tie and 1 for certainty."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(languages))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value, UNKNOWN], dtype=object)
        for rows, data, starts in text_blocks(batches):
            letters, ends = CLASS_OF[data], starts.tolist()
            known = np.array([bool(shared.value) and has_letter(data[a:b].tobytes())
                              for a, b in zip(ends, ends[1:], strict=False)], dtype=bool)
            cost = np.array([count_phrases(letters, starts, table) * bits for table, bits in shared.value.values()]
                            or [np.ones(len(known))])
            best = np.where(known, cost.argmin(axis=0), len(names) - 1)
            low = np.sort(cost, axis=0)
            score = low[1] / np.maximum(low[0] + low[1], 1e-9) if len(low) > 1 else np.ones(len(known))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names[best].tolist(), pa.string()),
                 pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
