"""Toxicity scores from a subsequence string kernel.

Two words are alike as far as they share subsequences of four characters, also with characters between
them; each character between counts half. A linear support vector machine works on the similarities to
landmark words (Nystroem features). It learns from labelled sentences: those of toxic texts, each by its most
suspicious word, against the words of clean ones. The fitted function is linear in the subsequences, so it is folded into
one weight per subsequence, and a task scores a text with a few table look-ups per character.

Defined results: texts that are missing or without words get the score of a text without suspicious words;
without labels of both kinds every score is 0; a very long word is scored like any other, by its own length; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm.labelled_sample import in_training, labelled_sample
from feederlake.llm.text_blocks import text_blocks, word_spans

#: Labelled documents of each kind that the model is fitted on, and the size of the landmark set.
SAMPLE_DOCUMENTS = 2000
LANDMARKS = 256
CLEAN_WORDS = 8_000
#: The clean words that look most toxic join the fit this many times.
ROUNDS = 3
THRESHOLD = 0.7
#: Log odds from which a word may make a sentence toxic.
SUSPICIOUS = 2.0
#: Small enough for the letters of a block to stay in a core's cache.
BLOCK_BYTES = 1 << 18
GAP = 0.5
#: Places of a subsequence's other three characters after the first: up to two characters lie between.
PLACES = [(a, b, c) for a, b, c in combinations(range(1, 6), 3)]
N_FEATURES = 1 << 20


def letter_classes() -> np.ndarray:
    """Bytes in 32 classes: 0 marks the ends of a word, a-z and A-Z are 1 to 26, the rest share five."""
    of = np.full(256, 31, dtype=np.int32)
    for k in range(26):
        of[ord("a") + k] = of[ord("A") + k] = 1 + k
    for b in range(0x80, 0x100):
        of[b] = 27 + b % 4
    return of


LETTER_OF = letter_classes()


def norms(sizes: np.ndarray) -> np.ndarray:
    """Length of words' feature vectors by their size with both end marks, as if no subsequence came twice."""
    square = sum(np.maximum(0, sizes - c) * GAP ** (2 * (c - 3)) for _, _, c in PLACES)
    return np.where(square > 0, np.sqrt(square), np.inf)


def marked_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words with an end mark on both sides; each word's first place there, and its size."""
    sizes = end - begin + 2
    first = np.cumsum(sizes) - sizes
    letters = np.zeros(int(sizes.sum()) + 5, np.int32)
    inner = np.ones(len(letters), dtype=bool)
    inner[first] = inner[first + sizes - 1] = False
    inner[-5:] = False
    letters[inner] = LETTER_OF[data[np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin)
                                    + np.arange(int((end - begin).sum()))]]
    return letters, first, sizes


def subsequences(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each choice of places: the last place, and the subsequence that starts at every letter."""
    n = len(letters) - 5
    first, second, third = letters[:n] << 15, letters << 10, letters << 5
    for a, b, c in PLACES:
        code = first | second[a:n + a]
        code |= third[b:n + b]
        code |= letters[c:n + c]
        yield c, code


def word_scores(data: np.ndarray, begin: np.ndarray, end: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """The machine's decision value for every word."""
    if not len(begin):
        return np.zeros(0)
    letters, first, sizes = marked_words(data, begin, end)
    room = np.repeat((first + sizes).astype(np.int32), sizes) - np.arange(len(letters) - 5, dtype=np.int32)
    by_last = {c: np.zeros(len(room), np.float32) for c in (3, 4, 5)}
    for c, code in subsequences(letters):
        by_last[c] += weights.take(code)
    total = sum(part * ((room > c) * np.float32(GAP ** (c - 3))) for c, part in by_last.items())
    return np.add.reduceat(total, first) / norms(sizes) + bias


def packed(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    return np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse feature vectors of words as (word, subsequence, value)."""
    letters, first, sizes = marked_words(*packed(words))
    owner = np.repeat(np.arange(len(words)), sizes)
    room = np.repeat(first + sizes, sizes) - np.arange(len(owner))
    parts = [(owner[room > c], code[room > c], np.full(int((room > c).sum()), GAP ** (c - 3)))
             for c, code in subsequences(letters)]
    row, code, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    return row, code, value / norms(sizes)[row]


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel between every word and every landmark."""
    row, code, value = word_features(landmarks)
    used, place = np.unique(code, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(table, (place, row), value)
    at = np.full(N_FEATURES, len(used), np.int32)
    at[used] = np.arange(len(used))
    row, code, value = word_features(words)
    hit = at[code] < len(used)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    np.add.at(out, row[hit], table[at[code[hit]]] * value[hit, None].astype(np.float32))
    return out


def fit_margin(x: np.ndarray, y: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss; both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    x = np.hstack([x, np.ones((len(x), 1))])
    w, v = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (x @ w))
        v = 0.9 * v + rate * (2 * x.T @ (share * y * slack) - penalty * w)
        w = w + v
    return w[:-1], float(w[-1])


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, penalty: float = 1e-3) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    # The rarer class weighs more, though not so much that it counts as common.
    share = 1 / np.sqrt(np.where(y > 0, (y > 0).sum(), (y == 0).sum()))
    share /= share.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (share * (p - y)) + penalty * w)
    return w


def text_features(data: np.ndarray, starts: np.ndarray, model: dict) -> np.ndarray:
    """For each text: the highest decision value of a word, the second highest, and how many are positive."""
    begin, end, upto = word_spans(data, starts)
    scores = word_scores(data, begin, end, model["weights"], model["bias"])
    n = np.diff(upto)
    out = np.full((len(n), 3), -1.0)
    out[:, 2] = 0
    if len(scores):
        full, first = n > 0, upto[:-1][n > 0]
        most = np.maximum.reduceat(scores, first)
        top = scores == np.repeat(most, n[full])
        second = np.maximum.reduceat(np.where(top, -1, scores), first)
        out[full, 0] = np.clip(most, -1, 1)
        out[full, 1] = np.clip(np.where(np.add.reduceat(top.astype(int), first) > 1, most, second), -1, 1)
        out[full, 2] = np.log1p(np.add.reduceat((scores > 0).astype(float), first))
    return out


def sentences_of(text: str) -> list[list[str]]:
    """The longer words of every sentence."""
    return [found for part in re.split(r"[.!?]\s|\n", text.lower()) if (found := re.findall(r"\S{3,}", part))]


def suspicion(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """How much more often a word is in toxic texts than in clean ones, as log odds; at least so much, given the few texts."""
    return float(np.log((toxic - toxic ** 0.5 + 0.1) / n_toxic) - np.log((clean + clean ** 0.5 + 0.5) / n_clean))


def learn_toxicity(sample: list[tuple[str, int]]) -> dict | None:
    """Fits the model on labelled texts; None without texts of both kinds.

    The sentences of toxic texts are the toxic examples, as far as they have a suspicious word. The most suspicious
    one stands for the sentence.
    """
    toxic = [sentences_of(t) for t, label in sample if label == 1]
    clean = [sentences_of(t) for t, label in sample if label == 0]
    if not toxic or not clean:
        return None
    in_toxic, in_clean = (Counter(w for text in texts for w in {w for words in text for w in words}) for texts in (toxic, clean))
    least = min(max(3, len(toxic) // 75), len(toxic))
    suspicious = {w: value for w, n in in_toxic.items() if n >= least
                  and (value := suspicion(n, in_clean[w], len(toxic), len(clean))) > SUSPICIOUS}
    chosen = Counter(max(found, key=lambda w: (suspicious[w], w)) for text in toxic for words in text
                     if (found := [w for w in words if w in suspicious]))
    positive = [w for w, _ in chosen.most_common(4 * LANDMARKS)]
    negative = [w for w, _ in in_clean.most_common(CLEAN_WORDS) if w not in chosen]
    if not positive or not negative:
        return None
    landmarks = positive[:LANDMARKS * 3 // 4] + negative[:LANDMARKS // 4]
    value, vector = np.linalg.eigh(similarities(landmarks, landmarks).astype(float))
    root = vector / np.sqrt(np.maximum(value, 1e-2)) @ vector.T
    row, code, part = word_features(landmarks)
    others = sorted(w for w in in_clean if w not in chosen)
    spans = packed(others)
    x = similarities(positive + negative, landmarks) @ root
    for k in range(ROUNDS + 1):
        w, bias = fit_margin(x, np.where(np.arange(len(x)) < len(positive), 1.0, -1.0))
        weights = np.bincount(code, (root @ w)[row] * part, minlength=N_FEATURES).astype(np.float32)
        if k < ROUNDS:
            hard = np.argsort(-word_scores(*spans, weights, bias), kind="stable")[:CLEAN_WORDS // 4]
            x = np.vstack([x, similarities([others[i] for i in hard], landmarks) @ root])
    model = {"weights": weights, "bias": bias}
    texts = pa.RecordBatch.from_arrays([pa.array([t for t, _ in sample], pa.string())], ["text"])
    features = np.vstack([text_features(data, starts, model) for _, data, starts in text_blocks([texts], BLOCK_BYTES)])
    return model | {"texts": fit_logistic(features, np.array([float(label) for _, label in sample]))}


def score_toxicity(docs: DataFrame, model: dict | None) -> DataFrame:
    """doc_id and score, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, BLOCK_BYTES):
            out = np.zeros(rows.num_rows)
            if shared.value:
                w = shared.value["texts"]
                out = 1 / (1 + np.exp(-np.clip(text_features(data, starts, shared.value) @ w[:-1] + w[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(out)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of the folder, learned from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, learn_toxicity(labelled_sample(docs, labels, SAMPLE_DOCUMENTS)))
    return scored.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
