"""Quality grades by ordinal regression.

A cumulative-link model on graded ratings: one set of weights over hashed text features, shared by all
grades, and one threshold between each grade and the next. It gives the chance of reaching each grade, and
with it the expected grade. Features are hashed three-byte strings, the share of distinct words and the
words' mean length.

Grades here: 0 for text rated bad, 1 for good but toxic text, 2 for good text.

Defined results: texts that are missing or without words get grade 0 for certain; without ratings of two
grades every text gets the only known grade (0 if there is none); repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm.labelled_sample import in_training, labelled_sample
from feederlake.llm.text_blocks import text_blocks, word_names, word_spans

#: Rated documents of each grade that the model is fitted on.
SAMPLE_DOCUMENTS = 700
N_FEATURES = 1 << 14
STEPS = 150


def three_bytes(data: np.ndarray) -> np.ndarray:
    """Feature of the three bytes that start at each place."""
    x = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    return (((x[:-2] << 16) | (x[1:-1] << 8) | x[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int32)


def word_figures(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text: share of distinct words, and mean word length (in tens of bytes)."""
    begin, end, upto = word_spans(data, starts)
    n = np.diff(upto)
    text = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((names := word_names(data, begin, end), text))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (names[order][1:] != names[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order], fresh, minlength=len(n))
    return np.stack([distinct / np.maximum(n, 1), np.bincount(text, end - begin, minlength=len(n)) / np.maximum(n, 1) / 10,
                     n > 0], axis=1)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts) - 1)
    full = np.diff(starts) > 0
    if full.any():
        out[full] = np.add.reduceat(values, starts[:-1][full])
    return out


def evaluate(data: np.ndarray, starts: np.ndarray, weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
    """The shared linear score of every text."""
    size = np.maximum(np.diff(starts), 1)
    return sums(weights[three_bytes(data)], starts) / np.sqrt(size) / 10 + word_figures(data, starts)[:, :2] @ dense


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn_grades(sample: list[tuple[str, int]]) -> dict:
    """Fits weights and thresholds by momentum gradient ascent on the likelihood."""
    grades = sorted({g for _, g in sample})
    if len(grades) < 2:
        return {"grades": grades or [0]}
    raw = [t.encode() for t, _ in sample]
    starts = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), np.uint8)
    y = np.array([grades.index(g) for _, g in sample])
    text = np.repeat(np.arange(len(raw)), np.diff(starts))
    keys, counts = np.unique(text.astype(np.int64) * N_FEATURES + three_bytes(data), return_counts=True)
    row, column = keys // N_FEATURES, keys % N_FEATURES
    value = counts / np.sqrt(np.maximum(np.diff(starts), 1))[row] / 10
    dense_x = word_figures(data, starts)[:, :2]
    weights, dense = np.zeros(N_FEATURES), np.zeros(2)
    cuts = np.linspace(-1, 1, len(grades) - 1)
    speed = [np.zeros_like(weights), np.zeros_like(dense), np.zeros_like(cuts)]
    share = 1 / np.bincount(y)[y] / len(grades)
    for _ in range(STEPS):
        score = np.bincount(row, weights[column] * value, minlength=len(raw)) + dense_x @ dense
        upper = np.hstack([np.ones((len(y), 1)), sigmoid(score[:, None] - cuts), np.zeros((len(y), 1))])
        slope = upper * (1 - upper)
        at = np.arange(len(y))
        chance = np.maximum(upper[at, y] - upper[at, y + 1], 1e-9)
        pull = share * (slope[at, y] - slope[at, y + 1]) / chance
        cut_pull = np.array([(share * (np.where(y == k, slope[:, k + 1], 0) - np.where(y == k + 1, slope[:, k + 1], 0))
                              / chance).sum() for k in range(len(cuts))])
        for k, (part, up) in enumerate(((weights, np.bincount(column, pull[row] * value, minlength=N_FEATURES) - 1e-4 * weights),
                                        (dense, pull @ dense_x), (cuts, cut_pull))):
            speed[k] = 0.9 * speed[k] + up
            part += speed[k]
        cuts.sort()
    return {"grades": grades, "weights": weights.astype(np.float32), "dense": dense, "cuts": cuts}


def grade_documents(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, expected_grade, and the chances of grade 1 or more and of grade 2 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, grades = shared.value, np.array(shared.value["grades"])
        for rows, data, starts in text_blocks(batches):
            tail = np.zeros((rows.num_rows, 3))
            tail[:, 0] = 1
            if "cuts" in model:
                score = evaluate(data, starts, model["weights"], model["dense"])
                reach = np.hstack([np.ones((len(score), 1)), sigmoid(score[:, None] - model["cuts"])])
            else:
                reach = np.ones((rows.num_rows, 1))
            for k in (1, 2):
                if (grades >= k).any():
                    tail[:, k] = reach[:, int(np.argmax(grades >= k))]
            tail[word_figures(data, starts)[:, 2] == 0, 1:] = 0
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(tail[:, 1] + tail[:, 2]), pa.array(tail[:, 1]),
                                              pa.array(tail[:, 2])], ["doc_id", "expected_grade", "p_grade_1", "p_grade_2"])

    return docs.select("doc_id", "text").mapInArrow(
        grade, "doc_id long, expected_grade double, p_grade_1 double, p_grade_2 double")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all documents of the folder; `kept` selects those that likelier than not reach grade 1."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("label"))
    graded = grade_documents(docs, learn_grades(labelled_sample(docs, ratings, SAMPLE_DOCUMENTS)))
    return graded.withColumn("held_out", ~in_training(F.col("doc_id"))).withColumn("kept", F.col("p_grade_1") >= 0.5)
