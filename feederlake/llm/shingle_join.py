"""Near-duplicate join on five-word shingles, exact at a Jaccard similarity of 0.75.

Documents with the same shingles form a class; one document of each class is compared. Two sets this similar
share one of their first shingles in any common order, so documents meet in blocks of a shared first shingle;
frequent shingles come last in that order. In a block, each document is a point: its shingles, hashed into
groups and counted. The points are packed into the boxes of an R-tree; the sum of the smaller coordinates
bounds the overlap of two boxes or two points, and only pairs that can still be similar survive. Surviving
pairs form islands of documents, whose texts then meet once for the exact comparison.

Defined results: texts that are missing or without words have no shingles and are linked with nothing; texts
with fewer than five words have one shingle, the whole text; rows with the same text are linked; a component
is named by its smallest id; documents without an id are left out. `n_links` counts the other rows that a document
is similar to itself, copies included, so that a chain can be told from a group in which all are alike; rows that
share an id also share their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm.sorted_groups import connected_components, whole_groups
from feederlake.llm.text_blocks import mix64, text_blocks, word_names, word_spans
from feederlake.session import run_dir

WORDS = 5
#: Fewest groups that shingles are counted in. Larger sets have more, a power of two with two to four shingles each,
#: so that unrelated sets of any size stay apart; counts of more groups add up to counts of fewer.
GROUPS = 64
LEAF = 32
#: Blocks and islands above this many documents are cut into slices, and every two slices meet in a task of their own.
SLICE = 1000
#: Width of the membership matrices by which sets are compared.
COLUMNS = 4096
SLOTS = 1 << 18
#: A shingle counts as frequent if it is in this share of a sample of the documents.
SAMPLE, FREQUENT = 64, 1 / 2000


def small_letters(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts of a block as (text, 64-bit name), sorted."""
    begin, end, upto = word_spans(data, starts)
    names = np.concatenate([word_names(small_letters(data), begin, end), np.zeros(WORDS, np.uint64)])
    n = np.diff(upto)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(text)) - upto[text]
    shingle = np.zeros(len(text), np.uint64)
    for k in range(WORDS):
        word = names[k:len(text) + k]
        shingle = mix64(shingle + np.where(place + k < n[text], word, np.uint64(0)))
    whole = (place == 0) | (place + WORDS <= n[text])
    text, shingle = text[whole], shingle[whole]
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[fresh], shingle[fresh]


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents of a sample have: at most their mean number of shingles / FREQUENT."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, starts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, starts)[1].view(np.int64))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    counts = sample.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    least = max(4, int(sample.select("doc_id").count() * FREQUENT))
    rows = counts.where(F.col("count") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(rows.to_numpy(np.int64).view(np.uint64))


def describe_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """For each document: number of shingles, a name of the set, its first shingles and its counts per group."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches):
            text, shingle = shingle_sets(data, starts)
            n = np.bincount(text, minlength=rows.num_rows)
            groups = np.maximum(GROUPS, 1 << np.log2(np.maximum(n, 2) / 2).astype(int))
            ends = np.append(0, np.cumsum(groups))
            counts = np.bincount(ends[text] + (shingle & (groups[text] - 1).astype(np.uint64)).astype(int), minlength=ends[-1])
            names, first = [], np.cumsum(n) - n
            for salt in (1, 2):
                name = np.zeros(len(n), np.uint64)
                name[n > 0] = np.add.reduceat(mix64(shingle + np.uint64(salt)), first[n > 0]) if len(text) else 0
                names.append(name.view(np.int64))
            late = np.isin(shingle, shared.value) if len(shared.value) else np.zeros(len(text), dtype=bool)
            order = np.lexsort((late, text))
            place = np.arange(len(text)) - first[text]
            keep = place < (n - (3 * n + 3) // 4 + 1)[text]
            sizes = np.bincount(text[keep], minlength=len(n))
            keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                            pa.array(shingle[order][keep].view(np.int64)))
            points = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((2 * ends).astype(np.int32)),
                                                                 pa.py_buffer(np.minimum(counts, 65535).astype(np.uint16))])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n), *map(pa.array, names), keys,
                 points],
                ["doc_id", "n_shingles", "name_1", "name_2", "keys", "point"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, name_1 long, name_2 long, keys array<long>, point binary")


def shared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that share a first shingle with one of similar size, as (block, doc_id).

    Shingles shared by the same documents give the same block.
    """
    for table, starts, part in whole_groups(batches, "key", 200_000):
        key, doc, n = (table.column(c).to_numpy() for c in ("key", "doc_id", "n_shingles"))
        group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        if part:
            block, keep = key, np.ones(len(key), dtype=bool)
        else:
            order = np.lexsort((n, group))
            near = (group[order][1:] == group[order][:-1]) & (4 * n[order][:-1] >= 3 * n[order][1:])
            keep = np.zeros(len(key), dtype=bool)
            keep[order[1:][near]] = keep[order[:-1][near]] = True
            block = np.add.reduceat(np.where(keep, mix64(doc.astype(np.uint64)), np.uint64(0)), starts[:-1]).view(np.int64)[group]
        rows = np.unique(np.stack([block[keep], doc[keep]]), axis=1) if keep.any() else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1])], ["block", "doc_id"])


def similar_points(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose sets can have a Jaccard similarity of 0.75, found through the boxes of an R-tree."""
    leaves = [np.arange(len(sizes))]
    while len(leaves[0]) > LEAF:  # halve every box along its longest side
        halves = []
        for box in leaves:
            side = np.ptp(points[box], axis=0).argmax()
            box = box[np.argsort(points[box, side], kind="stable")]
            halves += [box[:(len(box) + 1) // 2], box[(len(box) + 1) // 2:]]
        leaves = [box for box in halves if len(box)]
        leaves.sort(key=len, reverse=True)
    top = np.array([points[box].max(axis=0) for box in leaves])
    least = np.array([sizes[box].min() for box in leaves])
    left, right = [], []
    for i, box in enumerate(leaves):
        bound = np.minimum(top[i], top[i:]).sum(axis=1)
        for j in np.flatnonzero(7 * bound >= 3 * (least[i] + least[i:])) + i:
            other = leaves[j]
            overlap = np.minimum(points[box][:, None], points[other][None]).sum(axis=2)
            a, b = np.nonzero(7 * overlap >= 3 * (sizes[box][:, None] + sizes[other][None]))
            a, b = (a[a < b], b[a < b]) if i == j else (a, b)
            left.append(box[a])
            right.append(other[b])
    return np.concatenate(left), np.concatenate(right)


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n rows, the first row that the links (a, b) lead to."""
    to = np.arange(n)
    while True:
        low, before = np.minimum(to[a], to[b]), to.copy()
        np.minimum.at(to, a, low)
        np.minimum.at(to, b, low)
        to = to[to]
        if (to == before).all():
            return to


def as_links(doc: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """A few links that connect the same documents as all the given ones."""
    to = smallest_linked(a, b, len(doc))
    moved = to != np.arange(len(doc))
    pairs = np.unique(np.sort(np.stack([doc[moved], doc[to[moved]]]), axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


class Points:
    """Counts per group of many sets, each with its own number of groups."""

    def __init__(self, column: pa.ChunkedArray):
        raw = column.to_pylist()
        self.groups = np.array([len(x) // 2 for x in raw])
        self.first = np.cumsum(self.groups) - self.groups
        self.counts = np.frombuffer(b"".join(raw), np.uint16)

    def at(self, rows: np.ndarray, groups: int) -> np.ndarray:
        """The points of some rows with so many groups."""
        out = np.zeros((len(rows), groups), np.int32)
        for own in np.unique(self.groups[rows]):
            some = np.flatnonzero(self.groups[rows] == own)
            places = self.first[rows[some]][:, None] + np.arange(own)
            out[some] = self.counts[places].reshape(len(some), own // groups, groups).sum(axis=1)
        return out

    def can_be_similar(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the bound on the overlap of each pair of rows lets them be similar."""
        fits, common = np.zeros(len(a), dtype=bool), np.minimum(self.groups[a], self.groups[b])
        for groups in np.unique(common):
            for some in np.array_split(pairs := np.flatnonzero(common == groups), len(pairs) * int(groups) // 4_000_000 + 1):
                bound = np.minimum(self.at(a[some], groups), self.at(b[some], groups)).sum(axis=1)
                fits[some] = 7 * bound >= 3 * (sizes[a[some]] + sizes[b[some]])
        return fits


def candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of a block that can be similar, or are connected by such."""
    for table, starts, _ in whole_groups(batches, "task"):
        doc, n, half = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles", "half"))
        points, size = Points(table.column("point")), np.diff(starts)
        left, right = [starts[:-1][size == 2]], [starts[:-1][size == 2] + 1]  # most blocks are two documents
        for k in np.flatnonzero(size > 2):
            rows = np.arange(starts[k], starts[k + 1])
            a, b = similar_points(points.at(rows, int(points.groups[rows].min())), n[rows])
            left.append(rows[a])
            right.append(rows[b])
        a, b = np.concatenate(left), np.concatenate(right)
        met = (half[a] != half[b]) | (half[a] == 0)  # two slices meet here; each was compared with itself elsewhere
        a, b = a[met], b[met]
        fits = points.can_be_similar(a, b, n)
        yield as_links(doc, a[fits], b[fits])


def overlaps(text: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """Number of shingles that every two of n sets have in common, as products of membership matrices."""
    names, column, times = np.unique(shingle, return_inverse=True, return_counts=True)
    again = times[column] > 1
    text, column = text[again], (np.cumsum(times > 1) - 1)[column[again]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    both = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        member = np.zeros((n, COLUMNS if len(column) > COLUMNS else int(column[-1]) + 1), np.float32)
        member[text[part], column[part] - first] = 1
        both += member @ member.T
    return both


def exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the similar documents of an island, and for each of these, as (a, null, n), how many
    rows the classes similar to it have. Every two documents meet in one task, so these numbers add up."""
    for table, starts, _ in whole_groups(batches, "task"):
        doc, half, copies = (table.column(c).to_numpy() for c in ("doc_id", "half", "copies"))
        left, right = [], []
        for first, last in zip(starts.tolist(), starts[1:].tolist(), strict=False):
            sets, done = [], 0
            for rows, data, ends in text_blocks(table.slice(first, last - first).combine_chunks().to_batches()):
                text, shingle = shingle_sets(data, ends)
                sets.append((text + done, shingle))
                done += rows.num_rows
            text, shingle = map(np.concatenate, zip(*sets, strict=True))
            sizes, both = np.bincount(text, minlength=done), overlaps(text, shingle, done)
            a, b = np.nonzero(100 * both >= 75 * (sizes[:, None] + sizes[None] - both))
            a, b = a[a < b] + first, b[a < b] + first
            met = (half[a] != half[b]) | (half[a] == 0)
            left.append(a[met])
            right.append(b[met])
        a, b = np.concatenate(left), np.concatenate(right)
        links = as_links(doc, a, b)
        yield links.append_column("n", pa.nulls(links.num_rows, pa.int64()))
        n = np.bincount(a, copies[b], len(doc)) + np.bincount(b, copies[a], len(doc))
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(doc[some]), pa.nulls(len(some), pa.int64()), pa.array(n[some].astype(np.int64))],
                                         ["a", "b", "n"])


def in_tasks(members: DataFrame, group: str) -> DataFrame:
    """Adds `task` and `half` to the members of groups, and sorts them by task.

    A small group is one task. A large one is cut into slices: each task holds one slice (half 0), whose members
    meet each other, or two (halves -1 and 1), where only members of different halves meet. So every two members
    meet in exactly one task.
    """
    slices = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")).where("slices > 1")
    sliced = members.join(slices, group, "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int"))
    meeting = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return (meeting.withColumn("task", F.xxhash64(group, F.least("slice", "other"), F.greatest("slice", "other")))
            .withColumn("half", F.signum(F.col("slice") - F.col("other")).cast("int")).drop("slices", "slice", "other")
            .repartition("task").sortWithinPartitions("task"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every document."""
    spark = docs.sparkSession
    folder = run_dir(spark, "shingles")
    describe_sets(docs, frequent_shingles(docs)).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    name = ["n_shingles", "name_1", "name_2"]
    sets.where("n_shingles > 0").groupBy(name).agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    first = sets.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    keys = first.select(F.explode("keys").alias("key"), "doc_id", "n_shingles")
    blocks = keys.repartition("key").sortWithinPartitions("key").mapInArrow(shared_blocks, "block long, doc_id long").distinct()
    blocks.write.parquet(f"{folder}/blocks")
    tasks = in_tasks(spark.read.parquet(f"{folder}/blocks").join(sets.select("doc_id", "n_shingles", "point"), "doc_id"), "block")
    islands = connected_components(tasks.mapInArrow(candidate_links, "a long, b long"))

    # Most texts are in no island. They drop out by a hash of their id before the join: never more than SLOTS values.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    members = islands.withColumnRenamed("node", "doc_id")
    near = docs.select("doc_id", "text").withColumn("slot", slot).join(
        F.broadcast(members.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    sizes = classes.groupBy(F.col("class_id").alias("doc_id")).agg(F.max("copies").alias("copies"))
    texts = near.join(members.join(sizes, "doc_id"), "doc_id")
    in_tasks(texts, "component").select("task", "half", "doc_id", "copies", "text").mapInArrow(
        exact_links, "a long, b long, n long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(links.where("b is not null").select("a", "b"))
    linked = components.withColumnRenamed("node", "class_id").join(
        links.where("b is null").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others")), "class_id", "left")
    return (sets.select("doc_id", *name).join(classes, name, "left").join(linked, "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components among all documents of the folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
