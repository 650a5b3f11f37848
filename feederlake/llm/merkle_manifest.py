"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every document.

The documents of a source, by id, are the leaves of a tree in which every three neighbours have one parent; the
sources' roots are the leaves of one more tree. A node is labelled with the interval of leaves it covers. Ancestors
are the nodes whose interval contains its own, and its siblings cover what its parent's interval has besides.

Levels are handled in bands. Nodes that lie in the same interval of a band's top level meet in one task, never
more than a few thousand of them, however large a source is. Going up, a band yields its top nodes; going down, each
node joins what is known of the ancestor that contains it, and so learns its siblings on all levels up to the root.

Defined results: missing values differ from empty ones; documents without a source come first, and so do those
without an id; rows with the same id are leaves side by side, ordered by digest; an empty table has no root.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.operators.sequence import global_row_number
from feederlake.session import run_dir

#: Levels of a band.
BAND = 7
NODE = "tree long, size long, low long, high long, digest string"
#: On every level below the root, the digests on either side of a node or its ancestor under their parent.
PATH = "path array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of a row; every value is preceded by its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(nodes: list[str], wide: int, size: int, band: int) -> list[list[str]]:
    """The nodes of a band from the given ones up, as far as the tree of `size` leaves goes; each covers `wide` leaves."""
    levels = [nodes]
    while len(levels) <= band and wide < size:
        below = levels[-1]
        levels.append([digest("".join(below[k:k + 3])) for k in range(0, len(below), 3)])
        wide *= 3
    return levels


def beside(levels: list[list[str]]) -> list[list[dict]]:
    """For every node but the top one, what its parent's interval has before and after the node's own."""
    return [[{"before": "".join(level[k - k % 3:k]), "after": "".join(level[k + 1:k - k % 3 + 3])} for k in range(len(level))]
            for level in levels[:-1]]


def interval(wide: int, band: int) -> Column:
    """Number of the interval at the top of a band that contains a node of the band's lowest level."""
    return F.floor(F.col("low") / F.lit(wide * 3 ** band)).cast("long").alias("interval")


def top_node(wide: int, band: int) -> Callable:
    """The node above all nodes of one interval."""
    def top(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("low")
        above = levels_above(nodes.column("digest").to_pylist(), wide, nodes.column("size")[0].as_py(), band)[-1]
        return pa.table([nodes.column("tree")[:1], nodes.column("size")[:1], nodes.column("low")[:1], nodes.column("high")[-1:], above],
                        ["tree", "size", "low", "high", "digest"])
    return top


def build_bands(leaves: DataFrame, band: int) -> list[DataFrame]:
    """The nodes at the lowest level of every band; the last table has one node per tree, its root.

    `leaves` has the columns of NODE, and may have more.
    """
    spark, folder = leaves.sparkSession, run_dir(leaves.sparkSession, "nodes")
    most = leaves.agg(F.max("size")).first()[0] or 0
    bands = [leaves]
    while len(bands) == 1 or 3 ** (band * (len(bands) - 1)) < most:
        wide = 3 ** (band * (len(bands) - 1))
        nodes = bands[-1].select("tree", "size", "low", "high", "digest")
        nodes.groupBy("tree", interval(wide, band)).applyInArrow(top_node(wide, band), NODE).write.parquet(f"{folder}/{len(bands)}")
        bands.append(spark.read.parquet(f"{folder}/{len(bands)}"))
    return bands


def with_paths(nodes: pa.Table, own: list[list[dict]], above: list[dict]) -> pa.Table:
    return pa.table({"tree": nodes.column("tree"), "low": nodes.column("low"),
                     "path": pa.array([path + above for path in own], pa.list_(pa.struct({"before": pa.string(), "after": pa.string()})))})


def below_ancestor(wide: int, band: int, outcome: Callable) -> Callable:
    def attach(nodes: pa.Table, ancestor: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("low")
        levels = beside(levels_above(nodes.column("digest").to_pylist(), wide, nodes.column("size")[0].as_py(), band))
        own = [[level[k // 3 ** up] for up, level in enumerate(levels)] for k in range(len(nodes))]
        return outcome(nodes, own, ancestor.column("path")[0].as_py())
    return attach


def descend(bands: list[DataFrame], band: int, roots: DataFrame, outcome: Callable, schema: str) -> DataFrame:
    """Carries the paths of the roots (tree, low, path) down to the leaves.

    `outcome` gets the leaves of one interval, the path of each up to their common ancestor, and the ancestor's own.
    """
    spark, folder, known = roots.sparkSession, run_dir(roots.sparkSession, "paths"), roots
    for k in range(len(bands) - 2, -1, -1):
        wide = 3 ** (band * k)
        joined = bands[k].groupBy("tree", interval(wide, band)).cogroup(known.groupBy("tree", interval(wide, band)))
        known = joined.applyInArrow(below_ancestor(wide, band, with_paths if k else outcome),
                                    f"tree long, low long, {PATH}" if k else schema)
        if k:
            known.write.parquet(f"{folder}/{k}")
            known = spark.read.parquet(f"{folder}/{k}")
    return known


def proofs(nodes: pa.Table, own: list[list[dict]], above: list[dict]) -> pa.Table:
    """Digest of each leaf's siblings on all levels, and the root that follows from them and the leaf as found."""
    proof, folded = [], []
    for path, found in zip(own, nodes.column("found").to_pylist(), strict=True):
        siblings = sha256()
        for step in path + above:
            siblings.update((step["before"] + step["after"]).encode())
            found = digest(step["before"] + found + step["after"])
        proof.append(siblings.hexdigest())
        folded.append(found)
    return pa.table([nodes.column("tree"), nodes.column("doc_id"), nodes.column("digest"), proof, folded],
                    ["tree", "doc_id", "leaf", "proof_sha256", "folded_root"])


def dataset_manifest(docs: DataFrame, found_text: Column | None = None, band: int = BAND) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (of its source), root, proof_sha256, folded_root and verified.

    `found_text` is the text as it was found when checking; by default it is the text itself.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "leaves")
    text = F.col("text")
    found = text if found_text is None else found_text
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*fields, text)
    docs.select("doc_id", "source", leaf.alias("digest"), F.when(~found.eqNullSafe(text), leaf_digest(*fields, found)).alias("found")).write.parquet(folder)
    numbered = global_row_number(spark.read.parquet(folder), [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")], "place")

    # One row per source; `tree` is the source's number in order.
    sources = global_row_number(numbered.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size")), [F.col("first")], "tree")
    sources.write.parquet(f"{folder}-sources")
    sources = spark.read.parquet(f"{folder}-sources")
    low = F.col("place") - F.col("first")
    leaves = numbered.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "size", low.alias("low"), (low + 1).alias("high"), "digest", "doc_id", F.coalesce("found", "digest").alias("found"))
    trees = build_bands(leaves, band)
    n = sources.count()
    tops = build_bands(trees[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(n).cast("long").alias("size"), (F.col("tree") - 1).alias("low"),
                                        F.col("tree").alias("high"), "digest"), band)
    root = tops[-1].select("tree", "low", F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    paths = descend(tops, band, root, with_paths, f"tree long, low long, {PATH}").select((F.col("low") + 1).alias("tree"), F.lit(0).cast("long").alias("low"), "path")
    roots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    whole = tops[-1].first()
    return descend(trees, band, paths, proofs, "tree long, doc_id long, leaf string, proof_sha256 string, folded_root string").join(roots, "tree").select(
        "doc_id", "leaf", "subroot", F.lit(whole and whole["digest"]).cast("string").alias("root"), "proof_sha256", "folded_root").withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents of the folder, checked against texts that lost their line ends on the way.

    By its id, every second document is found so.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    harmed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    return dataset_manifest(docs, F.when(harmed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
