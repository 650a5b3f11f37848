"""Groups of rows out of sorted Arrow batches, and connected components, for operators that compare documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlake.session import run_dir


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, limit: int | None = None) -> Iterator[tuple]:
    """Yields (table, starts, part) from batches sorted by an integer column: rows with every group complete.

    `starts` are the first rows of the groups, with the end added. A group that passes `limit` rows comes in
    several tables of its own, for which `part` is true, so that no group has to fit in memory.
    """
    held: list[pa.RecordBatch] = []
    current, split = None, False

    def out(part: bool = False) -> tuple:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(column).to_numpy()
        return table, np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)), part

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        if split and keys[0] == current:
            cut = int(np.searchsorted(keys, current, side="right"))
            held = [batch.slice(0, cut)]
            yield out(True)
            held, batch, keys = [], batch.slice(cut), keys[cut:]
            if not len(keys):
                continue
        split = False
        if current is not None and held and keys[-1] != held[-1].column(column)[-1].as_py() or not held:
            cut = int(np.searchsorted(keys, keys[-1], side="left"))
            if cut:
                held.append(batch.slice(0, cut))
            if held:
                yield out()
            held = [batch.slice(cut)]
        else:
            held.append(batch)
        current = keys[-1]
        if limit and sum(b.num_rows for b in held) > limit:
            yield out(True)
            held, split = [], True
    if held:
        yield out()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the links (a, b); a component is named by its smallest node.

    Each round joins every node's neighbours to the smallest of them, first the larger ones and then the
    smaller ones, until all nodes of a component hang on its smallest node. The links of each round are
    written to the shared folder. Links that already have this form need no round.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) with the smallest of a and its b's."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    def finished(pairs: DataFrame) -> bool:
        """Whether every node has either one smaller neighbour or only larger ones."""
        ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
        nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
        return nodes.where("ups > 1 or ups > least").isEmpty()

    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    k = 0
    while not finished(now):
        k += 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = star(larger.where("a <> b").distinct())
        pairs = smaller.select("b", "least").unionByName(smaller.select(F.col("a").alias("b"), "least"))
        now = stored(pairs.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")), str(k))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
