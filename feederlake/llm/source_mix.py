"""Mixing sources to target weights under a token budget.

Weights are given per node of a domain - language - source tree. The budget flows down the tree: every node
gets its share by weight, and what a node can't fill goes to its siblings first; only what all children of a
parent can't fill reaches the parent's own siblings. Each leaf then takes whole epochs of its documents and,
for the rest, the first documents of one more epoch in a seeded order, until the leaf's tokens are reached.

Defined results: missing texts have no tokens and take no budget; missing languages and sources are leaves of
their own (`unknown`); nodes without a weight have the one that their parent states for all others, or else 1,
and nodes of weight 0 get nothing; repeated rows are taken one by one, in the order of the whole row. The last document of a prefix may pass the budget.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederlake.session import run_dir

LEVELS = ("domain", "language", "source")
#: Order values are dealt to this many ranges per leaf; only the range in which a prefix ends is sorted.
RANGES = 4096


def share_out(budget: float, rooms: Mapping, weights: Mapping) -> dict:
    """Splits a budget by weight among children with limited room; what doesn't fit goes to the others."""
    given, open_ = {k: 0.0 for k in rooms}, {k for k in rooms if weights[k] > 0 and rooms[k] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if budget * weights[k] / total >= rooms[k]}
        if not full:
            return given | {k: budget * weights[k] / total for k in open_}
        given |= {k: float(rooms[k]) for k in full}
        budget -= sum(rooms[k] for k in full)
        open_ -= full
    return given


def weight_of(node: tuple, weights: Mapping[tuple, float]) -> float:
    """The node's own weight, or the one under its parent's path and None, which holds for all others."""
    return weights.get(node, weights.get((*node[:-1], None), 1.0))


def leaf_budgets(tokens: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float,
                 max_epochs: int, preferences: Mapping[tuple, float] | None = None) -> dict[tuple, float]:
    """Token budget of every leaf; `tokens` and `weights` are keyed by paths such as ("web", "en", "src1").

    A node with a preference weighs so many times its own number of tokens, whatever that is.
    """
    sizes: dict[tuple, int] = defaultdict(int)
    for leaf, n in tokens.items():
        for k in range(len(leaf)):
            sizes[leaf[:k + 1]] += n
    weights = {**weights, **{node: factor * sizes[node] for node, factor in (preferences or {}).items()}}
    rooms: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set] = defaultdict(set)
    for leaf, n in tokens.items():
        usable = all(weight_of(leaf[:k], weights) > 0 for k in range(1, len(leaf) + 1))
        for k in range(len(leaf) + 1):
            rooms[leaf[:k]] += n * max_epochs * usable
            if k:
                children[leaf[:k - 1]].add(leaf[:k])
    given = {(): min(float(budget), rooms[()])}
    for _ in LEVELS:
        given = {child: part for node, own in given.items() for child, part in share_out(
            own, {c: rooms[c] for c in children[node]}, {c: weight_of(c, weights) for c in children[node]}).items()}
    return given


def mix_sources(docs: DataFrame, domain: Column, weights: Mapping[tuple, float], budget_share: float,
                max_epochs: int = 4, seed: int = 0, preferences: Mapping[tuple, float] | None = None) -> DataFrame:
    """One row per document: doc_id, its leaf, n_tokens and `copies`, how often it enters the mix.

    `budget_share` is the size of the mix as a share of all tokens (white-space words).
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id", domain.alias("domain"), F.coalesce("lang", F.lit("unknown")).alias("language"),
        F.coalesce("source", F.lit("unknown")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"))
    folder = run_dir(spark, "mix")
    sized.write.parquet(folder)  # so that the texts are read and counted once
    sized = spark.read.parquet(folder)
    leaf = list(LEVELS)
    # One row per leaf of the weight tree comes to the driver, never more than there are sources.
    tokens = {tuple(r[k] for k in leaf): r["n"] for r in sized.groupBy(leaf).agg(F.sum("n_tokens").alias("n")).collect()}
    budgets = leaf_budgets(tokens, weights, budget_share * sum(tokens.values()), max_epochs, preferences)
    plan = spark.createDataFrame(
        [(*k, int(budgets[k] // n) if n else 0, float(budgets[k] % n) if n else 0.0) for k, n in tokens.items()],
        "domain string, language string, source string, epochs int, rest double")

    # The order of the epoch that is taken in part depends on its number.
    ordered = sized.join(F.broadcast(plan), leaf).withColumn(
        "place", F.xxhash64(F.lit(seed), "epochs", F.col("doc_id"))).withColumn(
        "part", F.pmod(F.shiftright("place", 40), F.lit(RANGES)).cast("int"))
    sums = ordered.groupBy(*leaf, "part").agg(F.sum("n_tokens").alias("in_part"), F.first("rest").alias("leaf_rest"))
    upto = Window.partitionBy(leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("before", F.coalesce(F.sum("in_part").over(upto), F.lit(0)))
    cut = before.where("before < leaf_rest").select(*leaf, "part", "before", "in_part")
    placed = ordered.join(cut, [*leaf, "part"], "left")
    whole = F.col("before") + F.col("in_part") <= F.col("rest")
    inner = placed.where(~whole)
    running = Window.partitionBy(*leaf, "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = inner.withColumn("taken", F.col("before") + F.coalesce(F.sum("n_tokens").over(running), F.lit(0))
                            < F.col("rest"))
    rest = placed.where(F.coalesce(whole, F.lit(True))).withColumn("taken", F.col("before").isNotNull())
    return rest.unionByName(last).select(
        "doc_id", *leaf, "n_tokens", (F.col("epochs") + F.col("taken").cast("int")).alias("copies"))


#: Sources by domain, and the targets of the production mix: a token of curated text counts twice, English is at half of
#: the named languages. Texts without a language, and those in each other language, get a tenth of English.
CRAWL_SOURCES = ("src0",)
PREFERENCES = {("crawl",): 1.0, ("curated",): 2.0}
WEIGHTS = {
    (domain, language): weight for domain in ("crawl", "curated")
    for language, weight in {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "unknown": 0.05, None: 0.05}.items()}


def domain_of(source: Column) -> Column:
    return F.when(F.coalesce(source.isin(*CRAWL_SOURCES), F.lit(False)), "crawl").otherwise("curated")


def mix_documents(docs: DataFrame, budget_share: float = 0.8, max_epochs: int = 4) -> DataFrame:
    return mix_sources(docs, domain_of(F.col("source")), WEIGHTS, budget_share, max_epochs, preferences=PREFERENCES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The production mix over all documents of the folder."""
    return mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
