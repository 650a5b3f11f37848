"""The corpus pipeline: from raw documents to the token ids of a clean, deduplicated and mixed corpus.

Run it with `run(spark, folder)`, where the folder holds `documents.parquet`. Each stage takes the documents that
the one before it kept; what a stage returns is written to the shared folder and read again, so a lost executor
or a failed stage never costs more than that stage. Documents without an id pass the deduplicating stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.llm.byte_bpe import default_vocabulary, encode_documents
from feederlake.llm.digest_index import drop_copies
from feederlake.llm.quality_rules import apply_quality_rules
from feederlake.llm.shingle_join import near_duplicates
from feederlake.llm.source_mix import mix_documents
from feederlake.session import run_dir


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes failing lines out and rejects documents that lose too much."""
    return apply_quality_rules(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs, run_dir(spark, "digest-index"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id among near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes four fifths of all tokens at the target weights, no document twice."""
    chosen = mix_documents(docs, max_epochs=1).where("copies > 0").select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_documents(docs, default_vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", clean),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
