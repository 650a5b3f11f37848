"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by text digest, one row per distinct text. New documents
are reduced to one row per digest, anti-joined with the index on the digest (both sides sorted, so the
index isn't shuffled) and appended. Texts are equal when they are the same after lower-casing A to Z.

Defined results: a missing text counts as the empty text; of equal texts in one batch the largest id stays,
and a text the index already knows keeps the document it was stored with, and the group size of that batch; rows that share one id and text
are one document and share its fate; documents without an id stay only where no equal text has an id.
Adding the same batch again changes nothing, so a failed job can simply be repeated.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feederlake.session import run_dir

BUCKETS = 64


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def open_index(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> tuple[str, int]:
    """Names the index stored in a folder as a table of this session, creating it if it is new; also its number of buckets.

    An index keeps the number of buckets it was created with, which is written beside its data.
    """
    try:
        buckets = spark.read.schema("buckets int").parquet(f"{folder}/_buckets").first()["buckets"]
    except AnalysisException:
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{folder}/_buckets")
    name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT, group_size BIGINT) USING parquet
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'""")
    return name, buckets


def add_documents(digests: DataFrame, index: str, buckets: int) -> None:
    """Appends the texts the index doesn't know yet; `digests` has doc_id and text_sha256."""
    spark = digests.sparkSession
    new = digests.groupBy(F.col("text_sha256").alias("digest")).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    unseen = new.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    (unseen.repartition(buckets, "digest").write.format("parquet").mode("append")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))


def deduplicate(docs: DataFrame, index_folder: str, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256; the index then holds all texts.

    The digests are written once, so the texts are read and hashed a single time.
    """
    spark = docs.sparkSession
    staged = run_dir(spark, "digests")
    docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")).write.parquet(staged)
    digests = spark.read.parquet(staged)
    index, buckets = open_index(spark, index_folder, buckets)
    add_documents(digests, index, buckets)
    known = spark.table(index).withColumnRenamed("digest", "text_sha256")
    return digests.join(known, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, index_folder: str) -> DataFrame:
    """The documents whose text stays, with their columns unchanged."""
    kept = deduplicate(docs.select("doc_id", "text"), index_folder).where("kept").select(
        F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    digest = F.sha2(normalised(docs["text"]), 256)
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (digest == kept["text_sha256"]), "left_semi")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents of the folder, found with a new index."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return deduplicate(docs, run_dir(spark, "digest-index"))
