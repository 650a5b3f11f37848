"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_training(doc_id: Column) -> Column:
    """Whether a document may be learned from; about a third of all documents are held out by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """Up to `per_label` whole texts for each label, with the label; only documents outside the held-out third.

    `labels` has doc_id and label. For every label and slot the document of the smallest hash is taken, so
    the choice is spread over all documents and needs one row per label and slot. The result goes to the
    driver: its size is bounded by the number of labels times `per_label`.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where(F.col("label").isNotNull() & in_training(F.col("doc_id")))
              .groupBy("label", F.pmod(order, F.lit(per_label)).alias("slot"))
              .agg(F.min_by("doc_id", F.struct(order, "doc_id")).alias("doc_id")))
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("doc_id", "text", "label").collect())
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], str(r["label"]), r["text"]))]
