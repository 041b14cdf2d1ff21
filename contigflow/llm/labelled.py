"""Labelled documents to learn from, and the split that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether crc32 of doc_id, written as text, leaves `part` when divided by `parts`.

    A missing doc_id has no label to learn from and is not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, parts: int, part: int, most: int) -> DataFrame:
    """(doc_id, text, label) of at most `most` labelled documents outside the held-out part.

    The choice depends on doc_id only, so reruns agree. The bound keeps the
    chosen ids small enough to be sent to every task.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), parts, part))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
