"""Training samples: a bounded number of labelled documents with their whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int):
    """``crc32`` of the id written as text, modulo ``parts``: a stable split of the documents."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` of the ``(doc_id, label)`` rows.

    The choice is the same in every run and has the labels in about their true shares.
    Only ids and labels are ranked and sent around; texts stay where they are.
    """
    chosen = (labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sample_by_label(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``(doc_id, text, label, weight)`` of about ``rows`` documents of each label, or all where there are fewer.

    So a rare label is learnt from however common the others are.  ``weight``
    is the number of labelled documents that a row stands for.
    """
    known = labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    weights = known.groupBy("label").agg(F.greatest(F.count("doc_id") / rows, F.lit(1.0)).alias("weight"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.join(F.broadcast(weights), "label").where(place * F.col("weight") < 1).select("doc_id", "label", "weight")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
