"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """doc_id, text and label of about `max_rows` labelled documents at most.

    `usable` is a condition on `doc_id` that says which labels may be learnt
    from. Labels other than 0 and 1, and ids that are null or labelled more
    than once, are left out. The sample depends on the ids alone, and only its
    labels, bounded by `max_rows`, are sent to all executors.
    """
    known = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).where(usable)
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.count("*").alias("n")).where("n = 1").drop("n")
    )
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
