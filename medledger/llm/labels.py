"""Labelled rows that models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """A fixed quarter of all ids, kept out of every model's training rows."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the training rows: no NULLs; an id with differing labels is left out."""
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    return (rows.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("top"))
            .where("label = top").select("doc_id", "label"))


def sample_labels(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` training rows of either label, chosen by a hash of their id."""
    rows = training_labels(labels, label)
    chosen = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return chosen[0].unionByName(chosen[1])
