"""Exact token counts of whole texts, without building the tokens' strings."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import bpe
from medledger.llm.batches import slices, texts

LIMIT = 512


def with_token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row; rows keep their number, repeated ids included.

    ``vocabulary`` is a byte-level ``tokenizer.json`` that every executor can
    open.  No begin or end token is added.  The file's special strings count
    as one token each.  NULL and empty texts have no bytes and no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = bpe.load(vocabulary)
        for part in slices(batches, "text", 16 << 20):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(bpe.count_spaced(merges, texts(part)))], ["id", "n_tokens"])

    rows = docs.select(F.struct(F.col(id_col).alias("key"), F.coalesce(F.octet_length(text_col), F.lit(0))
                                .cast("long").alias("n_bytes")).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")
    return counted.select(F.col("id.key").alias(id_col), "id.n_bytes", "n_tokens")


def token_counts_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of a 512-token window."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = with_token_counts(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
