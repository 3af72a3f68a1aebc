"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Two fingerprints link if they differ in at most
``DISTANCE`` bits.  Each fingerprint is mapped to a point: the number of set
bits in every two-bit segment.  The Manhattan distance of two points is never
more than the number of differing bits, so only points within that distance
need a look.  They are found on a grid: the segments form ``GROUPS`` groups,
and points within distance 2 agree in all but two groups, so they share the
cell of at least one choice of the other groups.

A cell with very many fingerprints is not paired up.  Its fingerprints are
grouped by the patterns one bit away from them; two fingerprints share such a
pattern exactly if they differ in at most two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from medledger.llm.batches import slices, texts
from medledger.operators.components import connected_components
from medledger.session import run_dir

SHINGLE = 3
DISTANCE = 2
SEED = 42
GROUPS = 6
#: Fingerprints of a cell that are compared pair by pair, at most.
PAIRED = 64
LOW_BITS = 0x5555555555555555


def signed(bits: int) -> int:
    """A 64-bit pattern as a signed integer."""
    return bits - (1 << 64) if bits >> 63 else bits


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a lower-cased text; 0 for a text without words."""
    words = text.split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, bits) of every whole text; NULL texts are empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bits = np.array([simhash(t.as_buffer().to_pybytes().lower() if t.as_py() else b"", shingle)
                             for t in texts(part)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, side by side in one number."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two points as ``segment_counts`` gives them."""
    differ = a.bitwiseXOR(b)
    low, high = differ.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(differ, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(low) + 2 * F.bit_count(high) - 2 * F.bit_count(low.bitwiseAND(high))


def cell_masks() -> list[int]:
    """For each choice of all but ``DISTANCE`` groups, the bits of its segments."""
    groups = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), GROUPS)]
    return [signed(reduce(or_, kept)) for kept in combinations(groups, GROUPS - DISTANCE)]


def links(distinct: DataFrame) -> DataFrame:
    """(a, b): links that join every two of the distinct ``bits`` that differ in at most two bits.

    Fingerprints of crowded cells are joined through the smallest of their group.
    """
    cells = distinct.withColumn("point", segment_counts(F.col("bits"))).select("bits", "point", F.posexplode(F.array(*[
        F.col("point").bitwiseAND(F.lit(mask)) for mask in cell_masks()])).alias("mask", "cell"))
    shared = cells.groupBy("mask", "cell").agg(F.count("*").alias("members")).where("members > 1")
    path = run_dir(distinct.sparkSession, "fingerprint-cells")
    cells.join(shared, ["mask", "cell"]).write.parquet(path)
    cells = distinct.sparkSession.read.parquet(path)

    few = cells.where(F.col("members") <= PAIRED)
    a = few.select("mask", "cell", F.col("bits").alias("a"), F.col("point").alias("point_a"))
    b = few.select("mask", "cell", F.col("bits").alias("b"), F.col("point").alias("point_b"))
    paired = (a.join(b, ["mask", "cell"]).where("a < b")
              .where(manhattan(F.col("point_a"), F.col("point_b")) <= DISTANCE)
              .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE).select("a", "b"))

    crowded = cells.where(F.col("members") > PAIRED).select("bits").distinct()
    near = crowded.select("bits", F.explode(F.array(F.col("bits"), *[
        F.col("bits").bitwiseXOR(F.lit(signed(1 << k))) for k in range(64)])).alias("pattern"))
    lowest = near.groupBy("pattern").agg(F.min("bits").alias("a"), F.count("*").alias("n")).where("n > 1")
    starred = near.join(lowest, "pattern").where("bits > a").select("a", F.col("bits").alias("b"))
    return paired.unionByName(starred)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, bits, component_id): the smallest id in reach over links, for every row.

    Equal fingerprints link too, so all texts without words are one component.
    Repeated ids give a row each; NULL ids never name a component unless it has no other.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(distinct.select("bits"))).withColumnRenamed("node", "bits")
    named = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(smallest, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """The documents without the near-duplicates of one with a smaller id.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    found = near_duplicates(docs)
    copies = found.groupBy("doc_id").agg(F.min(F.col("component_id") != F.col("doc_id")).alias("copy")).where("copy")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
