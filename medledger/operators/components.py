"""Connected components of a graph given as an edge table.

Every round replaces the edges by stars around smaller and smaller labels
(first each node's larger neighbours, then its smaller ones, are hung on the
smallest node in reach), which shortens long chains quickly.  It runs until a
round changes nothing.  Nodes and edges stay in tables; a node with very many
edges is only a long group of a minimum, never a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import shared_dir


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type.  Loops and rows with a
    NULL are ignored, repeated edges count once.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    pairs = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    state = _state(pairs)
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        large = (both.join(lowest, "node").where("near > node")
                 .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = small.unionByName(lowest.withColumnRenamed("least", "low")).distinct().checkpoint()
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.toDF("node", "component").unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
