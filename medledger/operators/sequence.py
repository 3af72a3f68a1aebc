"""Ordered neighbours and running counts within groups, safe for very large groups.

``lag``/``lead`` over ``Window.partitionBy(group)`` put a whole group in one
task.  Here rows are range-partitioned on (group, order) instead, so one huge
group (a patient id used as a placeholder, say) is cut into pieces that land
in different tasks.  Windows run per (piece, group); the first and last row
of each piece and each piece's running totals go into a small per-piece
summary (at most one row per piece of a group), from which the neighbours
across piece boundaries and the running offsets are patched back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.session import shared_dir

PIECE = "_piece"


def _pieces(df: DataFrame, group, order, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so every branch below sees the same cut into pieces.
    return df.repartitionByRange(n, *group, *order).withColumn(PIECE, F.spark_partition_id()).checkpoint()


def with_neighbors(df: DataFrame, group: list[str], order: list[str], cols: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the values of the previous and next row of the same group."""
    r = _pieces(df, group, order, partitions)
    w = Window.partitionBy(PIECE, *group).orderBy(*order)
    local = r.select(
        "*", F.row_number().over(w).alias("_pos"), F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols], *[F.lead(c).over(w).alias(f"next_{c}") for c in cols],
    )
    order_key = F.struct(*order)
    ends = r.groupBy(PIECE, *group).agg(
        F.min_by(F.struct(*cols), order_key).alias("_first"), F.max_by(F.struct(*cols), order_key).alias("_lastrow"))
    across = Window.partitionBy(*group).orderBy(PIECE)
    ends = ends.select(PIECE, *[F.col(g).alias(f"_e_{g}") for g in group],
                       F.lag("_lastrow").over(across).alias("_before"), F.lead("_first").over(across).alias("_after"))
    on = F.col(PIECE) == F.col("_e_piece")
    for g in group:
        on = on & F.col(g).eqNullSafe(F.col(f"_e_{g}"))
    joined = local.join(ends.withColumnRenamed(PIECE, "_e_piece"), on, "left")
    patched = [F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
               for c in cols]
    patched += [F.when(F.col("_last"), F.col(f"_after.{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}")
                for c in cols]
    return joined.select(*df.columns, *patched, PIECE)


def running_count(df: DataFrame, group: list[str], order: list[str], flag: Column | str, name: str) -> DataFrame:
    """Add ``name``: number of rows of the group up to this one (in order) whose ``flag`` is 1.

    ``df`` must carry the piece column from :func:`with_neighbors`, so the
    group's pieces stay where they are.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    w = Window.partitionBy(PIECE, *group).orderBy(*order)
    local = df.withColumn("_flag", flag.cast("long")).withColumn(
        "_local", F.sum("_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = local.groupBy(PIECE, *group).agg(F.sum("_flag").alias("_total"))
    across = Window.partitionBy(*group).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(PIECE).alias("_o_piece"), *[F.col(g).alias(f"_o_{g}") for g in group],
                            F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_offset"))
    on = F.col(PIECE) == F.col("_o_piece")
    for g in group:
        on = on & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    out = local.join(offsets, on, "left")
    return out.select(*df.columns, (F.col("_local") + F.coalesce("_offset", F.lit(0))).alias(name))
