"""Hospital database extracts over JDBC.

A full extract reads the whole table; an incremental one reads rows changed
after the watermark.  Both are plain ``spark.read.jdbc`` relations, so the
row filter is pushed into the database query, and both can split the read
into parallel range queries on a numeric or date column instead of pulling
the table through one connection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Connection:
    """Where a source database is and how to split reads of its tables."""

    url: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | str | None = None
    upper_bound: int | str | None = None
    num_partitions: int | None = None


def _read(spark: SparkSession, conn: Connection, table: str) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", table)
    for k, v in conn.properties.items():
        reader = reader.option(k, v)
    if conn.partition_column and conn.num_partitions:
        reader = (reader.option("partitionColumn", conn.partition_column)
                  .option("lowerBound", str(conn.lower_bound)).option("upperBound", str(conn.upper_bound))
                  .option("numPartitions", str(conn.num_partitions)))
    return reader.load()


def drop_header_rows(df: DataFrame, column: str = "DeptID") -> DataFrame:
    """Drop header rows loaded as data (the column holds its own name); NULL values stay."""
    if column not in df.columns:
        return df
    return df.where(F.col(column).isNull() | (F.col(column) != F.lit(column)))


def after_watermark(df: DataFrame, column: str, since) -> DataFrame:
    """Rows changed strictly after ``since``; NULL and unreadable change times drop out.

    Epoch-millisecond columns compare with the watermark's milliseconds;
    date and timestamp columns compare as timestamps; text is read with
    ``try_cast`` so a zero date such as ``0000-00-00`` becomes NULL.
    """
    dtype = dict(df.dtypes)[column]
    mark = F.lit(since).cast("timestamp")
    if dtype in ("bigint", "int"):
        return df.where(F.col(column) > F.unix_millis(mark))
    if dtype == "string":
        return df.where(F.col(column).try_cast("timestamp") > mark)
    return df.where(F.col(column).cast("timestamp") > mark)


def extract_full(spark: SparkSession, conn: Connection, table: str, header_column: str = "DeptID") -> DataFrame:
    """Every row of a source table, without header rows loaded as data."""
    return drop_header_rows(_read(spark, conn, table), header_column)


def extract_incremental(spark: SparkSession, conn: Connection, table: str, column: str, since) -> DataFrame:
    """Rows of a source table changed after the watermark; the filter runs in the database."""
    return after_watermark(_read(spark, conn, table), column, since)
