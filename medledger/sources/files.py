"""File sources and sinks: CSV folders, JSON-lines landing batches, table writes.

* CSV folders are read with their header and every column as text.  Each
  file's header line is checked against the expected names and order, so a
  file whose columns moved is set aside instead of silently binding values
  to the wrong columns.
* Landing batches are JSON lines, partitioned by hospital, table, load date
  and batch, so a reader of one day prunes every other partition.
* Table writes are plain Spark writes (parquet by default).
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

# An unquoted empty field is NULL and a quoted empty field ("") is empty text: the reader's
# NULL marker is set to a character that never appears in the files, so "" is not taken for NULL.
NULL_MARK = "\u0000"
# How a run's time names its landing batch.
BATCH_ID = "yyyyMMdd'T'HHmmss"


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def csv_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """First line of every file under ``path``: (file_path, header).

    Tasks open the files through ``pyarrow.fs`` and read no further than that line.
    """
    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for file in batch.column("file_path").to_pylist():
                store, inner = fs.FileSystem.from_uri(file)
                with io.TextIOWrapper(io.BufferedReader(store.open_input_stream(inner)), encoding="utf-8") as text:
                    lines.append(text.readline().rstrip("\n"))
            yield pa.RecordBatch.from_arrays([batch.column("file_path"), pa.array(lines, pa.string())], ["file_path", "header"])

    # Only paths are selected, so Spark lists the files and leaves their contents alone.
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
              .select(F.col("_metadata.file_path").alias("file_path")))
    return listed.mapInArrow(first_lines, "file_path string, header string")


def has_header(names: Iterable[str]) -> Column:
    """Whether a header line holds these names in this order, quoted or not."""
    return F.regexp_replace("header", r"[\r\"]", "") == F.lit(",".join(names))


def read_csv_folder(spark: SparkSession, path: str, columns, header_names=None) -> tuple[DataFrame, DataFrame]:
    """Read every CSV file under ``path`` with a header, all values as text.

    Returns (rows, rejected): rows of the files whose header equals
    ``header_names`` (default ``columns``) in order, with the file path in
    ``source_file``; and one row per rejected file with its header.
    """
    headers = csv_headers(spark, path)
    ok = has_header(header_names or columns)
    rows = (
        spark.read.option("header", True).option("escape", '"').option("nullValue", NULL_MARK)
        .option("mode", "PERMISSIVE").option("recursiveFileLookup", True)
        .schema(text_schema(columns)).csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    good = headers.where(ok).select(F.col("file_path").alias("source_file"))
    return rows.join(good, "source_file", "left_semi").select(*columns, "source_file"), headers.where(~ok)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by=None) -> str:
    """Overwrite (default) or append a table at ``path``."""
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def dates_as_millis(df: DataFrame) -> DataFrame:
    """Date and timestamp columns as epoch milliseconds, the form that landing batches keep them in."""
    return df.select(*[F.unix_millis(F.col(f.name).cast("timestamp")).alias(f.name)
                       if isinstance(f.dataType, (DateType, TimestampType)) else F.col(f.name) for f in df.schema])


def write_landing(df: DataFrame, root: str, source: str, table: str, load_date: str, batch_id: str) -> str:
    """Write one extract as an immutable JSON-lines batch.

    NULL fields are written out explicitly, dates and timestamps as epoch
    milliseconds.  The batch folder is keyed by load date and batch id, so a
    rerun with the same batch id replaces its own batch and never adds a copy.
    """
    path = f"{root.rstrip('/')}/source={source}/table={table}/load_date={load_date}/batch={batch_id}"
    dates_as_millis(df).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_landing(spark: SparkSession, root: str, schema: StructType, source: str | None = None,
                 table: str | None = None, load_date: str | None = None, audit: DataFrame | None = None) -> DataFrame:
    """Read landing batches with a declared schema; filters on the partition
    columns prune every other hospital, table and day.

    Values that do not fit the declared type read as NULL.  With ``audit``, the
    load ledger, only batches of successful extracts are seen.
    """
    dates = [f for f in schema if isinstance(f.dataType, (DateType, TimestampType))]
    stored = [StructField(f.name, LongType()) if f in dates else f for f in schema]
    full = StructType([*stored, StructField("source", StringType()), StructField("table", StringType()),
                       StructField("load_date", StringType()), StructField("batch", StringType())])
    df = spark.read.schema(full).option("mode", "PERMISSIVE").json(root)
    if dates:
        df = df.withColumns({f.name: F.timestamp_millis(f.name).cast(f.dataType) for f in dates})
    if source is not None:
        df = df.where(F.col("source") == source)
    if table is not None:
        df = df.where(F.col("table") == table)
    if load_date is not None:
        df = df.where(F.col("load_date") == load_date)
    if audit is not None:
        done = audit.where(F.col("status") == "SUCCESS").select(
            F.col("datasource").alias("source"), F.col("tablename").alias("table"),
            F.date_format("loadtimestamp", BATCH_ID).alias("batch"))
        df = df.join(done, ["source", "table", "batch"], "left_semi").select(full.names)
    return df


def refresh_table(df: DataFrame, schema: StructType, path: str, fmt: str = "parquet") -> str:
    """Full refresh of a typed table: columns must match the schema by name, then overwrite.

    ``DataFrame.to`` reorders and casts by name but fills a missing column
    with NULL, so the names are checked first.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    if missing or extra:
        raise ValueError(f"columns do not match the table schema: missing {missing}, unexpected {extra}")
    return write_table(df.to(schema), path, fmt=fmt)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A table, or None where none was written yet; any other failure is raised."""
    try:
        return read_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
