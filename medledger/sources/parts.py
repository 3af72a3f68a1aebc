"""Tables whose parts are replaced one by one.

A part is all rows with one label, for example a month or a hash of the key.
A change writes the new rows of the parts it touches to a folder of its own
and commits an entry that names the folder of every part.  The files of all
other parts stay as they are, and a reader sees a change whole or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medledger.sources.commits import CommitLog, Overtaken

PART = "_part"


def hashed(*columns: str, parts: int = 64) -> Column:
    """The label of a part by a hash of key columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("string")


def labels(rows: DataFrame, label: Column) -> list[str]:
    """The labels of the parts that some rows belong to."""
    return sorted(r[0] for r in rows.select(label).distinct().collect())


class PartTable:
    """A table at a folder; ``schema`` is that of its rows.  NULL labels are not allowed."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.log = CommitLog(spark, f"{self.root}/log")

    def folders(self) -> dict[str, str]:
        """The folder of every part by its label."""
        return self.log.last()[1].get("parts", {})

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of some parts, or of all."""
        folders = self.folders()
        paths = [folders[p] for p in (folders if parts is None else parts) if p in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, label: Column, touched: Iterable[str]) -> None:
        """Put ``rows`` in place of everything in the touched parts.

        ``rows`` may be made from the parts themselves.  If another writer
        changes one of them at the same time, the second raises
        :class:`~medledger.sources.commits.Overtaken`.
        """
        touched, before = set(touched), self.log.last()
        if not touched:
            return
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        named = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema], label.alias(PART))
        # One task for each part where parts are small; large ones are split.
        named.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(f"{PART} string").parquet(folder).distinct().collect()
        new = {r[0]: f"{folder}/{PART}={r[0]}" for r in written}
        if not new.keys() <= touched:
            raise ValueError(f"rows of parts that were not to be touched: {sorted(new.keys() - touched)}")

        def change(last: dict) -> dict:
            now, base = last.get("parts", {}), before[1].get("parts", {})
            if any(now.get(p) != base.get(p) for p in touched):
                raise Overtaken(f"another run has changed parts of {self.root} in the meantime")
            return {"parts": {p: f for p, f in now.items() if p not in touched} | new}

        self.log.update(change, before)


def added_up(rows: Iterable[DataFrame], keys: Iterable[str], amount: str) -> DataFrame:
    """Rows with the sum of ``amount`` by key, without those that sum to 0."""
    total = reduce(DataFrame.unionByName, rows).groupBy(*keys).agg(F.sum(amount).alias(amount))
    return total.where(F.col(amount) != 0)
