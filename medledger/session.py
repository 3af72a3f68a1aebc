"""Session helpers shared by every job.

Jobs never build their own session: the caller owns it.  Each job pins the
session time zone to UTC (all epoch-millisecond dates are UTC) and takes
scratch and output folders under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so date functions read epoch values as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none (a bare local session, as in unit tests) a
    fresh temporary folder is registered so ``checkpoint()`` works; on a
    cluster the setting is always present and is used as given.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
            path = tempfile.mkdtemp(prefix="medledger-ckpt-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run's tables under the shared folder."""
    return f"{shared_dir(spark)}/medledger/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "medledger", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for development, tests and the command line."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
