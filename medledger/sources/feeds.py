"""Landed feed tables: one parquet table per feed under a feed folder.

The database extracts of both hospitals, the claims and procedure-code file
rows, the load config and the load ledger arrive as tables named below.
Readers select only the columns a job needs, so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medledger.session import use_utc

FEED_TABLES = (
    "dept_feed",
    "provider_feed",
    "cpt_feed",
    "load_config",
    "load_audit",
    "patient_feed_a",
    "patient_feed_b",
    "encounter_feed",
    "txn_feed",
    "claim_feed",
    "claim_update_feed",
    "cpt_update_feed",
    "remit_feed",
)


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table from the feed folder ``root``."""
    use_utc(spark)
    return spark.read.parquet(feed_path(root, name))
