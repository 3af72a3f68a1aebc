"""Run one job by name: ``python -m medledger <job> <feed_folder> [--out PATH] [--show N]``.

Under ``spark-submit`` the cluster's session is used; otherwise a local one
is started.  With ``--out`` the result is written as parquet, else it is
printed.  Job names are those of the ``*_job`` functions in
:mod:`medledger.plans` (for example ``payor_claims_summary``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from medledger.session import local_session

MODULES = ("bronze", "silver", "gold", "analytics", "ingest", "pipeline", "models", "identity", "remittances", "research",
           "upkeep", "activity", "extracts", "receivables")


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(f"medledger.plans.{module}"), f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="medledger", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("feed_folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    df = job(spark, args.feed_folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
