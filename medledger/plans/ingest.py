"""Config-driven extraction: load plan, watermarks, landing batches, ledger and run events.

Sources are DataFrames: the landed feed tables here, or JDBC relations from
:mod:`medledger.sources.jdbc`, whose row filters run in the database.
The load config lists source tables per hospital with a load type; the load
ledger (audit) holds one ``SUCCESS`` row per extract.  Only the small
control tables are looked at on the driver; every extract is one distributed
read and one distributed JSON write, its row count and high-water mark taken
with ``observe`` during that write instead of a second pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from medledger.session import run_dir, use_utc
from medledger.sources.feeds import read_feed
from medledger.sources.files import dates_as_millis, write_landing
from medledger.sources.jdbc import after_watermark, drop_header_rows

# An extract with no earlier successful load starts from this watermark.
WATERMARK_FLOOR = "1900-01-01 00:00:00"
LOAD_MODES = ("full", "incremental")

# Run time of the daily extract and the calendar covered by the ledger checks.
EXTRACT_RUN = "2024-07-01 05:00:00"
LEDGER_FIRST_DAY = "2024-01-01"
LEDGER_LAST_DAY = "2024-06-29"

AUDIT_SCHEMA = StructType([
    StructField("datasource", StringType()), StructField("tablename", StringType()),
    StructField("loadtype", StringType()), StructField("recordcount", LongType()),
    StructField("loadtimestamp", TimestampType()), StructField("status", StringType()),
    StructField("max_watermark", TimestampType()),
])
EVENT_SCHEMA = StructType([
    StructField("event_time", TimestampType()), StructField("event_type", StringType()),
    StructField("event_message", StringType()), StructField("event_table", StringType()),
    StructField("datasource", StringType()),
])


def active_loads(config: DataFrame) -> DataFrame:
    """Config rows that run: ``is_active`` exactly '1'."""
    return config.where(F.col("is_active") == F.lit("1"))


def latest_success(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("status") == F.lit("SUCCESS")).groupBy("datasource", "tablename").agg(
        F.max("loadtimestamp").alias("last_success"))


def load_watermarks(config: DataFrame, audit: DataFrame) -> DataFrame:
    pairs = active_loads(config).select("datasource", "tablename").distinct()
    out = pairs.join(latest_success(audit), ["datasource", "tablename"], "left")
    return out.select("datasource", "tablename",
                      F.coalesce("last_success", F.lit(WATERMARK_FLOOR).cast("timestamp")).alias("watermark"))


def active_load_plan(config: DataFrame, audit: DataFrame) -> DataFrame:
    """Per active (datasource, table): mode, watermark column and the watermark to extract from."""
    w = Window.partitionBy("datasource", "tablename").orderBy(
        F.col("loadtype").asc_nulls_last(), F.col("watermark").asc_nulls_last(), F.col("targetpath").asc_nulls_last())
    first = active_loads(config).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    kind = F.lower(F.trim("loadtype"))
    mode = F.when(kind.isin(*LOAD_MODES), kind).otherwise(F.lit("rejected"))
    plan = first.select("datasource", "tablename", "loadtype", mode.alias("mode"),
                        F.col("watermark").alias("wm_col"))
    plan = plan.join(latest_success(audit), ["datasource", "tablename"], "left")
    inc = F.col("mode") == F.lit("incremental")
    return plan.select(
        "datasource", "tablename", "mode", F.when(inc, F.col("wm_col")).alias("watermark_column"),
        F.when(inc, F.coalesce("last_success", F.lit(WATERMARK_FLOOR).cast("timestamp"))).alias("since"),
        "loadtype",
    )


def missing_load_days(config: DataFrame, audit: DataFrame, first_day: str = LEDGER_FIRST_DAY,
                      last_day: str = LEDGER_LAST_DAY) -> DataFrame:
    pairs = active_loads(config).where(F.lower("loadtype").isin(*LOAD_MODES)).select(
        "datasource", "tablename").distinct()
    days = pairs.withColumn("load_day", F.explode(F.sequence(F.lit(first_day).cast("date"),
                                                             F.lit(last_day).cast("date"))))
    loaded = audit.where(F.col("status") == F.lit("SUCCESS")).select(
        "datasource", "tablename", F.to_date("loadtimestamp").alias("load_day")).distinct()
    return days.join(loaded, ["datasource", "tablename", "load_day"], "left_anti")


def source_tables(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """The source table behind each (datasource, tablename), as landed feed rows."""
    out = {}
    by_source = {"departments": "dept_feed", "providers": "provider_feed", "encounters": "encounter_feed",
                 "transactions": "txn_feed"}
    for table, feed in by_source.items():
        df = read_feed(spark, root, feed)
        for ds in ("hosa", "hosb"):
            out[(ds, table)] = df.where(F.col("datasource") == F.lit(ds))
    out[("hosa", "patients")] = read_feed(spark, root, "patient_feed_a").withColumn("datasource", F.lit("hosa"))
    out[("hosb", "patients")] = read_feed(spark, root, "patient_feed_b").withColumn("datasource", F.lit("hosb"))
    return out


def load_audit_reconciliation(audit: DataFrame, sources: dict[tuple[str, str], DataFrame]) -> DataFrame:
    landed = None
    for (ds, table), df in sources.items():
        part = df.groupBy(F.to_date("batch_ts").alias("load_day")).agg(F.count(F.lit(1)).alias("landed")).select(
            F.lit(ds).alias("datasource"), F.lit(table).alias("tablename"), "load_day", "landed")
        landed = part if landed is None else landed.unionByName(part)
    tables = sorted({t for _, t in sources})
    audited = audit.where((F.col("status") == F.lit("SUCCESS")) & F.col("tablename").isin(*tables)).groupBy(
        "datasource", "tablename", F.to_date("loadtimestamp").alias("load_day")).agg(
        F.sum("recordcount").alias("audited"))
    j = audited.join(landed, ["datasource", "tablename", "load_day"], "full")
    a, l_ = F.coalesce("audited", F.lit(0)).cast("long"), F.coalesce("landed", F.lit(0)).cast("long")
    return j.select("datasource", "tablename", "load_day", a.alias("audited"), l_.alias("landed"),
                    (a - l_).alias("difference"))


@dataclass
class ExtractResult:
    audit: DataFrame
    events: DataFrame
    landing_root: str


def extract_to_landing(spark: SparkSession, config: DataFrame, audit: DataFrame,
                       sources: dict[tuple[str, str], DataFrame], landing_root: str, ledger_root: str,
                       run_ts: str = EXTRACT_RUN, parallel: int = 4) -> ExtractResult:
    """Run one daily extract of every active source table into landing batches.

    For each planned table: reject unknown load types; take every row (full,
    header rows dropped) or rows changed after the watermark (incremental);
    write one JSON-lines batch keyed by load date and run; then append its
    audit row.  A failure is recorded as an ERROR event and the next table
    still runs; no audit row is written, so its watermark stays put.
    """
    use_utc(spark)
    run = datetime.fromisoformat(run_ts).replace(tzinfo=timezone.utc)
    load_date, batch_id = run.strftime("%Y-%m-%d"), run.strftime("%Y%m%dT%H%M%S")
    plan = active_load_plan(config, audit).collect()

    def extract_one(p):
        ds, table = p["datasource"], p["tablename"]
        events = [(run, "INFO", f"extract of {table} started", table, ds)]
        try:
            if p["mode"] == "rejected":
                raise ValueError(f"load type {p['loadtype']!r} is not full or incremental")
            src = sources.get((ds, table))
            if src is None:
                raise LookupError(f"no source table {table} for {ds}")
            if p["mode"] == "full":
                rows = drop_header_rows(src, "DeptID")
            else:
                rows = after_watermark(src, p["watermark_column"] or "ModifiedDate", p["since"])
            rows = dates_as_millis(rows.drop("datasource", "batch_ts"))
            obs = Observation(f"extract_{ds}_{table}")
            changed = p["watermark_column"] or "ModifiedDate"
            wm = F.max(F.col(changed).try_cast("long")) if changed in rows.columns else F.lit(None).cast("long")
            observed = rows.observe(obs, F.count(F.lit(1)).alias("n"), wm.alias("wm"))
            write_landing(observed, landing_root, ds, table, load_date, batch_id)
            stats = obs.get
            max_wm = None
            if p["mode"] == "incremental" and stats.get("wm") is not None:
                max_wm = datetime.fromtimestamp(int(stats["wm"]) / 1000, tz=timezone.utc)
            events.append((run, "SUCCESS", f"extracted {int(stats['n'])} rows of {table}", table, ds))
            return (ds, table, p["loadtype"], int(stats["n"]), run, "SUCCESS", max_wm), events
        except Exception as exc:  # a failed table is reported and the run goes on
            events.append((run, "ERROR", f"extract of {table} failed: {exc}", table, ds))
            return None, events

    # Tables are independent: their extracts run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(extract_one, plan))
    audits = [a for a, _ in results if a is not None]
    events = [e for _, evs in results for e in evs]
    audit_df = spark.createDataFrame(audits, AUDIT_SCHEMA)
    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    # A run has a place of its own in the ledger: running it again replaces its rows.
    audit_df.write.mode("overwrite").parquet(f"{ledger_root}/load_audit/batch={batch_id}")
    events_df.write.mode("overwrite").parquet(f"{ledger_root}/run_events/batch={batch_id}")
    return ExtractResult(audit_df, events_df, landing_root)


def _extract_job(spark: SparkSession, root: str) -> ExtractResult:
    base = run_dir(spark, "extract")
    return extract_to_landing(spark, read_feed(spark, root, "load_config"), read_feed(spark, root, "load_audit"),
                              source_tables(spark, root), f"{base}/landing", f"{base}/ledger")


# Jobs over a feed folder -------------------------------------------------------------------------

def load_watermarks_job(spark: SparkSession, root: str) -> DataFrame:
    return load_watermarks(read_feed(spark, root, "load_config"), read_feed(spark, root, "load_audit"))


def active_load_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return active_load_plan(read_feed(spark, root, "load_config"), read_feed(spark, root, "load_audit")).drop(
        "loadtype")


def missing_load_days_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_load_days(read_feed(spark, root, "load_config"), read_feed(spark, root, "load_audit"))


def load_audit_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return load_audit_reconciliation(read_feed(spark, root, "load_audit"), source_tables(spark, root))


def hospital_extract_to_landing_job(spark: SparkSession, root: str) -> DataFrame:
    return _extract_job(spark, root).audit


def extract_run_events_job(spark: SparkSession, root: str) -> DataFrame:
    events = _extract_job(spark, root).events
    return events.where(F.col("event_type") != F.lit("INFO"))


# Reference SQL (DuckDB, feed tables as views) stating what the ledger reports return.
LOAD_WATERMARKS_SQL = """
SELECT p.datasource, p.tablename,
       coalesce(max(a.loadtimestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark
FROM (SELECT DISTINCT datasource, tablename FROM load_config WHERE is_active = '1') p
LEFT JOIN load_audit a
  ON a.datasource = p.datasource AND a.tablename = p.tablename AND a.status = 'SUCCESS'
GROUP BY p.datasource, p.tablename
"""

MISSING_LOAD_DAYS_SQL = """
WITH pairs AS (
  SELECT DISTINCT datasource, tablename FROM load_config
  WHERE is_active = '1' AND lower(loadtype) IN ('full', 'incremental')),
days AS (
  SELECT CAST(d AS DATE) AS load_day
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-29', INTERVAL 1 DAY) t(d)),
ok AS (
  SELECT DISTINCT datasource, tablename, CAST(timezone('UTC', loadtimestamp) AS DATE) AS load_day
  FROM load_audit WHERE status = 'SUCCESS')
SELECT p.datasource, p.tablename, d.load_day
FROM pairs p, days d
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.datasource = p.datasource AND ok.tablename = p.tablename
                  AND ok.load_day = d.load_day)
"""

ACTIVE_LOAD_PLAN_SQL = """
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY datasource, tablename
                               ORDER BY loadtype NULLS LAST, watermark NULLS LAST, targetpath NULLS LAST) AS rn
  FROM load_config WHERE is_active = '1'),
f AS (
  SELECT datasource, tablename, watermark,
         CASE WHEN lower(trim(loadtype)) IN ('full', 'incremental') THEN lower(trim(loadtype)) ELSE 'rejected' END
           AS mode
  FROM a WHERE rn = 1),
w AS (SELECT datasource, tablename, max(loadtimestamp) AS last FROM load_audit WHERE status = 'SUCCESS' GROUP BY ALL)
SELECT f.datasource, f.tablename, f.mode, CASE WHEN f.mode = 'incremental' THEN f.watermark END AS watermark_column,
       CASE WHEN f.mode = 'incremental' THEN coalesce(w.last, TIMESTAMPTZ '1900-01-01 00:00:00+00') END AS since
FROM f LEFT JOIN w ON w.datasource = f.datasource AND w.tablename = f.tablename
"""

LOAD_AUDIT_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT datasource, 'departments' AS tablename, batch_ts FROM dept_feed
  UNION ALL SELECT datasource, 'providers', batch_ts FROM provider_feed
  UNION ALL SELECT datasource, 'encounters', batch_ts FROM encounter_feed
  UNION ALL SELECT datasource, 'transactions', batch_ts FROM txn_feed
  UNION ALL SELECT 'hosa', 'patients', batch_ts FROM patient_feed_a
  UNION ALL SELECT 'hosb', 'patients', batch_ts FROM patient_feed_b),
l AS (
  SELECT datasource, tablename, CAST(timezone('UTC', batch_ts) AS DATE) AS load_day, count(*) AS landed
  FROM landed WHERE datasource IN ('hosa', 'hosb') GROUP BY ALL),
au AS (
  SELECT datasource, tablename, CAST(timezone('UTC', loadtimestamp) AS DATE) AS load_day,
         sum(recordcount) AS audited
  FROM load_audit
  WHERE status = 'SUCCESS' AND tablename IN ('departments', 'providers', 'encounters', 'transactions', 'patients')
  GROUP BY ALL)
SELECT coalesce(au.datasource, l.datasource) AS datasource, coalesce(au.tablename, l.tablename) AS tablename,
       coalesce(au.load_day, l.load_day) AS load_day, CAST(coalesce(audited, 0) AS BIGINT) AS audited,
       coalesce(landed, 0) AS landed, CAST(coalesce(audited, 0) - coalesce(landed, 0) AS BIGINT) AS difference
FROM au FULL JOIN l ON au.datasource = l.datasource AND au.tablename = l.tablename AND au.load_day = l.load_day
"""
