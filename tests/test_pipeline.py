"""Whole runs: incremental refresh and restart give the same tables as a full rebuild."""

import os

from pyspark.sql import functions as F

from medledger.plans import gold, ingest, pipeline, silver
from medledger.sources.feeds import read_feed
from tests.conftest import rows_of


def test_incremental_department_refresh_equals_rebuild(spark, sf0001, tmp_path):
    got = pipeline.gold_incremental_refresh(spark, sf0001, str(tmp_path / "refresh"))
    assert rows_of(got) == rows_of(gold.department_performance_summary_job(spark, sf0001))


def test_restart_with_overlap_equals_uninterrupted_replay(spark, sf0001, tmp_path):
    got = pipeline.silver_history_restart(spark, sf0001, str(tmp_path / "restart"))
    assert rows_of(got) == rows_of(silver.silver_patients_history_job(spark, sf0001))


def test_daily_load_writes_every_table(spark, sf0001, tmp_path):
    manifest = {r.table_name: r.row_count for r in
                pipeline.daily_load_to_gold(spark, sf0001, str(tmp_path / "daily")).collect()}
    assert len(manifest) == 15
    assert manifest["payor_claims_summary"] == gold.payor_claims_summary_job(spark, sf0001).count()
    assert manifest["silver_patients_history"] == silver.silver_patients_history_job(spark, sf0001).count()


def test_extract_lands_batches_audits_and_reports_failures(spark, sf0001, tmp_path):
    res = ingest.extract_to_landing(
        spark, read_feed(spark, sf0001, "load_config"), read_feed(spark, sf0001, "load_audit"),
        ingest.source_tables(spark, sf0001), str(tmp_path / "landing"), str(tmp_path / "ledger"))
    audit = {(r.datasource, r.tablename): r for r in res.audit.collect()}
    events = {(r.datasource, r.event_table): r.event_type for r in res.events.where("event_type != 'INFO'").collect()}
    assert events[("hosa", "lab_orders")] == "ERROR" and ("hosa", "lab_orders") not in audit
    feed = read_feed(spark, sf0001, "provider_feed")
    full = feed.where((F.col("datasource") == "hosa") & (F.col("DeptID").isNull() | (F.col("DeptID") != "DeptID")))
    assert audit[("hosa", "providers")].recordcount == full.count()
    landed = spark.read.json(os.path.join(tmp_path, "landing", "source=hosa", "table=providers"))
    assert landed.count() == full.count()
    # the same run again replaces its own batch
    ingest.extract_to_landing(
        spark, read_feed(spark, sf0001, "load_config"), read_feed(spark, sf0001, "load_audit"),
        ingest.source_tables(spark, sf0001), str(tmp_path / "landing"), str(tmp_path / "ledger"))
    assert spark.read.json(os.path.join(tmp_path, "landing", "source=hosa", "table=providers")).count() == full.count()
