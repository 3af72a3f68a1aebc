"""Load plan and ledger checks on a made-up config and ledger."""

from datetime import datetime

from medledger.plans import ingest

CONFIG = "database string, datasource string, tablename string, loadtype string, watermark string, " \
         "is_active string, targetpath string"
AUDIT = "datasource string, tablename string, loadtype string, recordcount long, loadtimestamp timestamp, status string"


def test_plan_modes_watermarks_and_duplicates(spark):
    config = spark.createDataFrame([
        ("db", "hosa", "encounters", " Incremental ", "ModifiedDate", "1", "p"),
        ("db", "hosa", "encounters", "Full", "", "1", "p"),  # same pair: the padded value sorts first and decides
        ("db", "hosa", "patients", "INCREMENTAL", "ModifiedDate", "1", "p"),
        ("db", "hosa", "lab_orders", "Delta", "ModifiedDate", "1", "p"),
        ("db", "hosb", "referrals", "Incremental", "ModifiedDate", "true", "p"),
        ("db", "hosb", "bed_census", "Full", "", "0", "p"),
    ], CONFIG)
    audit = spark.createDataFrame([
        ("hosa", "patients", "Incremental", 5, datetime(2024, 6, 1, 5), "SUCCESS"),
        ("hosa", "patients", "Incremental", 0, datetime(2024, 6, 2, 5), "FAILED"),
        ("hosa", "Patients", "Incremental", 9, datetime(2024, 6, 3, 5), "SUCCESS"),
    ], AUDIT)
    plan = {(r.datasource, r.tablename): (r.mode, r.watermark_column, r.since)
            for r in ingest.active_load_plan(config, audit).collect()}
    assert plan == {
        ("hosa", "encounters"): ("incremental", "ModifiedDate", datetime(1900, 1, 1)),
        ("hosa", "patients"): ("incremental", "ModifiedDate", datetime(2024, 6, 1, 5)),
        ("hosa", "lab_orders"): ("rejected", None, None),
    }
    marks = {(r.datasource, r.tablename): r.watermark for r in ingest.load_watermarks(config, audit).collect()}
    assert marks[("hosa", "encounters")] == datetime(1900, 1, 1)
    assert marks[("hosa", "patients")] == datetime(2024, 6, 1, 5)


def test_missing_days_cover_pairs_without_any_load(spark):
    config = spark.createDataFrame([("db", "hosb", "departments", "FULL", None, "1", "p")], CONFIG)
    audit = spark.createDataFrame([("hosb", "departments", "Full", 3, datetime(2024, 1, 2, 5), "SUCCESS")], AUDIT)
    days = ingest.missing_load_days(config, audit, "2024-01-01", "2024-01-03").collect()
    assert sorted(str(r.load_day) for r in days) == ["2024-01-01", "2024-01-03"]
