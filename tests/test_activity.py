"""Parts of a table, and marts that rewrite only what changed."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from medledger.operators import conform as C
from medledger.operators.history import advance_history
from medledger.plans import activity, gold, pipeline, silver
from medledger.plans.store import HistoryStore
from medledger.sources.feeds import read_feed
from tests.conftest import rows_of


def test_refresh_leaves_the_files_of_other_departments(spark, sf0001, tmp_path):
    rows = [(C.ENCOUNTERS, silver.encounter_batches(spark, sf0001)), (C.TRANSACTIONS, silver.transaction_batches(spark, sf0001))]
    before = "2024-06-29 00:00:00"
    early = [advance_history(spec, df.where(F.col("batch_ts") < before)) for spec, df in rows]
    late = [advance_history(spec, df) for spec, df in rows]
    departments = silver.silver_departments(read_feed(spark, sf0001, "dept_feed"))
    mart = pipeline.DepartmentMart(spark, str(tmp_path), departments)
    mart.build(*early)
    files = set(mart.report.read().inputFiles())
    mart.refresh(*late, before)
    assert rows_of(mart.report.read()) == rows_of(gold.department_performance_summary(departments, *late))
    now = set(mart.report.read().inputFiles())
    assert files & now and files - now


def test_rolling_patients_equal_a_direct_count(spark, sf0001, tmp_path):
    got = activity.active_patients_rolling_job(spark, sf0001)
    assert got.columns == ["hospital_source", "DepartmentID", "day", "patients_7d", "patients_30d", "patients_90d"]
    advance_history(C.ENCOUNTERS, silver.encounter_batches(spark, sf0001)).write.parquet(f"{tmp_path}/encounters")
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW encounters AS FROM '{tmp_path}/encounters/*.parquet'")
        assert rows_of(got) == sorted(db.sql(activity.ACTIVE_PATIENTS_SQL).fetchall(), key=repr)


def test_any_range_of_days_after_many_updates(spark, tmp_path):
    rng = random.Random(3)
    state, visits = activity.Activity(spark, str(tmp_path)), {}
    for _ in range(4):
        changes = {}
        for _ in range(30):
            key = ("hos_a", "D1", f"P{rng.randrange(6)}", f"2024-0{rng.randrange(1, 5)}-1{rng.randrange(9)}")
            step = -1 if visits.get(key, 0) + changes.get(key, 0) > 0 and rng.random() < 0.4 else 1
            changes[key] = changes.get(key, 0) + step
        for key, step in changes.items():
            visits[key] = visits.get(key, 0) + step
        rows = spark.createDataFrame([(*k, n) for k, n in changes.items() if n], "hospital_source string, DepartmentID string, PatientID string, day string, visits long")
        state.update(rows.withColumn("day", F.col("day").cast("date")))
        for first, last in (("2024-01-01", "2024-12-31"), ("2024-02-12", "2024-03-14"), ("2024-04-15", "2024-04-15")):
            want = len({k[2] for k, n in visits.items() if n and first <= k[3] <= last})
            assert [r.patients for r in state.patients_between(first, last).collect()] == ([want] if want else [])


def test_updated_state_equals_a_new_one(spark, sf0001, tmp_path):
    batches = silver.encounter_batches(spark, sf0001)
    store, step, last = HistoryStore(spark, f"{tmp_path}/h", C.ENCOUNTERS), activity.Activity(spark, f"{tmp_path}/a"), None
    for until in ("2024-03-01 00:00:00", "2024-05-01 00:00:00", "2024-07-01 00:00:00"):
        history = store.apply(batches.where(F.col("batch_ts") < until))
        step.update(activity.visit_changes(history, last))
        last = until
    whole = activity.Activity(spark, f"{tmp_path}/b")
    whole.update(activity.visit_changes(store.state()))
    assert rows_of(step.returns.read()) == rows_of(whole.returns.read())
    assert rows_of(step.visits.read()) == rows_of(whole.visits.read())
