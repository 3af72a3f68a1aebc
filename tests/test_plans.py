"""Physical plans: filters reach the scan, landing reads prune partitions, reports stay JVM-side."""

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from medledger.plans import analytics, gold, ingest, silver
from medledger.sources.feeds import read_feed
from medledger.sources.files import read_landing, write_landing
from medledger.sources.jdbc import after_watermark

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_is_pushed_to_the_scan(spark, sf0001):
    rows = after_watermark(read_feed(spark, sf0001, "txn_feed"), "ModifiedDate", "2024-06-01 00:00:00")
    plan = plan_of(rows)
    assert "PushedFilters: [IsNotNull(ModifiedDate), GreaterThan(ModifiedDate," in plan


def test_landing_read_prunes_other_days(spark, tmp_path):
    schema = StructType([StructField("EncounterID", StringType()), StructField("EncounterDate", LongType())])
    root = str(tmp_path / "landing")
    for day in ("2024-03-14", "2024-03-15"):
        write_landing(spark.createDataFrame([("E", 1)], schema), root, "hosa", "encounters", day, "b1")
    df = read_landing(spark, root, schema, table="encounters", load_date="2024-03-15")
    plan = plan_of(df)
    assert "PartitionFilters: [" in plan and "load_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.load_date for r in df.select("load_date").distinct().collect()] == ["2024-03-15"]


def test_ledger_report_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(ingest.load_watermarks_job(spark, sf0001))
    config_scan = [ln for ln in plan.splitlines() if "FileScan" in ln and "is_active" in ln][0]
    assert "targetpath" not in config_scan and "database" not in config_scan


@pytest.mark.parametrize("job", [
    silver.silver_transactions_history_job, gold.provider_performance_summary_job, gold.patient_history_job,
    gold.financial_metrics_reference_job, analytics.charge_outliers_by_procedure_job,
    analytics.approx_claim_amount_quantiles_job, analytics.payer_mix_by_department_job,
])
def test_reports_run_without_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_a_replay_shuffles_every_keyed_row_once(spark, sf0001):
    from medledger.operators import conform as C
    from medledger.operators.history import advance_history

    above, shuffles = [], []
    for line in plan_of(advance_history(C.TRANSACTIONS, silver.transaction_batches(spark, sf0001))).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line)]
        if "FileScan" in line and any(" Window [" in node for _, node in above):
            shuffles.append(sum("Exchange " in node for _, node in above))
    assert shuffles == [1]


def test_a_pass_shuffles_only_stored_versions_that_it_may_change(spark, sf0001, tmp_path):
    from medledger.operators import conform as C
    from medledger.operators.history import advance_history

    rows = silver.encounter_batches(spark, sf0001)
    advance_history(C.ENCOUNTERS, rows.where("batch_ts < '2024-06-30'")).write.parquet(f"{tmp_path}/stored")
    after = advance_history(C.ENCOUNTERS, rows.where("batch_ts >= '2024-06-30'"), spark.read.parquet(f"{tmp_path}/stored"))
    plan = plan_of(after)
    assert "LeftSemi, BuildRight" in plan and "LeftAnti, BuildRight" in plan


def test_segments_read_the_transactions_once(spark, sf0001):
    from medledger.plans.models import utilization_features
    from medledger.plans.silver import Silver
    from medledger.session import shared_dir

    shared_dir(spark)
    s = Silver(spark, sf0001)
    plan = plan_of(utilization_features(s.patients, s.encounters, s.transactions))
    assert "srcPatientID" in plan and "txn_feed" not in plan
