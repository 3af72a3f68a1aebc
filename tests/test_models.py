"""Models in a session that has observed metrics before, and how well open balances are ranked."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from medledger.plans import models
from medledger.plans.silver import Silver


def test_models_score_after_an_observation(spark, sf001):
    seen = Observation("rows before the models")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    for job in (models.claim_denial_model_job, models.payment_ratio_model_job, models.patient_utilization_segments_job):
        assert job(spark, sf001).count() > 100


def test_open_balances_are_ranked_by_later_payment(spark, sf001, tmp_path):
    history = Silver(spark, sf001).transactions.checkpoint()
    start = models.BALANCE_CUTOFF
    scores = models.open_balance_payment_model(spark, history, str(tmp_path))
    paid = history.where("is_current").select(
        "hospital_source", "srcTransactionID",
        F.coalesce(F.col("PaidDate").between(start, start + 30 * models.DAY - 1), F.lit(False)).alias("paid"))
    rows = scores.join(paid, ["hospital_source", "srcTransactionID"]).toPandas()
    assert len(rows) == scores.count() == models.open_balances(history, start).count() > 500
    ranks, n = rows.p_paid.rank(), rows.paid.sum()
    assert (ranks[rows.paid].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) > 0.68
    assert {r.feature for r in spark.read.parquet(f"{tmp_path}/features").collect()} >= {"age", "PayorID"}
    # Later batches must not change a score.
    known = history.where(F.col("inserted_date") < F.timestamp_millis(F.lit(start)))
    again = models.open_balance_payment_model(spark, known, f"{tmp_path}/again").toPandas()
    both = rows.merge(again, on=["hospital_source", "srcTransactionID"])
    assert len(both) == len(rows) and (both.p_paid_x - both.p_paid_y).abs().max() < 1e-6


def test_open_balances_without_examples(spark, sf001, tmp_path):
    nothing = Silver(spark, sf001).transactions.limit(0)
    assert models.open_balance_payment_model(spark, nothing, str(tmp_path)).count() == 0
