"""Predictive models and segments trained with Spark ML on the silver tables.

* Claim denial: logistic regression on decided claims (payor, payor type,
  hospital, department, amounts and the service-to-claim lag).
* Open balances: logistic regression on the age of a balance and its billing
  attributes, learned from the balances that were open one to three months earlier.
* Payment ratio: linear regression of paid / billed on the billing
  attributes of a transaction.
* Utilisation segments: k-means over per-patient visits, spend and payer mix.

Training and scoring are distributed Spark ML stages; each fitted pipeline is
saved with its feature list next to it.  Held-out rows are chosen by a rule
on the id (last digit 0), never by sampling, so results are repeatable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.columns import date_of_millis, iso_date, is_status, money_text, sum_money
from medledger.operators.history import current_rows
from medledger.plans.silver import Silver
from medledger.session import run_dir, shared_dir
from medledger.sources.files import read_table, write_table

HS = "hospital_source"
HELD_OUT_DIGIT = "0"


def _categorical(cols):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}__i" for c in cols], outputCols=[f"{c}__v" for c in cols],
                        handleInvalid="keep")
    return idx + [enc], [f"{c}__v" for c in cols]


def save_model(spark: SparkSession, model: PipelineModel, features, path: str) -> PipelineModel:
    """Save a fitted pipeline and, beside it, the list of input features it expects; the saved model, read back.

    A freshly fitted model holds a training summary with the session in it, which
    can't be sent to tasks once the session has observed metrics.  A saved one doesn't.
    """
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(f,) for f in features], "feature string").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/features")
    return PipelineModel.load(f"{path}/model")


# Claim denial ------------------------------------------------------------------------------------

DENIAL_CATEGORICAL = ("PayorID", "PayorType", "hospital", "DeptID")
DENIAL_NUMERIC = ("log_amount", "lag_days", "deductible", "coinsurance", "copay")


def denial_examples(claims: DataFrame) -> DataFrame:
    c = current_rows(claims).where(F.col("srcClaimID").isNotNull())
    approved, denied = is_status("ClaimStatus", "approved", trim=True), is_status("ClaimStatus", "denied", trim=True)
    c = c.where(approved | denied).withColumn("label", denied.cast("double"))
    amount = money_text("ClaimAmount").cast("double")
    lag = F.datediff(iso_date("ClaimDate"), iso_date("ServiceDate")).cast("double")
    return c.select(
        HS, "srcClaimID", "label", *[F.coalesce(F.col(x), F.lit("?")).alias(x) for x in ("PayorID", "PayorType", "DeptID")],
        F.coalesce(F.col(HS), F.lit("?")).alias("hospital"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(lag, F.lit(0.0)).alias("lag_days"),
        *[F.coalesce(money_text(x).cast("double"), F.lit(0.0)).alias(x.lower())
          for x in ("Deductible", "Coinsurance", "Copay")],
    )


def claim_denial_model(spark: SparkSession, claims: DataFrame, model_dir: str) -> DataFrame:
    shared_dir(spark)
    ex = denial_examples(claims).checkpoint()
    held_out = F.col("srcClaimID").endswith(HELD_OUT_DIGIT)
    train, test = ex.where(~held_out), ex.where(held_out)
    stages, vecs = _categorical(DENIAL_CATEGORICAL)
    assemble = VectorAssembler(inputCols=[*vecs, *DENIAL_NUMERIC], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    model = Pipeline(stages=[*stages, assemble, lr]).fit(train)
    model = save_model(spark, model, [*DENIAL_CATEGORICAL, *DENIAL_NUMERIC], model_dir)
    scored = model.transform(test).select(HS, "srcClaimID", vector_to_array("probability")[1].alias("p_denied"))
    return read_table(spark, write_table(scored, f"{model_dir}/scores"))


# Payment ratio -----------------------------------------------------------------------------------

RATIO_CATEGORICAL = ("LineOfBusiness", "AmountType", "PayorID", "VisitType", "hospital")
RATIO_NUMERIC = ("log_amount", "service_month")


def ratio_examples(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("is_current") & (F.col("Amount") > 0) & F.col("PaidAmount").isNotNull())
    return t.select(
        HS, "srcTransactionID", (F.col("PaidAmount") / F.col("Amount")).alias("label"),
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in RATIO_CATEGORICAL if c != "hospital"],
        F.coalesce(F.col(HS), F.lit("?")).alias("hospital"),
        F.log1p(F.col("Amount")).alias("log_amount"),
        F.coalesce(F.month(date_of_millis("ServiceDate")), F.lit(0)).cast("double").alias("service_month"),
    )


def payment_ratio_model(spark: SparkSession, transactions: DataFrame, model_dir: str) -> DataFrame:
    shared_dir(spark)
    ex = ratio_examples(transactions).checkpoint()
    held_out = F.coalesce(F.col("srcTransactionID").endswith(HELD_OUT_DIGIT), F.lit(False))
    train, test = ex.where(~held_out), ex.where(held_out)
    stages, vecs = _categorical(RATIO_CATEGORICAL)
    assemble = VectorAssembler(inputCols=[*vecs, *RATIO_NUMERIC], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.001)
    model = Pipeline(stages=[*stages, assemble, lr]).fit(train)
    model = save_model(spark, model, [*RATIO_CATEGORICAL, *RATIO_NUMERIC], model_dir)
    scored = model.transform(test).select(HS, "srcTransactionID", F.col("prediction").alias("predicted_ratio"))
    return read_table(spark, write_table(scored, f"{model_dir}/scores"))


# Payment of open balances ------------------------------------------------------------------------

BALANCE_CATEGORICAL = ("PayorID", "AmountType", "LineOfBusiness", "hospital", "age")
BALANCE_NUMERIC = ("log_amount",)
BALANCE_CUTOFF = 1_715_817_600_000  # 2024-05-16 00:00 UTC
DAY, BALANCE_DAYS = 86_400_000, 30
#: A balance's age counts in steps of ten days up to half a year.
AGE_STEP, AGE_STEPS = 10, 18


def valid_at(history: DataFrame, millis: int) -> DataFrame:
    """The versions that a history held just before a moment."""
    at = F.timestamp_millis(F.lit(millis))
    return history.where((F.col("inserted_date") < at) & (F.col("modified_date").isNull() | (F.col("modified_date") >= at)))


def open_balances(history: DataFrame, millis: int) -> DataFrame:
    """Unpaid charges at a moment, with the model's features."""
    age = F.floor((F.lit(millis) - F.col("ServiceDate")) / (AGE_STEP * DAY))
    return valid_at(history, millis).where(
        "TransactionKey IS NOT NULL AND ServiceDate IS NOT NULL AND Amount > 0 AND PaidAmount IS NULL").select(
        "TransactionKey", HS, "srcTransactionID",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in BALANCE_CATEGORICAL if c not in ("hospital", "age")],
        F.coalesce(F.col(HS), F.lit("?")).alias("hospital"),
        F.greatest(F.lit(-1), F.least(age, F.lit(AGE_STEPS))).cast("string").alias("age"),
        F.log1p("Amount").alias("log_amount"))


def open_balance_payment_model(spark: SparkSession, transactions: DataFrame, model_dir: str,
                               cutoff: int = BALANCE_CUTOFF) -> DataFrame:
    """The chance that each balance open at ``cutoff`` is paid within 30 days.

    The model learns from balances open 30, 60 and 90 days before the cutoff and
    from what the history said about their payment just before the cutoff.  It is
    saved with its features and the cutoff.  Without paid and unpaid examples
    every chance is the examples' share of paid ones (0 without any).
    """
    shared_dir(spark)
    history = transactions.where(F.col("inserted_date") < F.timestamp_millis(F.lit(cutoff))).select(
        "TransactionKey", HS, "srcTransactionID", "PayorID", "AmountType", "LineOfBusiness", "ServiceDate", "Amount",
        "PaidAmount", "PaidDate", "inserted_date", "modified_date").checkpoint()
    known = valid_at(history, cutoff).where("TransactionKey IS NOT NULL").select("TransactionKey", "PaidDate")
    examples = None
    for months in (1, 2, 3):
        start = cutoff - months * BALANCE_DAYS * DAY
        paid = F.col("PaidDate").between(start, start + BALANCE_DAYS * DAY - 1)
        part = open_balances(history, start).join(known, "TransactionKey").withColumn(
            "label", F.coalesce(paid, F.lit(False)).cast("double")).drop("PaidDate")
        examples = part if examples is None else examples.unionByName(part)
    examples = examples.checkpoint()
    balances = open_balances(history, cutoff)
    low, high, share = examples.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if low == high:
        scored = balances.withColumn("p_paid", F.lit(share or 0.0))
    else:
        stages, vecs = _categorical(BALANCE_CATEGORICAL)
        assemble = VectorAssembler(inputCols=[*vecs, *BALANCE_NUMERIC], outputCol="features")
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, elasticNetParam=1.0, maxIter=100)
        model = save_model(spark, Pipeline(stages=[*stages, assemble, lr]).fit(examples),
                           [*BALANCE_CATEGORICAL, *BALANCE_NUMERIC], model_dir)
        scored = model.transform(balances).withColumn("p_paid", vector_to_array("probability")[1])
    write_table(spark.range(1).select(F.timestamp_millis(F.lit(cutoff)).alias("cutoff")), f"{model_dir}/cutoff")
    return read_table(spark, write_table(scored.select(HS, "srcTransactionID", "p_paid"), f"{model_dir}/scores"))


# Utilisation segments ----------------------------------------------------------------------------

def utilization_features(patients: DataFrame, encounters: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per current patient: visits, spend and the share of spend by line of business."""
    p = current_rows(patients).select(HS, F.col("srcPatientID").alias("PatientID")).distinct()
    visits = current_rows(encounters).groupBy(HS, "PatientID").agg(F.count(F.lit(1)).alias("visits"))
    # The pivot looks for its columns first, so the sums are kept: the transactions are read once.
    sums = current_rows(transactions).groupBy(HS, "PatientID", "LineOfBusiness").agg(sum_money("Amount").alias("exact")).checkpoint()
    spend = sums.groupBy(HS, "PatientID").agg(F.sum("exact").cast("double").alias("spend"))
    amounts = sums.withColumn("Amount", F.col("exact").cast("double"))
    mix = amounts.groupBy(HS, "PatientID").pivot("LineOfBusiness").agg(F.sum("Amount")).fillna(0.0)
    lob_cols = [c for c in mix.columns if c not in (HS, "PatientID")]
    mix = mix.select(HS, "PatientID", *[F.col(f"`{c}`").alias(f"mix_{i}") for i, c in enumerate(lob_cols)])
    out = p.join(visits, [HS, "PatientID"], "left").join(spend, [HS, "PatientID"], "left").join(
        mix, [HS, "PatientID"], "left").fillna(0)
    mix_cols = [f"mix_{i}" for i in range(len(lob_cols))]
    total = F.greatest(F.col("spend"), F.lit(1e-9))
    return out.select(HS, "PatientID", F.col("visits").cast("long"), F.col("spend").cast("double"),
                      *[(F.col(c) / total).alias(c) for c in mix_cols])


def patient_utilization_segments(patients: DataFrame, encounters: DataFrame, transactions: DataFrame,
                                 k: int = 4, seed: int = 7) -> DataFrame:
    shared_dir(patients.sparkSession)
    feats = utilization_features(patients, encounters, transactions)
    mix_cols = [c for c in feats.columns if c.startswith("mix_")]
    x = feats.withColumn("lv", F.log1p("visits")).withColumn("ls", F.log1p(F.greatest("spend", F.lit(0.0))))
    x = x.checkpoint()
    assemble = VectorAssembler(inputCols=["lv", "ls", *mix_cols], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assemble, scale, km]).fit(x)
    return model.transform(x).select(HS, "PatientID", F.col("segment").cast("long"), "visits", "spend")


# Jobs over a feed folder -------------------------------------------------------------------------

def claim_denial_model_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_denial_model(spark, Silver(spark, root).claims, run_dir(spark, "claim-denial-model"))


def payment_ratio_model_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_ratio_model(spark, Silver(spark, root).transactions, run_dir(spark, "payment-ratio-model"))


def open_balance_payment_model_job(spark: SparkSession, root: str) -> DataFrame:
    return open_balance_payment_model(spark, Silver(spark, root).transactions, run_dir(spark, "open-balance-model"))


def patient_utilization_segments_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return patient_utilization_segments(s.patients, s.encounters, s.transactions)
