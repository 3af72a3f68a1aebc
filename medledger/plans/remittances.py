"""Follow-up of claims after submission: resubmissions, remittances, denials and underpayment."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.functions.columns import (
    date_of_millis, is_status, iso_date, money, money_text, pct_count, round_money, sum_money,
)
from medledger.operators.conform import hospital_of
from medledger.operators.history import current_rows
from medledger.plans.bronze import tagged_claims
from medledger.plans.silver import Silver
from medledger.session import run_dir, shared_dir
from medledger.sources.feeds import read_feed
from medledger.sources.files import write_table

TRANSACTION = ("hospital_source", "TransactionID")
CLAIM = ("hospital_source", "srcClaimID")
REPORT_DATE = date(2024, 6, 30)
#: Days that a payor has to send the remittance of a decided claim.
REMITTANCE_DAYS = 45


def claim_resubmission_chains(claims: DataFrame) -> DataFrame:
    """Claims sent again for a transaction after a denial, linked to the denied claim before them.

    ``claims`` are tagged claim file rows.  A claim counts once, from its
    first valid claim date; it is denied from the first valid change date of a
    denied row.  The claim before it is the last earlier one denied by then.
    """
    sent = (
        claims.where(F.col("hospital_source").isNotNull() & F.col("TransactionID").isNotNull() & F.col("ClaimID").isNotNull())
        .groupBy(*TRANSACTION, "ClaimID")
        .agg(F.min(iso_date("ClaimDate")).alias("submitted"),
             F.min(F.when(is_status("ClaimStatus", "denied", trim=True), iso_date("ModifiedDate"))).alias("denied"))
        .where(F.col("submitted").isNotNull())
    )
    # Submissions and denials stand on one time line.  A denial of a later day comes before that day's
    # submissions, all of which are younger than the denied claim; one of the same day (or dated before
    # the submission itself) comes right after its own claim.
    later = F.col("denied") > F.col("submitted")
    own = F.struct("submitted", "ClaimID")
    moment = "struct<day:date,phase:int,claim:string,step:int>"
    submission = F.struct("submitted", F.lit(1), "ClaimID", F.lit(0)).cast(moment)
    denial = F.when(later, F.struct("denied", F.lit(0), "ClaimID", F.lit(1)).cast(moment)).when(
        F.col("denied").isNotNull(), F.struct("submitted", F.lit(1), "ClaimID", F.lit(1)).cast(moment))
    events = sent.select(*TRANSACTION, "ClaimID", "submitted", F.explode(F.array_compact(F.array(
        F.struct(submission.alias("at"), F.lit(None).cast("struct<submitted:date,ClaimID:string>").alias("gone")),
        F.when(denial.isNotNull(), F.struct(denial.alias("at"), own.alias("gone")))))).alias("event"))
    before = Window.partitionBy(*TRANSACTION).orderBy("event.at").rowsBetween(Window.unboundedPreceding, -1)
    resent = events.withColumn("previous", F.max("event.gone").over(before)).where(
        F.col("event.gone").isNull() & F.col("previous").isNotNull()).select(
        *TRANSACTION, "ClaimID", F.col("previous.ClaimID").alias("previous_claim_id"), "submitted",
        F.datediff("submitted", "previous.submitted").cast("long").alias("days_between"),
        F.col("previous.ClaimID").alias("first_claim_id"), F.lit(1).cast("long").alias("steps"))

    # Each pass doubles the length of path that is known, so long chains need few passes.
    shared_dir(claims.sparkSession)
    chains = resent.checkpoint()
    while True:
        further = chains.select(*TRANSACTION, F.col("ClaimID").alias("first_claim_id"),
                                F.col("first_claim_id").alias("root"), F.col("steps").alias("more"))
        longer = chains.join(further, [*TRANSACTION, "first_claim_id"], "left").checkpoint()
        if longer.where(F.col("root").isNotNull()).isEmpty():
            break
        chains = longer.withColumns({
            "first_claim_id": F.coalesce("root", "first_claim_id"),
            "steps": F.col("steps") + F.coalesce("more", F.lit(0))}).drop("root", "more")
    return chains.select(*TRANSACTION, "ClaimID", "previous_claim_id", "first_claim_id",
                         (F.col("steps") + 1).alias("attempt"), "submitted", "days_between")


def post_remittances(remits: DataFrame, claims: DataFrame, out: str) -> DataFrame:
    """Post each remittance line to its claim once; what stays open per claim with a posted line.

    Of lines sent again the latest counts.  The table ``lines`` under ``out``
    keeps the posted ones apart from those in quarantine, which lack an id or a
    current claim, as ``reason`` says.  A run replaces the table, so no line is
    posted twice.
    """
    spark = remits.sparkSession
    columns = ["RemitID", "ClaimID", "PayorID", "PaidAmount", "AdjustedAmount", "ReasonCode", "RemitDate", "batch_ts"]
    lines = remits.select(hospital_of().alias("hospital_source"), *columns)
    row = F.struct("hospital_source", *columns)
    latest = (lines.where(F.col("RemitID").isNotNull()).groupBy(F.col("hospital_source").alias("_h"), F.col("RemitID").alias("_r"))
              .agg(F.max_by(row, F.struct("batch_ts", "ClaimID", "PaidAmount", "AdjustedAmount")).alias("line")).select("line.*"))
    current = current_rows(claims).where(F.col("hospital_source").isNotNull()).select(
        F.col("hospital_source").alias("c_hs"), "srcClaimID", F.col("ClaimAmount").alias("claim_amount"))
    matched = latest.join(current, (F.col("hospital_source") == F.col("c_hs")) & (F.col("ClaimID") == F.col("srcClaimID")),
                          "left").drop("c_hs")
    without_id = lines.where(F.col("RemitID").isNull()).select(
        "*", F.lit(None).cast("string").alias("srcClaimID"), F.lit(None).cast("string").alias("claim_amount"))
    sorted_out = matched.unionByName(without_id).withColumn("reason", F.when(
        F.col("RemitID").isNull(), "no remittance id").when(F.col("srcClaimID").isNull(), "no current claim"))
    sorted_out = sorted_out.withColumn("posted", F.col("reason").isNull())
    path = write_table(sorted_out, f"{out}/lines", partition_by=["posted"])
    posted = spark.read.schema(sorted_out.schema).parquet(path).where("posted")
    totals = posted.groupBy(*CLAIM).agg(
        F.count(F.lit(1)).alias("lines"), F.first("claim_amount").alias("claim_amount"),
        F.coalesce(sum_money("PaidAmount"), money(F.lit(0))).alias("paid"),
        F.coalesce(sum_money("AdjustedAmount"), money(F.lit(0))).alias("adjusted"))
    billed = money_text("claim_amount")
    return totals.select(
        *CLAIM, "lines", round_money(billed).alias("claim_amount"), round_money("paid").alias("paid"),
        round_money("adjusted").alias("adjusted"), round_money(billed - F.col("paid") - F.col("adjusted")).alias("open_balance"))


def denial_reasons_by_payor(claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Denied claims and amounts per payor and remittance reason; a claim counts fully under each of its reasons."""
    denied = claims.where(~F.col("is_quarantined") & F.col("hospital_source").isNotNull() & F.col("is_current")
                          & is_status("ClaimStatus", "denied", trim=True)).select(
        *CLAIM, "PayorID", money_text("ClaimAmount").alias("amount"))
    code = F.upper(F.trim("ReasonCode"))
    reasons = remits.where(code != "").select(
        hospital_of().alias("hospital_source"), F.col("ClaimID").alias("srcClaimID"), code.alias("reason_code")).distinct()
    per_reason = denied.join(reasons, list(CLAIM), "left").groupBy("PayorID", "reason_code").agg(
        F.count(F.lit(1)).alias("denied_claims"), round_money(F.sum("amount")).alias("denied_amount"))
    per_payor = denied.groupBy("PayorID").agg(F.count(F.lit(1)).alias("all_denied"))
    return per_reason.join(per_payor, "PayorID").select(
        "PayorID", "reason_code", "denied_claims", "denied_amount", pct_count("denied_claims", "all_denied").alias("share_pct"))


def remittance_gaps_by_payor(claims: DataFrame, remits: DataFrame, as_of: date = REPORT_DATE, days: int = REMITTANCE_DAYS) -> DataFrame:
    """Claims decided at least ``days`` ago, and those of them without any remittance line, per payor and month."""
    day = iso_date("srcModifiedDate")
    decided = current_rows(claims).where(
        F.col("hospital_source").isNotNull() & (day <= F.lit(as_of - timedelta(days=days)))
        & (is_status("ClaimStatus", "approved", trim=True) | is_status("ClaimStatus", "denied", trim=True))).select(
        *CLAIM, "PayorID", F.trunc(day, "month").alias("month"), money_text("ClaimAmount").alias("amount"))
    # However often a claim's lines were sent, it meets one row.
    answered = remits.select(hospital_of().alias("hospital_source"), F.col("ClaimID").alias("srcClaimID")).distinct().withColumn(
        "answered", F.lit(True))
    gap = F.col("answered").isNull()
    return decided.join(answered, list(CLAIM), "left").groupBy("PayorID", "month").agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(gap).alias("missing"),
        round_money(F.sum(F.when(gap, F.col("amount")))).alias("missing_amount")).withColumn(
        "missing_pct", pct_count("missing", "decided"))


def lower_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, median): the value at rank ceil(n / 2) of each group.

    Equal values are counted first, so a group's rows never meet in one place,
    only its distinct values in order.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    totals = counted.groupBy(*keys).agg(F.sum("n").alias("total"))
    return (counted.withColumn("upto", running).join(totals, keys).where(2 * F.col("upto") >= F.col("total"))
            .groupBy(*keys).agg(F.min(value).alias("median")))


def payor_contract_variance(transactions: DataFrame) -> DataFrame:
    """Per payor and month, what was paid against the payor's own median paid share of the same procedures."""
    shared_dir(transactions.sparkSession)
    usable = current_rows(transactions).where(
        F.col("PayorID").isNotNull() & F.col("ProcedureCode").isNotNull() & F.col("ServiceDate").isNotNull()
        & (F.col("Amount") > 0) & (F.col("PaidAmount") >= 0)).select(
        "PayorID", "ProcedureCode", F.trunc(date_of_millis("ServiceDate"), "month").alias("month"), "Amount", "PaidAmount",
        (F.col("PaidAmount") / F.col("Amount")).alias("share")).checkpoint()
    usual = lower_median(usable, ["PayorID", "ProcedureCode"], "share")
    return usable.join(usual, ["PayorID", "ProcedureCode"]).groupBy("PayorID", "month").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("PaidAmount").alias("paid"),
        F.sum(F.col("Amount") * F.col("median")).alias("expected")).withColumn(
        "paid_to_expected", F.when(F.col("expected") != 0, F.col("paid") / F.col("expected")))


# Jobs over a feed folder -------------------------------------------------------------------------

def claim_resubmission_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_resubmission_chains(tagged_claims(read_feed(spark, root, "claim_feed")).unionByName(
        tagged_claims(read_feed(spark, root, "claim_update_feed"))))


def remittance_posting_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return post_remittances(read_feed(spark, root, "remit_feed"), Silver(spark, root).claims, out or run_dir(spark, "remittances"))


def denial_reasons_by_payor_job(spark: SparkSession, root: str) -> DataFrame:
    return denial_reasons_by_payor(Silver(spark, root).claims, read_feed(spark, root, "remit_feed"))


def remittance_gaps_by_payor_job(spark: SparkSession, root: str) -> DataFrame:
    return remittance_gaps_by_payor(Silver(spark, root).claims, read_feed(spark, root, "remit_feed"))


def payor_contract_variance_job(spark: SparkSession, root: str) -> DataFrame:
    return payor_contract_variance(Silver(spark, root).transactions)
