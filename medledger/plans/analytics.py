"""Revenue-cycle analytics over the current silver rows.

Every report is a declarative DataFrame plan: filters sit on top of the
silver scans, aggregates run with map-side partial aggregation, and windows
only ever run over already-aggregated rows (codes per provider, providers per
department, LOBs per department); per-patient sequences (readmissions,
episodes) use :mod:`medledger.operators.sequence`, which cuts a huge patient
into pieces.  Exact
medians and percentiles use ``percentile_disc``, whose buffer is a
value-to-count map that merges across partitions, so a hot payor or code does
not pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.functions.columns import (
    AMOUNT_TEXT, MONEY, MS_PER_DAY, date_of_millis, is_status, iso_date, mean_money, money, money_text, pct_count,
    pct_money, round_money, second_token, sum_money,
)
from medledger.operators.conform import PATIENTS
from medledger.operators.history import as_of, current_rows
from medledger.operators.sequence import running_count, with_neighbors
from medledger.plans.bronze import claims_to_bronze
from medledger.plans import silver as S
from medledger.plans.silver import Silver
from medledger.sources.feeds import read_feed

HS = "hospital_source"

# As-of date of the receivables aging report, and its buckets (upper bound in days, label).
AGING_AS_OF = "2024-06-30"
AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"))
AGING_LAST = "121+"

# Point in time of the patients-as-of view.
PATIENTS_AS_OF = "2024-04-01 00:00:00"

# Claim text columns checked for valid amounts and dates.
AMOUNT_COLUMNS = ("ClaimAmount", "PaidAmount", "Deductible", "Coinsurance", "Copay")
DATE_COLUMNS = ("ServiceDate", "ClaimDate", "InsertDate", "ModifiedDate")


def percentile_disc(column: str, p: float):
    """Smallest value with at least fraction ``p`` of the group at or below it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{column}`)")


# Approximate reports -----------------------------------------------------------------------------

def approx_distinct_patients_by_department(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    t = current_rows(transactions).where(F.col("DeptID").isNotNull() & F.col("PatientID").isNotNull())
    return t.groupBy(HS, "DeptID").agg(F.approx_count_distinct("PatientID", rsd).alias("patients"))


def approx_claim_amount_quantiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    c = current_rows(claims).where(F.col("PayorID").isNotNull()).withColumn(
        "amount", money_text("ClaimAmount").cast("double")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = c.groupBy("PayorID").agg(F.count(F.lit(1)).alias("claims"), q.alias("q"))
    return agg.select("PayorID", "claims", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_procedure_codes(transactions: DataFrame, k: int = 20, floor_share: float = 0.005) -> DataFrame:
    """Most billed codes: counts per code, the top ``k``, and only codes above ``floor_share`` of all rows."""
    t = current_rows(transactions).where(F.col("ProcedureCode").isNotNull())
    counts = t.groupBy("ProcedureCode").agg(F.count(F.lit(1)).alias("transactions"))
    top = counts.orderBy(F.col("transactions").desc(), F.col("ProcedureCode")).limit(k)
    total = t.agg(F.count(F.lit(1)).alias("n"))
    both = top.withColumn("n", F.lit(None).cast("long")).unionByName(
        total.select(F.lit(None).cast("long").alias("ProcedureCode"), F.lit(None).cast("long").alias("transactions"), "n"))
    n = F.max("n").over(Window.partitionBy())
    return both.withColumn("n", n).where(
        F.col("ProcedureCode").isNotNull() & (F.col("transactions") >= F.col("n") * F.lit(floor_share))
    ).select("ProcedureCode", "transactions")


# Outliers and distributions ----------------------------------------------------------------------

def charge_outliers_by_procedure(transactions: DataFrame, min_rows: int = 20, cutoff: int = 5) -> DataFrame:
    t = current_rows(transactions).where((F.col("Amount") > 0) & F.col("ProcedureCode").isNotNull()).select(
        HS, "srcTransactionID", "ProcedureCode", "Amount", money("Amount").alias("amt"))
    med = t.groupBy(F.col("ProcedureCode").alias("m_code")).agg(
        F.count(F.lit(1)).alias("n"), percentile_disc("amt", 0.5).alias("m")).where(F.col("n") >= min_rows)
    dev = t.join(med, F.col("ProcedureCode") == F.col("m_code")).withColumn("dev", F.abs(F.col("amt") - F.col("m")))
    mad = dev.groupBy(F.col("ProcedureCode").alias("d_code")).agg(percentile_disc("dev", 0.5).alias("mad"))
    out = dev.join(mad, F.col("ProcedureCode") == F.col("d_code")).where(
        (F.col("mad") > 0) & (F.col("dev") > F.col("mad") * cutoff))
    return out.select(
        HS, "srcTransactionID", "ProcedureCode", "Amount", F.col("m").cast("double").alias("median_amount"),
        (F.col("dev") / F.col("mad")).cast("double").alias("score"),
    )


def days_to_payment_by_payor(transactions: DataFrame) -> DataFrame:
    t = current_rows(transactions).where(
        F.col("PayorID").isNotNull() & F.col("ServiceDate").isNotNull() & F.col("PaidDate").isNotNull()
    ).withColumn("days", F.datediff(date_of_millis("PaidDate"), date_of_millis("ServiceDate")).cast("long"))
    agg = t.groupBy("PayorID").agg(
        F.count(F.lit(1)).alias("paid"), F.sum(F.col("days").cast("decimal(38,0)")).alias("total"),
        percentile_disc("days", 0.5).alias("median_days"), percentile_disc("days", 0.9).alias("p90_days"),
    )
    return agg.select(
        "PayorID", "paid", mean_money("total", "paid").alias("mean_days"),
        F.col("median_days").cast("long").alias("median_days"), F.col("p90_days").cast("long").alias("p90_days"),
    )


def ar_aging_buckets(transactions: DataFrame, as_of_date: str = AGING_AS_OF) -> DataFrame:
    """Open balances of current transactions (quarantined included) by age since service."""
    t = transactions.where(F.col("is_current") & F.col("Amount").isNotNull() & F.col("ServiceDate").isNotNull())
    t = t.withColumn("open", money("Amount") - F.coalesce(money("PaidAmount"), F.lit(0).cast(MONEY))).where(
        F.col("open") > 0)
    age = F.datediff(F.lit(as_of_date).cast("date"), date_of_millis("ServiceDate"))
    bucket = None
    for upper, label in AGING_BUCKETS:
        bucket = F.when(age <= upper, F.lit(label)) if bucket is None else bucket.when(age <= upper, F.lit(label))
    t = t.withColumn("bucket", bucket.otherwise(F.lit(AGING_LAST)))
    return t.groupBy(HS, "bucket").agg(
        F.count(F.lit(1)).alias("transactions"), round_money(F.sum("open")).alias("open_balance"))


# Revenue reports ---------------------------------------------------------------------------------

def denial_rate_by_payor_month(claims: DataFrame) -> DataFrame:
    c = current_rows(claims).where(F.col("PayorID").isNotNull()).withColumn("d", iso_date("ClaimDate")).where(
        F.col("d").isNotNull())
    approved, denied = is_status("ClaimStatus", "approved", trim=True), is_status("ClaimStatus", "denied", trim=True)
    per_claim = c.groupBy("PayorID", F.trunc("d", "month").alias("month"), HS, "srcClaimID").agg(
        F.max((approved | denied).cast("int")).alias("decided"), F.max(denied.cast("int")).alias("denied"))
    agg = per_claim.groupBy("PayorID", "month").agg(
        F.sum("decided").cast("long").alias("decided"), F.sum("denied").cast("long").alias("denied"))
    return agg.withColumn("denial_rate", pct_count("denied", "decided"))


def monthly_revenue_by_department(transactions: DataFrame) -> DataFrame:
    t = current_rows(transactions).where(F.col("ServiceDate").isNotNull())
    return t.groupBy(HS, "DeptID", F.trunc(date_of_millis("ServiceDate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), round_money(sum_money("Amount")).alias("billed"),
        round_money(sum_money("PaidAmount")).alias("received"),
    )


def payer_mix_by_department(transactions: DataFrame) -> DataFrame:
    t = current_rows(transactions).where(F.col("DeptID").isNotNull() & F.col("Amount").isNotNull())
    g = t.groupBy(HS, "DeptID", "LineOfBusiness").agg(sum_money("Amount").alias("s"))
    dept = F.sum("s").over(Window.partitionBy(HS, "DeptID"))
    return g.withColumn("dept", dept).select(
        HS, "DeptID", "LineOfBusiness", round_money("s").alias("billed"), pct_money("s", "dept").alias("share"))


def provider_top_procedures(transactions: DataFrame, k: int = 5) -> DataFrame:
    t = current_rows(transactions).where(F.col("ProviderID").isNotNull() & F.col("ProcedureCode").isNotNull())
    g = t.groupBy(HS, "ProviderID", "ProcedureCode").agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("Amount").alias("s"))
    w = Window.partitionBy(HS, "ProviderID").orderBy(F.col("transactions").desc(), F.col("ProcedureCode"))
    return g.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k).select(
        HS, "ProviderID", "rank", "ProcedureCode", "transactions", round_money("s").alias("billed"))


def revenue_by_procedure_category(transactions: DataFrame, cptcodes: DataFrame) -> DataFrame:
    codes = current_rows(cptcodes).select(
        F.trim("CPT_Codes").try_cast("long").alias("code"), "Procedure_Code_Category"
    ).where(F.col("code").isNotNull()).groupBy("code").agg(F.min("Procedure_Code_Category").alias("category"))
    t = current_rows(transactions).join(codes, F.col("ProcedureCode") == F.col("code"), "left")
    return t.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"), round_money(sum_money("Amount")).alias("billed"),
        round_money(sum_money("PaidAmount")).alias("received"),
    )


def patient_balance_statements(transactions: DataFrame) -> DataFrame:
    t = current_rows(transactions).where(F.col("PatientID").isNotNull())
    g = t.groupBy(HS, "PatientID").agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("Amount").alias("b"), sum_money("PaidAmount").alias("p"),
        F.max("ServiceDate").alias("last"),
    )
    zero = F.lit(0).cast(MONEY)
    return g.select(
        HS, "PatientID", "transactions", round_money("b").alias("billed"), round_money("p").alias("paid"),
        round_money(F.coalesce("b", zero) - F.coalesce("p", zero)).alias("balance"),
        date_of_millis("last").alias("last_service"),
    )


def collection_rate_by_provider(transactions: DataFrame) -> DataFrame:
    """Received over billed per provider and line of business; unpaid (quarantined) rows count as billed."""
    t = transactions.where(F.col("is_current") & F.col("ProviderID").isNotNull() & (F.col("Amount") > 0))
    g = t.groupBy(HS, "ProviderID", "LineOfBusiness").agg(
        sum_money("Amount").alias("b"), F.coalesce(sum_money("PaidAmount"), F.lit(0).cast(MONEY)).alias("r"))
    return g.select(HS, "ProviderID", "LineOfBusiness", round_money("b").alias("billed"),
                    round_money("r").alias("received"), pct_money("r", "b").alias("collection_rate"))


def charge_lag_by_department(claims: DataFrame, late_after: int = 14) -> DataFrame:
    c = current_rows(claims).where(F.col("DeptID").isNotNull()).withColumn(
        "lag", F.datediff(iso_date("ClaimDate"), iso_date("ServiceDate")).cast("long")).where(F.col("lag").isNotNull())
    g = c.groupBy(HS, "DeptID").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(F.col("lag").cast("decimal(38,0)")).alias("total"),
        F.max("lag").alias("max_lag"), F.count(F.when(F.col("lag") > late_after, 1)).alias("late_claims"))
    return g.select(HS, "DeptID", "claims", mean_money("total", "claims").alias("mean_lag"), "max_lag", "late_claims")


def encounter_volume_by_type_month(encounters: DataFrame) -> DataFrame:
    e = current_rows(encounters).where(F.col("EncounterDate").isNotNull())
    return e.groupBy(
        HS, F.lower(F.trim("EncounterType")).alias("encounter_type"),
        F.trunc(date_of_millis("EncounterDate"), "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("encounters"), F.count_distinct("PatientID").alias("patients"))


def payor_procedure_yield(transactions: DataFrame) -> DataFrame:
    t = current_rows(transactions).where(
        F.col("PayorID").isNotNull() & F.col("ProcedureCode").isNotNull() & (F.col("Amount") > 0)
        & F.col("PaidAmount").isNotNull())
    g = t.groupBy("PayorID", "ProcedureCode").agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("Amount").alias("b"), sum_money("PaidAmount").alias("p"))
    return g.select("PayorID", "ProcedureCode", "transactions", round_money("b").alias("billed"),
                    round_money("p").alias("paid"), pct_money("p", "b").alias("yield_pct"))


def top_denied_payors(claims: DataFrame, k: int = 10) -> DataFrame:
    c = current_rows(claims).where(
        F.col("PayorID").isNotNull() & is_status("ClaimStatus", "denied", trim=True)
    ).withColumn("amt", money_text("ClaimAmount")).where(F.col("amt").isNotNull())
    g = c.groupBy("PayorID").agg(F.count(F.lit(1)).alias("denied_claims"), F.sum("amt").alias("s"))
    top = g.orderBy(F.col("s").desc(), F.col("PayorID")).limit(k)
    w = Window.partitionBy().orderBy(F.col("s").desc(), F.col("PayorID"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "PayorID", "denied_claims",
                      round_money("s").alias("denied_amount"))


def provider_rank_in_department(transactions: DataFrame) -> DataFrame:
    t = current_rows(transactions).where(
        F.col("DeptID").isNotNull() & F.col("ProviderID").isNotNull() & F.col("Amount").isNotNull())
    g = t.groupBy(HS, "DeptID", "ProviderID").agg(sum_money("Amount").alias("s"))
    dept = Window.partitionBy(HS, "DeptID")
    g = g.withColumn("rank", F.rank().over(dept.orderBy(F.col("s").desc())).cast("long")).withColumn(
        "total", F.sum("s").over(dept))
    return g.select(HS, "DeptID", "ProviderID", round_money("s").alias("billed"), "rank",
                    pct_money("s", "total").alias("share"))


# Encounter sequences -----------------------------------------------------------------------------

def readmissions_30d(encounters: DataFrame, days: int = 30) -> DataFrame:
    e = current_rows(encounters).where(
        F.col("PatientID").isNotNull() & F.col("EncounterDate").isNotNull()
        & is_status("EncounterType", "inpatient", trim=True)
    ).select(HS, "PatientID", "srcEncounterID", "EncounterDate")
    e = with_neighbors(e, [HS, "PatientID"], ["EncounterDate", "srcEncounterID"], ["srcEncounterID", "EncounterDate"])
    gap = F.col("next_EncounterDate") - F.col("EncounterDate")
    return e.where(F.col("next_EncounterDate").isNotNull() & (gap <= days * MS_PER_DAY)).select(
        HS, "PatientID", "srcEncounterID", F.col("next_srcEncounterID").alias("next_encounter"),
        F.floor(gap / MS_PER_DAY).cast("long").alias("days_between"))


def care_episodes(encounters: DataFrame, gap_days: int = 14) -> DataFrame:
    group, order = [HS, "PatientID"], ["EncounterDate", "srcEncounterID"]
    e = current_rows(encounters).where(F.col("PatientID").isNotNull() & F.col("EncounterDate").isNotNull()).select(
        HS, "PatientID", "srcEncounterID", "EncounterDate")
    e = with_neighbors(e, group, order, ["EncounterDate"])
    prev = F.col("prev_EncounterDate")
    e = e.withColumn("starts", F.when(prev.isNull() | (F.col("EncounterDate") - prev > gap_days * MS_PER_DAY), 1)
                     .otherwise(0))
    e = running_count(e, group, order, "starts", "episode_no")
    return e.groupBy(HS, "PatientID", F.col("episode_no").cast("long").alias("episode_no")).agg(
        date_of_millis(F.min("EncounterDate")).alias("start_date"),
        date_of_millis(F.max("EncounterDate")).alias("end_date"),
        F.count(F.lit(1)).alias("encounters"))


# Data-quality reports ----------------------------------------------------------------------------

def patient_id_collisions(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    a = feed_a.where(F.col("PatientID").isNotNull()).select(F.col("PatientID").alias("id"), "SSN", "DOB")
    b = feed_b.where(F.col("ID").isNotNull()).select(F.col("ID").alias("id"), "SSN", "DOB")
    ca = a.groupBy("id").agg(F.count(F.lit(1)).alias("a_rows"))
    cb = b.groupBy("id").agg(F.count(F.lit(1)).alias("b_rows"))
    ident = ("id", "SSN", "DOB")
    same = a.where(F.col("SSN").isNotNull() & F.col("DOB").isNotNull()).select(*ident).distinct().join(
        b.select(*ident).distinct(), list(ident), "left_semi").select(F.col("id").alias("s_id")).distinct()
    out = ca.join(cb, "id").join(same, F.col("id") == F.col("s_id"), "left")
    return out.select(F.col("id").alias("PatientID"), "a_rows", "b_rows",
                      F.col("s_id").isNotNull().alias("same_person"))


def quarantine_summary(tables: dict[str, DataFrame], snapshots=("silver_providers", "silver_departments")) -> DataFrame:
    parts = []
    for name, df in tables.items():
        hs = F.col(HS) if HS in df.columns else F.lit(None).cast("string")
        cur = F.lit(True) if name in snapshots else F.col("is_current")
        parts.append(df.select(F.lit(name).alias("table_name"), hs.alias(HS), cur.alias("cur"), "is_quarantined"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("table_name", HS).agg(
        F.count(F.lit(1)).alias("total_rows"), F.count(F.when(F.col("cur"), 1)).alias("current_rows"),
        F.count(F.when(F.col("cur") & F.col("is_quarantined"), 1)).alias("quarantined_rows"))


def _orphans(check: str, children: DataFrame, ref: str, parents: DataFrame, parent_id: str) -> DataFrame:
    keys = parents.select(F.col(HS).alias("k_hs"), F.col(parent_id).alias("k_id")).distinct().withColumn("hit", F.lit(1))
    j = children.select(HS, ref).join(keys, (F.col(HS) == F.col("k_hs")) & (F.col(ref) == F.col("k_id")), "left")
    return j.groupBy(HS).agg(F.count(F.lit(1)).alias("children"), F.count(F.when(F.col("hit").isNull(), 1))
                             .alias("orphans")).select(F.lit(check).alias("check"), HS, "children", "orphans")


def referential_integrity_report(patients: DataFrame, encounters: DataFrame, transactions: DataFrame,
                                 claims: DataFrame) -> DataFrame:
    p, e, t, c = (current_rows(x) for x in (patients, encounters, transactions, claims))
    return (_orphans("encounter_patient", e, "PatientID", p, "srcPatientID")
            .unionByName(_orphans("transaction_encounter", t, "EncounterID", e, "srcEncounterID"))
            .unionByName(_orphans("claim_transaction", c, "TransactionID", t, "srcTransactionID")))


def unknown_procedure_codes(encounters: DataFrame, transactions: DataFrame, cptcodes: DataFrame) -> DataFrame:
    known = current_rows(cptcodes).where(is_status("Code_Status", "active", trim=True)).select(
        F.trim("CPT_Codes").try_cast("long").alias("code")).where(F.col("code").isNotNull()).distinct()
    e = current_rows(encounters).where(F.col("ProcedureCode").isNotNull()).groupBy("ProcedureCode").agg(
        F.count(F.lit(1)).alias("encounter_rows"))
    t = current_rows(transactions).where(F.col("ProcedureCode").isNotNull()).groupBy("ProcedureCode").agg(
        F.count(F.lit(1)).alias("transaction_rows"), sum_money("Amount").alias("b"))
    both = e.join(t, "ProcedureCode", "full").join(known, F.col("ProcedureCode") == F.col("code"), "left_anti")
    return both.select(
        "ProcedureCode", F.coalesce("encounter_rows", F.lit(0)).alias("encounter_rows"),
        F.coalesce("transaction_rows", F.lit(0)).alias("transaction_rows"), round_money("b").alias("billed"))


def claim_text_parse_errors(bronze_claims: DataFrame) -> DataFrame:
    checks = [(c, F.col(c).rlike(AMOUNT_TEXT)) for c in AMOUNT_COLUMNS]
    checks += [(c, iso_date(c).isNotNull()) for c in DATE_COLUMNS]
    aggs = []
    for c, valid in checks:
        aggs += [F.count(c).alias(f"{c}__n"), F.count(F.when(F.col(c).isNotNull() & ~valid, 1)).alias(f"{c}__bad")]
    one = bronze_claims.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                              F.col(f"{c}__bad").alias("invalid")) for c, _ in checks])
    return one.select(F.inline(rows))


def duplicate_claim_suspects(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    txn = current_rows(transactions).select(F.col(HS).alias("t_hs"), F.col("srcTransactionID").alias("t_id"),
                                            "ProcedureCode")
    c = current_rows(claims).join(txn, (F.col(HS) == F.col("t_hs")) & (F.col("TransactionID") == F.col("t_id")), "left")
    group = [HS, "PatientID", "ProviderID", "ServiceDate", "ProcedureCode", "ClaimAmount"]
    c = c.select(HS, "PatientID", "ProviderID", "ServiceDate", "ProcedureCode",
                 money_text("ClaimAmount").alias("ClaimAmount"), "srcClaimID")
    c = c.dropna(subset=group).where(F.col("srcClaimID").isNotNull()).distinct()
    g = c.groupBy(*group).agg(F.count(F.lit(1)).alias("claim_count"),
                              F.sort_array(F.collect_list("srcClaimID")).alias("claim_ids"))
    return g.where(F.col("claim_count") >= 2).select(
        HS, "PatientID", "ProviderID", "ServiceDate", "ProcedureCode", F.col("ClaimAmount").cast("double"),
        "claim_count", "claim_ids")


def patient_change_events(patients: DataFrame, columns=("Address", "PhoneNumber")) -> DataFrame:
    w = Window.partitionBy("PatientKey").orderBy("inserted_date")
    p = patients.where(F.col("PatientKey").isNotNull()).select(
        "PatientKey", "inserted_date", *columns, *[F.lag(c).over(w).alias(f"prev_{c}") for c in columns],
        F.lag("inserted_date").over(w).alias("prev_at"))
    p = p.where(F.col("prev_at").isNotNull())
    out = None
    for c in columns:
        part = p.where(~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).select(
            "PatientKey", F.lit(c).alias("column_name"), F.col(f"prev_{c}").alias("old_value"),
            F.col(c).alias("new_value"), F.col("inserted_date").alias("changed_at"))
        out = part if out is None else out.unionByName(part)
    return out


def unbilled_encounters(encounters: DataFrame, transactions: DataFrame, claims: DataFrame) -> DataFrame:
    claimed = current_rows(claims).select(F.col(HS).alias("c_hs"), F.col("TransactionID").alias("c_txn")).distinct() \
        .withColumn("claimed", F.lit(1))
    t = current_rows(transactions).join(
        claimed, (F.col(HS) == F.col("c_hs")) & (F.col("srcTransactionID") == F.col("c_txn")), "left")
    per_enc = t.groupBy(F.col(HS).alias("t_hs"), F.col("EncounterID").alias("t_enc")).agg(
        F.count(F.lit(1)).alias("transactions"), sum_money("Amount").alias("b"), F.max("claimed").alias("claimed"))
    per_enc = per_enc.where(F.col("claimed").isNull())
    e = current_rows(encounters)
    out = e.join(per_enc, (F.col(HS) == F.col("t_hs")) & (F.col("srcEncounterID") == F.col("t_enc")))
    return out.select(HS, "srcEncounterID", date_of_millis("EncounterDate").alias("EncounterDate"), "transactions",
                      round_money("b").alias("billed"))


def claim_status_transitions(bronze_claims: DataFrame) -> DataFrame:
    c = bronze_claims.where(F.col("ClaimID").isNotNull() & F.col(HS).isNotNull()).select(
        HS, "ClaimID", F.lower(F.trim("ClaimStatus")).alias("status"), "ModifiedDate"
    ).where(F.col("status").isNotNull() & F.col("ModifiedDate").isNotNull())
    per_time = c.groupBy(HS, "ClaimID", "ModifiedDate").agg(F.max("status").alias("top"))
    ends = per_time.groupBy(HS, "ClaimID").agg(
        F.min_by("top", "ModifiedDate").alias("first_status"), F.max_by("top", "ModifiedDate").alias("final_status"))
    versions = c.groupBy(HS, "ClaimID").agg(F.count_distinct("status").alias("versions"))
    return ends.join(versions, [HS, "ClaimID"])


def provider_reference_gaps(providers: DataFrame, transactions: DataFrame) -> DataFrame:
    valid = providers.where(~F.col("is_quarantined")).select(
        F.col(HS).alias("v_hs"), second_token("src_ProviderID").alias("v_id")).where(F.col("v_id").isNotNull()).distinct()
    t = current_rows(transactions).where(F.col("ProviderID").isNotNull())
    gaps = t.join(valid, (F.col(HS) == F.col("v_hs")) & (F.col("ProviderID") == F.col("v_id")), "left_anti")
    return gaps.groupBy(HS, "ProviderID").agg(F.count(F.lit(1)).alias("transactions"))


def transaction_claim_gaps(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Per hospital: current transactions that cite a claim id, how many cite a claim that never
    arrived as a current claim, and how many cite a claim that points back to another transaction."""
    t = current_rows(transactions).where(F.col("ClaimID").isNotNull()).select(HS, "srcTransactionID", "ClaimID")
    c = current_rows(claims).select(F.col(HS).alias("c_hs"), F.col("srcClaimID").alias("c_id"),
                                    F.col("TransactionID").alias("c_txn"))
    j = t.join(c, (F.col(HS) == F.col("c_hs")) & (F.col("ClaimID") == F.col("c_id")), "left")
    per_txn = j.groupBy(HS, "srcTransactionID", "ClaimID").agg(
        F.max(F.col("c_id").isNotNull().cast("int")).alias("found"),
        F.max((F.col("c_txn") == F.col("srcTransactionID")).cast("int")).alias("matches"))
    return per_txn.groupBy(HS).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("found") == 0, 1)).alias("missing_claims"),
        F.count(F.when((F.col("found") == 1) & (F.coalesce(F.col("matches"), F.lit(0)) == 0), 1))
        .alias("mismatched_claims"))


def late_arriving_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows whose change time is older than the previous batch of the same feed and source."""
    u = None
    for name, df in feeds.items():
        part = df.select(F.lit(name).alias("feed"), "datasource", "batch_ts", "ModifiedDate")
        u = part if u is None else u.unionByName(part)
    batches = u.select("feed", "datasource", "batch_ts").distinct()
    batches = batches.withColumn(
        "prev_batch", F.lag("batch_ts").over(Window.partitionBy("feed", "datasource").orderBy("batch_ts")))
    j = u.join(batches, ["feed", "datasource", "batch_ts"]).where(
        F.col("prev_batch").isNotNull() & F.col("ModifiedDate").isNotNull()
        & (F.col("ModifiedDate") < F.unix_millis(F.col("prev_batch"))))
    return j.groupBy("feed", "datasource", F.to_date("batch_ts").alias("batch_day")).agg(
        F.count(F.lit(1)).alias("late_rows"))


# Jobs over a feed folder -------------------------------------------------------------------------

def _txn(spark, root):
    return Silver(spark, root).transactions


def approx_distinct_patients_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_patients_by_department(_txn(spark, root))


def approx_claim_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_claim_amount_quantiles(Silver(spark, root).claims)


def approx_top_procedure_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_procedure_codes(_txn(spark, root))


def charge_outliers_by_procedure_job(spark: SparkSession, root: str) -> DataFrame:
    return charge_outliers_by_procedure(_txn(spark, root))


def days_to_payment_by_payor_job(spark: SparkSession, root: str) -> DataFrame:
    return days_to_payment_by_payor(_txn(spark, root))


def ar_aging_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return ar_aging_buckets(_txn(spark, root))


def denial_rate_by_payor_month_job(spark: SparkSession, root: str) -> DataFrame:
    return denial_rate_by_payor_month(Silver(spark, root).claims)


def monthly_revenue_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_by_department(_txn(spark, root))


def payer_mix_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return payer_mix_by_department(_txn(spark, root))


def provider_top_procedures_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_top_procedures(_txn(spark, root))


def revenue_by_procedure_category_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return revenue_by_procedure_category(s.transactions, s.cptcodes)


def patient_balance_statements_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_balance_statements(_txn(spark, root))


def collection_rate_by_provider_job(spark: SparkSession, root: str) -> DataFrame:
    return collection_rate_by_provider(_txn(spark, root))


def charge_lag_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return charge_lag_by_department(Silver(spark, root).claims)


def encounter_volume_by_type_month_job(spark: SparkSession, root: str) -> DataFrame:
    return encounter_volume_by_type_month(Silver(spark, root).encounters)


def payor_procedure_yield_job(spark: SparkSession, root: str) -> DataFrame:
    return payor_procedure_yield(_txn(spark, root))


def top_denied_payors_job(spark: SparkSession, root: str) -> DataFrame:
    return top_denied_payors(Silver(spark, root).claims)


def provider_rank_in_department_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_rank_in_department(_txn(spark, root))


def readmissions_30d_job(spark: SparkSession, root: str) -> DataFrame:
    return readmissions_30d(Silver(spark, root).encounters)


def care_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return care_episodes(Silver(spark, root).encounters)


def patient_id_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_id_collisions(read_feed(spark, root, "patient_feed_a"), read_feed(spark, root, "patient_feed_b"))


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return quarantine_summary({
        "silver_providers": s.providers, "silver_departments": s.departments,
        "silver_patients_history": s.patients, "silver_encounters_history": s.encounters,
        "silver_transactions_history": s.transactions, "silver_claims_load": s.claims,
        "silver_cptcodes_load": s.cptcodes,
    })


def referential_integrity_report_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return referential_integrity_report(s.patients, s.encounters, s.transactions, s.claims)


def unknown_procedure_codes_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return unknown_procedure_codes(s.encounters, s.transactions, s.cptcodes)


def claim_text_parse_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_text_parse_errors(claims_to_bronze(read_feed(spark, root, "claim_feed")))


def duplicate_claim_suspects_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return duplicate_claim_suspects(s.claims, s.transactions)


def patient_change_events_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_change_events(Silver(spark, root).patients)


def unbilled_encounters_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return unbilled_encounters(s.encounters, s.transactions, s.claims)


def claim_status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_status_transitions(claims_to_bronze(read_feed(spark, root, "claim_feed")))


def provider_reference_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return provider_reference_gaps(s.providers, s.transactions)


def transaction_claim_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return transaction_claim_gaps(s.transactions, s.claims)


def late_arriving_rows_job(spark: SparkSession, root: str) -> DataFrame:
    a = read_feed(spark, root, "patient_feed_a").withColumn("datasource", F.lit("hosa"))
    b = read_feed(spark, root, "patient_feed_b").withColumn("datasource", F.lit("hosb"))
    cols = ["datasource", "batch_ts", "ModifiedDate"]
    return late_arriving_rows({
        "patients": a.select(*cols).unionByName(b.select(*cols)),
        "encounters": read_feed(spark, root, "encounter_feed"),
        "transactions": read_feed(spark, root, "txn_feed"),
    })


def patients_as_of_job(spark: SparkSession, root: str, when: str = PATIENTS_AS_OF) -> DataFrame:
    return as_of(PATIENTS, Silver(spark, root).patients_since(when), when)


# Reference SQL (DuckDB, feed tables as views) stating what some reports return.
PATIENT_ID_COLLISIONS_SQL = """
WITH a AS (SELECT PatientID AS id, SSN, DOB FROM patient_feed_a WHERE PatientID IS NOT NULL),
b AS (SELECT ID AS id, SSN, DOB FROM patient_feed_b WHERE ID IS NOT NULL),
ca AS (SELECT id, count(*) AS a_rows FROM a GROUP BY id),
cb AS (SELECT id, count(*) AS b_rows FROM b GROUP BY id),
s AS (SELECT DISTINCT a.id FROM a JOIN b ON a.id = b.id AND a.SSN = b.SSN AND a.DOB = b.DOB)
SELECT ca.id AS PatientID, a_rows, b_rows, s.id IS NOT NULL AS same_person
FROM ca JOIN cb ON ca.id = cb.id LEFT JOIN s ON s.id = ca.id
"""

CLAIM_TEXT_PARSE_ERRORS_SQL = """
WITH b AS (
  SELECT DISTINCT ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate,
         PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, InsertDate,
         ModifiedDate,
         CASE WHEN contains(source_file, 'hospital1') THEN 'Hospital-A'
              WHEN contains(source_file, 'hospital2') THEN 'Hospital-B' END AS hospital_source
  FROM claim_feed),
v AS (
  SELECT 'ClaimAmount' AS c, ClaimAmount AS x, 'amount' AS k FROM b UNION ALL
  SELECT 'PaidAmount', PaidAmount, 'amount' FROM b UNION ALL
  SELECT 'Deductible', Deductible, 'amount' FROM b UNION ALL
  SELECT 'Coinsurance', Coinsurance, 'amount' FROM b UNION ALL
  SELECT 'Copay', Copay, 'amount' FROM b UNION ALL
  SELECT 'ServiceDate', ServiceDate, 'date' FROM b UNION ALL
  SELECT 'ClaimDate', ClaimDate, 'date' FROM b UNION ALL
  SELECT 'InsertDate', InsertDate, 'date' FROM b UNION ALL
  SELECT 'ModifiedDate', ModifiedDate, 'date' FROM b)
SELECT c AS column_name, count(x) AS non_null,
       count(x) FILTER (WHERE NOT (CASE WHEN k = 'amount' THEN regexp_full_match(x, '-?[0-9]+(\\.[0-9]{1,2})?')
                                        ELSE regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(x, '%Y-%m-%d') IS NOT NULL END)) AS invalid
FROM v GROUP BY c
"""

MONTHLY_REVENUE_BY_DEPARTMENT_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL})
SELECT hospital_source, DeptID, CAST(date_trunc('month', make_timestamp(ServiceDate * 1000)) AS DATE) AS month,
       count(*) AS transactions, CAST(round(sum(CAST(Amount AS DECIMAL(30, 8))), 2) AS DOUBLE) AS billed,
       CAST(round(sum(CAST(PaidAmount AS DECIMAL(30, 8))), 2) AS DOUBLE) AS received
FROM txn WHERE is_current AND NOT is_quarantined AND ServiceDate IS NOT NULL
GROUP BY ALL
"""

PATIENT_BALANCE_STATEMENTS_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
g AS (
  SELECT hospital_source, PatientID, count(*) AS transactions, sum(CAST(Amount AS DECIMAL(30, 8))) AS b,
         sum(CAST(PaidAmount AS DECIMAL(30, 8))) AS p, max(ServiceDate) AS last
  FROM txn WHERE is_current AND NOT is_quarantined AND PatientID IS NOT NULL GROUP BY ALL)
SELECT hospital_source, PatientID, transactions, CAST(round(b, 2) AS DOUBLE) AS billed,
       CAST(round(p, 2) AS DOUBLE) AS paid, CAST(round(coalesce(b, 0) - coalesce(p, 0), 2) AS DOUBLE) AS balance,
       CAST(make_timestamp(last * 1000) AS DATE) AS last_service
FROM g
"""

ENCOUNTER_VOLUME_BY_TYPE_MONTH_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL})
SELECT hospital_source, lower(trim(EncounterType)) AS encounter_type,
       CAST(date_trunc('month', make_timestamp(EncounterDate * 1000)) AS DATE) AS month,
       count(*) AS encounters, count(DISTINCT PatientID) AS patients
FROM enc WHERE is_current AND NOT is_quarantined AND EncounterDate IS NOT NULL
GROUP BY ALL
"""

PROVIDER_TOP_PROCEDURES_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
g AS (
  SELECT hospital_source, ProviderID, ProcedureCode, count(*) AS transactions,
         sum(CAST(Amount AS DECIMAL(30, 8))) AS s
  FROM txn WHERE is_current AND NOT is_quarantined AND ProviderID IS NOT NULL AND ProcedureCode IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hospital_source, ProviderID
                               ORDER BY transactions DESC, ProcedureCode) AS rank
  FROM g)
SELECT hospital_source, ProviderID, rank, ProcedureCode, transactions, CAST(round(s, 2) AS DOUBLE) AS billed
FROM r WHERE rank <= 5
"""

UNBILLED_ENCOUNTERS_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
e AS (SELECT * FROM enc WHERE is_current AND NOT is_quarantined),
t AS (SELECT * FROM txn WHERE is_current AND NOT is_quarantined),
c AS (SELECT DISTINCT hospital_source, TransactionID FROM claims WHERE is_current AND NOT is_quarantined),
per_enc AS (
  SELECT t.hospital_source, t.EncounterID, count(*) AS transactions, sum(CAST(t.Amount AS DECIMAL(30, 8))) AS b,
         count(c.TransactionID) AS claimed
  FROM t LEFT JOIN c ON c.hospital_source = t.hospital_source AND c.TransactionID = t.srcTransactionID
  GROUP BY ALL)
SELECT e.hospital_source, e.srcEncounterID, CAST(make_timestamp(e.EncounterDate * 1000) AS DATE) AS EncounterDate,
       p.transactions, CAST(round(p.b, 2) AS DOUBLE) AS billed
FROM e JOIN per_enc p ON p.hospital_source = e.hospital_source AND p.EncounterID = e.srcEncounterID
WHERE p.claimed = 0
"""

PROVIDER_REFERENCE_GAPS_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
prov AS ({S.SILVER_PROVIDERS_SQL}),
v AS (
  SELECT DISTINCT hospital_source, string_split(src_ProviderID, '-')[2] AS id
  FROM prov WHERE NOT is_quarantined)
SELECT t.hospital_source, t.ProviderID, count(*) AS transactions
FROM txn t
WHERE t.is_current AND NOT t.is_quarantined AND t.ProviderID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM v WHERE v.hospital_source = t.hospital_source AND v.id = t.ProviderID)
GROUP BY ALL
"""

AR_AGING_BUCKETS_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
o AS (
  SELECT hospital_source,
         CAST(Amount AS DECIMAL(30, 8)) - coalesce(CAST(PaidAmount AS DECIMAL(30, 8)), 0) AS open,
         DATE '2024-06-30' - CAST(make_timestamp(ServiceDate * 1000) AS DATE) AS age
  FROM txn WHERE is_current AND Amount IS NOT NULL AND ServiceDate IS NOT NULL)
SELECT hospital_source,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 120 THEN '91-120' ELSE '121+' END AS bucket,
       count(*) AS transactions, CAST(round(sum(open), 2) AS DOUBLE) AS open_balance
FROM o WHERE open > 0 GROUP BY ALL
"""

COLLECTION_RATE_BY_PROVIDER_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
g AS (
  SELECT hospital_source, ProviderID, LineOfBusiness, sum(CAST(Amount AS DECIMAL(30, 8))) AS b,
         coalesce(sum(CAST(PaidAmount AS DECIMAL(30, 8))), 0) AS r
  FROM txn WHERE is_current AND ProviderID IS NOT NULL AND Amount > 0 GROUP BY ALL)
SELECT hospital_source, ProviderID, LineOfBusiness, CAST(round(b, 2) AS DOUBLE) AS billed,
       CAST(round(r, 2) AS DOUBLE) AS received,
       CASE WHEN b <> 0 THEN CAST(round(r * 100 / b, 2) AS DOUBLE) END AS collection_rate
FROM g
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""
WITH pat AS ({S.SILVER_PATIENTS_HISTORY_SQL}),
enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
p AS (SELECT * FROM pat WHERE is_current AND NOT is_quarantined),
e AS (SELECT * FROM enc WHERE is_current AND NOT is_quarantined),
t AS (SELECT * FROM txn WHERE is_current AND NOT is_quarantined),
c AS (SELECT * FROM claims WHERE is_current AND NOT is_quarantined)
SELECT 'encounter_patient' AS "check", hospital_source, count(*) AS children,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.hospital_source = e.hospital_source
                                          AND p.srcPatientID = e.PatientID)) AS orphans
FROM e GROUP BY hospital_source
UNION ALL
SELECT 'transaction_encounter', hospital_source, count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.hospital_source = t.hospital_source
                                          AND e.srcEncounterID = t.EncounterID))
FROM t GROUP BY hospital_source
UNION ALL
SELECT 'claim_transaction', hospital_source, count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.hospital_source = c.hospital_source
                                          AND t.srcTransactionID = c.TransactionID))
FROM c GROUP BY hospital_source
"""

CLAIM_STATUS_TRANSITIONS_SQL = """
WITH b AS (
  SELECT DISTINCT ClaimID, ClaimStatus, ModifiedDate,
         CASE WHEN contains(source_file, 'hospital1') THEN 'Hospital-A'
              WHEN contains(source_file, 'hospital2') THEN 'Hospital-B' END AS hospital_source
  FROM claim_feed),
c AS (
  SELECT hospital_source, ClaimID, lower(trim(ClaimStatus)) AS status, ModifiedDate FROM b
  WHERE ClaimID IS NOT NULL AND hospital_source IS NOT NULL AND ClaimStatus IS NOT NULL AND ModifiedDate IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hospital_source, ClaimID ORDER BY ModifiedDate, status DESC) AS f,
            row_number() OVER (PARTITION BY hospital_source, ClaimID ORDER BY ModifiedDate DESC, status DESC) AS l
  FROM c)
SELECT hospital_source, ClaimID, max(status) FILTER (WHERE f = 1) AS first_status,
       max(status) FILTER (WHERE l = 1) AS final_status, count(DISTINCT status) AS versions
FROM r GROUP BY ALL
"""

LATE_ARRIVING_ROWS_SQL = """
WITH u AS (
  SELECT 'patients' AS feed, 'hosa' AS datasource, batch_ts, ModifiedDate FROM patient_feed_a
  UNION ALL SELECT 'patients', 'hosb', batch_ts, ModifiedDate FROM patient_feed_b
  UNION ALL SELECT 'encounters', datasource, batch_ts, ModifiedDate FROM encounter_feed
  UNION ALL SELECT 'transactions', datasource, batch_ts, ModifiedDate FROM txn_feed),
b AS (
  SELECT feed, datasource, batch_ts, lag(batch_ts) OVER (PARTITION BY feed, datasource ORDER BY batch_ts) AS prev
  FROM (SELECT DISTINCT feed, datasource, batch_ts FROM u) d)
SELECT u.feed, u.datasource, CAST(timezone('UTC', u.batch_ts) AS DATE) AS batch_day, count(*) AS late_rows
FROM u JOIN b ON b.feed = u.feed AND b.datasource = u.datasource AND b.batch_ts = u.batch_ts
WHERE b.prev IS NOT NULL AND u.ModifiedDate < epoch_ms(b.prev)
GROUP BY ALL
"""

DENIAL_RATE_BY_PAYOR_MONTH_SQL = f"""
WITH claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
c AS (
  SELECT *, TRY_STRPTIME(ClaimDate, '%Y-%m-%d') AS d, lower(trim(ClaimStatus)) AS s FROM claims
  WHERE is_current AND NOT is_quarantined AND PayorID IS NOT NULL
    AND regexp_full_match(ClaimDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
per AS (
  SELECT PayorID, CAST(date_trunc('month', d) AS DATE) AS month, hospital_source, srcClaimID,
         max(CASE WHEN s IN ('approved', 'denied') THEN 1 ELSE 0 END) AS decided,
         max(CASE WHEN s = 'denied' THEN 1 ELSE 0 END) AS denied
  FROM c WHERE d IS NOT NULL GROUP BY ALL),
g AS (SELECT PayorID, month, sum(decided) AS decided, sum(denied) AS denied FROM per GROUP BY ALL)
SELECT PayorID, month, CAST(decided AS BIGINT) AS decided, CAST(denied AS BIGINT) AS denied,
       CASE WHEN decided > 0 THEN ((20000 * denied + decided) // (2 * decided)) / 100.0 END AS denial_rate
FROM g
"""

DAYS_TO_PAYMENT_BY_PAYOR_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
t AS (
  SELECT PayorID, CAST(make_timestamp(PaidDate * 1000) AS DATE) - CAST(make_timestamp(ServiceDate * 1000) AS DATE)
           AS days
  FROM txn WHERE is_current AND NOT is_quarantined AND PayorID IS NOT NULL AND ServiceDate IS NOT NULL
    AND PaidDate IS NOT NULL)
SELECT PayorID, count(*) AS paid, CAST(round(CAST(sum(days) AS DECIMAL(38, 0)) / count(*), 2) AS DOUBLE) AS mean_days,
       CAST(quantile_disc(days, 0.5) AS BIGINT) AS median_days, CAST(quantile_disc(days, 0.9) AS BIGINT) AS p90_days
FROM t GROUP BY ALL
"""

PAYOR_PROCEDURE_YIELD_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
g AS (
  SELECT PayorID, ProcedureCode, count(*) AS transactions, sum(CAST(Amount AS DECIMAL(30, 8))) AS b,
         sum(CAST(PaidAmount AS DECIMAL(30, 8))) AS p
  FROM txn WHERE is_current AND NOT is_quarantined AND PayorID IS NOT NULL AND ProcedureCode IS NOT NULL
    AND Amount > 0 AND PaidAmount IS NOT NULL
  GROUP BY ALL)
SELECT PayorID, ProcedureCode, transactions, CAST(round(b, 2) AS DOUBLE) AS billed, CAST(round(p, 2) AS DOUBLE) AS paid,
       CASE WHEN b <> 0 THEN CAST(round(p * 100 / b, 2) AS DOUBLE) END AS yield_pct
FROM g
"""

TOP_DENIED_PAYORS_SQL = f"""
WITH claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
g AS (
  SELECT PayorID, count(*) AS denied_claims, sum(TRY_CAST(ClaimAmount AS DECIMAL(30, 8))) AS s
  FROM claims WHERE is_current AND NOT is_quarantined AND PayorID IS NOT NULL
    AND lower(trim(ClaimStatus)) = 'denied' AND TRY_CAST(ClaimAmount AS DECIMAL(30, 8)) IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY s DESC, PayorID) AS rank FROM g)
SELECT rank, PayorID, denied_claims, CAST(round(s, 2) AS DOUBLE) AS denied_amount FROM r WHERE rank <= 10
"""

REVENUE_BY_PROCEDURE_CATEGORY_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
cpt AS ({S.SILVER_CPTCODES_LOAD_SQL}),
codes AS (
  SELECT TRY_CAST(trim(CPT_Codes) AS BIGINT) AS code, min(Procedure_Code_Category) AS category
  FROM cpt WHERE is_current AND NOT is_quarantined AND TRY_CAST(trim(CPT_Codes) AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT c.category, count(*) AS transactions, CAST(round(sum(CAST(t.Amount AS DECIMAL(30, 8))), 2) AS DOUBLE) AS billed,
       CAST(round(sum(CAST(t.PaidAmount AS DECIMAL(30, 8))), 2) AS DOUBLE) AS received
FROM txn t LEFT JOIN codes c ON c.code = t.ProcedureCode
WHERE t.is_current AND NOT t.is_quarantined
GROUP BY c.category
"""

UNKNOWN_PROCEDURE_CODES_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
cpt AS ({S.SILVER_CPTCODES_LOAD_SQL}),
known AS (
  SELECT DISTINCT TRY_CAST(trim(CPT_Codes) AS BIGINT) AS code FROM cpt
  WHERE is_current AND NOT is_quarantined AND lower(trim(Code_Status)) = 'active'),
e AS (SELECT ProcedureCode, count(*) AS n FROM enc WHERE is_current AND NOT is_quarantined
      AND ProcedureCode IS NOT NULL GROUP BY 1),
t AS (SELECT ProcedureCode, count(*) AS n, sum(CAST(Amount AS DECIMAL(30, 8))) AS b FROM txn
      WHERE is_current AND NOT is_quarantined AND ProcedureCode IS NOT NULL GROUP BY 1)
SELECT coalesce(e.ProcedureCode, t.ProcedureCode) AS ProcedureCode, coalesce(e.n, 0) AS encounter_rows,
       coalesce(t.n, 0) AS transaction_rows, CAST(round(t.b, 2) AS DOUBLE) AS billed
FROM e FULL JOIN t ON e.ProcedureCode = t.ProcedureCode
WHERE coalesce(e.ProcedureCode, t.ProcedureCode) NOT IN (SELECT code FROM known WHERE code IS NOT NULL)
"""

PAYER_MIX_BY_DEPARTMENT_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
g AS (
  SELECT hospital_source, DeptID, LineOfBusiness, sum(CAST(Amount AS DECIMAL(30, 8))) AS s
  FROM txn WHERE is_current AND NOT is_quarantined AND DeptID IS NOT NULL AND Amount IS NOT NULL GROUP BY ALL),
d AS (SELECT *, sum(s) OVER (PARTITION BY hospital_source, DeptID) AS dept FROM g)
SELECT hospital_source, DeptID, LineOfBusiness, CAST(round(s, 2) AS DOUBLE) AS billed,
       CASE WHEN dept <> 0 THEN CAST(round(s * 100 / dept, 2) AS DOUBLE) END AS share
FROM d
"""

PROVIDER_RANK_IN_DEPARTMENT_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
g AS (
  SELECT hospital_source, DeptID, ProviderID, sum(CAST(Amount AS DECIMAL(30, 8))) AS s
  FROM txn WHERE is_current AND NOT is_quarantined AND DeptID IS NOT NULL AND ProviderID IS NOT NULL
    AND Amount IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY hospital_source, DeptID ORDER BY s DESC) AS rank,
             sum(s) OVER (PARTITION BY hospital_source, DeptID) AS total FROM g)
SELECT hospital_source, DeptID, ProviderID, CAST(round(s, 2) AS DOUBLE) AS billed, rank,
       CASE WHEN total <> 0 THEN CAST(round(s * 100 / total, 2) AS DOUBLE) END AS share
FROM r
"""

CHARGE_LAG_BY_DEPARTMENT_SQL = f"""
WITH claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
c AS (
  SELECT hospital_source, DeptID,
         CAST(TRY_STRPTIME(ClaimDate, '%Y-%m-%d') AS DATE) - CAST(TRY_STRPTIME(ServiceDate, '%Y-%m-%d') AS DATE) AS lag
  FROM claims WHERE is_current AND NOT is_quarantined AND DeptID IS NOT NULL
    AND regexp_full_match(ClaimDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(ServiceDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT hospital_source, DeptID, count(*) AS claims,
       CAST(round(CAST(sum(lag) AS DECIMAL(38, 0)) / count(*), 2) AS DOUBLE) AS mean_lag,
       CAST(max(lag) AS BIGINT) AS max_lag, count(*) FILTER (WHERE lag > 14) AS late_claims
FROM c WHERE lag IS NOT NULL GROUP BY ALL
"""

CARE_EPISODES_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
e AS (
  SELECT hospital_source, PatientID, EncounterDate,
         CASE WHEN lag(EncounterDate) OVER w IS NULL OR EncounterDate - lag(EncounterDate) OVER w > 14 * 86400000
              THEN 1 ELSE 0 END AS starts
  FROM enc WHERE is_current AND NOT is_quarantined AND PatientID IS NOT NULL AND EncounterDate IS NOT NULL
  WINDOW w AS (PARTITION BY hospital_source, PatientID ORDER BY EncounterDate, srcEncounterID)),
n AS (
  SELECT *, sum(starts) OVER (PARTITION BY hospital_source, PatientID ORDER BY EncounterDate
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
  FROM e)
SELECT hospital_source, PatientID, CAST(episode_no AS BIGINT) AS episode_no,
       CAST(make_timestamp(min(EncounterDate) * 1000) AS DATE) AS start_date,
       CAST(make_timestamp(max(EncounterDate) * 1000) AS DATE) AS end_date, count(*) AS encounters
FROM n GROUP BY ALL
"""

READMISSIONS_30D_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
e AS (
  SELECT hospital_source, PatientID, srcEncounterID, EncounterDate,
         lead(srcEncounterID) OVER w AS next_encounter, lead(EncounterDate) OVER w AS next_date
  FROM enc WHERE is_current AND NOT is_quarantined AND PatientID IS NOT NULL AND EncounterDate IS NOT NULL
    AND lower(trim(EncounterType)) = 'inpatient'
  WINDOW w AS (PARTITION BY hospital_source, PatientID ORDER BY EncounterDate, srcEncounterID))
SELECT hospital_source, PatientID, srcEncounterID, next_encounter,
       CAST(floor((next_date - EncounterDate) / 86400000) AS BIGINT) AS days_between
FROM e WHERE next_date IS NOT NULL AND next_date - EncounterDate <= CAST(30 AS BIGINT) * 86400000
"""

CHARGE_OUTLIERS_BY_PROCEDURE_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
t AS (
  SELECT hospital_source, srcTransactionID, ProcedureCode, Amount, CAST(Amount AS DECIMAL(30, 8)) AS amt
  FROM txn WHERE is_current AND NOT is_quarantined AND Amount > 0 AND ProcedureCode IS NOT NULL),
m AS (SELECT ProcedureCode, count(*) AS n, quantile_disc(amt, 0.5) AS m FROM t GROUP BY 1 HAVING count(*) >= 20),
d AS (SELECT t.*, m.m, abs(t.amt - m.m) AS dev FROM t JOIN m USING (ProcedureCode)),
mad AS (SELECT ProcedureCode, quantile_disc(dev, 0.5) AS mad FROM d GROUP BY 1)
SELECT hospital_source, srcTransactionID, ProcedureCode, Amount, CAST(m AS DOUBLE) AS median_amount,
       CAST(dev / mad AS DOUBLE) AS score
FROM d JOIN mad USING (ProcedureCode) WHERE mad > 0 AND dev > 5 * mad
"""

PATIENTS_AS_OF_SQL = f"""
WITH pat AS ({S.SILVER_PATIENTS_HISTORY_SQL})
SELECT * EXCLUDE (inserted_date, modified_date, is_current) FROM pat
WHERE inserted_date <= TIMESTAMP '2024-04-01 00:00:00'
  AND (modified_date IS NULL OR modified_date > TIMESTAMP '2024-04-01 00:00:00') AND PatientKey IS NOT NULL
"""

PATIENT_CHANGE_EVENTS_SQL = f"""
WITH pat AS ({S.SILVER_PATIENTS_HISTORY_SQL}),
p AS (
  SELECT PatientKey, inserted_date, Address, PhoneNumber, lag(Address) OVER w AS pa, lag(PhoneNumber) OVER w AS pp,
         lag(inserted_date) OVER w AS prev_at
  FROM pat WHERE PatientKey IS NOT NULL WINDOW w AS (PARTITION BY PatientKey ORDER BY inserted_date))
SELECT PatientKey, 'Address' AS column_name, pa AS old_value, Address AS new_value, inserted_date AS changed_at
FROM p WHERE prev_at IS NOT NULL AND Address IS DISTINCT FROM pa
UNION ALL
SELECT PatientKey, 'PhoneNumber', pp, PhoneNumber, inserted_date
FROM p WHERE prev_at IS NOT NULL AND PhoneNumber IS DISTINCT FROM pp
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH u AS (
  SELECT 'silver_providers' AS table_name, hospital_source, TRUE AS cur, is_quarantined
  FROM ({S.SILVER_PROVIDERS_SQL}) a
  UNION ALL SELECT 'silver_departments', hospital_source, TRUE, is_quarantined FROM ({S.SILVER_DEPARTMENTS_SQL}) b
  UNION ALL SELECT 'silver_patients_history', hospital_source, is_current, is_quarantined
  FROM ({S.SILVER_PATIENTS_HISTORY_SQL}) c
  UNION ALL SELECT 'silver_encounters_history', hospital_source, is_current, is_quarantined
  FROM ({S.SILVER_ENCOUNTERS_HISTORY_SQL}) d
  UNION ALL SELECT 'silver_transactions_history', hospital_source, is_current, is_quarantined
  FROM ({S.SILVER_TRANSACTIONS_HISTORY_SQL}) e
  UNION ALL SELECT 'silver_claims_load', hospital_source, is_current, is_quarantined FROM ({S.SILVER_CLAIMS_LOAD_SQL}) f
  UNION ALL SELECT 'silver_cptcodes_load', CAST(NULL AS VARCHAR), is_current, is_quarantined
  FROM ({S.SILVER_CPTCODES_LOAD_SQL}) g)
SELECT table_name, hospital_source, count(*) AS total_rows, count(*) FILTER (WHERE cur) AS current_rows,
       count(*) FILTER (WHERE cur AND is_quarantined) AS quarantined_rows
FROM u GROUP BY ALL
"""

TRANSACTION_CLAIM_GAPS_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
t AS (SELECT * FROM txn WHERE is_current AND NOT is_quarantined AND ClaimID IS NOT NULL),
c AS (SELECT * FROM claims WHERE is_current AND NOT is_quarantined),
per AS (
  SELECT t.hospital_source, t.srcTransactionID, t.ClaimID,
         max(CASE WHEN c.srcClaimID IS NOT NULL THEN 1 ELSE 0 END) AS found,
         max(CASE WHEN c.TransactionID = t.srcTransactionID THEN 1 ELSE 0 END) AS matches
  FROM t LEFT JOIN c ON c.hospital_source = t.hospital_source AND c.srcClaimID = t.ClaimID
  GROUP BY ALL)
SELECT hospital_source, count(*) AS transactions, count(*) FILTER (WHERE found = 0) AS missing_claims,
       count(*) FILTER (WHERE found = 1 AND matches = 0) AS mismatched_claims
FROM per GROUP BY hospital_source
"""
