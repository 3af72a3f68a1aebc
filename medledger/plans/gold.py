"""Gold marts: provider, patient, department, payor and financial reports.

Each mart reads the current, valid silver rows ("current" = open version and
not quarantined) and matches children to parents on (hospital_source, raw
id), so equal ids of the two hospitals never meet.  Children are aggregated
per join key *before* they meet the small dimension, so the big tables are
shuffled once on a narrow key with map-side partial aggregation, which also
absorbs hot keys (one provider or payor carrying a large share of rows).

The ``*_reference`` functions give the legacy report semantics for parity
checks: every history version counts, ids are matched without the
hospital, and three children joined on one parent multiply each other.  The
multiplication is computed from per-key row counts (``sum x max(1, e) x
max(1, c)``) instead of materialising the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.columns import (
    MONEY, date_of_millis, full_name, iso_date, is_status, mean_money, money, money_text, pct_count,
    round_money, second_token, sum_money,
)
from medledger.operators.history import current_rows
from medledger.plans import silver as S
from medledger.plans.silver import Silver
from medledger.session import run_dir
from medledger.sources.files import read_table, write_table

HS = "hospital_source"


def _valid(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_quarantined"))


# provider_charge_summary ------------------------------------------------------------------------

def provider_charge_summary(providers: DataFrame, departments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Total charged per (provider, full name, department name) over valid current transactions."""
    prov = _valid(providers).select(
        HS, "DeptID", second_token("src_ProviderID").alias("wProviderID"),
        full_name("FirstName", "LastName").alias("providerFullname"),
    ).where(F.col("wProviderID").isNotNull())
    depts = _valid(departments).select(F.col(HS).alias("d_hs"), "srcDeptID", F.col("Name").alias("departmentName"))
    members = prov.join(depts, (prov[HS] == depts["d_hs"]) & (prov["DeptID"] == depts["srcDeptID"])).select(
        "wProviderID", "providerFullname", "departmentName", HS
    ).distinct()
    per_provider = current_rows(transactions).groupBy(HS, "ProviderID").agg(sum_money("Amount").alias("charged"))
    joined = members.join(
        per_provider, (members[HS] == per_provider[HS]) & (members["wProviderID"] == per_provider["ProviderID"])
    )
    return joined.groupBy("wProviderID", "providerFullname", "departmentName").agg(
        round_money(F.sum("charged")).alias("Total_amount_charged")
    )


def provider_charge_summary_reference(providers: DataFrame, departments: DataFrame,
                                      transactions: DataFrame) -> DataFrame:
    prov = _valid(providers).select(
        "DeptID", second_token("src_ProviderID").alias("wProviderID"),
        full_name("FirstName", "LastName").alias("providerFullname"),
    )
    depts = departments.where(F.col("Name").isNotNull()).select("srcDeptID", F.col("Name").alias("departmentName"))
    groups = prov.join(depts, prov["DeptID"] == depts["srcDeptID"]).select(
        "wProviderID", "providerFullname", "departmentName"
    ).distinct()
    per_provider = _valid(transactions).groupBy("ProviderID").agg(sum_money("Amount").alias("charged"))
    return groups.join(per_provider, groups["wProviderID"] == per_provider["ProviderID"]).select(
        "wProviderID", "providerFullname", "departmentName", round_money("charged").alias("Total_amount_charged")
    )


# patient_history -------------------------------------------------------------------------------

PATIENT_HISTORY_COLUMNS = (
    "PatientKey", "Patient_Fullname", "DOB", "Gender", "Address", "srcEncounterID", "InsertedDate", "EncounterDate",
    "EncounterType", "ProviderID", "srcTransactionID", "AmountBilled", "PaidDate", "PaidAmount", "srcClaimID",
    "ClaimDate", "ClaimStatus", "ClaimAmount", "ClaimPaidAmount",
)


def patient_history(patients: DataFrame, encounters: DataFrame, transactions: DataFrame,
                    claims: DataFrame) -> DataFrame:
    """Each current patient x its encounters x their transactions x those transactions' claims."""
    p = current_rows(patients).select(
        F.col(HS).alias("p_hs"), "srcPatientID", "PatientKey",
        full_name("FirstName", "LastName").alias("Patient_Fullname"), date_of_millis("DOB").alias("DOB"),
        "Gender", "Address",
    )
    e = current_rows(encounters).select(
        F.col(HS).alias("e_hs"), F.col("PatientID").alias("e_patient"), "srcEncounterID",
        date_of_millis("InsertedDate").alias("InsertedDate"), date_of_millis("EncounterDate").alias("EncounterDate"),
        "EncounterType", "ProviderID",
    )
    t = current_rows(transactions).select(
        F.col(HS).alias("t_hs"), F.col("EncounterID").alias("t_encounter"), "srcTransactionID",
        F.col("Amount").alias("AmountBilled"), date_of_millis("PaidDate").alias("PaidDate"), "PaidAmount",
    )
    c = current_rows(claims).select(
        F.col(HS).alias("c_hs"), F.col("TransactionID").alias("c_txn"), "srcClaimID",
        iso_date("ClaimDate").alias("ClaimDate"), "ClaimStatus",
        money_text("ClaimAmount").cast("double").alias("ClaimAmount"),
        money_text("PaidAmount").cast("double").alias("ClaimPaidAmount"),
    )
    out = outer_join_by_key(p, ("p_hs", "srcPatientID"), e, ("e_hs", "e_patient"))
    out = outer_join_by_key(out, ("e_hs", "srcEncounterID"), t, ("t_hs", "t_encounter"))
    out = outer_join_by_key(out, ("t_hs", "srcTransactionID"), c, ("c_hs", "c_txn"))
    return out.select(*PATIENT_HISTORY_COLUMNS)


def outer_join_by_key(parent: DataFrame, parent_keys, child: DataFrame, child_keys) -> DataFrame:
    """``parent`` left-joined to ``child`` on equal keys, written so a hot child key can be split.

    Adaptive execution splits a skewed partition only on a side it may
    duplicate: either side of an inner join, but not the right side of a
    left join.  So the matches come from an inner join, and parents without
    a child from an anti join against the child's distinct keys (which
    partial aggregation shrinks to one row per key).
    """
    on = None
    for pk, ck in zip(parent_keys, child_keys):
        cond = F.col(pk) == F.col(ck)
        on = cond if on is None else on & cond
    matched = parent.join(child, on, "inner")
    keys = child.select(*child_keys).distinct()
    alone = parent.join(keys, on, "left_anti")
    for f in child.schema.fields:
        alone = alone.withColumn(f.name, F.lit(None).cast(f.dataType))
    return matched.unionByName(alone.select(*matched.columns))


def patient_history_reference(patients: DataFrame, encounters: DataFrame, transactions: DataFrame,
                              claims: DataFrame) -> DataFrame:
    """Size of the legacy trail, which joins every child on the raw patient id only.

    That join pairs unrelated encounters, transactions and claims of a patient
    id (and of equal ids of the other hospital), so its row count is the
    product of the three child counts.  This report gives, per patient
    history row, the matched child rows and the trail rows that join would
    emit, without emitting them.
    """
    def per_patient(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("PatientID").isNotNull()).groupBy(F.col("PatientID").alias(f"{name}_pid")).agg(
            F.count(F.lit(1)).alias(f"{name}_rows")
        )

    e, t = per_patient(encounters, "encounter"), per_patient(transactions, "transaction")
    c = per_patient(claims, "claim")
    out = (
        patients.select("PatientKey", "srcPatientID", HS, "inserted_date", "is_current")
        .join(e, F.col("srcPatientID") == F.col("encounter_pid"), "left")
        .join(t, F.col("srcPatientID") == F.col("transaction_pid"), "left")
        .join(c, F.col("srcPatientID") == F.col("claim_pid"), "left")
    )
    counts = [F.coalesce(F.col(f"{n}_rows"), F.lit(0)).alias(f"{n}_rows") for n in ("encounter", "transaction", "claim")]
    out = out.select("PatientKey", "srcPatientID", HS, "inserted_date", "is_current", *counts)
    one = F.lit(1).cast("decimal(19,0)")  # the product of three row counts can pass 64 bits
    return out.withColumn(
        "trail_rows",
        F.greatest(F.col("encounter_rows"), one) * F.greatest(F.col("transaction_rows"), one)
        * F.greatest(F.col("claim_rows"), one),
    )


# provider_performance_summary ------------------------------------------------------------------

def _claims_by_claim(claims: DataFrame, keys, approved) -> DataFrame:
    """One row per (keys, hospital, claim id) with an approved flag: distinct claim counting
    with a skew-safe shuffle on the claim id."""
    return claims.groupBy(*keys, HS, "srcClaimID").agg(F.max(approved.cast("int")).alias("approved"))


def provider_performance_summary(providers: DataFrame, encounters: DataFrame, transactions: DataFrame,
                                 claims: DataFrame) -> DataFrame:
    group_cols = ("wProviderID", "ProviderFullName", "DeptID", "Specialization")
    prov = _valid(providers).select(
        second_token("src_ProviderID").alias("wProviderID"), full_name("FirstName", "LastName").alias("ProviderFullName"),
        "DeptID", "Specialization", HS,
    )
    groups = prov.select(*group_cols).distinct()
    members = prov.select(*group_cols, F.col(HS).alias("m_hs")).distinct()

    enc = current_rows(encounters).groupBy(F.col(HS).alias("e_hs"), F.col("ProviderID").alias("e_pid")).agg(
        F.count_distinct("srcEncounterID").alias("n_enc")
    )
    txn = current_rows(transactions).groupBy(F.col(HS).alias("t_hs"), F.col("ProviderID").alias("t_pid")).agg(
        sum_money("Amount").alias("billed"), sum_money("PaidAmount").alias("paid")
    )
    clm = _claims_by_claim(current_rows(claims).where(F.col(HS).isNotNull()), ["ProviderID"],
                           is_status("ClaimStatus", "approved"))
    clm = clm.groupBy(F.col(HS).alias("c_hs"), F.col("ProviderID").alias("c_pid")).agg(
        F.count(F.lit(1)).alias("n_claims"), F.sum("approved").alias("n_approved")
    )
    m = F.col("wProviderID")
    act = (
        members.join(enc, (F.col("m_hs") == F.col("e_hs")) & (m == F.col("e_pid")), "left")
        .join(txn, (F.col("m_hs") == F.col("t_hs")) & (m == F.col("t_pid")), "left")
        .join(clm, (F.col("m_hs") == F.col("c_hs")) & (m == F.col("c_pid")), "left")
        .groupBy(*[F.col(c).alias(f"g_{c}") for c in group_cols])
        .agg(
            F.sum("n_enc").alias("n_enc"), F.sum("billed").alias("billed"), F.sum("paid").alias("paid"),
            F.sum("n_claims").alias("n_claims"), F.sum("n_approved").alias("n_approved"),
        )
    )
    same = None
    for c in group_cols:
        cond = groups[c].eqNullSafe(act[f"g_{c}"])
        same = cond if same is None else same & cond
    out = groups.join(act, same, "left").select(
        *group_cols,
        F.coalesce(F.col("n_enc"), F.lit(0)).cast("long").alias("num_encounters"),
        round_money("billed").alias("TotalBilledAmount"), round_money("paid").alias("TotalPaidAmount"),
        F.coalesce(F.col("n_claims"), F.lit(0)).cast("long").alias("totalClaims"),
        F.coalesce(F.col("n_approved"), F.lit(0)).cast("long").alias("ApprovedClaims"),
    )
    return out.withColumn("Claims_Success_Rate", pct_count("ApprovedClaims", "totalClaims"))


def provider_performance_reference(providers: DataFrame, encounters: DataFrame, transactions: DataFrame,
                                   claims: DataFrame) -> DataFrame:
    group_cols = ("wProviderID", "ProviderFullName", "DeptID", "Specialization")
    groups = providers.select(
        second_token("src_ProviderID").alias("wProviderID"), full_name("FirstName", "LastName").alias("ProviderFullName"),
        "DeptID", "Specialization",
    ).distinct()
    enc = encounters.groupBy(F.col("ProviderID").alias("e_pid")).agg(
        F.count(F.lit(1)).alias("e_rows"), F.count_distinct("srcEncounterID").alias("n_enc")
    )
    txn = transactions.groupBy(F.col("ProviderID").alias("t_pid")).agg(
        sum_money("Amount").alias("billed"), sum_money("PaidAmount").alias("paid")
    )
    per_claim = claims.groupBy("ProviderID", "srcClaimID").agg(
        F.count(F.lit(1)).alias("rows"), F.max(is_status("ClaimStatus", "approved").cast("int")).alias("approved")
    )
    clm = per_claim.groupBy(F.col("ProviderID").alias("c_pid")).agg(
        F.sum("rows").alias("c_rows"), F.count("srcClaimID").alias("n_claims"),
        F.sum(F.when(F.col("srcClaimID").isNotNull(), F.col("approved"))).alias("n_approved"),
    )
    m = F.col("wProviderID")
    one = F.lit(1).cast("decimal(19,0)")  # products of row counts can pass 64 bits
    weight = F.greatest(F.coalesce(F.col("e_rows"), one), one) * F.greatest(F.coalesce(F.col("c_rows"), one), one)
    out = (
        groups.join(enc, m == F.col("e_pid"), "left").join(txn, m == F.col("t_pid"), "left")
        .join(clm, m == F.col("c_pid"), "left")
    )
    out = out.select(
        *group_cols,
        F.coalesce(F.col("n_enc"), F.lit(0)).cast("long").alias("num_encounters"),
        round_money(F.col("billed") * weight).alias("TotalBilledAmount"),
        round_money(F.col("paid") * weight).alias("TotalPaidAmount"),
        F.coalesce(F.col("n_claims"), F.lit(0)).cast("long").alias("totalClaims"),
        F.coalesce(F.col("n_approved"), F.lit(0)).cast("long").alias("ApprovedClaims"),
    )
    return out.withColumn("Claims_Success_Rate", pct_count("ApprovedClaims", "totalClaims"))


# department_performance_summary ----------------------------------------------------------------

def department_partials(encounters: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per (hospital, department id) additive partial aggregates of current activity.

    Distinct counts are per hospital and department, so partials of
    different members of one report group never share an encounter or
    patient and simply add up.
    """
    enc = current_rows(encounters).groupBy(F.col(HS).alias("p_hs"), F.col("DepartmentID").alias("p_dept")).agg(
        F.count_distinct("srcEncounterID").alias("n_enc")
    )
    txn = current_rows(transactions).groupBy(F.col(HS).alias("p_hs"), F.col("DeptID").alias("p_dept")).agg(
        sum_money("Amount").alias("billed"), sum_money("PaidAmount").alias("paid"),
        F.count("PaidAmount").alias("n_paid"), F.count_distinct("PatientID").alias("n_patients"),
    )
    return enc.join(txn, ["p_hs", "p_dept"], "full")


def department_report(departments: DataFrame, partials: DataFrame) -> DataFrame:
    """Department report rows from per-(hospital, department) partials."""
    members = _valid(departments).select("srcDeptID", "Name", HS).distinct()
    joined = members.join(
        partials, (members[HS] == partials["p_hs"]) & (members["srcDeptID"] == partials["p_dept"]), "left"
    )
    agg = joined.groupBy("srcDeptID", "Name").agg(
        F.sum("n_enc").alias("n_enc"), F.sum("billed").alias("billed"), F.sum("paid").alias("paid"),
        F.sum("n_paid").alias("n_paid"), F.sum("n_patients").alias("n_patients"),
    )
    return agg.select(
        "srcDeptID", "Name", F.coalesce(F.col("n_enc"), F.lit(0)).cast("long").alias("num_encounters"),
        round_money("billed").alias("TotalBilledAmount"), round_money("paid").alias("RevenueGenerated"),
        mean_money("paid", "n_paid").alias("AverageRevenuePerTransaction"),
        F.coalesce(F.col("n_patients"), F.lit(0)).cast("long").alias("PatientVolume"),
    )


def department_performance_summary(departments: DataFrame, encounters: DataFrame,
                                   transactions: DataFrame) -> DataFrame:
    return department_report(departments, department_partials(encounters, transactions))


def department_performance_reference(departments: DataFrame, encounters: DataFrame,
                                     transactions: DataFrame) -> DataFrame:
    groups = departments.select("srcDeptID", "Name").distinct()
    enc = encounters.groupBy(F.col("DepartmentID").alias("e_dept")).agg(
        F.count_distinct("srcEncounterID").alias("n_enc"))
    txn = transactions.groupBy(F.col("DeptID").alias("t_dept")).agg(
        sum_money("Amount").alias("billed"), sum_money("PaidAmount").alias("paid"),
        F.count("PaidAmount").alias("n_paid"), F.count_distinct("PatientID").alias("n_patients"),
    )
    out = groups.join(enc, F.col("srcDeptID") == F.col("e_dept"), "left").join(
        txn, F.col("srcDeptID") == F.col("t_dept"), "left")
    return out.select(
        "srcDeptID", "Name", F.coalesce(F.col("n_enc"), F.lit(0)).cast("long").alias("num_encounters"),
        round_money("billed").alias("TotalBilledAmount"), round_money("paid").alias("RevenueGenerated"),
        mean_money("paid", "n_paid").alias("AverageRevenuePerTransaction"),
        F.coalesce(F.col("n_patients"), F.lit(0)).cast("long").alias("PatientVolume"),
    )


# financial_metrics -----------------------------------------------------------------------------

FINANCIAL_COLUMNS = (
    "TotalTransactions", "TotalAmountBilled", "TotalAmountReceived", "TotalClaims", "Approved_Claims",
    "Outstanding_Balance", "Claims_Ratio",
)


def _financial_row(agg: DataFrame) -> DataFrame:
    billed, received = F.round(F.col("billed"), 2), F.round(F.col("received"), 2)
    out = agg.select(
        F.col("n_txn").cast("long").alias("TotalTransactions"), round_money("billed").alias("TotalAmountBilled"),
        round_money("received").alias("TotalAmountReceived"),
        F.coalesce(F.col("n_claims"), F.lit(0)).cast("long").alias("TotalClaims"),
        F.coalesce(F.col("n_approved"), F.lit(0)).cast("long").alias("Approved_Claims"),
        round_money(billed - received).alias("Outstanding_Balance"),
    )
    return out.withColumn("Claims_Ratio", pct_count("Approved_Claims", "TotalClaims")).select(*FINANCIAL_COLUMNS)


def financial_metrics(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """One row of totals; claims count only when their transaction is current."""
    t = current_rows(transactions)
    txn_ids = t.select(F.col(HS).alias("k_hs"), F.col("srcTransactionID").alias("k_id")).distinct()
    c = current_rows(claims).join(
        txn_ids, (F.col(HS) == F.col("k_hs")) & (F.col("TransactionID") == F.col("k_id")), "left_semi"
    )
    per_claim = _claims_by_claim(c, [], is_status("ClaimStatus", "approved"))
    rows = t.select(
        F.struct(HS, "srcTransactionID").alias("tid"), money("Amount").alias("amount"),
        money("PaidAmount").alias("paid"), F.lit(None).cast("int").alias("approved"), F.lit(0).alias("is_claim"),
    )
    rows = rows.unionByName(per_claim.select(
        F.lit(None).cast(rows.schema["tid"].dataType).alias("tid"), F.lit(None).cast(MONEY).alias("amount"),
        F.lit(None).cast(MONEY).alias("paid"), F.col("approved"), F.lit(1).alias("is_claim"),
    ))
    agg = rows.agg(
        F.count_distinct("tid").alias("n_txn"), F.sum("amount").alias("billed"), F.sum("paid").alias("received"),
        F.sum("is_claim").alias("n_claims"), F.sum("approved").alias("n_approved"),
    )
    return _financial_row(agg)


def financial_metrics_reference(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Totals where a transaction counts once per matching claim row (the legacy fan-out)."""
    per_txn = claims.where(F.col("TransactionID").isNotNull()).groupBy(F.col("TransactionID").alias("c_txn")).agg(
        F.count(F.lit(1)).alias("c_rows")
    )
    t = transactions.join(per_txn, F.col("srcTransactionID") == F.col("c_txn"), "left")
    weight = F.greatest(F.coalesce(F.col("c_rows"), F.lit(1)), F.lit(1))
    txn_ids = transactions.where(F.col("srcTransactionID").isNotNull()).select(
        F.col("srcTransactionID").alias("k_id")).distinct()
    matched = claims.join(txn_ids, F.col("TransactionID") == F.col("k_id"), "left_semi").where(
        F.col("srcClaimID").isNotNull())
    per_claim = matched.groupBy("srcClaimID").agg(
        F.max((F.col("ClaimStatus") == F.lit("Approved")).cast("int")).alias("approved"))
    rows = t.select(
        F.col("srcTransactionID").alias("tid"), (money("Amount") * weight).alias("amount"),
        (money("PaidAmount") * weight).alias("paid"), F.lit(None).cast("int").alias("approved"),
        F.lit(0).alias("is_claim"),
    )
    rows = rows.unionByName(per_claim.select(
        F.lit(None).cast("string").alias("tid"), F.lit(None).cast(rows.schema["amount"].dataType).alias("amount"),
        F.lit(None).cast(rows.schema["paid"].dataType).alias("paid"), F.coalesce(F.col("approved"), F.lit(0)).alias("approved"),
        F.lit(1).alias("is_claim"),
    ))
    agg = rows.agg(
        F.count_distinct("tid").alias("n_txn"), F.sum("amount").alias("billed"), F.sum("paid").alias("received"),
        F.sum("is_claim").alias("n_claims"), F.sum("approved").alias("n_approved"),
    )
    return _financial_row(agg)


# payor_claims_summary --------------------------------------------------------------------------

PAYOR_COLUMNS = ("PayorID", "TotalClaims", "ApprovedClaims", "DeniedClaims", "PendingClaims", "TotalPayout",
                 "Claim_Ratio")


def payor_claims_summary(claims: DataFrame) -> DataFrame:
    """Per payor over current claims: distinct claims by status (case ignored), payout and approval ratio."""
    per_claim = current_rows(claims).groupBy("PayorID", HS, "srcClaimID").agg(
        *[F.max(is_status("ClaimStatus", s).cast("int")).alias(s) for s in ("approved", "denied", "pending")],
        F.sum(money_text("PaidAmount")).alias("payout"),
    )
    agg = per_claim.groupBy("PayorID").agg(
        F.count(F.lit(1)).alias("TotalClaims"), F.sum("approved").alias("ApprovedClaims"),
        F.sum("denied").alias("DeniedClaims"), F.sum("pending").alias("PendingClaims"),
        round_money(F.sum("payout")).alias("TotalPayout"),
    )
    return agg.withColumn("Claim_Ratio", pct_count("ApprovedClaims", "TotalClaims")).select(*PAYOR_COLUMNS)


def payor_claims_summary_reference(claims: DataFrame) -> DataFrame:
    """Per payor (NULL included) over every claim row; statuses must match exactly."""
    per_claim = claims.groupBy("PayorID", "srcClaimID").agg(
        *[F.max((F.col("ClaimStatus") == F.lit(s)).cast("int")).alias(s) for s in ("Approved", "Denied", "Pending")],
        F.sum(money_text("PaidAmount")).alias("payout"),
    )
    has_id = F.col("srcClaimID").isNotNull()
    agg = per_claim.groupBy("PayorID").agg(
        F.count("srcClaimID").alias("TotalClaims"),
        *[F.coalesce(F.sum(F.when(has_id, F.col(s))), F.lit(0)).cast("long").alias(f"{s}Claims")
          for s in ("Approved", "Denied", "Pending")],
        round_money(F.sum("payout")).alias("TotalPayout"),
    )
    return agg.withColumn("Claim_Ratio", pct_count("ApprovedClaims", "TotalClaims")).select(*PAYOR_COLUMNS)


# Jobs over a feed folder -------------------------------------------------------------------------

def _written(report: DataFrame, mart: str | None) -> DataFrame:
    """Overwrite the mart at that path (by default a new one) and return what was written."""
    spark = report.sparkSession
    return read_table(spark, write_table(report, mart or run_dir(spark, "mart")))


def provider_charge_summary_job(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    s = Silver(spark, root)
    return _written(provider_charge_summary(s.providers, s.departments, s.transactions), mart)


def provider_charge_summary_reference_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return provider_charge_summary_reference(s.providers, s.departments, s.transactions)


def patient_history_job(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    s = Silver(spark, root)
    return _written(patient_history(s.patients, s.encounters, s.transactions, s.claims), mart)


def patient_history_reference_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return patient_history_reference(s.patients, s.encounters, s.transactions, s.claims)


def provider_performance_summary_job(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    s = Silver(spark, root)
    return _written(provider_performance_summary(s.providers, s.encounters, s.transactions, s.claims), mart)


def provider_performance_reference_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return provider_performance_reference(s.providers, s.encounters, s.transactions, s.claims)


def department_performance_summary_job(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    s = Silver(spark, root)
    return _written(department_performance_summary(s.departments, s.encounters, s.transactions), mart)


def department_performance_reference_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return department_performance_reference(s.departments, s.encounters, s.transactions)


def financial_metrics_job(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    s = Silver(spark, root)
    return _written(financial_metrics(s.transactions, s.claims), mart)


def financial_metrics_reference_job(spark: SparkSession, root: str) -> DataFrame:
    s = Silver(spark, root)
    return financial_metrics_reference(s.transactions, s.claims)


def payor_claims_summary_job(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    return _written(payor_claims_summary(Silver(spark, root).claims), mart)


def payor_claims_summary_reference_job(spark: SparkSession, root: str) -> DataFrame:
    return payor_claims_summary_reference(Silver(spark, root).claims)


# Reference SQL (DuckDB, feed tables as views) for marts over the claims load and transaction history.
_MONEY_SQL = "DECIMAL(30, 8)"

PAYOR_CLAIMS_SUMMARY_SQL = f"""
WITH claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
cur AS (SELECT * FROM claims WHERE is_current AND NOT is_quarantined),
per_claim AS (
  SELECT PayorID, hospital_source, srcClaimID,
         max(CASE WHEN lower(ClaimStatus) = 'approved' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN lower(ClaimStatus) = 'denied' THEN 1 ELSE 0 END) AS d,
         max(CASE WHEN lower(ClaimStatus) = 'pending' THEN 1 ELSE 0 END) AS p,
         sum(TRY_CAST(PaidAmount AS {_MONEY_SQL})) AS payout
  FROM cur GROUP BY ALL),
agg AS (
  SELECT PayorID, count(*) AS n, sum(a) AS a, sum(d) AS d, sum(p) AS p, sum(payout) AS payout
  FROM per_claim GROUP BY PayorID)
SELECT PayorID, n AS TotalClaims, CAST(a AS BIGINT) AS ApprovedClaims, CAST(d AS BIGINT) AS DeniedClaims,
       CAST(p AS BIGINT) AS PendingClaims, CAST(round(payout, 2) AS DOUBLE) AS TotalPayout,
       CASE WHEN n > 0 THEN ((20000 * a + n) // (2 * n)) / 100.0 END AS Claim_Ratio
FROM agg
"""

PAYOR_CLAIMS_SUMMARY_REFERENCE_SQL = f"""
WITH claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
per_claim AS (
  SELECT PayorID, srcClaimID,
         max(CASE WHEN ClaimStatus = 'Approved' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN ClaimStatus = 'Denied' THEN 1 ELSE 0 END) AS d,
         max(CASE WHEN ClaimStatus = 'Pending' THEN 1 ELSE 0 END) AS p,
         sum(TRY_CAST(PaidAmount AS {_MONEY_SQL})) AS payout
  FROM claims GROUP BY ALL),
agg AS (
  SELECT PayorID, count(srcClaimID) AS n,
         coalesce(sum(a) FILTER (WHERE srcClaimID IS NOT NULL), 0) AS a,
         coalesce(sum(d) FILTER (WHERE srcClaimID IS NOT NULL), 0) AS d,
         coalesce(sum(p) FILTER (WHERE srcClaimID IS NOT NULL), 0) AS p, sum(payout) AS payout
  FROM per_claim GROUP BY PayorID)
SELECT PayorID, n AS TotalClaims, CAST(a AS BIGINT) AS ApprovedClaims, CAST(d AS BIGINT) AS DeniedClaims,
       CAST(p AS BIGINT) AS PendingClaims, CAST(round(payout, 2) AS DOUBLE) AS TotalPayout,
       CASE WHEN n > 0 THEN ((20000 * a + n) // (2 * n)) / 100.0 END AS Claim_Ratio
FROM agg
"""

FINANCIAL_METRICS_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
t AS (SELECT * FROM txn WHERE is_current AND NOT is_quarantined),
c AS (
  SELECT * FROM claims cl WHERE is_current AND NOT is_quarantined
  AND EXISTS (SELECT 1 FROM t WHERE t.hospital_source = cl.hospital_source AND t.srcTransactionID = cl.TransactionID)),
ct AS (
  SELECT count(DISTINCT (hospital_source, srcTransactionID)) AS n,
         sum(CAST(Amount AS {_MONEY_SQL})) AS billed, sum(CAST(PaidAmount AS {_MONEY_SQL})) AS received FROM t),
cc AS (
  SELECT count(*) AS n, coalesce(sum(a), 0) AS a FROM (
    SELECT hospital_source, srcClaimID, max(CASE WHEN lower(ClaimStatus) = 'approved' THEN 1 ELSE 0 END) AS a
    FROM c GROUP BY ALL) x)
SELECT ct.n AS TotalTransactions, CAST(round(billed, 2) AS DOUBLE) AS TotalAmountBilled,
       CAST(round(received, 2) AS DOUBLE) AS TotalAmountReceived, cc.n AS TotalClaims,
       CAST(cc.a AS BIGINT) AS Approved_Claims,
       CAST(round(round(billed, 2) - round(received, 2), 2) AS DOUBLE) AS Outstanding_Balance,
       CASE WHEN cc.n > 0 THEN ((20000 * cc.a + cc.n) // (2 * cc.n)) / 100.0 END AS Claims_Ratio
FROM ct, cc
"""

DEPARTMENT_PERFORMANCE_SUMMARY_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
dept AS ({S.SILVER_DEPARTMENTS_SQL}),
members AS (SELECT DISTINCT srcDeptID, Name, hospital_source FROM dept WHERE NOT is_quarantined),
e AS (
  SELECT hospital_source, DepartmentID, count(DISTINCT srcEncounterID) AS n_enc
  FROM enc WHERE is_current AND NOT is_quarantined GROUP BY ALL),
t AS (
  SELECT hospital_source, DeptID, sum(CAST(Amount AS {_MONEY_SQL})) AS billed,
         sum(CAST(PaidAmount AS {_MONEY_SQL})) AS paid, count(PaidAmount) AS n_paid,
         count(DISTINCT PatientID) AS n_patients
  FROM txn WHERE is_current AND NOT is_quarantined GROUP BY ALL),
agg AS (
  SELECT m.srcDeptID, m.Name, sum(e.n_enc) AS n_enc, sum(t.billed) AS billed, sum(t.paid) AS paid,
         sum(t.n_paid) AS n_paid, sum(t.n_patients) AS n_patients
  FROM members m
  LEFT JOIN e ON e.hospital_source = m.hospital_source AND e.DepartmentID = m.srcDeptID
  LEFT JOIN t ON t.hospital_source = m.hospital_source AND t.DeptID = m.srcDeptID
  GROUP BY m.srcDeptID, m.Name)
SELECT srcDeptID, Name, CAST(coalesce(n_enc, 0) AS BIGINT) AS num_encounters,
       CAST(round(billed, 2) AS DOUBLE) AS TotalBilledAmount, CAST(round(paid, 2) AS DOUBLE) AS RevenueGenerated,
       CASE WHEN n_paid > 0 THEN CAST(round(paid / n_paid, 2) AS DOUBLE) END AS AverageRevenuePerTransaction,
       CAST(coalesce(n_patients, 0) AS BIGINT) AS PatientVolume
FROM agg
"""

PROVIDER_CHARGE_SUMMARY_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
prov AS ({S.SILVER_PROVIDERS_SQL}),
dept AS ({S.SILVER_DEPARTMENTS_SQL}),
p AS (
  SELECT hospital_source, DeptID, string_split(src_ProviderID, '-')[2] AS wProviderID,
         FirstName || ', ' || LastName AS providerFullname
  FROM prov WHERE NOT is_quarantined),
members AS (
  SELECT DISTINCT p.wProviderID, p.providerFullname, d.Name AS departmentName, p.hospital_source
  FROM p JOIN dept d ON NOT d.is_quarantined AND d.hospital_source = p.hospital_source AND d.srcDeptID = p.DeptID
  WHERE p.wProviderID IS NOT NULL),
t AS (
  SELECT hospital_source, ProviderID, sum(CAST(Amount AS {_MONEY_SQL})) AS charged
  FROM txn WHERE is_current AND NOT is_quarantined GROUP BY ALL)
SELECT m.wProviderID, m.providerFullname, m.departmentName, CAST(round(sum(t.charged), 2) AS DOUBLE)
       AS Total_amount_charged
FROM members m JOIN t ON t.hospital_source = m.hospital_source AND t.ProviderID = m.wProviderID
GROUP BY ALL
"""

FINANCIAL_METRICS_REFERENCE_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
pairs AS (SELECT t.srcTransactionID, t.Amount, t.PaidAmount, c.srcClaimID, c.ClaimStatus
          FROM txn t LEFT JOIN claims c ON c.TransactionID = t.srcTransactionID),
s AS (
  SELECT count(DISTINCT srcTransactionID) AS n_txn, sum(CAST(Amount AS {_MONEY_SQL})) AS billed,
         sum(CAST(PaidAmount AS {_MONEY_SQL})) AS received, count(DISTINCT srcClaimID) AS n_claims,
         count(DISTINCT srcClaimID) FILTER (WHERE ClaimStatus = 'Approved') AS n_approved
  FROM pairs)
SELECT n_txn AS TotalTransactions, CAST(round(billed, 2) AS DOUBLE) AS TotalAmountBilled,
       CAST(round(received, 2) AS DOUBLE) AS TotalAmountReceived, n_claims AS TotalClaims,
       n_approved AS Approved_Claims, CAST(round(round(billed, 2) - round(received, 2), 2) AS DOUBLE)
         AS Outstanding_Balance,
       CASE WHEN n_claims > 0 THEN ((20000 * n_approved + n_claims) // (2 * n_claims)) / 100.0 END AS Claims_Ratio
FROM s
"""

DEPARTMENT_PERFORMANCE_REFERENCE_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
dept AS ({S.SILVER_DEPARTMENTS_SQL}),
g AS (SELECT DISTINCT srcDeptID, Name FROM dept),
e AS (SELECT DepartmentID, count(DISTINCT srcEncounterID) AS n_enc FROM enc GROUP BY ALL),
t AS (
  SELECT DeptID, sum(CAST(Amount AS {_MONEY_SQL})) AS billed, sum(CAST(PaidAmount AS {_MONEY_SQL})) AS paid,
         count(PaidAmount) AS n_paid, count(DISTINCT PatientID) AS n_patients
  FROM txn GROUP BY ALL)
SELECT g.srcDeptID, g.Name, CAST(coalesce(e.n_enc, 0) AS BIGINT) AS num_encounters,
       CAST(round(t.billed, 2) AS DOUBLE) AS TotalBilledAmount, CAST(round(t.paid, 2) AS DOUBLE) AS RevenueGenerated,
       CASE WHEN t.n_paid > 0 THEN CAST(round(t.paid / t.n_paid, 2) AS DOUBLE) END AS AverageRevenuePerTransaction,
       CAST(coalesce(t.n_patients, 0) AS BIGINT) AS PatientVolume
FROM g LEFT JOIN e ON e.DepartmentID = g.srcDeptID LEFT JOIN t ON t.DeptID = g.srcDeptID
"""

PROVIDER_CHARGE_SUMMARY_REFERENCE_SQL = f"""
WITH txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
prov AS ({S.SILVER_PROVIDERS_SQL}),
dept AS ({S.SILVER_DEPARTMENTS_SQL}),
g AS (
  SELECT DISTINCT string_split(p.src_ProviderID, '-')[2] AS wProviderID,
         p.FirstName || ', ' || p.LastName AS providerFullname, d.Name AS departmentName
  FROM prov p JOIN dept d ON d.srcDeptID = p.DeptID AND d.Name IS NOT NULL
  WHERE NOT p.is_quarantined),
t AS (SELECT ProviderID, sum(CAST(Amount AS {_MONEY_SQL})) AS charged FROM txn WHERE NOT is_quarantined GROUP BY ALL)
SELECT g.wProviderID, g.providerFullname, g.departmentName, CAST(round(t.charged, 2) AS DOUBLE) AS Total_amount_charged
FROM g JOIN t ON t.ProviderID = g.wProviderID
"""

PROVIDER_PERFORMANCE_SUMMARY_SQL = f"""
WITH enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
prov AS ({S.SILVER_PROVIDERS_SQL}),
p AS (
  SELECT string_split(src_ProviderID, '-')[2] AS wProviderID, FirstName || ', ' || LastName AS ProviderFullName,
         DeptID, Specialization, hospital_source
  FROM prov WHERE NOT is_quarantined),
groups AS (SELECT DISTINCT wProviderID, ProviderFullName, DeptID, Specialization FROM p),
members AS (SELECT DISTINCT * FROM p),
e AS (SELECT DISTINCT hospital_source, ProviderID, srcEncounterID FROM enc WHERE is_current AND NOT is_quarantined),
t AS (SELECT * FROM txn WHERE is_current AND NOT is_quarantined),
c AS (
  SELECT hospital_source, ProviderID, srcClaimID, max(CASE WHEN lower(ClaimStatus) = 'approved' THEN 1 ELSE 0 END) AS a
  FROM claims WHERE is_current AND NOT is_quarantined AND hospital_source IS NOT NULL GROUP BY ALL),
ea AS (
  SELECT m.wProviderID, m.ProviderFullName, m.DeptID, m.Specialization, count(e.srcEncounterID) AS n
  FROM members m JOIN e ON e.hospital_source = m.hospital_source AND e.ProviderID = m.wProviderID GROUP BY ALL),
ta AS (
  SELECT m.wProviderID, m.ProviderFullName, m.DeptID, m.Specialization,
         sum(CAST(t.Amount AS {_MONEY_SQL})) AS billed, sum(CAST(t.PaidAmount AS {_MONEY_SQL})) AS paid
  FROM members m JOIN t ON t.hospital_source = m.hospital_source AND t.ProviderID = m.wProviderID GROUP BY ALL),
ca AS (
  SELECT m.wProviderID, m.ProviderFullName, m.DeptID, m.Specialization, count(*) AS n, sum(c.a) AS a
  FROM members m JOIN c ON c.hospital_source = m.hospital_source AND c.ProviderID = m.wProviderID GROUP BY ALL)
SELECT g.wProviderID, g.ProviderFullName, g.DeptID, g.Specialization,
       CAST(coalesce(ea.n, 0) AS BIGINT) AS num_encounters, CAST(round(ta.billed, 2) AS DOUBLE) AS TotalBilledAmount,
       CAST(round(ta.paid, 2) AS DOUBLE) AS TotalPaidAmount, CAST(coalesce(ca.n, 0) AS BIGINT) AS totalClaims,
       CAST(coalesce(ca.a, 0) AS BIGINT) AS ApprovedClaims,
       CASE WHEN coalesce(ca.n, 0) > 0 THEN ((20000 * ca.a + ca.n) // (2 * ca.n)) / 100.0 END AS Claims_Success_Rate
FROM groups g
LEFT JOIN ea ON ea.wProviderID IS NOT DISTINCT FROM g.wProviderID AND ea.ProviderFullName IS NOT DISTINCT FROM
  g.ProviderFullName AND ea.DeptID IS NOT DISTINCT FROM g.DeptID AND ea.Specialization IS NOT DISTINCT FROM g.Specialization
LEFT JOIN ta ON ta.wProviderID IS NOT DISTINCT FROM g.wProviderID AND ta.ProviderFullName IS NOT DISTINCT FROM
  g.ProviderFullName AND ta.DeptID IS NOT DISTINCT FROM g.DeptID AND ta.Specialization IS NOT DISTINCT FROM g.Specialization
LEFT JOIN ca ON ca.wProviderID IS NOT DISTINCT FROM g.wProviderID AND ca.ProviderFullName IS NOT DISTINCT FROM
  g.ProviderFullName AND ca.DeptID IS NOT DISTINCT FROM g.DeptID AND ca.Specialization IS NOT DISTINCT FROM g.Specialization
"""

PATIENT_HISTORY_SQL = f"""
WITH pat AS ({S.SILVER_PATIENTS_HISTORY_SQL}),
enc AS ({S.SILVER_ENCOUNTERS_HISTORY_SQL}),
txn AS ({S.SILVER_TRANSACTIONS_HISTORY_SQL}),
claims AS ({S.SILVER_CLAIMS_LOAD_SQL}),
p AS (SELECT * FROM pat WHERE is_current AND NOT is_quarantined),
e AS (SELECT * FROM enc WHERE is_current AND NOT is_quarantined),
t AS (SELECT * FROM txn WHERE is_current AND NOT is_quarantined),
c AS (SELECT * FROM claims WHERE is_current AND NOT is_quarantined)
SELECT p.PatientKey, p.FirstName || ', ' || p.LastName AS Patient_Fullname,
       CAST(make_timestamp(p.DOB * 1000) AS DATE) AS DOB, p.Gender, p.Address, e.srcEncounterID,
       CAST(make_timestamp(e.InsertedDate * 1000) AS DATE) AS InsertedDate,
       CAST(make_timestamp(e.EncounterDate * 1000) AS DATE) AS EncounterDate, e.EncounterType, e.ProviderID,
       t.srcTransactionID, t.Amount AS AmountBilled, CAST(make_timestamp(t.PaidDate * 1000) AS DATE) AS PaidDate,
       t.PaidAmount, c.srcClaimID,
       CASE WHEN regexp_full_match(c.ClaimDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(TRY_STRPTIME(c.ClaimDate, '%Y-%m-%d') AS DATE) END AS ClaimDate,
       c.ClaimStatus, CAST(TRY_CAST(c.ClaimAmount AS {_MONEY_SQL}) AS DOUBLE) AS ClaimAmount,
       CAST(TRY_CAST(c.PaidAmount AS {_MONEY_SQL}) AS DOUBLE) AS ClaimPaidAmount
FROM p
LEFT JOIN e ON e.hospital_source = p.hospital_source AND e.PatientID = p.srcPatientID
LEFT JOIN t ON t.hospital_source = e.hospital_source AND t.EncounterID = e.srcEncounterID
LEFT JOIN c ON c.hospital_source = t.hospital_source AND c.TransactionID = t.srcTransactionID
"""
