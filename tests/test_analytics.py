"""Reports against brute-force versions in pandas, on feed data and on small made-up rows."""

import math

import pandas as pd
from pyspark.sql import functions as F

from medledger.operators import conform as C
from medledger.plans import analytics as A
from medledger.plans.silver import Silver
from tests.test_gold import claim, enc, hist, txn

DAY = 86_400_000


def _current(df):
    return df.where("is_current and not is_quarantined").toPandas()


def test_care_episodes_match_pandas(spark, sf001):
    enc_hist = Silver(spark, sf001).encounters
    got = {(r.hospital_source, r.PatientID, r.episode_no): (r.encounters, str(r.start_date), str(r.end_date))
           for r in A.care_episodes(enc_hist).collect()}
    e = _current(enc_hist).dropna(subset=["PatientID", "EncounterDate"])
    want = {}
    for (hs, pid), g in e.sort_values(["EncounterDate", "srcEncounterID"]).groupby(["hospital_source", "PatientID"]):
        no, prev, first, n, last = 0, None, None, 0, None
        for d in g["EncounterDate"]:
            if prev is None or d - prev > 14 * DAY:
                if no:
                    want[(hs, pid, no)] = (n, first, last)
                no, first, n = no + 1, str(pd.to_datetime(d, unit="ms").date()), 0
            n, prev, last = n + 1, d, str(pd.to_datetime(d, unit="ms").date())
        want[(hs, pid, no)] = (n, first, last)
    assert got == want


def test_readmissions_match_pandas(spark, sf001):
    enc_hist = Silver(spark, sf001).encounters
    got = sorted(tuple(r) for r in A.readmissions_30d(enc_hist).collect())
    e = _current(enc_hist).dropna(subset=["PatientID", "EncounterDate"])
    e = e[e["EncounterType"].str.strip().str.lower() == "inpatient"]
    want = []
    for (hs, pid), g in e.sort_values(["EncounterDate", "srcEncounterID"]).groupby(["hospital_source", "PatientID"]):
        rows = list(zip(g["srcEncounterID"], g["EncounterDate"]))
        for (a, da), (b, db) in zip(rows, rows[1:]):
            if db - da <= 30 * DAY:
                want.append((hs, pid, a, b, (db - da) // DAY))
    assert got == sorted(want)


def test_charge_outliers_on_made_up_rows(spark):
    amounts = [100.0] * 10 + [110.0] * 9 + [90.0] * 5 + [1000.0]
    t = hist(spark, C.TRANSACTIONS, [dict(txn(i, a), ProcedureCode=99) for i, a in enumerate(amounts)])
    out = A.charge_outliers_by_procedure(t).collect()
    # lower median 100, deviations: 0 x10, 10 x14, 900 -> lower median of deviations 10
    assert [(r.srcTransactionID, r.median_amount, r.score) for r in out] == [("T24", 100.0, 90.0)]


def test_charge_outliers_skip_small_codes(spark):
    t = hist(spark, C.TRANSACTIONS, [dict(txn(i, 1.0 if i else 500.0), ProcedureCode=7) for i in range(19)])
    assert A.charge_outliers_by_procedure(t).count() == 0


def test_days_to_payment_nearest_rank(spark):
    days = [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]
    rows = [dict(txn(i, 10.0, 5.0), PayorID="P", ServiceDate=0, PaidDate=d * DAY) for i, d in enumerate(days)]
    r = A.days_to_payment_by_payor(hist(spark, C.TRANSACTIONS, rows)).first()
    assert (r.paid, r.mean_days, r.median_days, r.p90_days) == (10, 14.5, 5, 9)


def test_quantiles_are_group_values_near_their_ranks(spark, sf001):
    claims = Silver(spark, sf001).claims
    got = {r.PayorID: r for r in A.approx_claim_amount_quantiles(claims).collect()}
    c = _current(claims)
    c["amt"] = pd.to_numeric(c["ClaimAmount"], errors="coerce")
    c = c.dropna(subset=["PayorID", "amt"])
    for payor, g in c.groupby("PayorID"):
        vals = sorted(g["amt"])
        n = len(vals)
        r = got[payor]
        assert r.claims == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            want = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            assert lo - tol <= want <= hi + tol


def test_distinct_patient_estimates_within_five_percent(spark, sf001):
    t = Silver(spark, sf001).transactions
    got = {(r.hospital_source, r.DeptID): r.patients for r in A.approx_distinct_patients_by_department(t).collect()}
    c = _current(t).dropna(subset=["DeptID", "PatientID"])
    exact = c.groupby(["hospital_source", "DeptID"])["PatientID"].nunique().to_dict()
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v and got[k] >= 1 for k, v in exact.items())


def test_provider_rank_ties_share_a_rank(spark):
    rows = [txn(1, 50.0, pid="A"), txn(2, 50.0, pid="B"), txn(3, 20.0, pid="C"), txn(4, 0.0, pid="Z", dept="D0")]
    out = {r.ProviderID: (r.rank, r.share) for r in A.provider_rank_in_department(
        hist(spark, C.TRANSACTIONS, rows)).collect()}
    assert out == {"A": (1, 41.67), "B": (1, 41.67), "C": (3, 16.67), "Z": (1, None)}


def test_denial_rate_counts_distinct_claims(spark):
    rows = [dict(claim(1, " denied "), ClaimDate="2024-02-03"), dict(claim(2, "Approved"), ClaimDate="2024-02-28"),
            dict(claim(3, "Pending"), ClaimDate="2024-02-10"), dict(claim(4, "Denied"), ClaimDate="02/10/2024")]
    r = A.denial_rate_by_payor_month(hist(spark, C.CLAIMS, rows)).collect()
    assert [(x.PayorID, str(x.month), x.decided, x.denied, x.denial_rate) for x in r] == [
        ("PAY1", "2024-02-01", 2, 1, 50.0)]


def test_episodes_split_on_gaps_over_14_days(spark):
    rows = [dict(enc(1), EncounterDate=0), dict(enc(2), EncounterDate=14 * DAY),
            dict(enc(3), EncounterDate=28 * DAY + 1), dict(enc(4, patient=None), EncounterDate=0)]
    out = sorted((r.episode_no, r.encounters) for r in A.care_episodes(hist(spark, C.ENCOUNTERS, rows)).collect())
    assert out == [(1, 2), (2, 1)]


def test_claim_text_parse_errors_rules(spark):
    from medledger.operators.conform import CLAIM_COLUMNS
    base = {c: None for c in CLAIM_COLUMNS}
    rows = [dict(base, ClaimAmount="10.5", ServiceDate="2024-02-30"), dict(base, ClaimAmount="10.505",
            ServiceDate="2024-02-29"), dict(base, ClaimAmount="-3", ServiceDate="2024-2-01"),
            dict(base, ClaimAmount=" 1", ServiceDate="")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CLAIM_COLUMNS)).withColumn(
        "hospital_source", F.lit(None).cast("string"))
    out = {r.column_name: (r.non_null, r.invalid) for r in A.claim_text_parse_errors(df).collect()}
    assert out["ClaimAmount"] == (4, 2) and out["ServiceDate"] == (4, 3) and out["Copay"] == (0, 0)
