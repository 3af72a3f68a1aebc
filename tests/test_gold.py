"""Gold marts on small made-up silver tables, in both the current-row and the parity semantics."""

from datetime import datetime

import pytest

from medledger.operators import conform as C
from medledger.plans import gold as G
from medledger.plans.silver import DEPARTMENT_COLUMNS, PROVIDER_COLUMNS

T0 = datetime(2024, 1, 1, 5)


def hist(spark, spec, rows):
    cols = list(spec.columns)
    full = [{**{c: None for c in cols}, **r} for r in rows]
    data = [tuple(r[c] for c in cols) + (T0, None, True) for r in full]
    types = {"DOB": "long", "srcModifiedDate": "long", "InsertedDate": "long", "ProcedureCode": "long",
             "EncounterDate": "long", "srcInsertDate": "long", "PaidDate": "long", "ServiceDate": "long",
             "VisitDate": "long", "Amount": "double", "PaidAmount": "double", "is_quarantined": "boolean"}
    if spec is C.CLAIMS:
        types = {"is_quarantined": "boolean"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    schema += ", inserted_date timestamp, modified_date timestamp, is_current boolean"
    return spark.createDataFrame(data, schema)


def providers(spark, rows):
    schema = ("NPI long, Specialization string, DeptID string, LastName string, FirstName string, "
              "src_ProviderID string, hospital_source string, ProviderID string, is_quarantined boolean")
    assert tuple(schema.split(", ")[i].split()[0] for i in range(9)) == PROVIDER_COLUMNS
    return spark.createDataFrame(rows, schema)


def departments(spark, rows):
    schema = "srcDeptID string, Name string, hospital_source string, DeptID string, is_quarantined boolean"
    assert tuple(c.split()[0] for c in schema.split(", ")) == DEPARTMENT_COLUMNS
    return spark.createDataFrame(rows, schema)


def enc(i, pid="PROV7", hs="hos_a", dept="D1", patient="PAT1"):
    return dict(EncounterKey=f"E{i}-{hs}", srcEncounterID=f"E{i}", ProviderID=pid, DepartmentID=dept,
                PatientID=patient, EncounterType="Inpatient", EncounterDate=0, hospital_source=hs,
                is_quarantined=False)


def txn(i, amount, paid=None, pid="PROV7", hs="hos_a", dept="D1", encounter="E1", patient="PAT1"):
    return dict(TransactionKey=f"T{i}-{hs}", srcTransactionID=f"T{i}", ProviderID=pid, DeptID=dept,
                EncounterID=encounter, PatientID=patient, Amount=amount, PaidAmount=paid, hospital_source=hs,
                is_quarantined=False)


def claim(i, status, txn_id="T1", pid="PROV7", hs="hos_a", paid="1.00", payor="PAY1"):
    return dict(ClaimKey=f"C{i}-{hs}", srcClaimID=f"C{i}", TransactionID=txn_id, ProviderID=pid,
                ClaimStatus=status, PaidAmount=paid, PayorID=payor, hospital_source=hs, is_quarantined=False)


@pytest.fixture
def one_provider(spark):
    prov = providers(spark, [(1, "Cardio", "D1", "Lee", "Ann", "H1-PROV7", "hos_a", "H1-PROV7-hos_a", False)])
    e = hist(spark, C.ENCOUNTERS, [enc(1), enc(2)])
    t = hist(spark, C.TRANSACTIONS, [txn(1, 100.0, 80.0), txn(2, 50.0, 10.0)])
    c = hist(spark, C.CLAIMS, [claim(1, "Approved"), claim(2, "approved"), claim(3, "Denied")])
    return prov, e, t, c


def test_provider_performance_counts_each_transaction_once(one_provider):
    row = G.provider_performance_summary(*one_provider).first()
    assert (row.num_encounters, row.TotalBilledAmount, row.TotalPaidAmount) == (2, 150.0, 90.0)
    assert (row.totalClaims, row.ApprovedClaims, row.Claims_Success_Rate) == (3, 2, 66.67)


def test_provider_performance_reference_multiplies_by_children(one_provider):
    row = G.provider_performance_reference(*one_provider).first()
    # 2 encounter rows x 3 claim rows multiply the 150 billed
    assert (row.TotalBilledAmount, row.TotalPaidAmount, row.ApprovedClaims) == (900.0, 540.0, 2)


def test_provider_without_claims_has_null_rate(spark):
    prov = providers(spark, [(1, "Cardio", "D1", "Lee", "Ann", "PROV9", "hos_a", "PROV9-hos_a", False)])
    empty_e, empty_t = hist(spark, C.ENCOUNTERS, []), hist(spark, C.TRANSACTIONS, [])
    row = G.provider_performance_summary(prov, empty_e, empty_t, hist(spark, C.CLAIMS, [])).first()
    # an id without a hyphen has no second token, so the group matches nothing
    assert row.wProviderID is None and row.totalClaims == 0 and row.Claims_Success_Rate is None


def test_financial_metrics_fan_out_only_in_reference(spark):
    t = hist(spark, C.TRANSACTIONS, [txn(1, 100.0, 40.0)])
    c = hist(spark, C.CLAIMS, [claim(1, "Approved"), claim(2, "approved"), claim(9, "Denied", txn_id="T404")])
    cur = G.financial_metrics(t, c).first()
    ref = G.financial_metrics_reference(t, c).first()
    assert (cur.TotalAmountBilled, cur.TotalClaims, cur.Approved_Claims, cur.Outstanding_Balance) == (100.0, 2, 2, 60.0)
    assert (ref.TotalAmountBilled, ref.TotalClaims, ref.Approved_Claims) == (200.0, 2, 1)


def test_financial_metrics_one_row_for_empty_input(spark):
    row = G.financial_metrics(hist(spark, C.TRANSACTIONS, []), hist(spark, C.CLAIMS, [])).collect()
    assert len(row) == 1 and row[0].TotalTransactions == 0 and row[0].TotalAmountBilled is None


def test_payor_summary_case_and_reference(spark):
    c = hist(spark, C.CLAIMS, [claim(1, "Approved", paid="10.5"), claim(2, "approved", paid="n/a"),
                               claim(3, "Pending", paid="")])
    cur = G.payor_claims_summary(c).first()
    ref = G.payor_claims_summary_reference(c).first()
    assert (cur.TotalClaims, cur.ApprovedClaims, cur.PendingClaims, cur.TotalPayout, cur.Claim_Ratio) == (
        3, 2, 1, 10.5, 66.67)
    assert (ref.ApprovedClaims, ref.Claim_Ratio) == (1, 33.33)


def test_same_ids_of_two_hospitals_do_not_meet(spark):
    p = hist(spark, C.PATIENTS, [
        dict(PatientKey="PAT1-hos_a", srcPatientID="PAT1", FirstName="A", LastName="B", hospital_source="hos_a",
             DOB=-1, is_quarantined=False),
        dict(PatientKey="PAT1-hos_b", srcPatientID="PAT1", FirstName="C", LastName="D", hospital_source="hos_b",
             DOB=0, is_quarantined=False)])
    e = hist(spark, C.ENCOUNTERS, [enc(1)])
    out = G.patient_history(p, e, hist(spark, C.TRANSACTIONS, []), hist(spark, C.CLAIMS, [])).collect()
    by_key = {r.PatientKey: r.srcEncounterID for r in out}
    assert by_key == {"PAT1-hos_a": "E1", "PAT1-hos_b": None}
    assert str([r.DOB for r in out if r.PatientKey == "PAT1-hos_a"][0]) == "1969-12-31"


def test_department_report_idle_and_matched(spark):
    d = departments(spark, [("D1", "Cardiology", "hos_a", "D1-hos_a", False),
                            ("D2", "Idle", "hos_a", "D2-hos_a", False),
                            ("D1", None, "hos_b", "D1-hos_b", True)])
    e = hist(spark, C.ENCOUNTERS, [enc(1), enc(2), enc(3, hs="hos_b")])
    t = hist(spark, C.TRANSACTIONS, [txn(1, 100.0, 80.0), txn(2, 50.0, None, patient="PAT2")])
    rows = {r.srcDeptID: r for r in G.department_performance_summary(d, e, t).collect()}
    assert (rows["D1"].num_encounters, rows["D1"].TotalBilledAmount, rows["D1"].RevenueGenerated,
            rows["D1"].AverageRevenuePerTransaction, rows["D1"].PatientVolume) == (2, 150.0, 80.0, 80.0, 2)
    assert (rows["D2"].num_encounters, rows["D2"].TotalBilledAmount, rows["D2"].PatientVolume) == (0, None, 0)


def test_provider_charge_summary_needs_department_name(spark):
    prov = providers(spark, [(1, "Cardio", "D1", "Lee", "Ann", "H1-PROV7", "hos_a", "H1-PROV7-hos_a", False),
                             (2, "Cardio", "D9", "Roe", "Bo", "H1-PROV8", "hos_a", "H1-PROV8-hos_a", False)])
    d = departments(spark, [("D1", "Cardiology", "hos_a", "D1-hos_a", False)])
    t = hist(spark, C.TRANSACTIONS, [txn(1, 100.005), txn(2, 0.0), txn(3, 5.0, pid="PROV8")])
    rows = G.provider_charge_summary(prov, d, t).collect()
    assert [(r.wProviderID, r.providerFullname, r.departmentName, r.Total_amount_charged) for r in rows] == [
        ("PROV7", "Ann, Lee", "Cardiology", 100.01)]
