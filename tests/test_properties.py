"""Property tests on random small inputs (made up for the test)."""

from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from medledger.operators import conform as C
from medledger.operators.history import advance_history
from medledger.plans import gold as G
from tests.test_gold import enc, hist, providers, txn
from tests.test_history import COLS, _naive, as_tuples, expected_of

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

patient_row = st.tuples(
    st.sampled_from(["P1", "P2", None]), st.sampled_from(["a", "b", None]), st.sampled_from(["1", None]),
    st.sampled_from([None, 1, 2, 3]), st.sampled_from([1, 2, 3, 4]),
)


@SETTINGS
@given(st.lists(patient_row, min_size=1, max_size=14))
def test_random_batches_match_run_by_run_replay(spark, rows):
    data = [dict(PatientID=p, FirstName="F", MiddleName=None, LastName="L", DOB=1, Address=a, Gender="X",
                 PhoneNumber=ph, SSN="S", ModifiedDate=m, batch_ts=datetime(2024, 1, d, 5, tzinfo=timezone.utc))
            for p, a, ph, m, d in rows]
    schema = ("PatientID string, FirstName string, MiddleName string, LastName string, DOB long, Address string, "
              "Gender string, PhoneNumber string, SSN string, ModifiedDate long, batch_ts timestamp")
    a = spark.createDataFrame(data, schema)
    b = spark.createDataFrame([], schema.replace("PatientID", "ID").replace("FirstName", "F_Name")
                              .replace("MiddleName", "M_Name").replace("LastName", "L_Name"))
    conformed = C.conform_patients(a, b)
    out = advance_history(C.PATIENTS, conformed)
    assert sorted(_naive(out.select(*COLS)), key=repr) == as_tuples(expected_of(conformed, C.PATIENTS), COLS)
    assert out.where("is_current and PatientKey is not null").groupBy("PatientKey").count().where(
        "count > 1").count() == 0


child = st.tuples(st.sampled_from(["PROV1", "PROV2", "PROV3"]), st.integers(1, 5), st.sampled_from([10.0, 2.5, None]))


@SETTINGS
@given(st.lists(child, max_size=6), st.lists(child, max_size=6), st.lists(child, max_size=6))
def test_weighted_parity_mart_equals_literal_join(spark, encs, txns, clms):
    prov = providers(spark, [(1, "S", "D1", "Lee", "Ann", "H1-PROV1", "hos_a", "x", False),
                             (2, "S", "D1", "Roe", "Bo", "H2-PROV2", "hos_b", "y", True),
                             (3, "S", "D2", "Poe", "Cy", "PROV3", "hos_a", "z", False)])
    e = hist(spark, C.ENCOUNTERS, [enc(i, pid=p) for i, (p, _, _) in enumerate(encs)])
    t = hist(spark, C.TRANSACTIONS, [txn(i, amt, amt, pid=p) for i, (p, _, amt) in enumerate(txns)])
    c = hist(spark, C.CLAIMS, [dict(ClaimKey=f"C{n}", srcClaimID=f"C{n}", ProviderID=p, ClaimStatus="Approved",
                                    hospital_source="hos_a", is_quarantined=False) for p, n, _ in clms])
    got = {r.wProviderID: (r.num_encounters, r.TotalBilledAmount, r.totalClaims)
           for r in G.provider_performance_reference(prov, e, t, c).collect()}
    want = {}
    for wpid in ("PROV1", "PROV2", None):
        es = [f"E{i}" for i, (p, _, _) in enumerate(encs) if p == wpid] or [None]
        ts = [a for p, _, a in txns if p == wpid] or [None]
        cs = [f"C{n}" for p, n, _ in clms if p == wpid] or [None]
        amounts = [Decimal(str(a)) for _ in es for a in ts for _ in cs if a is not None]
        billed = float(round(sum(amounts), 2)) if amounts else None
        want[wpid] = (len({x for x in es if x}), billed, len({x for x in cs if x}))
    assert got == want


person = st.tuples(st.sampled_from(["hos_a", "hos_b"]), st.integers(0, 9), st.sampled_from(["s1", "s2", "s3", None]),
                   st.sampled_from([1, 2, None]), st.sampled_from(["Ann", " ann", "Bo", None]))


@SETTINGS
@given(st.lists(person, min_size=1, max_size=12, unique_by=lambda p: (p[0], p[1])))
def test_random_person_index_matches_union_find(spark, people):
    from medledger.plans.identity import patient_identity_resolution
    from tests.test_identity import union_find_persons

    rows = [dict(PatientKey=f"P{i}-{hs}", srcPatientID=f"P{i}", FirstName=fn, LastName="Lee", SSN=ssn, DOB=dob,
                 hospital_source=hs, is_quarantined=False) for hs, i, ssn, dob, fn in people]
    patients = hist(spark, C.PATIENTS, rows)
    got = {f"{r.hospital_source}:{r.srcPatientID}": (r.person_id, r.members)
           for r in patient_identity_resolution(patients).collect()}
    assert got == union_find_persons(rows)
