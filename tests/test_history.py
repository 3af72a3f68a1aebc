"""Type-2 history: the closed form against a run-by-run replay written in plain Python."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from medledger.operators import conform as C
from medledger.operators.history import advance_history, as_of, reference_merge
from medledger.plans import silver as S
from medledger.plans.store import HistoryStore
from tests.conftest import rows_of


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _desc_key(values):
    # greatest first, NULL lowest
    return tuple((0, "") if v is None else (1, v) for v in values)


def replay(rows, spec):
    """Apply the batches one run at a time, as a daily loader would."""
    cols, key, ver = list(spec.columns), spec.key, spec.version_col
    table = []
    for run in sorted({r["batch_ts"] for r in rows}):
        batch = {tuple(r[c] for c in cols) for r in rows if r["batch_ts"] == run}
        batch = [dict(zip(cols, t)) for t in batch]
        best = {}
        for r in batch:
            if r[key] is None:
                continue
            rank = (_desc_key([r[ver]]), _desc_key([_text(r[c]) for c in cols]))
            if r[key] not in best or rank > best[r[key]][0]:
                best[r[key]] = (rank, r)
        for k, (_, cand) in best.items():
            cur = [v for v in table if v[key] == k and v["is_current"]]
            if not cur:
                table.append({**cand, "inserted_date": run, "modified_date": None, "is_current": True})
                continue
            c = cur[0]
            older = c[ver] is not None and (cand[ver] is None or cand[ver] < c[ver])
            changed = any(c[t] != cand[t] for t in spec.tracked)
            if not older and changed:
                c["modified_date"], c["is_current"] = run, False
                table.append({**cand, "inserted_date": run, "modified_date": None, "is_current": True})
        for r in batch:
            if r[key] is None and not any(
                    v[key] is None and all(v[c] == r[c] for c in cols) for v in table):
                table.append({**r, "inserted_date": run, "modified_date": None, "is_current": True})
    return table


def as_tuples(table, cols):
    return sorted((tuple(v[c] for c in cols) for v in table), key=repr)


def ts(day):
    return datetime(2024, 1, day, 5, tzinfo=timezone.utc)


# Made-up patient rows for the test: a change, a change to NULL, an older late row,
# NULL versions, a NULL key twice, duplicate keys in one batch, an identical re-send.
HAND = [
    ("P1", "Ann", "Lee", 1, "1 Elm St", "555-1", 10, "111", 1),
    ("P1", "Ann", "Lee", 1, "2 Oak St", "555-1", 20, "111", 2),
    ("P1", "Ann", "Lee", 1, "0 Old Rd", "555-1", 15, "111", 3),
    ("P1", "Ann", "Lee", 1, "2 Oak St", None, 20, "111", 4),
    ("P2", "Bo", "Ng", 2, "9 Pine", "555-2", None, "222", 1),
    ("P2", "Bo", "Ng", 2, "8 Pine", "555-2", None, "222", 2),
    ("P2", "Bo", "Ng", 2, "7 Pine", "555-2", 5, "222", 3),
    ("P2", "Bo", "Ng", 2, "6 Pine", "555-2", None, "222", 4),
    (None, "No", "Key", 3, "x", "y", 1, "333", 1),
    (None, "No", "Key", 3, "x", "y", 1, "333", 2),
    ("P3", "Cy", "Do", 4, "a", "1", 7, None, 2),
    ("P3", "Cy", "Do", 4, "b", "1", 7, None, 2),
    ("P3", "Cy", "Do", 4, "b", "1", 7, None, 3),
    ("P3", "Cy", "Dough", 4, "b", "1", 7, None, 4),
]


def hand_feed(spark):
    rows = [dict(PatientID=p, FirstName=f, MiddleName=None, LastName=l, DOB=d, Address=a, Gender="F",
                 PhoneNumber=ph, SSN=ssn, ModifiedDate=m, batch_ts=ts(day))
            for p, f, l, d, a, ph, m, ssn, day in HAND]
    schema = ("PatientID string, FirstName string, MiddleName string, LastName string, DOB long, Address string, "
              "Gender string, PhoneNumber string, SSN string, ModifiedDate long, batch_ts timestamp")
    a = spark.createDataFrame(rows, schema)
    b = spark.createDataFrame([], schema.replace("PatientID", "ID").replace("FirstName", "F_Name")
                              .replace("MiddleName", "M_Name").replace("LastName", "L_Name"))
    return C.conform_patients(a, b)


def expected_of(conformed, spec):
    rows = [r.asDict() for r in conformed.collect()]
    for r in rows:
        r["batch_ts"] = r["batch_ts"].replace(tzinfo=None)
    return replay(rows, spec)


def _naive(df):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in df.collect()]


COLS = [*C.PATIENTS.columns, *C.HISTORY_COLUMNS]


def test_hand_batches_match_run_by_run_replay(spark):
    conformed = hand_feed(spark)
    got = sorted(_naive(advance_history(C.PATIENTS, conformed).select(*COLS)), key=repr)
    assert got == as_tuples(expected_of(conformed, C.PATIENTS), COLS)


def test_hand_batches_keep_one_current_row_per_key(spark):
    out = advance_history(C.PATIENTS, hand_feed(spark))
    per_key = out.where("is_current and PatientKey is not null").groupBy("PatientKey").count()
    assert per_key.where("count > 1").count() == 0
    # the NULL-key row arrives twice but is kept once
    assert out.where("PatientKey is null").count() == 1


def test_late_older_row_does_not_replace_current(spark):
    out = advance_history(C.PATIENTS, hand_feed(spark)).where("PatientKey = 'P1-hos_a' and is_current").first()
    assert out["Address"] == "2 Oak St" and out["PhoneNumber"] is None


@pytest.mark.parametrize("spec,batches", [
    (C.PATIENTS, S.patient_batches),
    (C.ENCOUNTERS, S.encounter_batches),
])
def test_feed_replay_matches_run_by_run(spark, sf0001, spec, batches):
    conformed = batches(spark, sf0001)
    cols = [*spec.columns, *C.HISTORY_COLUMNS]
    got = sorted(_naive(advance_history(spec, conformed).select(*cols)), key=repr)
    assert got == as_tuples(expected_of(conformed, spec), cols)


def test_odd_rows_replay_matches_run_by_run(spark, odd):
    conformed = S.patient_batches(spark, odd)
    got = sorted(_naive(advance_history(C.PATIENTS, conformed).select(*COLS)), key=repr)
    assert got == as_tuples(expected_of(conformed, C.PATIENTS), COLS)


def test_increment_equals_full_replay(spark, sf0001):
    rows = S.transaction_batches(spark, sf0001)
    cut = F.to_date("batch_ts") <= F.lit("2024-03-31").cast("date")
    first = advance_history(C.TRANSACTIONS, rows.where(cut)).checkpoint()
    both = advance_history(C.TRANSACTIONS, rows.where(~cut), first)
    assert rows_of(both) == rows_of(advance_history(C.TRANSACTIONS, rows))


def test_store_skips_applied_batches(spark, sf0001, tmp_path):
    rows = S.patient_batches(spark, sf0001)
    store = HistoryStore(spark, str(tmp_path / "patients"), C.PATIENTS)
    once = rows_of(store.apply(rows))
    again = rows_of(HistoryStore(spark, str(tmp_path / "patients"), C.PATIENTS).apply(rows))
    assert once == again == rows_of(advance_history(C.PATIENTS, rows))


def test_as_of_gives_one_version_per_key(spark, sf0001):
    hist = advance_history(C.PATIENTS, S.patient_batches(spark, sf0001))
    view = as_of(C.PATIENTS, hist, "2024-04-01 00:00:00")
    assert view.groupBy("PatientKey").count().where("count > 1").count() == 0


def test_reference_merge_closes_without_insert(spark):
    out = reference_merge(C.PATIENTS, hand_feed(spark))
    p1 = out.where("PatientKey = 'P1-hos_a'").orderBy("inserted_date").collect()
    # run 1 inserts; run 2 changes the address, so it closes the row and inserts nothing;
    # run 3 finds no current row and inserts; run 4 differs again and closes it
    assert [(r["inserted_date"].day, r["modified_date"].day, r["is_current"]) for r in p1] == [
        (1, 2, False), (3, 4, False)]
    runs = {r["inserted_date"].day for r in out.where("PatientKey is null").collect()}
    assert runs == {1, 2}


def test_store_commits_each_batch_of_one_pass(spark, sf0001, tmp_path):
    rows = S.patient_batches(spark, sf0001).where(F.to_date("batch_ts") <= F.lit("2024-01-06").cast("date"))
    stepwise = HistoryStore(spark, str(tmp_path / "steps"), C.PATIENTS)
    got = rows_of(stepwise.apply(rows))
    assert stepwise.last()["version"] == rows.select("batch_ts").distinct().count()
    assert got == rows_of(advance_history(C.PATIENTS, rows))


def test_reference_merge_takes_many_rows_of_one_key_in_one_pass(spark):
    """A key with a row in each of 20,000 runs: every second run closes what the one before inserted."""
    rows = spark.range(20_000).select(
        *[F.lit(None).cast(kind).alias(c) if c not in ("PatientKey", "Address") else
          F.lit("P1-hos_a").alias(c) if c == "PatientKey" else F.col("id").cast("string").alias(c)
          for c, kind in ((f.name, f.dataType) for f in hand_feed(spark).schema if f.name in C.PATIENTS.columns)],
        F.timestamp_seconds("id").alias("batch_ts"))
    out = reference_merge(C.PATIENTS, rows)
    lived = F.unix_seconds("modified_date") - F.unix_seconds("inserted_date")
    assert out.agg(F.count("*"), F.count_if("is_current"), F.min(lived), F.max(lived)).first() == (10_000, 0, 1, 1)
