"""Commits that cannot overwrite each other, stops between commits, recalls, compaction."""

import pytest
from pyspark.sql import functions as F

from medledger.operators import conform as C
from medledger.operators.history import advance_history, as_of
from medledger.plans import pipeline, silver, upkeep
from medledger.plans.store import HISTORIES, HistoryStore, Release
from tests.conftest import rows_of

FROM = "2024-05-20"
JOBS = {"silver_patients_history": silver.silver_patients_history_job,
        "silver_encounters_history": silver.silver_encounters_history_job,
        "silver_transactions_history": silver.silver_transactions_history_job}


def test_a_stop_between_commits_loses_nothing(spark, sf0001, tmp_path, monkeypatch):
    rows = silver.patient_batches(spark, sf0001).where(F.col("batch_ts") < "2024-03-01")
    store = HistoryStore(spark, str(tmp_path), C.PATIENTS)
    commit, left = HistoryStore.commit, [4]

    def stops(self, *args):
        if not left[0]:
            raise RuntimeError("stopped between commits")
        left[0] -= 1
        return commit(self, *args)

    monkeypatch.setattr(HistoryStore, "commit", stops)
    with pytest.raises(RuntimeError, match="between commits"):
        store.apply(rows)
    monkeypatch.undo()
    days = [r[0] for r in rows.select("batch_ts").distinct().orderBy("batch_ts").collect()]
    assert len(days) > 6 and store.ledger().count() == 4
    assert rows_of(store.state()) == rows_of(advance_history(C.PATIENTS, rows.where(F.col("batch_ts") <= F.lit(days[3]))))
    assert rows_of(store.apply(rows)) == rows_of(advance_history(C.PATIENTS, rows))
    assert sorted(r.applied_through for r in store.ledger().collect()) == days
    for version in (2, 4, 6):
        want = advance_history(C.PATIENTS, rows.where(F.col("batch_ts") <= F.lit(days[version - 1])))
        assert rows_of(store.state(version)) == rows_of(want)


def test_both_hospitals_load_at_once(spark, sf0001, tmp_path):
    out = str(tmp_path)
    pipeline.seed_silver(spark, sf0001, out, FROM, files=False)
    release = Release(spark, out)
    before = {name: rows_of(release.read(name)) for name in JOBS}
    report = upkeep.parallel_hospital_loads(spark, sf0001, out).collect()
    assert len(report) == 6 and all(r.rows_after == r.rows_before + r.inserted for r in report)
    assert sum(r.inserted for r in report) > 0
    for name, job in JOBS.items():
        assert rows_of(release.read(name)) == rows_of(job(spark, sf0001)), name
        assert rows_of(release.read(name, run=1)) == before[name]
        assert release.tables()[name].row_count == sum(r.rows_after for r in report if r.table_name == name)
    assert release.log.newest() == 3
    again = upkeep.load_hospital(spark, sf0001, out, "hos_b").collect()
    assert all((r.inserted, r.closed) == (0, 0) for r in again)


def test_recalled_batches_leave_no_trace(spark, sf0001, tmp_path):
    out = str(tmp_path)
    pipeline.seed_silver(spark, sf0001, out, pipeline.DAILY_RUN, files=False)
    release = Release(spark, out)
    got = {}
    for r in upkeep.recall_batches(spark, sf0001, out, *upkeep.FAULTY).collect():
        got.setdefault(r.table_name, {})[r.source_key] = tuple(r)[2:]
    faulty = (F.col("hospital_source") == "hos_a") & F.to_date("batch_ts").between("2024-03-04", "2024-03-10")
    for name, read in pipeline.BATCH_FEEDS.items():
        spec = HISTORIES[name]
        want = advance_history(spec, read(spark, sf0001).where(~faulty))
        assert rows_of(release.read(name)) == rows_of(want), name
        now, was = ({r[spec.key]: r for r in df.where(f"is_current and {spec.key} is not null").select(*spec.columns).collect()}
                    for df in (want, release.read(name, run=1)))
        changes = {k: ("replaced" if k in now else "removed", r[spec.version_col], now[k][spec.version_col] if k in now else None)
                   for k, r in was.items() if now.get(k) != r}
        assert got.get(name, {}) == changes
    assert got and not any(key.endswith("hos_b") for keys in got.values() for key in keys)
    assert upkeep.recall_batches(spark, sf0001, out, *upkeep.FAULTY).isEmpty() and release.log.newest() == 2


def test_changed_records_shuffle_no_whole_rows(spark):
    name, spec = "silver_transactions_history", C.TRANSACTIONS
    kinds = dict.fromkeys(spec.columns, "string") | {"srcModifiedDate": "long", "Amount": "double", "PaidAmount": "double"}

    def versions(*rows):
        schema = ", ".join(f"{c} {kind}" for c, kind in kinds.items()) + ", is_current boolean"
        return spark.createDataFrame([tuple(row.get(c) for c in (*kinds, "is_current")) for row in rows], schema).repartition(2)

    def version(key, **values):
        return {"TransactionKey": key, "srcModifiedDate": 5, "Amount": 1.5, "is_current": True} | values

    before = versions(version("same", PaidAmount=-0.0), version("gone"), version("null", VisitType=None), version("moved", VisitType="x"),
                      version("older", srcModifiedDate=7), version("closed", is_current=False), version(None))
    after = versions(version("same", PaidAmount=0.0), version("null", VisitType=""), version("moved", ICDCode="x"), version("older"))
    changed = upkeep.changed_records(name, before, after)
    assert rows_of(changed) == sorted([
        (name, "gone", "removed", 5, None), (name, "null", "replaced", 5, 5), (name, "moved", "replaced", 5, 5),
        (name, "older", "replaced", 7, 5)], key=repr)
    join = next(ln for ln in changed._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1].splitlines() if "Project" in ln)
    assert "md5(" in join


def test_compaction_keeps_every_view(spark, sf0001, tmp_path):
    out, name = str(tmp_path), "silver_patients_history"
    release, rows = Release(spark, out), silver.patient_batches(spark, sf0001)
    for until in ("2024-02-10", "2024-04-10", "2024-06-20"):
        before = release.tables()
        release.publish(pipeline.update_histories(spark, out, before, {name: rows.where(F.col("batch_ts") < until)}, {},
                                                  pipeline.DAILY_RUN), pipeline.DAILY_RUN, before)
    whole = release.read(name)
    upkeep.compact_histories(spark, out)
    assert release.log.newest() == 4 and rows_of(release.read(name)) == rows_of(whole)
    upkeep.compact_histories(spark, out)
    assert release.log.newest() == 4
    day = "2024-05-03 12:00:00"
    view = as_of(C.PATIENTS, release.read(name, since=day), day)
    assert rows_of(view) == rows_of(as_of(C.PATIENTS, whole, day))
    assert "_closed" in view._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    before = release.tables()
    later = pipeline.update_histories(spark, out, before, {name: rows}, {}, pipeline.DAILY_RUN)
    release.publish(later, pipeline.DAILY_RUN, before)
    assert rows_of(release.read(name)) == rows_of(advance_history(C.PATIENTS, rows))


def test_versions_by_month(spark):
    rows = [("2024-01-31 05:00:00", "2024-02-01 00:00:00"), ("2024-01-05 05:00:00", "2024-03-01 05:00:00"), ("2024-02-02 05:00:00", None)]
    history = spark.createDataFrame(rows, "i string, m string").select(
        F.col("i").cast("timestamp").alias("inserted_date"), F.col("m").cast("timestamp").alias("modified_date"))
    got = [(str(r.month), r.valid_versions, r.closed_versions) for r in upkeep.versions_by_month("t", history, upkeep.MONTHS[:4]).collect()]
    assert got == [("2024-01-01", 2, 0), ("2024-02-01", 2, 1), ("2024-03-01", 2, 1)]
