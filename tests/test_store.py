"""Stored histories and published runs: merges of file deliveries, reruns, earlier versions."""

import pytest

from medledger.operators import conform as C
from medledger.plans import gold, pipeline, silver
from medledger.plans.store import HistoryStore, Release
from tests.conftest import rows_of

MAY, JUNE = "2024-05-01 05:00:00", "2024-06-01 05:00:00"


def claims(spark, *rows):
    """Conformed claims from (id, amount, status, changed); the other values are the same for all."""
    same = {c: "x" for c in C.CLAIM_COLUMNS} | {"hospital_source": "Hospital-A"}
    given = [same | {"ClaimID": i, "ClaimAmount": a, "ClaimStatus": s, "ModifiedDate": m} for i, a, s, m in rows]
    return C.conform_claims(spark.createDataFrame(given, ", ".join(f"{c} string" for c in same)))


def versions(history, *cols):
    return sorted((tuple(r) for r in history.select(*cols, "is_current").collect()), key=repr)


def test_second_claims_delivery(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path), C.CLAIMS)
    store.merge(claims(spark, ("1", "10.5", "Pending", "2024-01-01"), ("2", "5", "Denied", "2024-01-01"),
                       ("3", "7", "Pending", "2024-02-01"), (None, "9", "Pending", "2024-01-01")), MAY)
    second = claims(spark, ("1", "10.50", "Pending", "2024-01-01"), ("2", "5", "Denied", "2024-03-01"),
                    ("3", "8", "Pending", "2024-01-31"), ("4", "1", "Denied", None),
                    (None, "9", "Pending", "2024-01-01"), (None, "10", "Pending", "2024-01-01"))
    want = [("1", "10.5", False), ("1", "10.50", True), ("2", "5", True), ("3", "7", True), ("4", "1", True),
            (None, "10", True), (None, "9", True)]
    assert versions(store.merge(second, JUNE), "srcClaimID", "ClaimAmount") == want
    assert versions(store.merge(second, JUNE), "srcClaimID", "ClaimAmount") == want
    assert store.last()["version"] == 2
    assert store.state(1).count() == 4 and store.state(1).where("not is_current").isEmpty()


def test_new_code_release_wins_though_its_text_sorts_lower(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path), C.CPTCODES)
    schema = ", ".join(f"{c} string" for c in C.CPT_COLUMNS)
    first = spark.createDataFrame([("a", "1", "zebra", "Active"), ("a", "2", "same", None), ("a", "3", "gone", "Active")], schema)
    second = spark.createDataFrame([("a", "1", "ant", "Active"), ("a", "2", "same", None)], schema)
    store.merge(C.conform_cptcodes(first), MAY)
    got = store.merge(C.conform_cptcodes(second), JUNE)
    assert versions(got, "CPT_Codes", "Procedure_Code_Descriptions") == [
        ("1", "ant", True), ("1", "zebra", False), ("2", "same", True), ("3", "gone", True)]


def test_empty_first_delivery(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path), C.CLAIMS)
    assert store.merge(claims(spark, ("1", "1", "x", "x")).limit(0), MAY).count() == 0


def test_daily_run_on_stored_silver_equals_a_replay(spark, sf0001, tmp_path):
    out = str(tmp_path / "silver")
    pipeline.seed_silver(spark, sf0001, out, "2024-05-15")
    report = {r.table_name: r for r in pipeline.run_on_stored_silver(spark, sf0001, out).collect()}
    release = Release(spark, out)
    assert len(report) == 13 and report["silver_encounters_history"].inserted > 0
    for name, job in (("silver_patients_history", silver.silver_patients_history_job),
                      ("silver_encounters_history", silver.silver_encounters_history_job),
                      ("silver_transactions_history", silver.silver_transactions_history_job),
                      ("claims_history_merge", silver.claims_history_merge_job),
                      ("cptcodes_history_merge", silver.cptcodes_history_merge_job)):
        assert rows_of(release.read(name)) == rows_of(job(spark, sf0001)), name
        assert report[name].rows_after == release.read(name).count()
    again = pipeline.run_on_stored_silver(spark, sf0001, out).where("inserted is not null").collect()
    assert len(again) == 5 and all((r.inserted, r.closed) == (0, 0) for r in again)

    # Reports can read the published silver instead of the feeds.
    want = rows_of(release.read("department_performance_summary"))
    assert rows_of(gold.department_performance_summary_job(spark, sf0001)) == want
    stored = silver.Silver(spark, "no feeds here", out)
    assert rows_of(gold.department_performance_summary(stored.departments, stored.encounters, stored.transactions)) == want


def test_a_run_that_fails_leaves_the_published_one(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path / "daily")
    pipeline.daily_load_to_gold(spark, sf0001, out)
    before = Release(spark, out).tables()
    rows = Release(spark, out).read("payor_claims_summary").count()

    def broken(*_):
        raise RuntimeError("stopped half way")

    monkeypatch.setattr(gold, "payor_claims_summary", broken)
    with pytest.raises(RuntimeError, match="half way"):
        pipeline.daily_load_to_gold(spark, sf0001, out)
    assert Release(spark, out).tables() == before
    assert Release(spark, out).read("payor_claims_summary").count() == rows
