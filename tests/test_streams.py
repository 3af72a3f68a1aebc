"""Daily batches that arrive in many files and over several runs."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from medledger.operators import conform as C
from medledger.operators.history import advance_history
from medledger.plans import silver
from medledger.plans.silver import patient_batches
from medledger.plans.store import HistoryStore
from medledger.sources.feeds import read_feed
from medledger.streaming import jobs


#: For runs that start when everything has arrived.
ALL = datetime(9999, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def feed(spark, sf0001):
    return read_feed(spark, sf0001, "txn_feed")


def test_one_batch_in_many_files_is_applied_whole(spark, sf0001, feed, tmp_path):
    feed.repartition(40).write.parquet(f"{tmp_path}/in")
    got = jobs.txn_stream_history_upsert(spark, f"{tmp_path}/in", feed.schema, f"{tmp_path}/out", f"{tmp_path}/ck", complete_through=ALL)
    assert rows_of(got) == rows_of(silver.silver_transactions_history_job(spark, sf0001))


def test_second_hospital_may_arrive_a_run_later(spark, sf0001, feed, tmp_path):
    def run():
        return jobs.txn_stream_history_upsert(
            spark, f"{tmp_path}/in", feed.schema, f"{tmp_path}/out", f"{tmp_path}/ck", complete_through=ALL)

    for hospital in ("hosb", "hosa"):
        feed.where(F.col("datasource") == hospital).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = run()
    assert rows_of(got) == rows_of(silver.silver_transactions_history_job(spark, sf0001))
    assert rows_of(run()) == rows_of(got)


def test_billed_days_do_not_depend_on_files_per_trigger(spark, feed, tmp_path):
    feed.repartition(20).write.parquet(f"{tmp_path}/in")
    got = [rows_of(jobs.daily_billed_stream_windows(
        spark, f"{tmp_path}/in", feed.schema, f"{tmp_path}/out{n}", f"{tmp_path}/ck{n}", files_per_batch=n, complete_through=ALL))
        for n in (3, 100)]
    assert got[0] == got[1] and got[0]
    assert os.path.isdir(f"{tmp_path}/out3/landed")


def test_good_patient_rows_reach_the_history(spark, sf0001, tmp_path):
    schemas = []
    for feed in ("patient_feed_a", "patient_feed_b"):
        rows = read_feed(spark, sf0001, feed)
        schemas += [f"{tmp_path}/{feed}", rows.schema]
        rows.repartition(3).write.parquet(f"{tmp_path}/{feed}")
    for _ in range(2):  # the second start finds nothing new
        jobs.patient_stream_quarantine_split(spark, *schemas, f"{tmp_path}/out", f"{tmp_path}/checkpoint", complete_through=ALL)
        got = rows_of(HistoryStore(spark, f"{tmp_path}/out/patients_history", C.PATIENTS).state())
        good = patient_batches(spark, sf0001).where(~F.col("is_quarantined"))
        assert got == rows_of(advance_history(C.PATIENTS, good))


def test_a_batch_that_arrives_over_two_runs_is_applied_whole(spark, feed, tmp_path):
    rows = feed.where("datasource = 'hosa' and TransactionID is not null")
    days = [r[0] for r in rows.groupBy("batch_ts").count().where("count > 3").orderBy("batch_ts").limit(3).collect()]
    rows = rows.where(F.col("batch_ts").isin(days))
    late = (F.col("batch_ts") == days[1]) & (F.crc32(F.col("TransactionID").cast("binary")) % 2 == 0)
    for part, applied in ((rows.where((F.col("batch_ts") < days[2]) & ~late), 1), (rows.where(late | (F.col("batch_ts") == days[2])), 2)):
        assert not part.isEmpty()
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = jobs.txn_stream_history_upsert(spark, f"{tmp_path}/in", feed.schema, f"{tmp_path}/out", f"{tmp_path}/ck")
        billed = jobs.daily_billed_stream_windows(spark, f"{tmp_path}/in", feed.schema, f"{tmp_path}/billed", f"{tmp_path}/ck2")
        whole = rows.where(F.col("batch_ts").isin(days[:applied]))
        assert rows_of(got) == rows_of(advance_history(C.TRANSACTIONS, C.conform_transactions(whole)))
        assert billed.agg(F.sum("transactions")).first()[0] == whole.where("ServiceDate is not null").select("TransactionID").distinct().count()
        ledger = HistoryStore(spark, f"{tmp_path}/out/transactions_history", C.TRANSACTIONS).ledger()
        assert ledger.count() == applied


def test_known_rows_are_compared_by_digest(spark):
    known = spark.createDataFrame([("a", None), ("", "b"), ("c", "d")], "x string, y string").repartition(2)
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "b"), (None, "b"), ("cd", "")], "x string, y string")
    left = jobs.not_among(rows, known, ["x", "y"])
    assert rows_of(left) == sorted([(None, "a"), ("a", ""), (None, "b"), ("cd", "")], key=repr)
    assert "Join LeftAnti, (_digest" in left._jdf.queryExecution().optimizedPlan().toString()
