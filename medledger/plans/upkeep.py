"""Upkeep of the published silver: parallel hospital loads, recalls of faulty batches, compaction.

All three start from the published histories, write new passes beside the old
ones and publish the result in one commit, so readers of the earlier state are
never disturbed and a run that stops half way changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.columns import row_digest
from medledger.plans.pipeline import BATCH_FEEDS, DAILY_RUN, record_run, seed_silver, update_histories
from medledger.plans.store import HISTORIES, History, Release, Table
from medledger.session import run_dir, use_utc
from medledger.sources.commits import CommitLog
from medledger.sources.files import write_table

HOSPITALS = ("hos_a", "hos_b")
HS = "hospital_source"
# The parallel loads start from the silver of all batches before this time.
PARALLEL_FROM = "2024-03-01 00:00:00"
# A week of faulty extracts of the first hospital.
FAULTY = ("hos_a", "2024-03-04", "2024-03-10")
# Months that the compaction report covers, and the days on which the compacted passes began.
MONTHS = tuple(f"2024-{month:02d}-01" for month in range(1, 8))


# Both hospitals at once --------------------------------------------------------------------------

def load_hospital(spark: SparkSession, root: str, out_dir: str, hospital: str, run_ts: str = DAILY_RUN) -> DataFrame:
    """Apply one hospital's new batches to the three published histories and publish them together.

    Loads of different hospitals may run at the same time.  Returns one row per
    history: the hospital's versions before and after, those added and closed.
    """
    use_utc(spark)
    release = Release(spark, out_dir)
    before = release.tables()
    own = {name: read(spark, root).where(F.col(HS) == hospital) for name, read in BATCH_FEEDS.items()}
    tables = update_histories(spark, out_dir, before, own, {}, run_ts)
    record_run(release.publish(tables, run_ts, before), out_dir)
    report = []
    for t in tables:
        was, gone = before[t.name].counts.get(hospital, [0, 0]) if t.name in before else (0, 0)
        rows, closed = t.counts.get(hospital, [0, 0])
        if rows:
            report.append((t.name, hospital, was, rows - was, closed - gone, rows))
    return spark.createDataFrame(
        report, f"table_name string, {HS} string, rows_before long, inserted long, closed long, rows_after long")


def parallel_hospital_loads(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    with ThreadPoolExecutor(max_workers=len(HOSPITALS)) as pool:
        reports = list(pool.map(lambda hospital: load_hospital(spark, root, out_dir, hospital), HOSPITALS))
    return reduce(DataFrame.unionByName, reports)


def parallel_hospital_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """Both hospitals' loads started together on one silver."""
    out_dir = run_dir(spark, "parallel-loads")
    seed_silver(spark, root, out_dir, PARALLEL_FROM, files=False)
    return parallel_hospital_loads(spark, root, out_dir)


# Recall of faulty batches ------------------------------------------------------------------------

def _within(recalls: list[dict]) -> Column:
    day = F.to_date("batch_ts")
    return reduce(lambda a, b: a | b, [
        day.between(F.lit(r["first"]).cast("date"), F.lit(r["last"]).cast("date")) for r in recalls], F.lit(False))


def changed_records(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose current version is gone or differs: (table, key, outcome, change times before and after).

    Versions are compared by a digest of their columns, so no whole row is shuffled.
    """
    spec = HISTORIES[name]

    def current(df: DataFrame, side: str) -> DataFrame:
        # -0.0 equals 0.0 but reads differently as text; adding 0 makes both 0.0.
        values = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in df.select(*spec.columns).dtypes]
        return df.where(F.col("is_current") & F.col(spec.key).isNotNull()).select(
            F.col(spec.key).alias("source_key"), F.col(spec.version_col).alias(f"modified_{side}"), row_digest(values).alias(side))

    both = current(before, "before").join(current(after, "after"), "source_key", "left")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(name).alias("table_name"), "source_key",
        F.when(F.col("after").isNull(), "removed").otherwise("replaced").alias("outcome"), "modified_before", "modified_after")


def recall_batches(spark: SparkSession, root: str, out_dir: str, hospital: str, first_day: str, last_day: str,
                   run_ts: str = DAILY_RUN) -> DataFrame:
    """Withdraw a hospital's batches of some days from the published histories, as if they had never arrived.

    The histories go back to the day before and apply the later batches again;
    nothing older is read or written.  Withdrawn rows are kept with the reason
    under ``withdrawn``, the faulty histories stay readable as earlier runs,
    and a recall that was done already changes nothing.  Returns every record
    whose current version this changes.
    """
    use_utc(spark)
    release, log = Release(spark, out_dir), CommitLog(spark, f"{out_dir}/recalls")
    before = release.tables()
    recall = {"hospital": hospital, "first": first_day, "last": last_day}
    done = [log.read(number) for number in range(1, log.newest() + 1)]
    recalled = [r for r in done if r["hospital"] == hospital]
    if recall in recalled:
        after = before
    else:
        def withdraw(name: str) -> Table:
            history = History(spark, before[name].path, HISTORIES[name])
            own = BATCH_FEEDS[name](spark, root).where(F.col(HS) == hospital)
            reason = F.lit(f"extracts of {first_day} to {last_day} recalled")
            write_table(own.where(_within([recall])).withColumn("reason", reason), f"{folder}/{name}")
            head = history.rewind(before[name].head, hospital, f"{first_day} 00:00:00")
            head = next(reversed(history.advance(head, own.where(~_within([*recalled, recall])))), head)
            return Table(name, history.root, history.counts(head), head)

        folder = f"{out_dir}/withdrawn/{release.new_folder().rsplit('/', 1)[1]}"
        with ThreadPoolExecutor(max_workers=len(BATCH_FEEDS)) as pool:
            tables = list(pool.map(withdraw, BATCH_FEEDS))
        record_run(release.publish(tables, run_ts, before), out_dir, f"recalled {hospital} {first_day} to {last_day}, left")
        log.update(lambda _: recall)
        after = {t.name: t for t in tables}

    def own_rows(table: Table) -> DataFrame:
        return History(spark, table.path, HISTORIES[table.name]).rows({hospital: table.head[hospital]}, run_ts)

    return reduce(DataFrame.unionByName, [
        changed_records(name, own_rows(before[name]), own_rows(after[name])) for name in BATCH_FEEDS])


def recall_faulty_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Recall a week of the first hospital from the silver of all batches."""
    out_dir = run_dir(spark, "recall")
    seed_silver(spark, root, out_dir, DAILY_RUN, files=False)
    return recall_batches(spark, root, out_dir, *FAULTY)


# Compaction --------------------------------------------------------------------------------------

def compact_histories(spark: SparkSession, out_dir: str, run_ts: str = DAILY_RUN) -> dict[str, Table]:
    """Join the passes of every published history into one, by hospital and month of closing.

    A reader of a past day then skips all files of versions closed in earlier
    months.  Later batches are applied as before.
    """
    use_utc(spark)
    release = Release(spark, out_dir)
    before = release.tables()

    def compact(table: Table) -> Table:
        return Table(table.name, table.path, table.counts, History(spark, table.path, HISTORIES[table.name]).compact(table.head))

    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = list(pool.map(compact, [t for t in before.values() if t.head]))
    if any(t != before[t.name] for t in tables):
        record_run(release.publish(tables, run_ts, before), out_dir, "compacted to")
    return {t.name: t for t in tables}


def versions_by_month(name: str, history: DataFrame, months: tuple[str, ...] = MONTHS) -> DataFrame:
    """Versions valid at some moment of each month, and versions closed in it, from one pass over the history."""
    opened, closed = F.col("inserted_date"), F.col("modified_date")
    sums = []
    for first, after in zip(months, months[1:], strict=False):
        start, end = F.lit(first).cast("timestamp"), F.lit(after).cast("timestamp")
        sums.append(F.struct(
            F.lit(first).cast("date").alias("month"),
            F.count_if((opened < end) & (closed.isNull() | (closed > start))).alias("valid_versions"),
            F.count_if((closed >= start) & (closed < end)).alias("closed_versions")))
    return history.agg(F.array(*sums).alias("m")).select(F.lit(name).alias("table_name"), F.inline("m"))


def history_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Histories that grew month by month, one commit for each batch, compacted; their versions by month."""
    out_dir = run_dir(spark, "compaction")
    seed_silver(spark, root, out_dir, MONTHS[1], files=False)
    release = Release(spark, out_dir)
    for until in MONTHS[2:]:
        before = release.tables()
        new = {name: read(spark, root).where(F.col("batch_ts") < F.lit(until).cast("timestamp")) for name, read in BATCH_FEEDS.items()}
        release.publish(update_histories(spark, out_dir, before, new, {}, DAILY_RUN), DAILY_RUN, before)
    compact_histories(spark, out_dir)
    return reduce(DataFrame.unionByName, [versions_by_month(name, release.read(name)) for name in BATCH_FEEDS])
