"""Whole runs: the daily load to gold, incremental mart refresh, resumable history.

A run writes every table of a layer into its own run folder, reads the
written silver back for gold (so gold never recomputes silver lineage), and
publishes the run by writing its manifest last: readers look for the
manifest, so a run that stops half way is never seen.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medledger.operators import conform as C
from medledger.operators.history import advance_history
from medledger.plans import bronze as B
from medledger.plans import gold as G
from medledger.plans import silver as S
from medledger.plans.ingest import EVENT_SCHEMA
from medledger.plans.store import HISTORIES, History, HistoryStore, Release, Table, WHOLE_FILE
from medledger.session import run_dir, use_utc
from medledger.sources.feeds import read_feed
from medledger.sources.files import read_table, write_table
from medledger.sources.parts import PartTable, hashed, labels

DAILY_RUN = "2024-07-01 05:00:00"
# The incremental refresh starts from the state before this day.
REFRESH_DAY = "2024-06-30"
# A resumable replay stops after this day; the restart re-applies batches from the overlap day on.
RESTART_STOP_DAY = "2024-03-31"
RESTART_FROM_DAY = "2024-03-25"


def write_all(spark: SparkSession, folder: str, tables: dict[str, DataFrame],
              parallel: int = 4) -> tuple[dict[str, DataFrame], list[Table]]:
    """Write tables that do not depend on each other as concurrent jobs.

    Returns them read back, and what a release needs to know of each.
    """
    def put(item: tuple[str, DataFrame]) -> Table:
        name, df = item
        # The row count is observed during the write, so no second pass reads the table back.
        obs = Observation(f"rows_{name}")
        path = write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{folder}/{name}")
        return Table(name, path, {WHOLE_FILE: [int(obs.get["n"]), 0]})

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        done = list(pool.map(put, tables.items()))
    return {t.name: read_table(spark, t.path) for t in done}, done


def gold_marts(silver: Callable[[str], DataFrame], claims: str) -> dict[str, DataFrame]:
    """The six marts over silver tables given by name."""
    providers, departments = silver("silver_providers"), silver("silver_departments")
    patients, encounters = silver("silver_patients_history"), silver("silver_encounters_history")
    transactions, claim_rows = silver("silver_transactions_history"), silver(claims)
    return {
        "provider_charge_summary": G.provider_charge_summary(providers, departments, transactions),
        "patient_history": G.patient_history(patients, encounters, transactions, claim_rows),
        "provider_performance_summary": G.provider_performance_summary(providers, encounters, transactions, claim_rows),
        "department_performance_summary": G.department_performance_summary(departments, encounters, transactions),
        "financial_metrics": G.financial_metrics(transactions, claim_rows),
        "payor_claims_summary": G.payor_claims_summary(claim_rows),
    }


def record_run(manifest: DataFrame, out_dir: str, done: str = "wrote") -> None:
    """Add a published run to the load ledger and the run events, each run in a place of its own."""
    run = manifest.first()["run"]
    events = manifest.select(
        F.col("run_ts").alias("event_time"), F.lit("SUCCESS").alias("event_type"),
        F.concat(F.lit(f"{done} "), F.col("row_count").cast("string"), F.lit(" rows")).alias("event_message"),
        F.col("table_name").alias("event_table"), F.lit(None).cast("string").alias("datasource"))
    write_table(events.select(*EVENT_SCHEMA.names), f"{out_dir}/ledger/run_events/run={run}")
    audit = manifest.select(
        F.lit("pipeline").alias("datasource"), F.col("table_name").alias("tablename"), F.lit("full").alias("loadtype"),
        F.col("row_count").alias("recordcount"), F.col("run_ts").alias("loadtimestamp"),
        F.lit("SUCCESS").alias("status"), F.lit(None).cast("timestamp").alias("max_watermark"))
    write_table(audit, f"{out_dir}/ledger/load_audit/run={run}")


def daily_load_to_gold(spark: SparkSession, root: str, out_dir: str, run_ts: str = DAILY_RUN) -> DataFrame:
    """One run from feeds and files through silver to all six gold marts.

    Each layer reads the previous one back from its written files, and the run
    is published as a whole.  Returns one row per written table with its row
    count.
    """
    use_utc(spark)
    release = Release(spark, out_dir)
    folder = release.new_folder()
    tables, first = write_all(spark, folder, {
        "claims_to_bronze": B.claims_to_bronze(read_feed(spark, root, "claim_feed")),
        "cpt_to_bronze": B.cpt_to_bronze(read_feed(spark, root, "cpt_feed")),
        "silver_providers": S.silver_providers(read_feed(spark, root, "provider_feed")),
        "silver_departments": S.silver_departments(read_feed(spark, root, "dept_feed")),
        "silver_patients_history": advance_history(C.PATIENTS, S.patient_batches(spark, root)),
        "silver_encounters_history": advance_history(C.ENCOUNTERS, S.encounter_batches(spark, root)),
        "silver_transactions_history": advance_history(C.TRANSACTIONS, S.transaction_batches(spark, root)),
    })
    loads, second = write_all(spark, folder, {
        "silver_claims_load": S.silver_claims_load(tables["claims_to_bronze"], run_ts),
        "silver_cptcodes_load": S.silver_cptcodes_load(tables["cpt_to_bronze"], run_ts),
    })
    _, third = write_all(spark, folder, gold_marts((tables | loads).__getitem__, "silver_claims_load"))
    manifest = release.publish([*first, *second, *third], run_ts)
    record_run(manifest, out_dir)
    return manifest.select("table_name", "row_count")


def daily_load_to_gold_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_load_to_gold(spark, root, run_dir(spark, "daily"))


# Daily run on stored silver ----------------------------------------------------------------------------

BATCH_FEEDS = {
    "silver_patients_history": S.patient_batches,
    "silver_encounters_history": S.encounter_batches,
    "silver_transactions_history": S.transaction_batches,
}
FILE_FEEDS = {"claims_history_merge": S.claim_delivery, "cptcodes_history_merge": S.code_delivery}


def update_histories(spark: SparkSession, out_dir: str, before: dict[str, Table], batches: dict[str, DataFrame],
                     deliveries: dict[str, DataFrame], run_ts: str) -> list[Table]:
    """Apply new batches and merge file deliveries into the published histories, as concurrent jobs.

    Nothing is published yet: that is done for all tables together.
    """
    def update(name: str) -> Table:
        history = History(spark, f"{out_dir}/histories/{name}", HISTORIES[name])
        head = before[name].head if name in before else {}
        if name in batches:
            head = next(reversed(history.advance(head, batches[name])), head)
        else:
            head = history.deliver(head, deliveries[name], run_ts)
        return Table(name, history.root, history.counts(head) if head else {}, head)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return [t for t in pool.map(update, [*batches, *deliveries]) if t.head]


def seed_silver(spark: SparkSession, root: str, out_dir: str, before: str, run_ts: str = DAILY_RUN,
                files: bool = True) -> None:
    """Store and publish the histories of all batches before a time, and of the first file deliveries."""
    use_utc(spark)
    early = F.col("batch_ts") < F.lit(before).cast("timestamp")
    Release(spark, out_dir).publish(update_histories(
        spark, out_dir, {}, {name: read(spark, root).where(early) for name, read in BATCH_FEEDS.items()},
        {name: read(spark, root) for name, read in FILE_FEEDS.items()} if files else {}, run_ts), run_ts)


def run_on_stored_silver(spark: SparkSession, root: str, out_dir: str, run_ts: str = S.NEXT_DELIVERY_RUN) -> DataFrame:
    """Merge what is new into the stored silver, rebuild the gold marts from it, and publish all together.

    Batches already applied are skipped.  Returns one row per table with its
    rows; for histories also the stored versions before the run, those added,
    and those closed.
    """
    use_utc(spark)
    release = Release(spark, out_dir)
    before = release.tables()
    histories = update_histories(
        spark, out_dir, before, {name: read(spark, root) for name, read in BATCH_FEEDS.items()},
        {name: read(spark, root, feed) for (name, read), feed in zip(
            FILE_FEEDS.items(), ("claim_update_feed", "cpt_update_feed"), strict=True)}, run_ts)
    states = {t.name: History(spark, t.path, HISTORIES[t.name]).rows(t.head) for t in histories}
    folder = release.new_folder()
    snapshots, first = write_all(spark, folder, {
        "silver_providers": S.silver_providers(read_feed(spark, root, "provider_feed")),
        "silver_departments": S.silver_departments(read_feed(spark, root, "dept_feed")),
    })
    _, second = write_all(spark, folder, gold_marts((states | snapshots).__getitem__, "claims_history_merge"))
    report = []
    for t in histories:
        was, gone = (before[t.name].row_count, before[t.name].closed_count) if t.name in before else (0, 0)
        report.append((t.name, was, t.row_count - was, t.closed_count - gone, t.row_count))
    report += [(t.name, None, None, None, t.row_count) for t in first + second]
    record_run(release.publish([*histories, *first, *second], run_ts, before), out_dir)
    return spark.createDataFrame(report, "table_name string, rows_before long, inserted long, closed long, rows_after long")


def daily_run_on_stored_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """The run of the last landed day on the silver stored until the day before."""
    out_dir = run_dir(spark, "stored-silver")
    seed_silver(spark, root, out_dir, REFRESH_DAY)
    return run_on_stored_silver(spark, root, out_dir)


# Incremental department refresh ----------------------------------------------------------------------

def changed_departments(encounters: DataFrame, transactions: DataFrame, after: str) -> DataFrame:
    """(hospital, department) of versions that batches after a time have opened or closed."""
    t = F.lit(after).cast("timestamp")
    touched = [h.where((F.col("inserted_date") > t) | (F.col("modified_date") > t)).select(
        F.col("hospital_source").alias("p_hs"), F.col(dept).alias("p_dept"))
        for h, dept in ((encounters, "DepartmentID"), (transactions, "DeptID"))]
    return touched[0].unionByName(touched[1]).where(F.col("p_dept").isNotNull()).distinct()


class DepartmentMart:
    """The department mart and the partial sums behind it, both in parts by department id.

    A refresh computes the departments that changed and writes only the parts
    they are in; the files of all others stay.
    """

    PARTIALS = "p_hs string, p_dept string, n_enc long, billed decimal(38,8), paid decimal(38,8), n_paid long, n_patients long"
    REPORT = ("srcDeptID string, Name string, num_encounters long, TotalBilledAmount double, RevenueGenerated double, "
              "AverageRevenuePerTransaction double, PatientVolume long")

    def __init__(self, spark: SparkSession, root: str, departments: DataFrame):
        self.partials = PartTable(spark, f"{root}/partials", StructType.fromDDL(self.PARTIALS))
        self.report = PartTable(spark, f"{root}/report", StructType.fromDDL(self.REPORT))
        self.members = departments.where(~F.col("is_quarantined") & F.col("srcDeptID").isNotNull())

    def build(self, encounters: DataFrame, transactions: DataFrame) -> None:
        """Write the whole mart."""
        rows = G.department_partials(encounters, transactions).where(F.col("p_dept").isNotNull()).checkpoint()
        self.partials.replace(rows, hashed("p_dept"), labels(rows, hashed("p_dept")))
        self.report.replace(G.department_report(self.members, self.partials.read()), hashed("srcDeptID"),
                            labels(self.members, hashed("srcDeptID")))

    def refresh(self, encounters: DataFrame, transactions: DataFrame, after: str) -> None:
        """Bring the mart up to date with the batches after a time."""
        changed = changed_departments(encounters, transactions, after).checkpoint()
        touched = labels(changed, hashed("p_dept"))
        fresh = G.department_partials(*[
            rows.join(changed, (F.col("hospital_source") == F.col("p_hs")) & (F.col(dept) == F.col("p_dept")), "left_semi")
            for rows, dept in ((encounters, "DepartmentID"), (transactions, "DeptID"))])
        kept = self.partials.read(touched).join(changed, ["p_hs", "p_dept"], "left_anti")
        self.partials.replace(kept.unionByName(fresh), hashed("p_dept"), touched)
        ids = changed.select(F.col("p_dept").alias("srcDeptID")).distinct()
        rows = G.department_report(self.members.join(ids, "srcDeptID", "left_semi"), self.partials.read(touched))
        self.report.replace(self.report.read(touched).join(ids, "srcDeptID", "left_anti").unionByName(rows),
                            hashed("srcDeptID"), touched)


def gold_incremental_refresh(spark: SparkSession, root: str, work: str, day: str = REFRESH_DAY) -> DataFrame:
    """Department mart of all batches before ``day``, then refreshed with the later ones only."""
    use_utc(spark)
    before = f"{day} 00:00:00"
    mart = DepartmentMart(spark, f"{work}/mart", S.silver_departments(read_feed(spark, root, "dept_feed")))
    stores = [(HistoryStore(spark, f"{work}/{spec.name}", spec), read(spark, root)) for spec, read in (
        (C.ENCOUNTERS, S.encounter_batches), (C.TRANSACTIONS, S.transaction_batches))]
    mart.build(*[store.apply(rows.where(F.col("batch_ts") < F.lit(before).cast("timestamp"))) for store, rows in stores])
    mart.refresh(*[store.apply(rows) for store, rows in stores], before)
    return mart.report.read()


def gold_incremental_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return gold_incremental_refresh(spark, root, run_dir(spark, "refresh"))


# Resumable history -----------------------------------------------------------------------------------

def silver_history_restart(spark: SparkSession, root: str, work: str, stop_day: str = RESTART_STOP_DAY,
                           from_day: str = RESTART_FROM_DAY) -> DataFrame:
    """Replay patient batches up to ``stop_day``, then restart from ``from_day`` to the end."""
    use_utc(spark)
    rows = S.patient_batches(spark, root)
    day = F.to_date("batch_ts")
    HistoryStore(spark, work, C.PATIENTS).apply(rows.where(day <= F.lit(stop_day).cast("date")))
    restarted = HistoryStore(spark, work, C.PATIENTS)
    return restarted.apply(rows.where(day >= F.lit(from_day).cast("date")))


def silver_history_restart_job(spark: SparkSession, root: str) -> DataFrame:
    return silver_history_restart(spark, root, run_dir(spark, "patients-history"))
