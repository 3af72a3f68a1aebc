"""Structured Streaming jobs over arriving files.

Every job reads a folder of arriving files with ``readStream``, keeps its
progress in a checkpoint folder (so a restart resumes where it stopped) and
commits each micro-batch in a way that makes a replayed micro-batch a no-op:

* claims files -> bronze: rows already in bronze are anti-joined away before
  the append, and files whose header differs are set aside;
* payor summary: the latest version per claim is kept as a table, and the
  summary is rebuilt from it after each micro-batch;
* transaction history: each daily batch, once whole, advances the type-2
  history in a commit of its own through a
  :class:`~medledger.plans.store.HistoryStore`, whose ledger skips
  batches already applied;
* encounter latest version: type-1 upsert by key into a new table version;
* daily billed windows: first arrivals only, with a 30-day lateness limit;
* patient quarantine split: two append-only file sinks (exactly once).

Runs use ``trigger(availableNow=True)``: everything that has arrived is
processed, then the query stops; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medledger.functions.columns import MONEY, date_of_millis, money, round_money, row_digest
from medledger.operators import conform as C
from medledger.operators.history import newest_rows
from medledger.plans.bronze import BRONZE_CLAIM_COLUMNS, claims_to_bronze, tagged_claims
from medledger.plans.gold import payor_claims_summary
from medledger.plans.store import HistoryStore
from medledger.session import shared_dir
from medledger.sources.commits import CommitLog, Overtaken
from medledger.sources.files import NULL_MARK, csv_headers, has_header, read_if_there, read_table, text_schema, write_table

HS = "hospital_source"


class VersionedTable:
    """A table written as numbered versions, the newest of which a commit log names.

    A version becomes visible only when its log entry is there, so readers
    never see a half-written one.  Of two writers that started from the same
    version, the second raises :class:`~medledger.sources.commits.Overtaken`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/log")
        self.seen = self.log.last()

    def read(self) -> DataFrame | None:
        """The newest version; the next commit replaces this one."""
        self.seen = self.log.last()
        return read_table(self.spark, self.seen[1]["path"]) if self.seen[0] else None

    def commit(self, df: DataFrame) -> DataFrame:
        path = write_table(df, f"{self.root}/v{self.seen[0] + 1:06d}-{uuid.uuid4().hex[:12]}")
        if not self.log.claim(self.seen[0] + 1, {"path": path}):
            raise Overtaken(f"another run has changed {self.root} in the meantime")
        self.seen = (self.seen[0] + 1, {"path": path})
        return read_table(self.spark, path)


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    shared_dir(stream.sparkSession)
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# Claims files --------------------------------------------------------------------------------------

def claim_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    return (spark.readStream.option("header", True).option("escape", '"').option("nullValue", NULL_MARK)
            .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
            .schema(text_schema(C.CLAIM_COLUMNS)).csv(folder)
            .withColumn("source_file", F.col("_metadata.file_path")))


def _good_claim_rows(spark: SparkSession, batch: DataFrame, rejected_path: str) -> DataFrame:
    files = [r[0] for r in batch.select("source_file").distinct().collect()]
    if not files:
        return batch.limit(0)
    headers = csv_headers(spark, files)
    ok = has_header(C.CLAIM_COLUMNS)
    headers.where(~ok).write.mode("append").parquet(rejected_path)
    good = headers.where(ok).select(F.col("file_path").alias("good_file"))
    return batch.join(good, F.col("source_file") == F.col("good_file"), "left_semi")


def not_among(rows: DataFrame, known: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The rows that no known row equals, NULL-safely; of the known ones only digests are shuffled."""
    digest = row_digest(columns).alias("_digest")
    return rows.select("*", digest).join(known.select(digest), "_digest", "left_anti").drop("_digest")


def append_new_bronze(spark: SparkSession, rows: DataFrame, bronze_path: str) -> DataFrame:
    """Append rows not yet in bronze; returns the rows appended."""
    new = claims_to_bronze(rows)
    have = read_if_there(spark, bronze_path)
    if have is not None:
        new = not_among(new, have, BRONZE_CLAIM_COLUMNS)
    new = new.checkpoint()
    new.write.mode("append").parquet(bronze_path)
    return new


def claims_stream_to_bronze(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    bronze, rejected = f"{out}/bronze_claims", f"{out}/rejected_files"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        append_new_bronze(spark, _good_claim_rows(spark, batch, rejected), bronze)

    _run(claim_file_stream(spark, folder), checkpoint, handle)
    return read_table(spark, bronze).select(*BRONZE_CLAIM_COLUMNS)


def _best_claim_per_key(rows: DataFrame) -> DataFrame:
    """Latest version per claim key; rows without a key are kept once each.

    Folding the same rows in twice gives the same table, so a replayed
    micro-batch changes nothing.
    """
    spec = C.CLAIMS
    return newest_rows(spec, rows).unionByName(rows.where(F.col(spec.key).isNull()).select(*spec.columns).distinct())


def payor_claims_stream_summary(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Keep the latest claim versions and the payor summary current as claim files arrive.

    Each micro-batch joins its rows to the latest-claim table in one pick per
    claim, and the summary is counted from the few columns it needs of the result.
    """
    bronze, rejected = f"{out}/bronze_claims", f"{out}/rejected_files"
    latest = VersionedTable(spark, f"{out}/claims_latest")
    summary = VersionedTable(spark, f"{out}/payor_summary")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        good = _good_claim_rows(spark, batch, rejected).checkpoint()
        append_new_bronze(spark, good, bronze)
        rows = C.conform_claims(tagged_claims(good))
        before = latest.read()
        cur = latest.commit(_best_claim_per_key(rows if before is None else before.unionByName(rows)))
        summary.read()
        summary.commit(payor_claims_summary(cur.withColumn("is_current", F.lit(True))))

    _run(claim_file_stream(spark, folder), checkpoint, handle)
    return summary.read()


# Transaction and encounter batches -----------------------------------------------------------------

def batch_file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 64) -> DataFrame:
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return rows.select(*schema.fieldNames())  # without the folder's partition columns


def _land(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame | None:
    """Everything that ever arrived on a stream, after adding what is there now.

    A daily batch may come in many files and over several triggers, so jobs
    that need whole batches read them from here once the triggers are done.
    A repeated trigger overwrites its own part.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/trigger={batch_id}")

    _run(stream, checkpoint, handle)
    landed = read_if_there(stream.sparkSession, folder)
    return landed if landed is None else landed.drop("trigger")


def whole_batches(landed: DataFrame, complete_through: datetime | None) -> DataFrame:
    """Rows of the daily batches that get no further files.

    A batch is whole once each hospital in ``landed`` has a later one, or if the
    caller knows that everything up to ``complete_through`` has arrived.
    """
    newest = landed.where(F.col(HS).isNotNull()).groupBy(HS).agg(F.max("batch_ts").alias("ts")).agg(F.min("ts")).first()[0]
    limits = [F.lit(t).cast("timestamp") for t in (newest, complete_through)]
    return landed.where((F.col("batch_ts") < limits[0]) | (F.col("batch_ts") <= limits[1]))


def whole_by_hospital(landed: DataFrame, complete_through: datetime | None) -> DataFrame:
    """As :func:`whole_batches`, but no hospital waits for another one."""
    newest = landed.groupBy(HS).agg(F.max("batch_ts")).collect()
    whole = F.coalesce(F.col("batch_ts") <= F.lit(complete_through).cast("timestamp"), F.lit(False))
    for hospital, last in newest:
        whole |= F.col(HS).eqNullSafe(F.lit(hospital)) & (F.col("batch_ts") < F.lit(last))
    return landed.where(whole)


def txn_stream_history_upsert(spark: SparkSession, folder: str, schema: StructType, out: str, checkpoint: str,
                              files_per_batch: int = 64, complete_through: datetime | None = None) -> DataFrame:
    """Transaction history kept up to date from arriving batches, one commit for each whole batch.

    The hospitals deliver on their own: a late file of one is never taken for
    a batch that the other has applied.
    """
    landed = _land(batch_file_stream(spark, folder, schema, files_per_batch), f"{out}/transactions_landed", checkpoint)
    rows = C.conform_transactions(spark.createDataFrame([], schema) if landed is None else landed)
    return HistoryStore(spark, f"{out}/transactions_history", C.TRANSACTIONS).apply(whole_by_hospital(rows, complete_through))


ENCOUNTER_LATEST_COLUMNS = (
    "EncounterKey", "srcEncounterID", "PatientID", "ProviderID", "DepartmentID", "EncounterType", "ProcedureCode",
    "EncounterDate", "InsertedDate", "srcModifiedDate", HS,
)


def latest_encounters(rows: DataFrame) -> DataFrame:
    """One row per key: greatest version, then later batch, then greatest row as text (NULL lowest).

    Picked with a partially aggregated ``max_by``, so a key repeated on many rows is cut down map-side.
    """
    rank = F.struct(F.col("srcModifiedDate"), F.col("batch_ts"),
                    *[F.col(c).cast("string") for c in ENCOUNTER_LATEST_COLUMNS])
    cols = [*ENCOUNTER_LATEST_COLUMNS, "batch_ts"]
    return rows.groupBy("EncounterKey").agg(F.max_by(F.struct(*cols), rank).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols])


def encounter_stream_latest(spark: SparkSession, folder: str, schema: StructType, out: str,
                            checkpoint: str) -> DataFrame:
    table = VersionedTable(spark, f"{out}/encounters_latest")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.where(F.col("EncounterID").isNotNull()).select(
            F.col("EncounterID").alias("srcEncounterID"), "PatientID", "ProviderID", "DepartmentID", "EncounterType",
            "ProcedureCode", "EncounterDate", "InsertedDate", F.col("ModifiedDate").alias("srcModifiedDate"),
            C.hospital_of().alias(HS), "batch_ts",
        ).withColumn("EncounterKey", F.concat("srcEncounterID", F.lit("-"), HS)).where(
            F.col("EncounterKey").isNotNull()).select(*ENCOUNTER_LATEST_COLUMNS, "batch_ts")
        prev = table.read()
        if prev is None:
            table.commit(latest_encounters(rows))
            return
        touched = rows.select("EncounterKey").distinct()
        changed = latest_encounters(prev.join(touched, "EncounterKey", "left_semi").unionByName(rows))
        table.commit(prev.join(touched, "EncounterKey", "left_anti").unionByName(changed))

    _run(batch_file_stream(spark, folder, schema, files_per_batch=16), checkpoint, handle)
    return table.read().select(*ENCOUNTER_LATEST_COLUMNS)


def daily_billed_stream_windows(spark: SparkSession, folder: str, schema: StructType, out: str, checkpoint: str,
                                lateness_days: int = 30, files_per_batch: int = 16,
                                complete_through: datetime | None = None) -> DataFrame:
    """Daily billed totals by service day from first arrivals, dropping rows later than the lateness limit.

    Each whole batch (one ``batch_ts``) is a step: a new (hospital,
    transaction) counts once, with its row of greatest ModifiedDate then
    Amount, unless its service time is below the step's watermark (greatest
    service time of all earlier batches minus the limit).  A micro-batch may
    carry several steps; they are folded in one pass: the first arrival is
    the earliest step of an id, and each step's watermark is a running
    maximum over the per-step maxima, which is a table of one row per step.
    Day totals are kept as partial sums; ``closed`` marks days the watermark
    has passed, which no later row can change.
    """
    seen, marks = f"{out}/seen_ids", f"{out}/watermark"
    limit = lateness_days * 86_400_000
    step_key = ["batch_ts", HS]

    def fold(landed: DataFrame) -> None:
        rows = landed.select("batch_ts", C.hospital_of().alias(HS), "TransactionID", "ServiceDate", "ModifiedDate",
                            "Amount")
        commit_no, totals = 0, None
        done = read_if_there(spark, marks)
        if done is not None:
            rows = rows.join(done.select(*step_key), step_key, "left_anti")
            last = done.orderBy(F.col("commit_no").desc()).first()
            commit_no, totals = last["commit_no"], last["totals"]
        rows = rows.checkpoint()
        steps = rows.groupBy(*step_key).agg(F.max("ServiceDate").alias("max_service"))
        if steps.isEmpty():
            return
        steps = steps.withColumn("new", F.lit(True))
        if done is not None:
            steps = steps.unionByName(done.select(*step_key, "max_service", F.lit(False).alias("new")))
        earlier = Window.orderBy(F.unix_micros("batch_ts")).rangeBetween(Window.unboundedPreceding, -1)
        steps = steps.withColumn("wm", F.max("max_service").over(earlier)).where("new").drop("new").checkpoint()
        valid = rows.where(F.col("TransactionID").isNotNull() & F.col(HS).isNotNull()
                           & F.col("ServiceDate").isNotNull())
        w = Window.partitionBy(HS, "TransactionID").orderBy(
            F.col("batch_ts"), F.col("ModifiedDate").desc_nulls_last(), F.col("Amount").desc_nulls_last())
        first = valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        if done is not None:
            # ids of committed steps only: rows left by an attempt that failed before its commit do not count
            known = read_table(spark, seen).join(done.select(*step_key), step_key, "left_semi")
            first = first.join(known.select(HS, "TransactionID"), [HS, "TransactionID"], "left_anti")
        first = first.join(steps.select(*step_key, "wm"), step_key).checkpoint()
        kept = first.where(F.col("wm").isNull() | (F.col("ServiceDate") >= F.col("wm") - F.lit(limit)))
        day = kept.groupBy(HS, date_of_millis("ServiceDate").alias("service_day")).agg(
            F.count(F.lit(1)).alias("transactions"), F.sum(money("Amount")).alias("billed"))
        if totals is not None:
            day = read_table(spark, totals).unionByName(day).groupBy(HS, "service_day").agg(
                F.sum("transactions").alias("transactions"), F.sum("billed").alias("billed"))
        day = day.select(HS, "service_day", F.col("transactions").cast("long"), F.col("billed").cast(MONEY))
        commit_no += 1
        new_totals = write_table(day, f"{out}/day_totals/c{commit_no:06d}")
        first.select("batch_ts", HS, "TransactionID").write.mode("append").parquet(seen)
        # The watermark rows are the commit: they name the totals version and mark the steps as done.
        steps.select(*step_key, "max_service", F.lit(commit_no).cast("long").alias("commit_no"),
                     F.lit(new_totals).alias("totals")).write.mode("append").parquet(marks)

    landed = _land(batch_file_stream(spark, folder, schema, files_per_batch), f"{out}/landed", checkpoint)
    if landed is not None:
        fold(whole_batches(landed.withColumn(HS, C.hospital_of()), complete_through))
    done = read_if_there(spark, marks)
    if done is None:
        return spark.createDataFrame([], f"{HS} string, service_day date, transactions long, billed double, closed boolean")
    wm = done.agg(F.max("max_service")).first()[0]
    t = read_table(spark, done.orderBy(F.col("commit_no").desc()).first()["totals"])
    closed = F.unix_millis(F.date_add("service_day", 1).cast("timestamp")) <= F.lit(wm - limit)
    return t.select(HS, "service_day", "transactions", round_money("billed").alias("billed"), closed.alias("closed"))


# Patient quarantine split --------------------------------------------------------------------------

PATIENT_REQUIRED = ("PatientID", "FirstName", "LastName", "SSN", "DOB")


def patient_stream(spark: SparkSession, folder_a: str, schema_a: StructType, folder_b: str,
                   schema_b: StructType) -> DataFrame:
    a = batch_file_stream(spark, folder_a, schema_a).withColumn(HS, F.lit("hos_a"))
    b = batch_file_stream(spark, folder_b, schema_b).select(
        F.col("ID").alias("PatientID"), F.col("F_Name").alias("FirstName"), F.col("M_Name").alias("MiddleName"),
        F.col("L_Name").alias("LastName"), "DOB", "Address", "Gender", "PhoneNumber", "SSN", "ModifiedDate",
        "batch_ts", F.lit("hos_b").alias(HS))
    return a.unionByName(b)


def patient_stream_quarantine_split(spark: SparkSession, folder_a: str, schema_a: StructType, folder_b: str,
                                    schema_b: StructType, out: str, checkpoint: str,
                                    complete_through: datetime | None = None) -> DataFrame:
    """Quarantine patient rows that lack a required value; the others go on to the patient history."""
    rows = patient_stream(spark, folder_a, schema_a, folder_b, schema_b)
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in PATIENT_REQUIRED])
    missing = None
    for c in PATIENT_REQUIRED:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    quarantined = rows.where(missing).select(HS, "PatientID", "batch_ts", reason.alias("reason"))
    valid = rows.where(~missing)
    q1 = (quarantined.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
          .trigger(availableNow=True).start(f"{out}/patient_quarantine"))
    q2 = (valid.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/valid")
          .trigger(availableNow=True).start(f"{out}/patients_valid"))
    q1.awaitTermination()
    q2.awaitTermination()
    landed = read_if_there(spark, f"{out}/patients_valid")
    if landed is not None:
        patients = C.finish(landed.withColumnsRenamed({"PatientID": "srcPatientID", "ModifiedDate": "srcModifiedDate"}),
                            C.PATIENTS, ("batch_ts",))
        HistoryStore(spark, f"{out}/patients_history", C.PATIENTS).apply(whole_by_hospital(patients, complete_through))
    return read_table(spark, f"{out}/patient_quarantine")
