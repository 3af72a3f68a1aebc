"""Patients seen in any range of days, exactly, from counts that can be added up.

Distinct patients of several days can't be summed, because one may come on
each of them.  But in a range each patient has exactly one first visit, the one
whose previous visit lies before the range.  So the state keeps, for every
department and day, how many patients came and when they had been there
before.  The patients of a range are the sum over its days of those whose
previous visit lies before it.  Patients themselves needn't be read again.

A new batch changes the visits of few patients.  Only the months that hold
their days are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medledger.functions.columns import date_of_millis
from medledger.operators.conform import ENCOUNTERS
from medledger.plans.pipeline import REFRESH_DAY
from medledger.plans.silver import encounter_batches
from medledger.plans.store import HistoryStore
from medledger.session import run_dir, use_utc
from medledger.sources.parts import PartTable, added_up, labels

HS = "hospital_source"
WINDOWS = (7, 30, 90)
FIRST_DAY, LAST_DAY = "2024-01-01", "2024-06-30"
VISITS = f"{HS} string, DepartmentID string, PatientID string, day date, visits long"
RETURNS = f"{HS} string, DepartmentID string, day date, previous date, patients long"


def month_of(day: str) -> Column:
    return F.date_format(day, "yyyy-MM")


def visit_changes(encounters: DataFrame, after: str | None = None) -> DataFrame:
    """Visits by department, patient and day that an encounter history gained or lost since a run."""
    opened = F.lit(True) if after is None else F.col("inserted_date") > F.lit(after).cast("timestamp")
    closed = F.lit(True) if after is None else F.col("modified_date") > F.lit(after).cast("timestamp")
    change = F.when(opened, 1).otherwise(0) - F.when(F.col("modified_date").isNotNull() & closed, 1).otherwise(0)
    valid = encounters.where(~F.col("is_quarantined") & F.col("DepartmentID").isNotNull())
    return added_up([valid.select(HS, "DepartmentID", "PatientID", date_of_millis("EncounterDate").alias("day"),
                                  change.cast("long").alias("visits"))], [HS, "DepartmentID", "PatientID", "day"], "visits")


def returns(visits: DataFrame, sign: int = 1) -> DataFrame:
    """Patients by department, day and day of their previous visit there."""
    w = Window.partitionBy(HS, "DepartmentID", "PatientID").orderBy("day")
    seen = visits.select(HS, "DepartmentID", "day", F.lag("day").over(w).alias("previous"))
    return seen.groupBy(HS, "DepartmentID", "day", "previous").agg((sign * F.count("*")).alias("patients"))


class Activity:
    """The stored state: visits by patient, and patients by day and previous visit."""

    def __init__(self, spark: SparkSession, root: str):
        self.visits = PartTable(spark, f"{root}/visits", StructType.fromDDL(VISITS))
        self.returns = PartTable(spark, f"{root}/returns", StructType.fromDDL(RETURNS))

    def update(self, changes: DataFrame) -> None:
        """Bring the state up to date with the changes of new batches."""
        who, month = [HS, "DepartmentID", "PatientID"], month_of("day")
        changes = changes.checkpoint()
        old = self.visits.read().join(changes.select(who).distinct(), who, "left_semi")
        new = added_up([old, changes], [*who, "day"], "visits")
        counts = added_up([returns(new), returns(old, -1)], [HS, "DepartmentID", "day", "previous"], "patients").checkpoint()
        for table, rows, keys, amount in (
                (self.returns, counts, [HS, "DepartmentID", "day", "previous"], "patients"),
                (self.visits, changes, [*who, "day"], "visits")):
            touched = labels(rows, month)
            table.replace(added_up([table.read(touched), rows], keys, amount), month, touched)

    def patients_between(self, first: str, last: str) -> DataFrame:
        """Distinct patients of each department from the first to the last day."""
        start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
        new = F.col("day").between(start, end) & (F.col("previous").isNull() | (F.col("previous") < start))
        return self.returns.read().where(new).groupBy(HS, "DepartmentID").agg(F.sum("patients").alias("patients"))


def rolling_patients(counts: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Distinct patients of the last 7, 30 and 90 days by department and day, from the counts by previous visit.

    Those who came on a day count in a window from then on, or from when their
    previous visit has left it, until the day itself leaves it.
    """
    names = [f"patients_{w}d" for w in WINDOWS]

    def event(day: Column, window: int, sign: int) -> Column:
        return F.struct(day.alias("at"), *[
            (F.col("patients") * sign if w == window else F.lit(0)).cast("long").alias(n) for w, n in zip(WINDOWS, names, strict=True)])

    events = [e for w in WINDOWS for e in (
        event(F.greatest(F.col("day"), F.date_add("previous", w)), w, 1), event(F.date_add("day", w), w, -1))]
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    steps = counts.select(HS, "DepartmentID", F.inline(F.array(*events))).where(F.col("at") <= end).groupBy(
        HS, "DepartmentID", F.greatest("at", start).alias("day")).agg(*[F.sum(n).alias(n) for n in names])
    days = steps.select(HS, "DepartmentID").distinct().select(
        HS, "DepartmentID", F.explode(F.sequence(start, end)).alias("day"), *[F.lit(0).cast("long").alias(n) for n in names])
    so_far = Window.partitionBy(HS, "DepartmentID").orderBy("day")
    daily = steps.unionByName(days).groupBy(HS, "DepartmentID", "day").agg(*[F.sum(n).alias(n) for n in names])
    return daily.select(HS, "DepartmentID", "day", *[F.sum(n).over(so_far).alias(n) for n in names]).where(f"{names[-1]} > 0")


def active_patients_rolling_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolling patient counts from the state of the day before, updated with the last day's batches."""
    use_utc(spark)
    base = run_dir(spark, "activity")
    activity, store, batches = Activity(spark, base), HistoryStore(spark, f"{base}/encounters", ENCOUNTERS), encounter_batches(spark, root)
    before = f"{REFRESH_DAY} 00:00:00"
    activity.update(visit_changes(store.apply(batches.where(F.col("batch_ts") < F.lit(before).cast("timestamp")))))
    store.apply(batches)
    activity.update(visit_changes(store.rows(store.head(), since=before), before))
    return rolling_patients(activity.returns.read())


# Reference SQL (DuckDB): the same counts straight from the current encounters, given as the view ``encounters``.
ACTIVE_PATIENTS_SQL = """
WITH v AS (
  SELECT DISTINCT hospital_source, DepartmentID, PatientID, CAST(epoch_ms(EncounterDate) AS DATE) AS seen
  FROM encounters WHERE is_current AND NOT is_quarantined AND DepartmentID IS NOT NULL),
d AS (SELECT CAST(t AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) g(t))
SELECT hospital_source, DepartmentID, day,
       count(DISTINCT PatientID) FILTER (seen > day - 7) AS patients_7d,
       count(DISTINCT PatientID) FILTER (seen > day - 30) AS patients_30d,
       count(DISTINCT PatientID) AS patients_90d
FROM d JOIN v ON seen <= day AND seen > day - 90
GROUP BY ALL
"""
