"""Which providers see the same patients soon after one another.

An encounter follows another provider's if that provider saw the patient in
the 30 days before.  Encounters are not paired with each other.  Time is cut
into steps of 30 days, so whom an encounter follows depends on two dates of
each earlier provider: its first encounter in the same step and its last one
in the step before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.history import current_rows
from medledger.plans.silver import Silver

HS = "hospital_source"
STEP = 30 * 86_400_000
PATIENT = (HS, "PatientID")


def provider_patient_sharing(encounters: DataFrame) -> DataFrame:
    """Shared patients and follow-up encounters of every ordered pair of providers in a hospital.

    Rows without a provider, patient or date take no part.
    """
    seen = (current_rows(encounters).where("ProviderID IS NOT NULL AND EncounterDate IS NOT NULL")
            .groupBy(*PATIENT, "ProviderID", F.col("EncounterDate").alias("at")).agg(F.count("*").alias("n"))
            .withColumn("step", F.col("at") - F.pmod("at", F.lit(STEP))))
    blocks = seen.groupBy(*PATIENT, "step", "ProviderID").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n"))

    # Encounters in a step follow a provider if later than ``after`` or not later than ``until``.
    here = blocks.select(*PATIENT, "step", F.col("ProviderID").alias("from_provider"), F.col("first").alias("after"),
                         F.lit(None).cast("long").alias("until"))
    carried = blocks.select(*PATIENT, F.col("step") + STEP, "ProviderID", F.lit(None).cast("long"), F.col("last") + STEP)
    reach = here.union(carried).groupBy(*PATIENT, "step", "from_provider").agg(
        F.coalesce(F.min("after"), F.lit((1 << 63) - 1)).alias("after"),
        F.coalesce(F.min("until"), F.lit(-(1 << 63))).alias("until"))

    # Most steps of a provider are followed as a whole or not at all; only the others need their single dates.
    met = (blocks.withColumnRenamed("ProviderID", "to_provider").join(reach, [*PATIENT, "step"])
           .where("to_provider <> from_provider AND (last > after OR first <= until)")
           .withColumn("whole", F.expr("until >= after OR first > after OR last <= until")))
    pair = [*PATIENT, "from_provider", "to_provider"]
    dated = seen.withColumnRenamed("ProviderID", "to_provider")
    partly = (met.where("NOT whole").drop("n", "first", "last").join(dated, [*PATIENT, "step", "to_provider"])
              .where("at > after OR at <= until").select(*pair, "n"))
    follow = met.where("whole").select(*pair, "n").unionByName(partly)
    return (follow.groupBy(*pair).agg(F.sum("n").alias("n"))
            .groupBy(HS, "from_provider", "to_provider")
            .agg(F.count("*").alias("shared_patients"), F.sum("n").alias("follow_ups")))


def provider_patient_sharing_job(spark: SparkSession, root: str) -> DataFrame:
    return provider_patient_sharing(Silver(spark, root).encounters)


# Reference SQL (DuckDB) over a table ``encounters`` of current, valid rows: every pair of encounters.
PROVIDER_PATIENT_SHARING_SQL = """
SELECT a.hospital_source, a.ProviderID AS from_provider, b.ProviderID AS to_provider,
       count(DISTINCT a.PatientID) AS shared_patients, count(DISTINCT b.EncounterKey) AS follow_ups
FROM encounters a JOIN encounters b
  ON a.hospital_source = b.hospital_source AND a.PatientID = b.PatientID AND a.ProviderID <> b.ProviderID
 AND b.EncounterDate > a.EncounterDate AND b.EncounterDate - a.EncounterDate <= 2592000000
GROUP BY ALL
"""
