"""Extracts for research, without direct identifiers."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.columns import date_of_millis
from medledger.operators.history import current_rows
from medledger.plans.silver import Silver
from medledger.session import run_dir
from medledger.sources.files import read_table, write_table

# Session setting with the secret of the patient tokens.
SECRET_SETTING = "spark.medledger.tokenSecret"
HIGHEST_AGE = 90


def deidentified_encounters(patients: DataFrame, encounters: DataFrame, secret: str) -> DataFrame:
    """Current encounters with a patient token, years instead of dates, and the highest ages pooled."""
    # A Python function keeps the secret out of the query plan, and so out of logs; it sees each patient once.
    @F.pandas_udf("string")
    def token(hospital: pd.Series, patient: pd.Series) -> pd.Series:
        return pd.Series([hmac.new(secret.encode(), f"{h}\0{p}".encode(), hashlib.sha256).hexdigest()
                          for h, p in zip(hospital, patient, strict=True)], dtype=object)

    people = current_rows(patients).where(F.col("hospital_source").isNotNull()).select(
        "hospital_source", F.col("srcPatientID").alias("PatientID"), "Gender", F.year(date_of_millis("DOB")).alias("born"),
        token("hospital_source", "srcPatientID").alias("patient_token"))
    visits = current_rows(encounters).select(
        "hospital_source", "PatientID", F.year(date_of_millis("EncounterDate")).alias("encounter_year"), "EncounterType",
        "ProcedureCode")
    return visits.join(people, ["hospital_source", "PatientID"]).select(
        "patient_token", F.least(F.col("encounter_year") - F.col("born"), F.lit(HIGHEST_AGE)).alias("age"), "Gender",
        "encounter_year", "EncounterType", "ProcedureCode")


def deidentified_encounter_extract_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the extract and return it.

    Without a secret in the session's settings each run draws its own, and
    tokens of different runs can't be matched.
    """
    silver = Silver(spark, root)
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    extract = deidentified_encounters(silver.patients, silver.encounters, secret)
    return read_table(spark, write_table(extract, out or run_dir(spark, "research-encounters")))
