"""Conform both hospitals' feeds to one data model.

Each entity is data: its output columns, key, required columns (a NULL in
any of them quarantines the row) and tracked columns (a change in any of
them makes a new history version).  One conform step and one history merge
serve every entity and any number of hospitals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.functions.columns import any_null, source_key

# Database feeds name their hospital by datasource code; silver tags rows with these labels.
HOSPITAL_LABELS = {"hosa": "hos_a", "hosb": "hos_b"}

# Claims files name their hospital in the path; bronze tags rows with these labels (case-sensitive).
CLAIM_FILE_TAGS = (("hospital1", "Hospital-A"), ("hospital2", "Hospital-B"))

# Bronze claim labels as silver hospital labels.
CLAIM_LABELS = {"Hospital-A": "hos_a", "Hospital-B": "hos_b"}

HISTORY_COLUMNS = ("inserted_date", "modified_date", "is_current")


@dataclass(frozen=True)
class EntitySpec:
    """What silver keeps for one entity."""

    name: str
    key: str
    id_col: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    tracked: tuple[str, ...]
    version_col: str
    #: Whether a lower value of the version column marks an older row.
    ordered: bool = True


PATIENTS = EntitySpec(
    name="patients",
    key="PatientKey",
    id_col="srcPatientID",
    columns=(
        "PatientKey", "srcPatientID", "FirstName", "MiddleName", "LastName", "DOB", "Address", "Gender",
        "PhoneNumber", "srcModifiedDate", "SSN", "hospital_source", "is_quarantined",
    ),
    required=("srcPatientID", "FirstName", "LastName", "SSN", "DOB"),
    tracked=("Address", "PhoneNumber", "srcModifiedDate", "hospital_source", "is_quarantined"),
    version_col="srcModifiedDate",
)

ENCOUNTERS = EntitySpec(
    name="encounters",
    key="EncounterKey",
    id_col="srcEncounterID",
    columns=(
        "EncounterKey", "srcEncounterID", "srcModifiedDate", "InsertedDate", "ProcedureCode", "DepartmentID",
        "ProviderID", "EncounterDate", "PatientID", "EncounterType", "hospital_source", "is_quarantined",
    ),
    required=("srcEncounterID", "EncounterDate", "EncounterType", "PatientID"),
    tracked=(
        "srcModifiedDate", "InsertedDate", "ProcedureCode", "DepartmentID", "ProviderID", "EncounterDate",
        "EncounterType", "hospital_source", "is_quarantined",
    ),
    version_col="srcModifiedDate",
)

_TXN_SOURCE_COLUMNS = (
    "srcTransactionID", "DeptID", "EncounterID", "PatientID", "MedicaidID", "ProviderID", "MedicareID",
    "ClaimID", "PayorID", "srcModifiedDate", "srcInsertDate", "LineOfBusiness", "ICDCode", "AmountType",
    "Amount", "VisitType", "ProcedureCode", "PaidDate", "ServiceDate", "VisitDate", "PaidAmount",
)

TRANSACTIONS = EntitySpec(
    name="transactions",
    key="TransactionKey",
    id_col="srcTransactionID",
    columns=("TransactionKey", *_TXN_SOURCE_COLUMNS, "hospital_source", "is_quarantined"),
    required=(
        "srcTransactionID", "DeptID", "EncounterID", "PatientID", "ProviderID", "PayorID", "AmountType",
        "Amount", "ProcedureCode", "PaidAmount",
    ),
    tracked=_TXN_SOURCE_COLUMNS,
    version_col="srcModifiedDate",
)

CLAIM_COLUMNS = (
    "ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "ServiceDate", "ClaimDate",
    "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay",
    "InsertDate", "ModifiedDate",
)

CLAIMS = EntitySpec(
    name="claims",
    key="ClaimKey",
    id_col="srcClaimID",
    columns=(
        "ClaimKey", "srcClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
        "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType",
        "Deductible", "Coinsurance", "Copay", "srcInsertDate", "srcModifiedDate", "hospital_source",
        "is_quarantined",
    ),
    required=(
        "srcClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "ClaimDate",
        "PayorID", "ClaimAmount",
    ),
    tracked=(
        "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "ServiceDate", "ClaimDate",
        "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType", "Deductible", "Coinsurance",
        "Copay", "hospital_source", "is_quarantined",
    ),
    version_col="srcModifiedDate",
)

CPT_COLUMNS = ("Procedure_Code_Category", "CPT_Codes", "Procedure_Code_Descriptions", "Code_Status")

CPTCODES = EntitySpec(
    name="cptcodes",
    key="CPT_Codes",
    id_col="CPT_Codes",
    columns=(*CPT_COLUMNS, "is_quarantined"),
    required=("CPT_Codes", "Code_Status"),
    tracked=("Procedure_Code_Category", "Procedure_Code_Descriptions", "Code_Status", "is_quarantined"),
    version_col="Procedure_Code_Descriptions",
    ordered=False,
)


def label_map(column: str | Column, labels: dict[str, str]) -> Column:
    """Map codes to labels; unknown codes give NULL."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for code, label in labels.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr


def hospital_of(datasource: str = "datasource") -> Column:
    return label_map(datasource, HOSPITAL_LABELS)


def finish(df: DataFrame, spec: EntitySpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add the key and quarantine flag and put the entity's columns in order."""
    return df.withColumn(spec.key, source_key(spec.id_col, "hospital_source")).withColumn(
        "is_quarantined", any_null(spec.required)
    ).select(*spec.columns, *extra)


def conform_patients(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Both patient layouts as one: B's ID/F_Name/M_Name/L_Name read as A's names."""
    common = ("DOB", "Address", "Gender", "PhoneNumber", "SSN", "batch_ts")
    a = feed_a.select(
        F.col("PatientID").alias("srcPatientID"), "FirstName", "MiddleName", "LastName",
        F.col("ModifiedDate").alias("srcModifiedDate"), *common, F.lit("hos_a").alias("hospital_source"),
    )
    b = feed_b.select(
        F.col("ID").alias("srcPatientID"), F.col("F_Name").alias("FirstName"), F.col("M_Name").alias("MiddleName"),
        F.col("L_Name").alias("LastName"), F.col("ModifiedDate").alias("srcModifiedDate"), *common,
        F.lit("hos_b").alias("hospital_source"),
    )
    return finish(a.unionByName(b), PATIENTS, ("batch_ts",))


def conform_encounters(feed: DataFrame) -> DataFrame:
    df = feed.select(
        F.col("EncounterID").alias("srcEncounterID"), F.col("ModifiedDate").alias("srcModifiedDate"),
        "InsertedDate", "ProcedureCode", "DepartmentID", "ProviderID", "EncounterDate", "PatientID",
        "EncounterType", hospital_of().alias("hospital_source"), "batch_ts",
    )
    return finish(df, ENCOUNTERS, ("batch_ts",))


def conform_transactions(feed: DataFrame) -> DataFrame:
    renamed = {"TransactionID": "srcTransactionID", "ModifiedDate": "srcModifiedDate", "InsertDate": "srcInsertDate"}
    src = {v: k for k, v in renamed.items()}
    df = feed.select(
        *[F.col(src.get(c, c)).alias(c) for c in _TXN_SOURCE_COLUMNS],
        hospital_of().alias("hospital_source"), "batch_ts",
    )
    return finish(df, TRANSACTIONS, ("batch_ts",))


def conform_claims(bronze: DataFrame) -> DataFrame:
    """Bronze claims in the silver layout; bronze hospital labels become silver ones, values stay text."""
    df = bronze.select(
        F.col("ClaimID").alias("srcClaimID"),
        *[c for c in CLAIM_COLUMNS if c not in ("ClaimID", "InsertDate", "ModifiedDate")],
        F.col("InsertDate").alias("srcInsertDate"), F.col("ModifiedDate").alias("srcModifiedDate"),
        label_map("hospital_source", CLAIM_LABELS).alias("hospital_source"),
    )
    return finish(df, CLAIMS)


def conform_cptcodes(bronze: DataFrame) -> DataFrame:
    return bronze.select(*CPT_COLUMNS).withColumn("is_quarantined", any_null(CPTCODES.required))
