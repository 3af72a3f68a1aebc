"""Bronze layer: claims and procedure-code file rows as loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.conform import CLAIM_COLUMNS, CLAIM_FILE_TAGS, CPT_COLUMNS
from medledger.sources.feeds import read_feed
from medledger.sources.files import read_csv_folder, read_table, write_table

BRONZE_CLAIM_COLUMNS = (*CLAIM_COLUMNS, "hospital_source")

# Header names of the procedure-code file; spaces become underscores in bronze.
CPT_FILE_HEADER = ("Procedure Code Category", "CPT Codes", "Procedure Code Descriptions", "Code Status")


def tag_from_path(path_col: str = "source_file"):
    """Hospital label from the file path (case-sensitive); NULL when the path names none."""
    c = F.col(path_col)
    expr = None
    for needle, label in CLAIM_FILE_TAGS:
        cond = c.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def tagged_claims(claim_rows: DataFrame) -> DataFrame:
    """Claim file rows with their hospital tag, values kept exactly as text."""
    return claim_rows.select(*CLAIM_COLUMNS, tag_from_path("source_file").alias("hospital_source"))


def claims_to_bronze(claim_rows: DataFrame) -> DataFrame:
    """Tag every claim row with its hospital and drop exact repeats (NULLs compare equal)."""
    return tagged_claims(claim_rows).distinct()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Replace each space in column names with ``_``; case is kept."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def cpt_to_bronze(cpt_rows: DataFrame) -> DataFrame:
    """Every procedure-code row, repeats kept, names as in the feed with spaces as underscores."""
    return normalize_headers(cpt_rows).select(*CPT_COLUMNS)


def claims_to_bronze_job(spark: SparkSession, feed_root: str) -> DataFrame:
    return claims_to_bronze(read_feed(spark, feed_root, "claim_feed"))


def cpt_to_bronze_job(spark: SparkSession, feed_root: str) -> DataFrame:
    return cpt_to_bronze(read_feed(spark, feed_root, "cpt_feed"))


# Jobs over folders of CSV files ------------------------------------------------------------------

def claim_files_to_bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replace the bronze claims table with the rows of every claims file in a folder.

    Files whose header names or order differ are left out and listed, with
    their header, in the table ``<table>_rejected``.
    """
    rows, rejected = read_csv_folder(spark, folder, CLAIM_COLUMNS)
    write_table(rejected, f"{table}_rejected")
    return read_table(spark, write_table(claims_to_bronze(rows), table))


def cpt_files_to_bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replace the bronze procedure-code table with the rows of the code file."""
    rows, rejected = read_csv_folder(spark, folder, CPT_FILE_HEADER)
    write_table(rejected, f"{table}_rejected")
    return read_table(spark, write_table(cpt_to_bronze(rows.drop("source_file")), table))


# Reference SQL (DuckDB, feed tables as views) stating what the bronze loads return.
CLAIMS_TO_BRONZE_SQL = """
SELECT DISTINCT ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate,
       PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, InsertDate,
       ModifiedDate,
       CASE WHEN contains(source_file, 'hospital1') THEN 'Hospital-A'
            WHEN contains(source_file, 'hospital2') THEN 'Hospital-B' END AS hospital_source
FROM claim_feed
"""

CPT_TO_BRONZE_SQL = """
SELECT Procedure_Code_Category, CPT_Codes, Procedure_Code_Descriptions, Code_Status FROM cpt_feed
"""
