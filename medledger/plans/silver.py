"""Silver layer: conformed snapshots and type-2 histories of both hospitals.

Snapshots (providers, departments) are rebuilt in full on every run.
Patients, encounters and transactions keep type-2 history: the backfill
replays every landed batch in ``batch_ts`` order as one Spark job (see
:mod:`medledger.operators.history`), and a daily run applies the new day's
batches to yesterday's state with the same function.  Claims and procedure
codes load from their files: a first load, then one merge per delivery.

The load jobs write their tables and return what was written; without a
``store`` path they take a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medledger.functions.columns import any_null, source_key
from medledger.operators import conform as C
from medledger.operators.history import advance_history, load_once, reference_merge
from medledger.plans.bronze import cpt_to_bronze, tagged_claims
from medledger.plans.store import HistoryStore, Release
from medledger.session import run_dir
from medledger.sources.feeds import read_feed
from medledger.sources.files import read_table, refresh_table

# Run time of the one-run loads of the claim and code files.
FILE_LOAD_RUN = "2024-07-01 05:00:00"
# Run time of the merge of the next delivery of both.
NEXT_DELIVERY_RUN = "2024-08-01 05:00:00"
# Session setting that names the folder of a published silver release for reports to read.
RELEASE_SETTING = "spark.medledger.silver"

PROVIDER_COLUMNS = (
    "NPI", "Specialization", "DeptID", "LastName", "FirstName", "src_ProviderID", "hospital_source", "ProviderID",
    "is_quarantined",
)
DEPARTMENT_COLUMNS = ("srcDeptID", "Name", "hospital_source", "DeptID", "is_quarantined")
PROVIDER_SCHEMA = (
    "NPI long, Specialization string, DeptID string, LastName string, FirstName string, src_ProviderID string, "
    "hospital_source string, ProviderID string, is_quarantined boolean")
DEPARTMENT_SCHEMA = "srcDeptID string, Name string, hospital_source string, DeptID string, is_quarantined boolean"


def not_header_row(column: str = "DeptID"):
    """Drop header rows loaded as data (the column holds its own name); NULL is kept."""
    return F.col(column).isNull() | (F.col(column) != F.lit(column))


def silver_providers(provider_feed: DataFrame) -> DataFrame:
    """Distinct conformed providers of both hospitals, each from its own rows."""
    df = provider_feed.where(not_header_row("DeptID")).select(
        "NPI", "Specialization", "DeptID", "LastName", "FirstName",
        F.col("ProviderID").alias("src_ProviderID"), C.hospital_of().alias("hospital_source"),
    )
    df = df.withColumn("ProviderID", source_key("src_ProviderID", "hospital_source")).withColumn(
        "is_quarantined", any_null(("src_ProviderID", "DeptID"))
    )
    return df.select(*PROVIDER_COLUMNS).distinct()


def silver_departments(dept_feed: DataFrame) -> DataFrame:
    """Conformed departments of both hospitals; repeated rows stay."""
    df = dept_feed.where(not_header_row("DeptID")).select(
        F.col("DeptID").alias("srcDeptID"), "Name", C.hospital_of().alias("hospital_source"),
    )
    df = df.withColumn("DeptID", source_key("srcDeptID", "hospital_source")).withColumn(
        "is_quarantined", any_null(("srcDeptID", "Name"))
    )
    return df.select(*DEPARTMENT_COLUMNS)


def patient_batches(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_patients(read_feed(spark, root, "patient_feed_a"), read_feed(spark, root, "patient_feed_b"))


def encounter_batches(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_encounters(read_feed(spark, root, "encounter_feed"))


def transaction_batches(spark: SparkSession, root: str) -> DataFrame:
    return C.conform_transactions(read_feed(spark, root, "txn_feed"))


def silver_claims_load(bronze_claims: DataFrame, run_ts=FILE_LOAD_RUN) -> DataFrame:
    """Bronze claims into an empty claims history in one run: one current row per claim key."""
    return load_once(C.CLAIMS, C.conform_claims(bronze_claims), run_ts)


def silver_cptcodes_load(bronze_cpt: DataFrame, run_ts=FILE_LOAD_RUN) -> DataFrame:
    """Bronze codes into an empty code history in one run: one current row per code."""
    return load_once(C.CPTCODES, C.conform_cptcodes(bronze_cpt), run_ts)


def claim_delivery(spark: SparkSession, root: str, feed: str = "claim_feed") -> DataFrame:
    """Conformed claims of one delivery.

    Exact repeats need no pass of their own: the pick per key ignores them.
    """
    return C.conform_claims(tagged_claims(read_feed(spark, root, feed)))


def code_delivery(spark: SparkSession, root: str, feed: str = "cpt_feed") -> DataFrame:
    return C.conform_cptcodes(cpt_to_bronze(read_feed(spark, root, feed)))


# Jobs over a feed folder -------------------------------------------------------------------------

def _refreshed(spark: SparkSession, df: DataFrame, schema: str, path: str) -> DataFrame:
    return read_table(spark, refresh_table(df, StructType.fromDDL(schema), path))


def silver_providers_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _refreshed(spark, silver_providers(read_feed(spark, root, "provider_feed")), PROVIDER_SCHEMA,
                      store or run_dir(spark, "silver-providers"))


def silver_departments_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _refreshed(spark, silver_departments(read_feed(spark, root, "dept_feed")), DEPARTMENT_SCHEMA,
                      store or run_dir(spark, "silver-departments"))


def _history(spark: SparkSession, spec: C.EntitySpec, store: str | None) -> HistoryStore:
    return HistoryStore(spark, store or run_dir(spark, f"{spec.name}-history"), spec)


def silver_patients_history_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _history(spark, C.PATIENTS, store).apply(patient_batches(spark, root))


def silver_encounters_history_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _history(spark, C.ENCOUNTERS, store).apply(encounter_batches(spark, root))


def silver_transactions_history_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _history(spark, C.TRANSACTIONS, store).apply(transaction_batches(spark, root))


def silver_claims_load_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _history(spark, C.CLAIMS, store).merge(claim_delivery(spark, root), FILE_LOAD_RUN)


def silver_cptcodes_load_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _history(spark, C.CPTCODES, store).merge(code_delivery(spark, root), FILE_LOAD_RUN)


def claims_history_merge_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Claims history after the next month's files: changed versions closed, their successors added."""
    history = _history(spark, C.CLAIMS, store)
    history.merge(claim_delivery(spark, root), FILE_LOAD_RUN)
    return history.merge(claim_delivery(spark, root, "claim_update_feed"), NEXT_DELIVERY_RUN)


def cptcodes_history_merge_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Code history after the next release of the file; replaced descriptions and statuses stay as closed rows."""
    history = _history(spark, C.CPTCODES, store)
    history.merge(code_delivery(spark, root), FILE_LOAD_RUN)
    return history.merge(code_delivery(spark, root, "cpt_update_feed"), NEXT_DELIVERY_RUN)


def silver_history_reference_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Patient history under the close-without-insert merge, for parity with legacy loads."""
    return reference_merge(C.PATIENTS, patient_batches(spark, root))


class Silver:
    """The silver tables that reports read.

    They come from the published release in ``release`` (by default the folder
    that the session setting ``spark.medledger.silver`` names).  Without one
    they are built from the feed folder, lazily and once for all marts.
    """

    def __init__(self, spark: SparkSession, root: str, release: str | None = None):
        self.spark, self.root = spark, root
        folder = release or spark.conf.get(RELEASE_SETTING, None)
        self._release = Release(spark, folder) if folder else None
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._release.read(name) if self._release else build()
        return self._cache[name]

    @property
    def providers(self) -> DataFrame:
        return self._get("silver_providers", lambda: silver_providers(read_feed(self.spark, self.root, "provider_feed")))

    @property
    def departments(self) -> DataFrame:
        return self._get("silver_departments", lambda: silver_departments(read_feed(self.spark, self.root, "dept_feed")))

    @property
    def patients(self) -> DataFrame:
        return self._get("silver_patients_history",
                         lambda: advance_history(C.PATIENTS, patient_batches(self.spark, self.root)))

    def patients_since(self, when: str) -> DataFrame:
        """Patient versions without most of those closed before a time, for views of a past day."""
        return self._release.read("silver_patients_history", since=when) if self._release else self.patients

    @property
    def encounters(self) -> DataFrame:
        return self._get("silver_encounters_history",
                         lambda: advance_history(C.ENCOUNTERS, encounter_batches(self.spark, self.root)))

    @property
    def transactions(self) -> DataFrame:
        return self._get("silver_transactions_history",
                         lambda: advance_history(C.TRANSACTIONS, transaction_batches(self.spark, self.root)))

    @property
    def claims(self) -> DataFrame:
        return self._get("claims_history_merge",
                         lambda: load_once(C.CLAIMS, claim_delivery(self.spark, self.root), FILE_LOAD_RUN))

    @property
    def cptcodes(self) -> DataFrame:
        return self._get("cptcodes_history_merge",
                         lambda: load_once(C.CPTCODES, code_delivery(self.spark, self.root), FILE_LOAD_RUN))


# Reference SQL (DuckDB, feed tables as views) stating what the snapshot loads return.
SILVER_PROVIDERS_SQL = """
WITH p AS (
  SELECT *, CASE datasource WHEN 'hosa' THEN 'hos_a' WHEN 'hosb' THEN 'hos_b' END AS hs
  FROM provider_feed WHERE DeptID IS NULL OR DeptID <> 'DeptID')
SELECT DISTINCT NPI, Specialization, DeptID, LastName, FirstName, ProviderID AS src_ProviderID,
       hs AS hospital_source, ProviderID || '-' || hs AS ProviderID,
       (ProviderID IS NULL OR DeptID IS NULL) AS is_quarantined
FROM p
"""

SILVER_DEPARTMENTS_SQL = """
WITH d AS (
  SELECT *, CASE datasource WHEN 'hosa' THEN 'hos_a' WHEN 'hosb' THEN 'hos_b' END AS hs
  FROM dept_feed WHERE DeptID IS NULL OR DeptID <> 'DeptID')
SELECT DeptID AS srcDeptID, Name, hs AS hospital_source, DeptID || '-' || hs AS DeptID,
       (DeptID IS NULL OR Name IS NULL) AS is_quarantined
FROM d
"""


def history_sql(conformed: str, spec: C.EntitySpec, run: str = "timezone('UTC', batch_ts)") -> str:
    """DuckDB SQL for the type-2 history of ``conformed`` rows (the entity's columns plus ``batch_ts``).

    It states the same rules as :func:`medledger.operators.history.advance_history`
    for a replay from an empty table, for comparing the two engines.
    """
    cols = ", ".join(spec.columns)
    key, ver = spec.key, spec.version_col
    text_order = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in spec.columns)
    lags = ", ".join(f"lag({c}) OVER w AS p__{c}" for c in spec.tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM p__{c}" for c in spec.tracked)
    return f"""
WITH src AS (SELECT {cols}, {run} AS run_ts FROM ({conformed}) conformed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key}, run_ts ORDER BY {ver} DESC NULLS LAST, {text_order}) AS rn
  FROM src WHERE {key} IS NOT NULL),
cand AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
mx AS (
  SELECT *, max({ver}) OVER (PARTITION BY {key} ORDER BY run_ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM cand),
not_older AS (SELECT * EXCLUDE (prev_max) FROM mx WHERE prev_max IS NULL OR {ver} >= prev_max),
lagged AS (
  SELECT *, row_number() OVER w AS pos, {lags}
  FROM not_older WINDOW w AS (PARTITION BY {key} ORDER BY run_ts)),
accepted AS (SELECT * FROM lagged WHERE pos = 1 OR {changed}),
versions AS (
  SELECT {cols}, run_ts AS inserted_date, lead(run_ts) OVER (PARTITION BY {key} ORDER BY run_ts) AS modified_date
  FROM accepted),
null_keys AS (SELECT {cols}, min(run_ts) AS inserted_date FROM src WHERE {key} IS NULL GROUP BY ALL)
SELECT {cols}, inserted_date, modified_date, modified_date IS NULL AS is_current FROM versions
UNION ALL
SELECT {cols}, inserted_date, CAST(NULL AS TIMESTAMP), TRUE FROM null_keys
"""


_HS_CASE = "CASE datasource WHEN 'hosa' THEN 'hos_a' WHEN 'hosb' THEN 'hos_b' END"

PATIENTS_CONFORMED_SQL = """
SELECT srcPatientID || '-' || hospital_source AS PatientKey, *,
       (srcPatientID IS NULL OR FirstName IS NULL OR LastName IS NULL OR SSN IS NULL OR DOB IS NULL) AS is_quarantined
FROM (
  SELECT PatientID AS srcPatientID, FirstName, MiddleName, LastName, DOB, Address, Gender, PhoneNumber,
         ModifiedDate AS srcModifiedDate, SSN, 'hos_a' AS hospital_source, batch_ts FROM patient_feed_a
  UNION ALL
  SELECT ID, F_Name, M_Name, L_Name, DOB, Address, Gender, PhoneNumber, ModifiedDate, SSN, 'hos_b', batch_ts
  FROM patient_feed_b) p
"""

ENCOUNTERS_CONFORMED_SQL = f"""
SELECT srcEncounterID || '-' || hospital_source AS EncounterKey, *,
       (srcEncounterID IS NULL OR EncounterDate IS NULL OR EncounterType IS NULL OR PatientID IS NULL) AS is_quarantined
FROM (
  SELECT EncounterID AS srcEncounterID, ModifiedDate AS srcModifiedDate, InsertedDate, ProcedureCode, DepartmentID,
         ProviderID, EncounterDate, PatientID, EncounterType, {_HS_CASE} AS hospital_source, batch_ts
  FROM encounter_feed) e
"""

TRANSACTIONS_CONFORMED_SQL = f"""
SELECT srcTransactionID || '-' || hospital_source AS TransactionKey, *,
       (srcTransactionID IS NULL OR DeptID IS NULL OR EncounterID IS NULL OR PatientID IS NULL OR ProviderID IS NULL
        OR PayorID IS NULL OR AmountType IS NULL OR Amount IS NULL OR ProcedureCode IS NULL OR PaidAmount IS NULL)
         AS is_quarantined
FROM (
  SELECT TransactionID AS srcTransactionID, DeptID, EncounterID, PatientID, MedicaidID, ProviderID, MedicareID,
         ClaimID, PayorID, ModifiedDate AS srcModifiedDate, InsertDate AS srcInsertDate, LineOfBusiness, ICDCode,
         AmountType, Amount, VisitType, ProcedureCode, PaidDate, ServiceDate, VisitDate, PaidAmount,
         {_HS_CASE} AS hospital_source, batch_ts
  FROM txn_feed) t
"""

# Reference SQL (DuckDB, feed tables as views) for the history tables.
SILVER_PATIENTS_HISTORY_SQL = history_sql(PATIENTS_CONFORMED_SQL, C.PATIENTS)
SILVER_ENCOUNTERS_HISTORY_SQL = history_sql(ENCOUNTERS_CONFORMED_SQL, C.ENCOUNTERS)
SILVER_TRANSACTIONS_HISTORY_SQL = history_sql(TRANSACTIONS_CONFORMED_SQL, C.TRANSACTIONS)

_CLAIM_TEXT_ORDER = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in C.CLAIMS.columns)
_CLAIM_COLS = ", ".join(C.CLAIMS.columns)

SILVER_CLAIMS_LOAD_SQL = f"""
WITH b AS (
  SELECT DISTINCT ClaimID, TransactionID, PatientID, EncounterID, ProviderID, DeptID, ServiceDate, ClaimDate,
         PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType, Deductible, Coinsurance, Copay, InsertDate,
         ModifiedDate,
         CASE WHEN contains(source_file, 'hospital1') THEN 'hos_a'
              WHEN contains(source_file, 'hospital2') THEN 'hos_b' END AS hospital_source
  FROM claim_feed),
k AS (
  SELECT ClaimID || '-' || hospital_source AS ClaimKey, ClaimID AS srcClaimID, TransactionID, PatientID, EncounterID,
         ProviderID, DeptID, ServiceDate, ClaimDate, PayorID, ClaimAmount, PaidAmount, ClaimStatus, PayorType,
         Deductible, Coinsurance, Copay, InsertDate AS srcInsertDate, ModifiedDate AS srcModifiedDate, hospital_source,
         (ClaimID IS NULL OR TransactionID IS NULL OR PatientID IS NULL OR EncounterID IS NULL OR ProviderID IS NULL
          OR DeptID IS NULL OR ClaimDate IS NULL OR PayorID IS NULL OR ClaimAmount IS NULL) AS is_quarantined
  FROM b),
pick AS (
  SELECT *, row_number() OVER (PARTITION BY ClaimKey ORDER BY srcModifiedDate DESC NULLS LAST, {_CLAIM_TEXT_ORDER}) rn
  FROM k WHERE ClaimKey IS NOT NULL)
SELECT {_CLAIM_COLS}, TIMESTAMP '2024-07-01 05:00:00' AS inserted_date, CAST(NULL AS TIMESTAMP) AS modified_date,
       TRUE AS is_current
FROM pick WHERE rn = 1
UNION ALL
SELECT {_CLAIM_COLS}, TIMESTAMP '2024-07-01 05:00:00', CAST(NULL AS TIMESTAMP), TRUE FROM k WHERE ClaimKey IS NULL
"""

SILVER_CPTCODES_LOAD_SQL = """
WITH k AS (
  SELECT Procedure_Code_Category, CPT_Codes, Procedure_Code_Descriptions, Code_Status,
         (CPT_Codes IS NULL OR Code_Status IS NULL) AS is_quarantined
  FROM cpt_feed),
pick AS (
  SELECT *, row_number() OVER (PARTITION BY CPT_Codes ORDER BY Procedure_Code_Descriptions DESC NULLS LAST,
                               Procedure_Code_Category DESC NULLS LAST, Code_Status DESC NULLS LAST) AS rn
  FROM k WHERE CPT_Codes IS NOT NULL)
SELECT Procedure_Code_Category, CPT_Codes, Procedure_Code_Descriptions, Code_Status, is_quarantined,
       TIMESTAMP '2024-07-01 05:00:00' AS inserted_date, CAST(NULL AS TIMESTAMP) AS modified_date, TRUE AS is_current
FROM pick WHERE rn = 1
UNION ALL
SELECT DISTINCT Procedure_Code_Category, CPT_Codes, Procedure_Code_Descriptions, Code_Status, is_quarantined,
       TIMESTAMP '2024-07-01 05:00:00', CAST(NULL AS TIMESTAMP), TRUE
FROM k WHERE CPT_Codes IS NULL
"""
