"""Patient identity resolution across hospitals as connected components.

Records are linked through shared blocking keys (a non-NULL SSN, or the same
birth date with equal normalised first and last names).  Instead of pairing
the records of a key with each other, every record is connected to its keys
(a bipartite graph, one edge per record and key), and connected components
are found in that graph, so a key shared by a huge number of records costs no
more than its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.components import connected_components
from medledger.plans.silver import Silver
from medledger.session import run_dir, shared_dir
from medledger.sources.files import read_table, write_table

HS = "hospital_source"


def identity_edges(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): nodes are current (hospital, patient id) records, edges link them to keys."""
    p = patients.where(F.col("is_current") & F.col("srcPatientID").isNotNull()).select(
        HS, "srcPatientID", F.concat(F.col(HS), F.lit(":"), F.col("srcPatientID")).alias("node"),
        "SSN", "DOB", F.lower(F.trim("FirstName")).alias("fn"), F.lower(F.trim("LastName")).alias("ln"))
    nodes = p.select("node", HS, "srcPatientID").distinct()
    by_ssn = p.where(F.col("SSN").isNotNull()).select(
        "node", F.to_json(F.struct(F.lit("ssn").alias("k"), F.col("SSN").alias("v"))).alias("block"))
    by_name = p.where(F.col("DOB").isNotNull() & F.col("fn").isNotNull() & F.col("ln").isNotNull()).select(
        "node", F.to_json(F.struct(F.lit("name").alias("k"), "DOB", "fn", "ln")).alias("block"))
    edges = by_ssn.unionByName(by_name).distinct()
    return nodes, edges


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest record of each record's component.

    Records and keys are the nodes of one graph.  Keys are JSON text, which
    sorts after every record, so a component is always named by a record.
    """
    found = connected_components(edges.select("node", "block")).withColumnRenamed("component", "label")
    return nodes.select("node").join(found, "node", "left").withColumn("label", F.coalesce("label", "node"))


def patient_identity_resolution(patients: DataFrame, out_path: str | None = None) -> DataFrame:
    nodes, edges = identity_edges(patients)
    spark = patients.sparkSession
    shared_dir(spark)
    labels = connected_labels(nodes, edges)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    out = nodes.join(labels, "node").join(sized, "label").select(
        HS, "srcPatientID", F.col("label").alias("person_id"), "members")
    if out_path:
        out = read_table(spark, write_table(out, out_path))
    return out


def patient_identity_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_identity_resolution(Silver(spark, root).patients, f"{run_dir(spark, 'person-index')}/persons")


# Master records ----------------------------------------------------------------------------------

MASTER_FIELDS = ("FirstName", "LastName", "DOB", "Gender", "SSN", "Address", "PhoneNumber")


def patient_master_records(patients: DataFrame, persons: DataFrame, out_path: str) -> DataFrame:
    """One best record per person, written to ``out_path``/records and read back.

    Each field comes from the person's latest changed record that fills it
    (neither NULL nor blank text); of equally late ones, the first by hospital
    and id.  Persons whose records disagree on the SSN are also listed, with
    each of their records, in ``out_path``/ssn_conflicts for review.
    """
    spark = patients.sparkSession
    members = patients.where(F.col("is_current") & F.col("srcPatientID").isNotNull()).join(
        persons.select(HS, "srcPatientID", "person_id"), [HS, "srcPatientID"])
    node = F.concat(F.col(HS), F.lit(":"), F.col("srcPatientID"))

    def best(field: str):
        filled = F.col(field).isNotNull() & (F.trim(F.col(field).cast("string")) != "")
        rank = F.struct(F.col("srcModifiedDate").isNull(), -F.col("srcModifiedDate"), node, F.col(field).alias("value"))
        return F.min(F.when(filled, rank))["value"].alias(field)

    records = members.groupBy("person_id").agg(
        *map(best, MASTER_FIELDS), F.count("*").alias("records"),
        F.size(F.collect_set(HS)).cast("long").alias("hospitals"),
        F.coalesce(F.min("SSN") != F.max("SSN"), F.lit(False)).alias("ssn_conflict"))
    written = read_table(spark, write_table(records, f"{out_path}/records"))
    unclear = members.join(written.where("ssn_conflict").select("person_id"), "person_id", "left_semi")
    write_table(unclear.select("person_id", HS, "srcPatientID", *MASTER_FIELDS, "srcModifiedDate"),
                f"{out_path}/ssn_conflicts")
    return written


def patient_master_records_job(spark: SparkSession, root: str) -> DataFrame:
    patients, out = Silver(spark, root).patients, run_dir(spark, "patient-master")
    return patient_master_records(patients, patient_identity_resolution(patients, f"{out}/persons"), out)
