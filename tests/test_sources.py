"""File sources and sinks: CSV header checks, landing round trip, typed refresh, watermark filter."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from medledger.functions.columns import load_date_parts
from medledger.operators.conform import CLAIM_COLUMNS
from medledger.plans.bronze import claim_files_to_bronze
from medledger.sources.files import read_csv_folder, read_landing, refresh_table, write_landing
from medledger.sources.jdbc import after_watermark, drop_header_rows


def test_csv_folder_rejects_moved_columns_and_keeps_empty_text(spark, tmp_path):
    folder = tmp_path / "claims"
    folder.mkdir()
    # made-up claim files: one good, one with two columns swapped
    (folder / "hospital1_a.csv").write_text('ClaimID,ClaimStatus\n"C1",""\n"C2",\n')
    (folder / "hospital2_b.csv").write_text('ClaimStatus,ClaimID\n"Approved","C3"\n')
    rows, rejected = read_csv_folder(spark, str(folder), ["ClaimID", "ClaimStatus"])
    got = sorted((r.ClaimID, r.ClaimStatus) for r in rows.collect())
    assert got == [("C1", ""), ("C2", None)]
    assert [os.path.basename(r.file_path) for r in rejected.collect()] == ["hospital2_b.csv"]


def test_landing_round_trip_prunes_other_days(spark, tmp_path):
    schema = StructType([StructField("EncounterID", StringType()), StructField("EncounterDate", LongType())])
    root = str(tmp_path / "landing")
    day1 = spark.createDataFrame([("E1", -1), ("E2", None)], schema)
    day2 = spark.createDataFrame([("E3", 5)], schema)
    write_landing(day1, root, "hosa", "encounters", "2024-03-15", "b1")
    write_landing(day2, root, "hosa", "encounters", "2024-03-16", "b1")
    write_landing(day1, root, "hosa", "encounters", "2024-03-15", "b1")  # rerun replaces its own batch
    out = read_landing(spark, root, schema, source="hosa", table="encounters", load_date="2024-03-15")
    assert sorted(tuple(r)[:2] for r in out.collect()) == [("E1", -1), ("E2", None)]
    lines = [ln for f in os.listdir(f"{root}/source=hosa/table=encounters/load_date=2024-03-15/batch=b1")
             if f.endswith(".json") for ln in open(f"{root}/source=hosa/table=encounters/load_date=2024-03-15/batch=b1/{f}")]
    assert any('"EncounterDate":null' in ln for ln in lines)


def test_landed_dates_keep_their_values_and_unaudited_batches_stay_hidden(spark, tmp_path):
    df = spark.sql("select 'a' id, date'1969-12-31' day, timestamp'2024-03-01 04:05:06.789' at union all select 'b', null, null")
    for batch in ("20240315T050000", "20240316T050000"):
        write_landing(df, str(tmp_path), "hosa", "visits", f"{batch[:4]}-{batch[4:6]}-{batch[6:8]}", batch)
    audit = spark.sql("select 'hosa' datasource, 'visits' tablename, timestamp'2024-03-15 05:00:00' loadtimestamp, 'SUCCESS' status")
    seen = read_landing(spark, str(tmp_path), df.schema, audit=audit)
    assert sorted(seen.select(df.columns).collect()) == sorted(df.collect())
    assert read_landing(spark, str(tmp_path), df.schema).count() == 4


def test_claim_files_replace_the_bronze_table(spark, tmp_path):
    # made-up claim files: one good, one with its columns in another order
    folder = tmp_path / "claims"
    folder.mkdir()
    line = ",".join(f'"{k}"' for k in range(len(CLAIM_COLUMNS)))
    (folder / "hospital1_a.csv").write_text(f"{','.join(CLAIM_COLUMNS)}\n{line}\n{line}\n")
    (folder / "hospital2_b.csv").write_text(f"{','.join(reversed(CLAIM_COLUMNS))}\n{line}\n")
    for _ in range(2):
        table = claim_files_to_bronze(spark, str(folder), f"{tmp_path}/bronze")
        assert [(r.ClaimID, r.ModifiedDate, r.hospital_source) for r in table.collect()] == [("0", "17", "Hospital-A")]
    rejected = spark.read.parquet(f"{tmp_path}/bronze_rejected").collect()
    assert [os.path.basename(r.file_path) for r in rejected] == ["hospital2_b.csv"]


def test_refresh_table_checks_names(spark, tmp_path):
    schema = StructType([StructField("a", LongType()), StructField("b", StringType())])
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    path = refresh_table(df, schema, str(tmp_path / "t"))
    assert spark.read.parquet(path).dtypes == [("a", "bigint"), ("b", "string")]
    with pytest.raises(ValueError):
        refresh_table(df.drop("b"), schema, str(tmp_path / "u"))


def test_watermark_and_header_filters(spark):
    df = spark.createDataFrame([("DeptID", 1704067200000, "2024-01-01"), (None, 1704067200001, "0000-00-00"),
                                ("D1", None, "2024-02-01")], "DeptID string, m long, d string")
    assert drop_header_rows(df).count() == 2
    assert after_watermark(df, "m", "2024-01-01 00:00:00").count() == 1
    assert [r.d for r in after_watermark(df, "d", "2024-01-01 00:00:00").collect()] == ["2024-02-01"]


def test_load_date_parts(spark):
    r = spark.createDataFrame([("2024-03-05 05:00:00",)], "t string").select(
        *load_date_parts(F.col("t").cast("timestamp"))).first()
    assert (r.load_date, r.year, r.month, r.day) == ("05032024", 2024, 3, 5)
