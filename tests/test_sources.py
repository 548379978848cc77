"""Reading extracts: declared schemas, CSV ingest with quarantine, routed writes."""

import os

from pyspark.sql import functions as F

from wardline.plans.cleaning import ingest_raw_extracts
from wardline.sources.extracts import ingest_csv_extract, read_extracts, write_routed


def test_csv_rows_that_do_not_parse_are_quarantined(spark, scratch_dir):
    # made-up demographics rows; the third has a malformed date, the fourth too many fields
    path = os.path.join(scratch_dir, "patient_demographics.csv")
    with open(path, "w") as f:
        f.write("project_id,date_of_birth,sex\n1,2015-01-01,F\n2,NA,\n3,not-a-date,M\n4,2016-02-02,M,extra\n")
    typed, bad = ingest_csv_extract(spark, path, "patient_demographics")
    assert sorted((r.project_id, r.sex) for r in typed.collect()) == [(1, "F"), (2, None)]
    assert typed.where(F.col("project_id") == 2).first().date_of_birth is None
    assert bad.count() == 2
    assert {r.table_name for r in bad.collect()} == {"patient_demographics"}


def test_ingest_writes_typed_tables_and_a_quarantine(spark, scratch_dir):
    from tests.tables import write_extracts

    folder, out = write_extracts(spark, os.path.join(scratch_dir, "raw")), os.path.join(scratch_dir, "tables")
    # made-up demographics rows; the second has a malformed date
    with open(os.path.join(folder, "patient_demographics.csv"), "w") as f:
        f.write("project_id,date_of_birth,sex\n1,2015-01-01,F\n3,not-a-date,M\n")
    found = {r.table_name: (r.rows_typed, r.rows_quarantined) for r in ingest_raw_extracts(spark, folder, out_dir=out).collect()}
    assert found["patient_demographics"] == (1, 1)
    (run,) = os.listdir(out)
    assert set(os.listdir(os.path.join(out, run, "raw"))) == {*found, "quarantine"}
    assert dict(spark.read.parquet(os.path.join(out, run, "raw", "patient_demographics", "*")).dtypes)["project_id"] == "bigint"
    assert "not-a-date" in spark.read.parquet(os.path.join(out, run, "raw", "quarantine", "*")).first().raw_line


def test_parquet_extracts_get_the_declared_types(spark, scratch_dir):
    from tests.tables import write_extracts

    folder = write_extracts(spark, scratch_dir)
    ex = read_extracts(spark, folder)
    assert dict(ex.admissions.dtypes)["start_datetime"] == "timestamp_ntz"
    assert dict(ex.orders.dtypes)["admins_this_period"] == "int"


def test_routed_write_sends_other_values_nowhere(spark, scratch_dir):
    df = spark.createDataFrame([(1, "Inpatient"), (2, "Outpatient"), (3, "Discharge"), (4, None)], "id long, mode string")
    a, b = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    write_routed(df, "mode", {"Inpatient": a, "Outpatient": b})
    assert [r.id for r in spark.read.parquet(a).collect()] == [1]
    assert [r.id for r in spark.read.parquet(b).collect()] == [2]
