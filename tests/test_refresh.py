"""The study refresh rebuilds when inputs or parameters change, resumes otherwise, and keeps to itself."""

import datetime as dt
import os
import shutil

from tests.conftest import data_dir
from tests.helpers import rows_of
from wardline.plans import cleaning, outputs
from wardline.plans.refresh import refresh
from wardline.plans.stages import StudyParams, study_for
from wardline.sources.extracts import EXTRACT_SCHEMAS


def _copy(scratch_dir):
    folder = os.path.join(scratch_dir, "extracts")
    shutil.copytree(data_dir("sf0.001"), folder, ignore=lambda _, names: [n for n in names if not n.startswith("patient_")])
    return folder


def _by_name(df):
    return {r.table_name: r for r in df.collect()}


def test_jobs_write_their_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    orders = cleaning.clean_medication_orders(spark, folder, out_dir=scratch_dir)
    (run,) = os.listdir(scratch_dir)
    assert set(os.listdir(os.path.join(scratch_dir, run))) == {"clean_medication_orders", "inpatient_meds_orders", "outpatient_meds_orders"}
    modes = spark.read.parquet(os.path.join(scratch_dir, run, "outpatient_meds_orders", "*"))
    assert modes.count() == orders.where("medication_order_mode_name = 'Outpatient'").count()
    cleaning.clean_medication_orders(spark, folder, params=StudyParams(cutoff=dt.date(2020, 1, 6)), out_dir=scratch_dir)
    assert len(os.listdir(scratch_dir)) == 2


def test_censoring_ignores_the_session_time_zone(spark):
    folder = data_dir("sf0.01")
    latest = spark.read.parquet(os.path.join(folder, "patient_hospital_admissions.parquet")).selectExpr("max(end_datetime)").first()[0]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        params = StudyParams(cutoff=dt.date(2020, 1, 7))
        censored = study_for(spark, folder, params).clean_admissions.where("original_end_date is null").selectExpr("max(cast(end_datetime as string))").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert censored == str(latest)


def test_changed_code_leads_to_new_tables(spark, scratch_dir, monkeypatch):
    folder = _copy(scratch_dir)
    before = outputs.run_folder(spark, folder, scratch_dir)
    assert outputs.run_folder(spark, folder, scratch_dir) == before
    monkeypatch.setattr(outputs, "source_digest", lambda: "changed")
    assert outputs.run_folder(spark, folder, scratch_dir) != before


def test_study_jobs_read_csv(spark, scratch_dir):
    folder, csv = data_dir("sf0.001"), os.path.join(scratch_dir, "csv")
    for name in EXTRACT_SCHEMAS:
        # an empty field and a missing one look the same in these files
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        rows.replace("", None).write.option("header", True).option("nullValue", "NA").option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{csv}/{name}.csv")
    columns = ["encounter_key", "start_datetime", "end_datetime", "patient_class", "tfc_name", "number_of_stays"]
    expected = cleaning.clean_admissions(spark, folder).select(columns)
    assert rows_of(cleaning.clean_admissions(spark, csv).select(columns)) == rows_of(expected)
