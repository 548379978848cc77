"""Streaming jobs end equal to the batch jobs, across a stop and a resume (made-up arrival files)."""

import os

from pyspark.sql import functions as F

from tests.tables import T, adm, dem, write_extracts
from wardline.plans.stages import build_clean_admissions, study_for
from wardline.sources.extracts import EXTRACT_SCHEMAS
from wardline.streaming import doses, stays, theatre


def _arrive(spark, rows, name, src, i):
    spark.createDataFrame(rows, EXTRACT_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(src, f"part-{i:03d}"))


def _dose(i, patient, when, recorded):
    return (i, patient, when, None, 7, "DRUG", recorded)


def test_dose_linking_and_counts_with_late_and_repeated_records(spark, scratch_dir):
    folder = write_extracts(
        spark, os.path.join(scratch_dir, "raw"),
        admissions=[adm(1, 10, T(2020, 1, 6, 8), T(2020, 1, 9, 12)), adm(2, 11, T(2020, 1, 6, 8), T(2020, 1, 6, 18))],
        demographics=[dem(10), dem(11)],
        admins=[],
    )
    st = study_for(spark, folder)
    batches = [
        [_dose(1, 10, T(2020, 1, 6, 9), T(2020, 1, 6, 9, 5)), _dose(2, 11, T(2020, 1, 6, 19), T(2020, 1, 6, 19, 5))],
        [_dose(3, 10, T(2020, 1, 7, 9), T(2020, 1, 7, 9, 5)), _dose(1, 10, T(2020, 1, 6, 9), T(2020, 1, 7, 10))],
        [_dose(4, 11, T(2020, 1, 6, 10), T(2020, 1, 12, 10)), _dose(5, 10, T(2020, 1, 6, 11), T(2020, 1, 12, 11))],
    ]
    src = os.path.join(scratch_dir, "arrivals")
    counts = os.path.join(scratch_dir, "counts")
    linker = doses.DoseLinker(spark, st.stay_days, st.class_lookup, os.path.join(scratch_dir, "table"))
    schema = EXTRACT_SCHEMAS["patient_medication_admins"]
    for i, b in enumerate(batches):
        _arrive(spark, b, "patient_medication_admins", src, i)
        linker.start(spark.readStream.schema(schema).parquet(src + "/*"), os.path.join(scratch_dir, "ck1")).awaitTermination()
        doses.start_daily_dose_counts(linker.linked_stream(), counts, os.path.join(scratch_dir, "ck2")).awaitTermination()
    linked = sorted((r.encounter_key, r.admin_id, r.dose_start_datetime) for r in linker.table().collect())
    assert linked == [(1, 1, T(2020, 1, 6, 9)), (1, 3, T(2020, 1, 7, 9)), (1, 5, T(2020, 1, 6, 11)), (2, 4, T(2020, 1, 6, 10))]
    got = {(r.date, r.patient_class): r.n for r in doses.read_daily_counts(spark, counts).collect()}
    assert got == {(T(2020, 1, 6).date(), "Inpatient"): 2, (T(2020, 1, 7).date(), "Inpatient"): 1, (T(2020, 1, 6).date(), "Day Case"): 1}


def test_dose_repeats_in_one_batch_keep_the_earliest_record(spark, scratch_dir):
    folder = write_extracts(
        spark, os.path.join(scratch_dir, "raw"),
        admissions=[adm(1, 10, T(2020, 1, 6, 8), T(2020, 1, 9, 12))],
        demographics=[dem(10)],
    )
    st = study_for(spark, folder)
    # two records of one dose that disagree on the dose time, in one arrival file
    rows = [_dose(1, 10, T(2020, 1, 8, 9), T(2020, 1, 8, 9, 30)), _dose(1, 10, T(2020, 1, 7, 9), T(2020, 1, 7, 9, 5))]
    src = os.path.join(scratch_dir, "arrivals")
    _arrive(spark, rows, "patient_medication_admins", src, 0)
    linker = doses.DoseLinker(spark, st.stay_days, st.class_lookup, os.path.join(scratch_dir, "table"))
    schema = EXTRACT_SCHEMAS["patient_medication_admins"]
    linker.start(spark.readStream.schema(schema).parquet(src + "/*"), os.path.join(scratch_dir, "ck")).awaitTermination()
    assert [(r.admin_id, r.dose_start_datetime) for r in linker.table().collect()] == [(1, T(2020, 1, 7, 9))]


def test_stay_merge_equals_batch_cleaning(spark, scratch_dir):
    rows = [
        adm(1, 10, T(2020, 1, 6, 9), T(2020, 1, 8, 9)),
        adm(2, 11, T(2020, 1, 6, 9), None),
        adm(3, 12, T(2020, 1, 6, 9), T(2020, 1, 6, 9, 30)),
        adm(4, 12, T(2020, 1, 6, 11), T(2020, 1, 6, 15)),
        adm(5, 10, T(2020, 1, 6, 15), T(2020, 1, 8, 15)),
        adm(6, 13, T(2020, 2, 1, 9), T(2020, 3, 1, 9)),
    ]
    names = EXTRACT_SCHEMAS["patient_hospital_admissions"].fieldNames()
    folder = write_extracts(spark, os.path.join(scratch_dir, "raw"), admissions=rows)
    episodes = spark.read.parquet(os.path.join(folder, "patient_episodes.parquet"))
    merge = stays.StayMerge(spark, episodes, os.path.join(scratch_dir, "table"), buckets=4)
    src = os.path.join(scratch_dir, "arrivals")
    for i, part in enumerate([rows[:2], rows[2:4], rows[4:]]):
        _arrive(spark, [tuple(r.get(n) for n in names) for r in part], "patient_hospital_admissions", src, i)
        merge.start(spark.readStream.schema(EXTRACT_SCHEMAS["patient_hospital_admissions"]).parquet(src + "/*"),
                    os.path.join(scratch_dir, "ck")).awaitTermination()
    adms = spark.read.parquet(os.path.join(folder, "patient_hospital_admissions.parquet"))
    batch = build_clean_admissions(adms, episodes, adms.select(F.max("end_datetime")).scalar())
    assert sorted(map(tuple, merge.table().collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(r.encounter_key for r in merge.table().collect()) == [2, 4, 6]


def test_arriving_events_meet_stay_days_without_a_broadcast_of_them(spark, scratch_dir):
    folder = write_extracts(spark, scratch_dir, admissions=[adm(1, 10, T(2020, 1, 6, 8), T(2020, 1, 9, 12))], demographics=[dem(10)])
    st = study_for(spark, folder)
    arrived = {name: spark.createDataFrame([], EXTRACT_SCHEMAS[name]) for name in ("patient_medication_admins", "patient_theatre_list")}
    # the tables are small enough to be sent to every task, were that allowed
    for linked in (
        doses.link_doses(arrived["patient_medication_admins"], st.stay_days, st.class_lookup),
        theatre.theatre_daily_stream(arrived["patient_theatre_list"], st.stay_days),
    ):
        assert "SortMergeJoin" in linked._jdf.queryExecution().sparkPlan().toString()
