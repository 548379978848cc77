"""The full study refresh: every stage and analysis table rebuilt in order, resumable.

Tables are laid out as :mod:`wardline.plans.outputs` describes.  A rerun over
the same input files and parameters skips finished tables and reads them back,
so a stopped run continues where it was; changed files or parameters lead to a
full rebuild in a folder of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline import constants as K
from wardline.plans.outputs import finished_attempt, run_folder, write_table
from wardline.sources.extracts import EXTRACT_SCHEMAS, checkpoint_dir, file_system, ingest_csv_extract, read_extract, read_extracts


#: Stages that the study keeps under another name than the refresh.
STAGE_FOLDERS = {"stay_days": "expand_stay_days"}


def typed_extracts(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(typed rows, quarantined rows) per extract; CSV when ``<name>.csv`` exists, else Parquet."""
    out = {}
    quarantine_schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("source_file", T.StringType()), T.StructField("raw_line", T.StringType()),
        T.StructField("parsed_fields", T.StringType()),
    ])
    for name in EXTRACT_SCHEMAS:
        csv = os.path.join(folder, f"{name}.csv")
        fs, p, _ = file_system(spark, csv)
        if fs.exists(p):
            out[name] = ingest_csv_extract(spark, csv, name)
        else:
            out[name] = (read_extract(spark, folder, name), spark.createDataFrame([], quarantine_schema))
    return out


def ingest_extracts(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Writes each extract as a typed stage table and all unparsed rows to ``quarantine``."""
    paths = {}
    bad_parts = []
    for name, (typed, bad) in typed_extracts(spark, folder).items():
        table = os.path.join(out_dir, "raw", name)
        paths[name] = finished_attempt(spark, table) or write_table(spark, typed, table)
        bad_parts.append(bad)
    q = bad_parts[0]
    for b in bad_parts[1:]:
        q = q.unionByName(b)
    qdir = os.path.join(out_dir, "raw", "quarantine")
    paths["quarantine"] = finished_attempt(spark, qdir) or write_table(spark, q, qdir)
    return paths


def _stage_plan(st, spark, folder, params=None) -> list[tuple[str, str | None, Callable[[], DataFrame]]]:
    """(table name, Study attribute it replaces or None, builder) in dependency order."""
    from wardline.plans import cohort, comparisons, linking, rates, series, tables

    return [
        ("clean_medication_orders", "clean_orders", lambda: st.clean_orders),
        ("inpatient_meds_orders", None, lambda: st.orders_of_mode(K.INPATIENT)),
        ("outpatient_meds_orders", None, lambda: st.orders_of_mode("Outpatient")),
        ("clean_admissions", "clean_admissions", lambda: st.clean_admissions),
        ("stay_days", "stay_days", lambda: st.stay_days),
        ("clean_theatre_cases", "clean_theatre", lambda: st.clean_theatre),
        ("clean_medication_administrations", "clean_admins", lambda: st.clean_admins),
        ("occupancy_by_speciality", None, lambda: linking.occupancy_by_speciality(spark, folder, params=params)),
        ("theatre_on_stay_days", "theatre_on_stay_days", lambda: st.theatre_on_stay_days),
        ("theatre_daily", None, lambda: linking.theatre_daily(spark, folder, params=params)),
        ("stay_day_orders", "stay_day_orders", lambda: st.stay_day_orders),
        ("stay_summary", "stay_summary", lambda: st.stay_summary),
        ("linked_administrations", "linked_admins", lambda: st.linked_admins),
        ("doses_per_patient_day", None, lambda: rates.doses_per_patient_day(spark, folder, params=params)),
        ("therapy_days_by_therapeutic_class", None, lambda: rates.therapy_days_by_therapeutic_class(spark, folder, params=params)),
        ("doses_by_therapeutic_class", None, lambda: rates.doses_by_therapeutic_class(spark, folder, params=params)),
        ("therapy_days_by_pharmaceutical_class", None, lambda: rates.therapy_days_by_pharmaceutical_class(spark, folder, params=params)),
        ("weekly_inpatient_activity", None, lambda: cohort.weekly_inpatient_activity(spark, folder, params=params)),
        ("weekly_day_case_activity", None, lambda: cohort.weekly_day_case_activity(spark, folder, params=params)),
        ("patient_flow_series", None, lambda: series.patient_flow_series(spark, folder, params=params)),
        ("inpatient_census_series", None, lambda: series.inpatient_census_series(spark, folder, params=params)),
        *[
            (job.__name__, None, lambda job=job: job(spark, folder, params=params))
            for job in (
                series.dose_series, series.theatre_series, series.daily_census_by_class, cohort.cohort_totals, cohort.weekly_bed_days_nights,
                cohort.weekly_speciality_bed_days, comparisons.weekly_activity_comparison, comparisons.casemix_continuous_comparison,
                comparisons.casemix_categorical_comparison, comparisons.speciality_bed_day_comparison, comparisons.drug_class_rate_comparison,
                tables.weekly_activity_table,
            )
        ],
    ]


def refresh(spark: SparkSession, folder: str, out_dir: str, params=None) -> DataFrame:
    """Rebuilds every stage and analysis table from the raw extracts in ``folder`` into ``out_dir``.

    Returns one row per table: name, path, rows and whether it was built now
    or resumed from an earlier run.
    """
    from wardline.plans.stages import Study, StudyParams, using_study

    base = run_folder(spark, folder, out_dir, params)
    # stages and the tables of jobs go straight to this run's folder, each once
    st = Study(read_extracts(spark, folder), params or StudyParams(), tables=base)
    log = []
    plan = [(name, os.path.join(base, STAGE_FOLDERS.get(name, name)), attr, build) for name, attr, build in _stage_plan(st, spark, folder, params)]
    earlier = {name for name, table, *_ in plan if finished_attempt(spark, table)}
    # the jobs below read this run's tables; jobs outside keep their own study
    with using_study(spark, folder, params, st):
        for name, table, attr, build in plan:
            status = "resumed" if name in earlier else "built"
            done = finished_attempt(spark, table)
            if done is None:
                rows = build()
                # shared stages have written themselves by now
                done = finished_attempt(spark, table) or write_table(spark, rows, table)
            if attr is not None:
                st.__dict__[attr] = spark.read.parquet(done)
            log.append((name, done, status))
    rows = [(n, p, s) for n, p, s in log]
    schema = "table_name string, path string, status string"
    summary = spark.createDataFrame(rows, schema)
    counts = None
    for n, p, _ in log:
        c = spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("__t"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return summary.join(counts, F.col("table_name") == F.col("__t"), "left").select("table_name", "path", "status", F.col("rows").cast("bigint"))


def study_refresh(spark: SparkSession, folder: str, out_dir: str | None = None, params=None) -> DataFrame:
    """Runs :func:`refresh` into ``out_dir`` (default: a folder below the session's checkpoint directory)."""
    return refresh(spark, folder, out_dir or os.path.join(checkpoint_dir(spark), "study_refresh"), params)
