"""Cleaning jobs: the stage tables built from the six raw extracts, and data-quality checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import constants as K
from wardline.functions.dates import date_of, elapsed_minutes, ntz, iso_week, iso_year, month_start, week_start, weekday_name, working_day
from wardline.functions.text import contains_any
from wardline.operators.profile import column_profile
from wardline.plans.outputs import run_folder, written
from wardline.plans.stages import CLASS_COLS, StudyParams, _ORDER_BLOCK_SQL, study_for, with_stages, working_day_sql
from wardline.sources.extracts import EXTRACT_SCHEMAS, checkpoint_dir


@written()
def clean_admissions(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """The clean stay table: censored ends, derived class, first-episode speciality, duplicates removed."""
    return study_for(spark, folder, params).clean_admissions


def first_episode_speciality(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Each admission's first consultant episode, with national specialities filled per consultant."""
    return study_for(spark, folder, params).first_episodes


@written()
def expand_stay_days(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """One row per clean stay and calendar date it covers."""
    return study_for(spark, folder, params).stay_days


@written(
    ("inpatient_meds_orders", lambda orders: orders.where(F.col("medication_order_mode_name") == K.INPATIENT)),
    ("outpatient_meds_orders", lambda orders: orders.where(F.col("medication_order_mode_name") == "Outpatient")),
)
def clean_medication_orders(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Calendar-enriched drug orders without non-drug products (all order modes)."""
    return study_for(spark, folder, params).clean_orders


def inpatient_medication_orders(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """The Inpatient-mode subset of the cleaned orders."""
    return study_for(spark, folder, params).orders_of_mode(K.INPATIENT)


@written()
def clean_medication_administrations(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Each dose once, with the class triples of its drug code and calendar fields."""
    return study_for(spark, folder, params).clean_admins


@written()
def clean_theatre_cases(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Theatre cases with calendar fields, working-day flag and length; zero-length cases dropped."""
    return study_for(spark, folder, params).clean_theatre


def pre_golive_admissions(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Raw admissions that started before the record system went live (repeats included)."""
    st = study_for(spark, folder, params)
    a = st.extracts.admissions
    # the timestamp bound is equivalent to the date test and reaches the Parquet scan
    return a.where(F.col("start_datetime") < ntz(st.params.go_live)).withColumn("start_date", date_of("start_datetime"))


def drug_class_conflicts(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Drug codes whose cleaned orders carry more than one class triple (NULL is a value)."""
    o = study_for(spark, folder, params).clean_orders
    triple = F.struct(*[F.col(c) for c in CLASS_COLS])
    # count_distinct skips NULL values, but a struct with NULL fields is itself not NULL
    g = o.groupBy("drug_code").agg(F.count_distinct(triple).alias("n_triples"), F.count(F.lit(1)).alias("n_orders"))
    return g.where(F.col("n_triples") > 1).select("drug_code", F.col("n_triples").cast("bigint"), F.col("n_orders").cast("bigint"))


def extract_column_profile(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Rows, NULLs and distinct values (NULL counted as a value) of every column of the six extracts."""
    ex = study_for(spark, folder, params).extracts.by_name()
    return reduce(DataFrame.unionByName, [column_profile(df.select(*EXTRACT_SCHEMAS[n].fieldNames()), n) for n, df in ex.items()])


def _count_checks(table: str, df: DataFrame, checks: dict) -> DataFrame:
    """One aggregate per table: each check is a boolean row condition counted with count_if."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("n_rows"))
        for n in checks
    ])).alias("c")).select("c.*")


def _repeat_count(table: str, df: DataFrame) -> DataFrame:
    """Rows equal to an earlier row: all rows minus distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("n_rows")).select(
        F.lit(table).alias("table_name"), F.lit("exact_repeat").alias("check_name"), "n_rows"
    )


def extract_quality_report(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Counts of rows breaking basic expectations in each raw extract, one row per check (0 included)."""
    st = study_for(spark, folder, params)
    ex, p = st.extracts, st.params
    adm, ep, orders, admins, th, dem = ex.admissions, ex.episodes, ex.orders, ex.admins, ex.theatre, ex.demographics
    parts = []
    parts.append(_repeat_count("patient_hospital_admissions", adm))
    parts.append(_count_checks("patient_hospital_admissions", adm, {
        "open_end": F.col("end_datetime").isNull(),
        "end_before_start": F.col("end_datetime") < F.col("start_datetime"),
        "null_patient": F.col("project_id").isNull(),
        "before_go_live": date_of("start_datetime") < F.lit(p.go_live),
    }))
    parts.append(_repeat_count("patient_episodes", ep))
    keys = adm.select(F.col("encounter_key").alias("__k")).distinct()
    ep_flag = ep.join(keys.withColumn("__known", F.lit(True)), F.col("encounter_key") == F.col("__k"), "left")
    parts.append(_count_checks("patient_episodes", ep_flag, {
        "orphan": F.col("__known").isNull(),
        "null_speciality": F.col("tfc_name").isNull(),
    }))
    parts.append(_repeat_count("patient_medication_orders", orders))
    parts.append(_count_checks("patient_medication_orders", orders, {
        "non_drug": F.col("drug_name").isNull() | contains_any("drug_name", p.order_blocklist),
        "null_class": F.col("drug_therapeutic_class_name").isNull(),
    }))
    codes = orders.select(F.col("drug_code").alias("__c")).distinct().withColumn("__known", F.lit(True))
    ad = admins.join(codes, F.col("drug_code") == F.col("__c"), "left")
    per_id = admins.groupBy("admin_id").agg(F.count(F.lit(1)).alias("__n"))
    parts.append(per_id.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("n_rows")).select(
        F.lit("patient_medication_admins").alias("table_name"), F.lit("repeat_documentation").alias("check_name"), "n_rows"))
    parts.append(_count_checks("patient_medication_admins", ad, {
        "null_time": F.col("start_datetime").isNull(),
        "unknown_code": F.col("drug_code").isNull() | F.col("__known").isNull(),
    }))
    parts.append(_repeat_count("patient_theatre_list", th))
    length = elapsed_minutes("start_datetime", "end_datetime")
    parts.append(_count_checks("patient_theatre_list", th, {
        "zero_length": length == 0,
        "negative_length": length < 0,
        "null_procedures": F.col("number_of_procedures").isNull(),
    }))
    parts.append(_count_checks("patient_demographics", dem, {
        "null_birth": F.col("date_of_birth").isNull(),
        "null_sex": F.col("sex").isNull(),
    }))
    return reduce(DataFrame.unionByName, parts)


def study_calendar(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Calendar dimension from the earliest to the latest raw admission date."""
    st = study_for(spark, folder, params)
    span = st.extracts.admissions.agg(F.min(date_of("start_datetime")).alias("lo"), F.max(date_of("start_datetime")).alias("hi"))
    d = F.col("date")
    return span.select(F.explode(F.sequence("lo", "hi")).alias("date")).select(
        "date",
        weekday_name(d).alias("dow"),
        iso_week(d).alias("iso_week"),
        iso_year(d).alias("iso_year"),
        F.year(d).alias("year"),
        month_start(d).alias("year_month"),
        week_start(d).alias("week"),
        working_day(d, st.params.holidays).alias("working_day"),
        (d >= F.lit(st.params.cutoff)).alias("covid"),
    )


def ingest_raw_extracts(spark: SparkSession, folder: str, params: StudyParams | None = None, out_dir: str | None = None) -> DataFrame:
    """Writes typed stage tables and a quarantine of rows that do not parse; returns the rows of each table.

    The tables lie in ``raw/<name>`` and ``raw/quarantine`` of a folder for the
    present input files below ``out_dir`` (default: a place of the running
    application's own below the checkpoint folder).  CSV extracts
    (``<name>.csv``) are parsed with the declared schemas, Parquet extracts
    read with them.
    """
    from wardline.plans.refresh import ingest_extracts

    root = out_dir or os.path.join(checkpoint_dir(spark), "tables", spark.sparkContext.applicationId)
    paths = ingest_extracts(spark, folder, run_folder(spark, folder, root, params))
    quarantine = spark.read.parquet(paths["quarantine"])
    parts = []
    for name, schema in EXTRACT_SCHEMAS.items():
        n_bad = quarantine.where(F.col("table_name") == name).select(F.count(F.lit(1))).scalar()
        good = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in schema.fieldNames()])
        nulls = F.array(*[F.col(f"null_{c}") for c in schema.fieldNames()])
        parts.append(good.select(
            F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("rows_typed"),
            n_bad.cast("bigint").alias("rows_quarantined"), F.lit(len(schema.fields)).alias("n_columns"),
            F.aggregate(nulls, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("null_cells"),
        ))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Independent DuckDB SQL for the cleaning and quality jobs, compared with them in the tests.

FIRST_EPISODE_SQL = """
WITH ep AS (SELECT DISTINCT * FROM patient_episodes),
filled AS (
  SELECT e.project_id, e.encounter_key, e.start_datetime, e.consultant_code,
    CASE WHEN e.spect_nat_code IS NULL AND f.best IS NOT NULL THEN f.best.c ELSE e.spect_nat_code END AS spect_nat_code,
    CASE WHEN e.spect_nat_code IS NULL AND f.best IS NOT NULL THEN f.best.n ELSE e.spect_nat_name END AS spect_nat_name,
    e.tfc_code, e.tfc_name, e.directorate
  FROM ep e LEFT JOIN LATERAL (
    SELECT max({'t': x.start_datetime, 'c': x.spect_nat_code, 'n': x.spect_nat_name}) AS best FROM ep x
    WHERE x.consultant_code = e.consultant_code AND x.spect_nat_code IS NOT NULL AND x.start_datetime < e.start_datetime) f ON TRUE)
SELECT project_id, encounter_key, start_datetime, consultant_code, spect_nat_code, spect_nat_name, tfc_code, tfc_name, directorate, n_episodes
FROM (SELECT *, count(*) OVER (PARTITION BY project_id, encounter_key) AS n_episodes,
        row_number() OVER (PARTITION BY project_id, encounter_key ORDER BY start_datetime, tfc_code NULLS LAST, tfc_name NULLS LAST,
          directorate NULLS LAST, consultant_code NULLS LAST, spect_nat_code NULLS LAST, spect_nat_name NULLS LAST) AS rn
      FROM filled)
WHERE rn = 1
"""

PRE_GOLIVE_SQL = f"""
SELECT *, CAST(start_datetime AS DATE) AS start_date FROM patient_hospital_admissions
WHERE CAST(start_datetime AS DATE) < DATE '{K.GO_LIVE}'
"""

DRUG_CLASS_CONFLICTS_SQL = with_stages("""
SELECT t.drug_code, t.n_triples, o.n_orders FROM
  (SELECT drug_code, count(*) AS n_triples FROM (SELECT DISTINCT drug_code, drug_therapeutic_class_name, drug_pharmaceutical_class_name,
     drug_pharmaceutical_subclass_name FROM clean_orders) GROUP BY drug_code HAVING count(*) > 1) t
  JOIN (SELECT drug_code, count(*) AS n_orders FROM clean_orders GROUP BY drug_code) o USING (drug_code)
""")

STUDY_CALENDAR_SQL = f"""
SELECT date, dayname(date) AS dow, CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(isoyear(date) AS INTEGER) AS iso_year,
  CAST(year(date) AS INTEGER) AS year, CAST(date_trunc('month', date) AS DATE) AS year_month,
  CAST(date_trunc('week', date) AS DATE) AS week, {working_day_sql('date')} AS working_day, date >= DATE '{K.CUTOFF}' AS covid
FROM (SELECT CAST(unnest(generate_series(CAST(min(CAST(start_datetime AS DATE)) AS TIMESTAMP), CAST(max(CAST(start_datetime AS DATE)) AS TIMESTAMP),
        INTERVAL 1 DAY)) AS DATE) AS date FROM patient_hospital_admissions)
"""


def _profile_sql() -> str:
    parts = []
    for name, schema in EXTRACT_SCHEMAS.items():
        for c in schema.fieldNames():
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
                f"count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS n_distinct FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

QUALITY_REPORT_SQL = f"""
WITH codes AS (SELECT DISTINCT drug_code FROM patient_medication_orders),
keys AS (SELECT DISTINCT encounter_key FROM patient_hospital_admissions)
SELECT 'patient_hospital_admissions' AS table_name, 'exact_repeat' AS check_name,
  (SELECT count(*) FROM patient_hospital_admissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_hospital_admissions)) AS n_rows
UNION ALL SELECT 'patient_hospital_admissions', 'open_end', count(*) FILTER (WHERE end_datetime IS NULL) FROM patient_hospital_admissions
UNION ALL SELECT 'patient_hospital_admissions', 'end_before_start', count(*) FILTER (WHERE end_datetime < start_datetime) FROM patient_hospital_admissions
UNION ALL SELECT 'patient_hospital_admissions', 'null_patient', count(*) FILTER (WHERE project_id IS NULL) FROM patient_hospital_admissions
UNION ALL SELECT 'patient_hospital_admissions', 'before_go_live', count(*) FILTER (WHERE CAST(start_datetime AS DATE) < DATE '{K.GO_LIVE}') FROM patient_hospital_admissions
UNION ALL SELECT 'patient_episodes', 'exact_repeat', (SELECT count(*) FROM patient_episodes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_episodes))
UNION ALL SELECT 'patient_episodes', 'orphan', count(*) FILTER (WHERE encounter_key NOT IN (SELECT encounter_key FROM keys)) FROM patient_episodes
UNION ALL SELECT 'patient_episodes', 'null_speciality', count(*) FILTER (WHERE tfc_name IS NULL) FROM patient_episodes
UNION ALL SELECT 'patient_medication_orders', 'exact_repeat', (SELECT count(*) FROM patient_medication_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_medication_orders))
UNION ALL SELECT 'patient_medication_orders', 'non_drug', count(*) FILTER (WHERE drug_name IS NULL OR {_ORDER_BLOCK_SQL}) FROM patient_medication_orders
UNION ALL SELECT 'patient_medication_orders', 'null_class', count(*) FILTER (WHERE drug_therapeutic_class_name IS NULL) FROM patient_medication_orders
UNION ALL SELECT 'patient_medication_admins', 'repeat_documentation', count(*) - count(DISTINCT admin_id) FROM patient_medication_admins
UNION ALL SELECT 'patient_medication_admins', 'null_time', count(*) FILTER (WHERE start_datetime IS NULL) FROM patient_medication_admins
UNION ALL SELECT 'patient_medication_admins', 'unknown_code', count(*) FILTER (WHERE drug_code IS NULL OR drug_code NOT IN (SELECT drug_code FROM codes)) FROM patient_medication_admins
UNION ALL SELECT 'patient_theatre_list', 'exact_repeat', (SELECT count(*) FROM patient_theatre_list) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_theatre_list))
UNION ALL SELECT 'patient_theatre_list', 'zero_length', count(*) FILTER (WHERE end_datetime = start_datetime) FROM patient_theatre_list
UNION ALL SELECT 'patient_theatre_list', 'negative_length', count(*) FILTER (WHERE end_datetime < start_datetime) FROM patient_theatre_list
UNION ALL SELECT 'patient_theatre_list', 'null_procedures', count(*) FILTER (WHERE number_of_procedures IS NULL) FROM patient_theatre_list
UNION ALL SELECT 'patient_demographics', 'null_birth', count(*) FILTER (WHERE date_of_birth IS NULL) FROM patient_demographics
UNION ALL SELECT 'patient_demographics', 'null_sex', count(*) FILTER (WHERE sex IS NULL) FROM patient_demographics
"""
