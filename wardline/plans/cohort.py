"""Study-cohort jobs: headline totals, weekly activity and per-stay measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import constants as K
from wardline.functions.dates import date_of, week_start
from wardline.functions.numeric import ratio
from wardline.operators.categories import lump_min
from wardline.operators.materialize import materialize
from wardline.operators.reshape import with_all_levels
from wardline.plans.stages import Study, StudyParams, study_for, with_stages


def _covid_week(st: Study, col: str = "week"):
    return (F.col(col) >= F.lit(st.params.cutoff)).alias("covid")


def cohort_totals(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Headline counts of the study cohort, for all stays and per class (one rollup)."""
    st = study_for(spark, folder, params)
    s = st.study_stays.withColumn("__week", week_start(date_of("start_datetime")))
    g = s.rollup("patient_class").agg(
        F.grouping("patient_class").alias("__total"),
        F.count(F.lit(1)).alias("n_stays"),
        F.count_distinct("project_id").alias("n_patients"),
        F.count_if(F.col("total_drugs_admin") == 0).alias("n_stays_no_admin"),
        F.sum("total_drugs_admin").alias("total_drugs_admin"),
        F.sum("theatre_performed_per_adms").alias("total_theatre"),
        F.max(date_of("start_datetime")).alias("study_end"),
        F.count_distinct(F.when(~F.col("covid"), F.col("__week"))).alias("weeks_before"),
        F.count_distinct(F.when(F.col("covid"), F.col("__week"))).alias("weeks_during"),
    )
    return g.select(
        F.when(F.col("__total") == 1, F.lit("All")).otherwise(F.col("patient_class")).alias("stratum"),
        *[F.col(c).cast("bigint").alias(c) for c in ["n_stays", "n_patients", "n_stays_no_admin", "total_drugs_admin", "total_theatre"]],
        "study_end",
        F.col("weeks_before").cast("bigint"),
        F.col("weeks_during").cast("bigint"),
    )


def cohort_stay_days(st: Study) -> DataFrame:
    """Distinct stay-days (with class, speciality and censored end) of the study cohort's stays."""
    ids = st.study_stays.select("encounter_key")
    sd = st.young_stay_days.select("encounter_key", "date", "patient_class", "tfc_name", F.col("end_datetime").alias("stay_end_datetime")).distinct()
    return sd.join(ids, "encounter_key", "left_semi")


def weekly_bed_days_nights(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Weekly bed days and bed nights of the cohort (classes pooled)."""
    st = study_for(spark, folder, params)
    sd = cohort_stay_days(st).withColumn("week", week_start("date"))
    g = sd.groupBy("week").agg(
        F.count(F.lit(1)).alias("weekly_bed_days"),
        F.count_if(F.col("date") != date_of("stay_end_datetime")).alias("weekly_bed_nights"),
    )
    return g.select("week", _covid_week(st), F.col("weekly_bed_days").cast("bigint"), F.col("weekly_bed_nights").cast("bigint"))


def weekly_inpatient_activity(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Weekly inpatient admissions, discharges, bed days and nights, doses and procedures with rates."""
    st = study_for(spark, folder, params)
    ip = st.study_stays.where(F.col("patient_class") == K.INPATIENT)
    weeks = ip.groupBy(week_start(date_of("start_datetime")).alias("week")).agg(
        F.count(F.lit(1)).alias("weekly_admissions"), F.sum("theatre_performed_per_adms").alias("weekly_theatre")
    )
    dis = ip.where(F.col("end_datetime") <= F.lit(st.params.cohort_end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")).groupBy(
        week_start(date_of("end_datetime")).alias("__w1")
    ).agg(F.count(F.lit(1)).alias("weekly_discharges"))
    bd = weekly_bed_days_nights(spark, folder, params=params).select(F.col("week").alias("__w2"), "weekly_bed_days", "weekly_bed_nights")
    # a linked dose was given on the date of its stay-day
    drugs = st.stay_day_doses.where((F.col("doses") > 0) & (F.col("patient_class") == K.INPATIENT)).groupBy(
        week_start("date").alias("__w3")
    ).agg(F.sum("doses").alias("weekly_drugs_given"))
    j = (
        weeks.join(dis, F.col("week") == F.col("__w1"), "left")
        .join(bd, F.col("week") == F.col("__w2"), "left")
        .join(drugs, F.col("week") == F.col("__w3"), "left")
    )
    return j.select(
        "week", _covid_week(st),
        F.col("weekly_admissions").cast("bigint"), F.col("weekly_discharges").cast("bigint"),
        F.col("weekly_bed_nights").cast("bigint"), F.col("weekly_bed_days").cast("bigint"),
        F.col("weekly_drugs_given").cast("bigint"), F.col("weekly_theatre").cast("bigint"),
        ratio("weekly_drugs_given", "weekly_bed_days", 1000.0).alias("drugs_per_bed_days"),
        ratio("weekly_theatre", "weekly_bed_days", 1000.0).alias("theatre_encounters_per_bed_days"),
    )


def weekly_day_case_activity(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Weekly day-case admissions, ordered doses and procedures, with rates per 1000 day cases."""
    st = study_for(spark, folder, params)
    dc = st.study_stays.where(F.col("patient_class") == K.DAY_CASE)
    g = dc.groupBy(week_start(date_of("start_datetime")).alias("week")).agg(
        F.count(F.lit(1)).alias("weekly_admissions"),
        F.sum("total_drugs_admin").alias("weekly_drugs_given"),
        F.sum("theatre_performed_per_adms").alias("weekly_theatre"),
    )
    return g.select(
        "week", _covid_week(st),
        F.col("weekly_admissions").cast("bigint"), F.col("weekly_drugs_given").cast("bigint"), F.col("weekly_theatre").cast("bigint"),
        ratio("weekly_drugs_given", "weekly_admissions", 1000.0).alias("drugs_per_bed_days"),
        ratio("weekly_theatre", "weekly_admissions", 1000.0).alias("theatre_encounters_per_bed_days"),
    )


def stay_activity_measures(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Per-stay casemix measures of the cohort."""
    st = study_for(spark, folder, params)
    s = st.study_stays
    orders_per_day = ratio("total_drugs_ordered", "hosp_days_adms")
    return s.select(
        "encounter_key", "patient_class", "covid",
        F.when(F.col("sex").isNotNull(), F.col("sex") == "M").alias("male"),
        orders_per_day.alias("drug_orders_per_hosp_days"),
        ratio("total_drugs_admin", "hosp_days_adms").alias("drug_admins_per_hosp_days"),
        (F.col("total_drugs_admin") > 0).alias("at_least_one_drug_admin"),
        F.when(F.col("total_drugs_ordered") != 0, orders_per_day).alias("drug_orders_per_hosp_days_if_any"),
    )


def weekly_speciality_bed_days(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Zero-filled weekly bed days per relumped speciality and class of the cohort."""
    st = study_for(spark, folder, params)
    sd = cohort_stay_days(st).select("encounter_key", "date", "patient_class", "tfc_name")
    sd = materialize(lump_min(sd, "tfc_name", st.params.min_level_rows, null_as_other=True).withColumn("week", week_start("date")), columnar=False)
    counts = sd.groupBy(
        F.col("week").alias("__w"), F.col("patient_class").alias("__c"), F.col("tfc_name").alias("__t")
    ).agg(F.count(F.lit(1)).alias("__n"))
    grid = with_all_levels(sd.select("week", "patient_class").distinct(), sd, "tfc_name")
    j = grid.join(
        counts,
        (F.col("week") == F.col("__w")) & F.col("patient_class").eqNullSafe(F.col("__c")) & (F.col("tfc_name") == F.col("__t")),
        "left",
    )
    return j.select("week", "patient_class", "tfc_name", _covid_week(st), F.coalesce("__n", F.lit(0)).cast("bigint").alias("bed_days"))


def patient_stay_profile(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Per-patient history of clean stays, to find frequent attenders."""
    s = study_for(spark, folder, params).clean_admissions.where(F.col("project_id").isNotNull())
    return s.groupBy("project_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stays"),
        F.max("number_of_stays").cast("bigint").alias("n_raw"),
        F.min("start_datetime").alias("first_admission"),
        F.max("start_datetime").alias("last_admission"),
        F.sum("hosp_days_adms").cast("bigint").alias("hospital_days"),
        F.count_if(F.col("patient_class") == K.DAY_CASE).cast("bigint").alias("day_cases"),
        F.count_if(F.col("patient_class") == K.INPATIENT).cast("bigint").alias("inpatient_stays"),
    )


def booked_class_agreement(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Booked class against the class derived from length of stay."""
    from pyspark.sql import Window

    s = study_for(spark, folder, params).clean_admissions
    g = s.groupBy("patient_class_booked", "patient_class").agg(F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy("patient_class_booked"))
    return g.select("patient_class_booked", "patient_class", F.col("n").cast("bigint"), ratio(F.col("n"), tot, 100.0).alias("pct"))


# ---------------------------------------------------------------------------
# Independent DuckDB SQL for the cohort jobs, compared with them in the tests.

_WEEK = "CAST(date_trunc('week', {}) AS DATE)"
_COVID = f"DATE '{K.CUTOFF}'"
_COHORT_DAYS = """
csd AS (SELECT DISTINCT encounter_key, date, patient_class, tfc_name, stay_end_datetime FROM stay_day_orders
        WHERE encounter_key IN (SELECT encounter_key FROM study_stays)),
bdn AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS weekly_bed_days,
          count(*) FILTER (WHERE date <> CAST(stay_end_datetime AS DATE)) AS weekly_bed_nights FROM csd GROUP BY 1)
"""

COHORT_TOTALS_SQL = with_stages(
    """
SELECT 'All' AS stratum, count(*) AS n_stays, count(DISTINCT project_id) AS n_patients,
  count(*) FILTER (WHERE total_drugs_admin = 0) AS n_stays_no_admin, CAST(sum(total_drugs_admin) AS BIGINT) AS total_drugs_admin,
  CAST(sum(theatre_performed_per_adms) AS BIGINT) AS total_theatre, max(CAST(start_datetime AS DATE)) AS study_end,
  count(DISTINCT wk) FILTER (WHERE NOT covid) AS weeks_before, count(DISTINCT wk) FILTER (WHERE covid) AS weeks_during
FROM s
UNION ALL
SELECT patient_class, count(*), count(DISTINCT project_id), count(*) FILTER (WHERE total_drugs_admin = 0),
  CAST(sum(total_drugs_admin) AS BIGINT), CAST(sum(theatre_performed_per_adms) AS BIGINT), max(CAST(start_datetime AS DATE)),
  count(DISTINCT wk) FILTER (WHERE NOT covid), count(DISTINCT wk) FILTER (WHERE covid)
FROM s GROUP BY patient_class
""",
    ctes="s AS (SELECT *, CAST(date_trunc('week', CAST(start_datetime AS DATE)) AS DATE) AS wk FROM study_stays)",
)

WEEKLY_BED_DAYS_NIGHTS_SQL = with_stages(
    f"SELECT week, week >= {_COVID} AS covid, weekly_bed_days, weekly_bed_nights FROM bdn", ctes=_COHORT_DAYS
)

WEEKLY_INPATIENT_ACTIVITY_SQL = with_stages(
    f"""
SELECT a.week, a.week >= {_COVID} AS covid, a.weekly_admissions, d.weekly_discharges, b.weekly_bed_nights, b.weekly_bed_days,
  g.weekly_drugs_given, a.weekly_theatre,
  CAST(g.weekly_drugs_given AS DOUBLE) * 1000.0 / b.weekly_bed_days AS drugs_per_bed_days,
  CAST(a.weekly_theatre AS DOUBLE) * 1000.0 / b.weekly_bed_days AS theatre_encounters_per_bed_days
FROM adm a LEFT JOIN dis d ON d.week = a.week LEFT JOIN bdn b ON b.week = a.week LEFT JOIN given g ON g.week = a.week
""",
    ctes=_COHORT_DAYS + f""",
ip AS (SELECT * FROM study_stays WHERE patient_class = 'Inpatient'),
adm AS (SELECT {_WEEK.format("CAST(start_datetime AS DATE)")} AS week, count(*) AS weekly_admissions,
          CAST(sum(theatre_performed_per_adms) AS BIGINT) AS weekly_theatre FROM ip GROUP BY 1),
dis AS (SELECT {_WEEK.format("CAST(end_datetime AS DATE)")} AS week, count(*) AS weekly_discharges FROM ip
        WHERE end_datetime <= TIMESTAMP '{K.COHORT_END}' GROUP BY 1),
given AS (SELECT {_WEEK.format("CAST(dose_start_datetime AS DATE)")} AS week, count(*) AS weekly_drugs_given FROM linked_admins
          WHERE admin_id IS NOT NULL AND patient_class = 'Inpatient' GROUP BY 1)
""",
)

WEEKLY_DAY_CASE_ACTIVITY_SQL = with_stages(
    f"""
SELECT week, week >= {_COVID} AS covid, weekly_admissions, weekly_drugs_given, weekly_theatre,
  CAST(weekly_drugs_given AS DOUBLE) * 1000.0 / weekly_admissions AS drugs_per_bed_days,
  CAST(weekly_theatre AS DOUBLE) * 1000.0 / weekly_admissions AS theatre_encounters_per_bed_days
FROM (SELECT {_WEEK.format("CAST(start_datetime AS DATE)")} AS week, count(*) AS weekly_admissions,
        CAST(sum(total_drugs_admin) AS BIGINT) AS weekly_drugs_given, CAST(sum(theatre_performed_per_adms) AS BIGINT) AS weekly_theatre
      FROM study_stays WHERE patient_class = 'Day Case' GROUP BY 1)
"""
)

STAY_ACTIVITY_MEASURES_SQL = with_stages("""
SELECT encounter_key, patient_class, covid, CASE WHEN sex IS NULL THEN NULL ELSE sex = 'M' END AS male,
  CASE WHEN hosp_days_adms = 0 THEN NULL ELSE CAST(total_drugs_ordered AS DOUBLE) / hosp_days_adms END AS drug_orders_per_hosp_days,
  CASE WHEN hosp_days_adms = 0 THEN NULL ELSE CAST(total_drugs_admin AS DOUBLE) / hosp_days_adms END AS drug_admins_per_hosp_days,
  total_drugs_admin > 0 AS at_least_one_drug_admin,
  CASE WHEN hosp_days_adms = 0 OR total_drugs_ordered = 0 THEN NULL ELSE CAST(total_drugs_ordered AS DOUBLE) / hosp_days_adms END
    AS drug_orders_per_hosp_days_if_any
FROM study_stays
""")

WEEKLY_SPECIALITY_BED_DAYS_SQL = with_stages(
    f"""
SELECT k.week, k.patient_class, l.tfc_name, k.week >= {_COVID} AS covid, coalesce(c.n, 0) AS bed_days
FROM (SELECT DISTINCT week, patient_class FROM rl) k CROSS JOIN (SELECT DISTINCT tfc_name FROM rl) l
LEFT JOIN (SELECT week, patient_class, tfc_name, count(*) AS n FROM rl GROUP BY ALL) c
  ON c.week = k.week AND c.patient_class IS NOT DISTINCT FROM k.patient_class AND c.tfc_name = l.tfc_name
""",
    ctes=_COHORT_DAYS + f""",
rl AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, patient_class,
         CASE WHEN tfc_name IS NULL THEN 'Other/missing'
              WHEN count(*) OVER (PARTITION BY tfc_name) < {K.MIN_LEVEL_ROWS} THEN 'Other/missing' ELSE tfc_name END AS tfc_name
       FROM csd)
""",
)

PATIENT_STAY_PROFILE_SQL = with_stages("""
SELECT project_id, count(*) AS n_stays, max(number_of_stays) AS n_raw, min(start_datetime) AS first_admission,
  max(start_datetime) AS last_admission, CAST(sum(hosp_days_adms) AS BIGINT) AS hospital_days,
  count(*) FILTER (WHERE patient_class = 'Day Case') AS day_cases, count(*) FILTER (WHERE patient_class = 'Inpatient') AS inpatient_stays
FROM clean_admissions WHERE project_id IS NOT NULL GROUP BY project_id
""")

BOOKED_CLASS_AGREEMENT_SQL = with_stages("""
SELECT patient_class_booked, patient_class, n, CAST(n AS DOUBLE) * 100.0 / sum(n) OVER (PARTITION BY patient_class_booked) AS pct
FROM (SELECT patient_class_booked, patient_class, count(*) AS n FROM clean_admissions GROUP BY ALL)
""")
