"""Before/during comparisons: quartiles, rank-sum tests, independence tests and relative change.

Every stratum and variable is handled in one pass: the inputs are unpivoted to
long form and the statistics are grouped aggregations, never a loop over
strata on the driver.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import constants as K
from wardline.functions.numeric import ratio
from wardline.operators.stats import compare_periods, independence_tests
from wardline.plans.cohort import weekly_day_case_activity, weekly_inpatient_activity, weekly_speciality_bed_days
from wardline.plans.rates import doses_by_therapeutic_class
from wardline.operators.survival import compare_durations
from wardline.operators.trends import trend_change
from wardline.operators.variables import summarise_variables
from wardline.plans.stages import StudyParams, study_for, using_study, with_stages


def _long(df: DataFrame, ids: list[str], measures: list[str], extra: dict | None = None) -> DataFrame:
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in measures])
    out = cast.unpivot(ids, measures, "variable", "value")
    return out.withColumns(extra) if extra else out


def _weekly_measures(spark: SparkSession, folder: str, params: StudyParams | None) -> DataFrame:
    """All weekly activity measures in long form: ``week, covid, variable, value, stratum``."""
    parts = []
    for stratum, df in ((K.INPATIENT, weekly_inpatient_activity(spark, folder, params=params)), (K.DAY_CASE, weekly_day_case_activity(spark, folder, params=params))):
        measures = [c for c in df.columns if c not in ("week", "covid")]
        parts.append(_long(df, ["week", "covid"], measures, {"stratum": F.lit(stratum)}))
    return reduce(DataFrame.unionByName, parts)


def weekly_activity_comparison(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Weekly activity before and during the cutoff period, for inpatients and day cases."""
    long = _weekly_measures(spark, folder, params).withColumn("__before", ~F.col("covid"))
    return compare_periods(long, ["stratum", "variable"], "value", "__before")


def weekly_trend_change(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """How level and trend of each weekly activity measure changed at the cutoff.

    Comparing medians takes a trend that was already there for a change; here
    the level expected from the earlier trend is compared with the new one.
    """
    weeks = F.datediff("week", F.lit(study_for(spark, folder, params).params.cutoff)) / 7
    return trend_change(_weekly_measures(spark, folder, params).withColumn("t", weeks), ["stratum", "variable"], "t", "covid", "value")


#: First and last admission dates of the same season in both years: ISO weeks 18 to 36.
SEASONS = ((dt.date(2019, 4, 29), dt.date(2019, 9, 8)), (dt.date(2020, 4, 27), dt.date(2020, 9, 6)))


def sensitivity_cohort_comparison(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """The weekly comparison over the same season of both years, next to the study's own result.

    The study compares most of a year with one summer; if a change keeps its
    direction when only like weeks are compared, the season did not cause it.
    """
    st = study_for(spark, folder, params)
    start = F.to_date("start_datetime")
    stays = st.study_stays.where(reduce(lambda a, b: a | b, [start.between(F.lit(first), F.lit(last)) for first, last in SEASONS]))
    narrow = dataclasses.replace(st)
    narrow.study_stays = stays
    narrow.young_stay_days = st.young_stay_days
    narrow.stay_day_doses = st.stay_day_doses.join(stays.select("encounter_key"), "encounter_key", "left_semi")
    with using_study(spark, folder, params, narrow):
        found = weekly_activity_comparison(spark, folder, params)
    study = weekly_activity_comparison(spark, folder, params).select("stratum", "variable", F.col("relative_change").alias("study_relative_change"))
    same = F.signum("relative_change") == F.signum("study_relative_change")
    return found.join(study, ["stratum", "variable"], "left").withColumn("same_direction", same)


def length_of_stay_survival(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """How long inpatients stay before and during the cutoff period, per speciality.

    Patients still in hospital count as unfinished stays, not as discharged
    when the extract ends.
    """
    s = study_for(spark, folder, params).study_stays.where(F.col("patient_class") == K.INPATIENT)
    s = s.select("tfc_name", "hosp_days_adms", F.isnull("original_end_date").alias("open"), (~F.col("covid")).alias("before"))
    return compare_durations(s, ["tfc_name"], "hosp_days_adms", "open", "before")


def casemix_continuous_comparison(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Age, hospital days and doses per hospital day of cohort stays, before against during, per class."""
    s = study_for(spark, folder, params).study_stays.withColumn(
        "drug_admins_per_hosp_days", ratio("total_drugs_admin", "hosp_days_adms")
    ).withColumn("__before", ~F.col("covid"))
    long = _long(s, ["patient_class", "__before"], ["age_years", "hosp_days_adms", "drug_admins_per_hosp_days"])
    return compare_periods(long, ["patient_class", "variable"], "value", "__before")


CATEGORICAL = ("male", "at_least_one_drug_admin", "theatre_procedure_ever", "admission_type", "admission_source")
BOOLEAN = ("male", "at_least_one_drug_admin", "theatre_procedure_ever")


def casemix_categorical_comparison(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Sex, any dose, any surgery, admission type and source, before against during, per class."""
    s = study_for(spark, folder, params).study_stays
    s = s.select(
        "patient_class",
        F.when(F.col("covid"), F.lit("during")).otherwise(F.lit("before")).alias("period"),
        F.when(F.col("sex").isNotNull(), F.col("sex") == "M").cast("string").alias("male"),
        (F.col("total_drugs_admin") > 0).cast("string").alias("at_least_one_drug_admin"),
        F.col("theatre_procedure_ever").cast("string").alias("theatre_procedure_ever"),
        "admission_type",
        "admission_source",
    )
    long = s.unpivot(["patient_class", "period"], list(CATEGORICAL), "variable", "level").where(F.col("level").isNotNull())
    keys = ["patient_class", "variable"]
    levels = long.select(*keys, "level").distinct()
    periods = long.select(*keys, "period").distinct().select(*[F.col(k).alias(f"__p_{k}") for k in keys], "period")
    # every (level, period) cell of each table; both sides are bounded category lists per key
    grid = levels.join(periods, [F.col(k).eqNullSafe(F.col(f"__p_{k}")) for k in keys]).drop(*[f"__p_{k}" for k in keys])
    counts = long.groupBy(*[F.col(c).alias(f"__c_{c}") for c in [*keys, "level", "period"]]).agg(F.count(F.lit(1)).alias("__n"))
    cells = grid.join(
        counts, [F.col(c).eqNullSafe(F.col(f"__c_{c}")) for c in [*keys, "level", "period"]], "left"
    ).select(*keys, "level", "period", F.coalesce("__n", F.lit(0)).cast("bigint").alias("n"))
    tests = independence_tests(cells, keys, "level", "period").select(*[F.col(k).alias(f"__t_{k}") for k in keys], "test", "statistic", "df", "p_value")
    from pyspark.sql import Window

    den = F.sum("n").over(Window.partitionBy(*keys, "period"))
    rows = cells.withColumn("pct", ratio(F.col("n"), den, 100.0)).where(
        ~F.col("variable").isin(*BOOLEAN) | (F.col("level") == "true")
    )
    out = rows.join(tests, [F.col(k).eqNullSafe(F.col(f"__t_{k}")) for k in keys], "left")
    return out.select("patient_class", "variable", "level", "period", "n", "pct", "test", "statistic", "df", "p_value")


def speciality_bed_day_comparison(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Weekly bed days per relumped speciality before against during, per class; empty weeks count as 0."""
    w = weekly_speciality_bed_days(spark, folder, params=params).withColumn("__before", ~F.col("covid"))
    return compare_periods(w, ["patient_class", "tfc_name"], "bed_days", "__before")


def drug_class_rate_comparison(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Daily dose rates per therapeutic class before against during, per class, from the window start."""
    st = study_for(spark, folder, params)
    d = doses_by_therapeutic_class(spark, folder, params=params).where(F.col("date") >= F.lit(st.params.window_start))
    d = d.withColumn("__before", ~F.col("covid"))
    return compare_periods(d, ["patient_class", "drug_class"], "rate", "__before")


CHARACTERISTICS = (
    "sex", "age_years", "hosp_days_adms", "los_days", "admission_type", "admission_source", "total_drugs_ordered",
    "total_drugs_admin", "drugs_per_los", "theatre_performed_per_adms", "theatre_procedure_ever",
)


def cohort_variable_summary(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Every characteristic of the cohort's stays, before and during, per class: quartiles or counts as its values call for."""
    s = study_for(spark, folder, params).study_stays.withColumn("period", F.when(F.col("covid"), "during").otherwise("before"))
    out = summarise_variables(s, ["patient_class"], "period", ["before", "during"], CHARACTERISTICS)
    return out.select("patient_class", "variable", "period", "level", "level_number", "kind", "n_valid", "n_missing", "n", "pct", "median", "p25", "p75")


# Independent DuckDB SQL, compared with the job in the tests.
_TEXT = ("sex", "admission_type", "admission_source", "theatre_procedure_ever")
_CELLS = "\n  UNION ALL ".join(
    f"SELECT patient_class, covid, '{v}' AS variable, {f'CAST({v} AS VARCHAR)' if v in _TEXT else 'NULL'} AS level, {'NULL' if v in _TEXT else f'CAST({v} AS DOUBLE)'} AS level_number FROM study_stays"
    for v in CHARACTERISTICS
)
COHORT_VARIABLE_SUMMARY_SQL = with_stages(
    """
SELECT k.patient_class, k.variable, k.period, NULL AS level, NULL AS level_number, kind, count(coalesce(c.level, CAST(c.level_number AS VARCHAR))) AS n_valid,
  count(c.variable) - n_valid AS n_missing, NULL AS n, NULL AS pct, quantile_cont(c.level_number, 0.5) AS median, quantile_cont(c.level_number, 0.25) AS p25, quantile_cont(c.level_number, 0.75) AS p75
FROM kinds k LEFT JOIN cells c ON c.patient_class = k.patient_class AND c.variable = k.variable AND c.covid = (k.period = 'during')
WHERE kind = 'continuous' GROUP BY ALL
UNION ALL
SELECT patient_class, variable, period, level, level_number, kind, n_valid, n_missing, n, CASE WHEN n_valid > 0 THEN 100.0 * n / n_valid END, NULL, NULL, NULL
FROM (
  SELECT k.*, l.level, l.level_number, count(c.level) + count(c.level_number) AS n_valid, count(c.variable) - n_valid AS n_missing,
    count(c.variable) FILTER (WHERE c.level = l.level OR c.level_number = l.level_number) AS n
  FROM kinds k JOIN (SELECT DISTINCT patient_class, variable, level, level_number FROM cells WHERE level IS NOT NULL OR level_number IS NOT NULL) l
    ON l.patient_class = k.patient_class AND l.variable = k.variable
  LEFT JOIN cells c ON c.patient_class = k.patient_class AND c.variable = k.variable AND c.covid = (k.period = 'during')
  GROUP BY ALL)
WHERE kind = 'categorical'
""",
    ctes=f"""
cells AS (
  {_CELLS}),
kinds AS (
  SELECT patient_class, variable, unnest(['before', 'during']) AS period,
    CASE WHEN count(level) + count(level_number) = 0 OR count(DISTINCT level_number) >= 10 THEN 'continuous' ELSE 'categorical' END AS kind
  FROM cells GROUP BY patient_class, variable)
""",
)
