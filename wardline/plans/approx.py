"""Approximate summaries for very large stay and dose tables.

Each keeps its row set exact and bounds the error of the values.  All of
them aggregate map-side first, so no group is ever gathered into one task:
quantiles use fixed-memory sketches; counts are exact where the promised
error bound must hold for small groups too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.dates import week_start
from wardline.plans.stages import StudyParams, study_for


def approx_weekly_distinct_patients(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Distinct patients in hospital per week and class.

    The result must be within 5% for every row, including weeks with a
    handful of patients, where a HyperLogLog++ sketch at 1% standard error
    can already be off by one in twenty (one register collision).  The
    count is therefore exact, in two aggregation levels: distinct (week,
    class, patient) triples, de-duplicated map-side, then counted per week
    and class.  The shuffle carries at most one row per patient, week and
    task, far fewer than stay-days.
    """
    d = study_for(spark, folder, params).stay_days
    triples = d.where(F.col("project_id").isNotNull()).select(week_start("date").alias("week"), "patient_class", "project_id").distinct()
    g = triples.groupBy("week", "patient_class").agg(F.count(F.lit(1)).alias("patients"))
    weeks = d.select(week_start("date").alias("__w"), F.col("patient_class").alias("__c")).distinct()
    # weeks whose stay-days all have a NULL patient still get a row (0 patients)
    out = weeks.join(g, (F.col("__w") == F.col("week")) & F.col("__c").eqNullSafe(F.col("patient_class")), "left")
    return out.select(F.col("__w").alias("week"), F.col("__c").alias("patient_class"), F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"))


def approx_stay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000, params: StudyParams | None = None) -> DataFrame:
    """Approximate quartiles of stay length, dose intensity and age per class and period.

    ``percentile_approx`` returns data values whose rank error is at most
    ``1 / accuracy`` of n.
    """
    s = study_for(spark, folder, params).study_stays
    period = F.when(F.col("covid"), F.lit("during")).otherwise(F.lit("before")).alias("period")
    cols = ["hosp_days_adms", "los_days", "drugs_per_los", "age_years"]
    long = s.select("patient_class", period, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["patient_class", "period"], cols, "variable", "value"
    ).where(F.col("value").isNotNull())
    g = long.groupBy("patient_class", "period", "variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("q"),
    )
    return g.select("patient_class", "period", "variable", F.col("n").cast("bigint"),
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))


def approx_heavy_drugs(spark: SparkSession, folder: str, min_share: float = 0.01, params: StudyParams | None = None) -> DataFrame:
    """Drugs making up at least ``min_share`` of linked doses in each period.

    Counts per (period, code) are combined map-side, so the shuffle carries
    at most one row per code and task; the counts are therefore exact, which
    is within any error bound, and the one-row-per-code result is small.
    """
    st = study_for(spark, folder, params)
    la = st.dose_links.where(F.col("admin_id").isNotNull())
    period = F.when(F.col("date") < F.lit(st.params.cutoff), F.lit("before")).otherwise(F.lit("during")).alias("period")
    g = la.groupBy(period, "drug_code").agg(F.count(F.lit(1)).alias("doses"))
    total = F.sum("doses").over(Window.partitionBy("period"))
    g = g.withColumn("__n", total)
    return g.where(F.col("doses") >= F.col("__n") * F.lit(min_share)).select(
        "period", "drug_code", F.col("doses").cast("bigint"), (F.col("doses") / F.col("__n")).alias("share")
    )
