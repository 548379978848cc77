"""Workload summaries of theatre and orders, and drug rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import constants as K
from wardline.plans.stages import StudyParams, study_for, with_stages


def theatre_working_day_summary(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Weekly theatre workload split by working and non-working days."""
    t = study_for(spark, folder, params).clean_theatre
    done = (F.col("procedure_cancelled") == 0) & (F.col("procedure_not_performed") == 0)
    g = t.groupBy("first_day_of_week", "working_day").agg(
        F.count(F.lit(1)).alias("booked"),
        F.count_if(F.col("procedure_cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("procedure_not_performed") == 1).alias("not_performed"),
        F.count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.col("procedure_length"))), F.lit(0.0)).alias("completed_minutes"),
        F.coalesce(F.sum(F.when(done, F.col("number_of_procedures"))), F.lit(0)).alias("procedures"),
    )
    return g.select(
        "first_day_of_week", "working_day", *[F.col(c).cast("bigint") for c in ["booked", "cancelled", "not_performed", "completed"]],
        F.col("completed_minutes").cast("double"), F.col("procedures").cast("bigint"),
    )


def order_working_day_weekly(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Weekly inpatient orders by working day, grouped by the order table's own first day of week."""
    o = study_for(spark, folder, params).orders_of_mode(K.INPATIENT)
    return o.groupBy("first_day_of_week", "working_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("admins_this_period"), F.lit(0)).cast("bigint").alias("doses"),
        F.count_distinct("project_id").cast("bigint").alias("patients"),
    )


def _period(st):
    return F.when(F.col("date") < F.lit(st.params.cutoff), F.lit("before")).otherwise(F.lit("during")).alias("period")


def top_drugs_by_period(spark: SparkSession, folder: str, k: int = 20, params: StudyParams | None = None) -> DataFrame:
    """The k most administered drugs per class and period (ties kept), named from the cleaned orders."""
    st = study_for(spark, folder, params)
    la = st.dose_links.where(F.col("admin_id").isNotNull() & F.col("drug_code").isNotNull())
    g = la.groupBy("patient_class", _period(st), "drug_code").agg(F.count(F.lit(1)).alias("doses"))
    w = Window.partitionBy("patient_class", "period").orderBy(F.desc("doses"))
    top = g.withColumn("drug_rank", F.rank().over(w)).where(F.col("drug_rank") <= k)
    names = st.clean_orders.groupBy(F.col("drug_code").alias("__c")).agg(F.min("drug_name").alias("drug_name"))
    j = top.join(names, F.col("drug_code") == F.col("__c"), "left")
    return j.select("patient_class", "period", "drug_code", "drug_name", F.col("doses").cast("bigint"), F.col("drug_rank").cast("int"))


# ---------------------------------------------------------------------------
# Independent DuckDB SQL for the activity jobs, compared with them in the tests.

THEATRE_WORKING_DAY_SUMMARY_SQL = with_stages("""
SELECT first_day_of_week, working_day, count(*) AS booked, count(*) FILTER (WHERE procedure_cancelled = 1) AS cancelled,
  count(*) FILTER (WHERE procedure_not_performed = 1) AS not_performed,
  count(*) FILTER (WHERE procedure_cancelled = 0 AND procedure_not_performed = 0) AS completed,
  coalesce(sum(procedure_length) FILTER (WHERE procedure_cancelled = 0 AND procedure_not_performed = 0), 0.0) AS completed_minutes,
  CAST(coalesce(sum(number_of_procedures) FILTER (WHERE procedure_cancelled = 0 AND procedure_not_performed = 0), 0) AS BIGINT) AS procedures
FROM clean_theatre GROUP BY ALL
""")

ORDER_WORKING_DAY_WEEKLY_SQL = with_stages("""
SELECT first_day_of_week, working_day, count(*) AS orders, CAST(coalesce(sum(admins_this_period), 0) AS BIGINT) AS doses,
  count(DISTINCT project_id) AS patients
FROM clean_orders WHERE medication_order_mode_name = 'Inpatient' GROUP BY ALL
""")

TOP_DRUGS_BY_PERIOD_SQL = with_stages(
    """
SELECT t.patient_class, t.period, t.drug_code, nm.drug_name, t.doses, CAST(t.drug_rank AS INTEGER) AS drug_rank
FROM (SELECT *, rank() OVER (PARTITION BY patient_class, period ORDER BY doses DESC) AS drug_rank FROM g) t
LEFT JOIN (SELECT drug_code, min(drug_name) AS drug_name FROM clean_orders GROUP BY drug_code) nm ON nm.drug_code = t.drug_code
WHERE t.drug_rank <= 20
""",
    ctes=f"""
g AS (SELECT patient_class, CASE WHEN date < DATE '{K.CUTOFF}' THEN 'before' ELSE 'during' END AS period, drug_code, count(*) AS doses
      FROM linked_admins WHERE admin_id IS NOT NULL AND drug_code IS NOT NULL GROUP BY ALL)
""",
)
