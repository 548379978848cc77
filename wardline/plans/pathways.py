"""What happens to patients over time: readmissions, moves between specialities and courses of treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import constants as K
from wardline.functions.dates import date_of, epoch_micros
from wardline.functions.numeric import ratio
from wardline.operators.spreading import spread
from wardline.plans.stages import StudyParams, study_for, with_stages

READMISSION_DAYS = 30
_SPAN = READMISSION_DAYS * 86_400_000_000
EMERGENCY = "Emergency"


def _period(at, cutoff):
    return F.when(at < cutoff, "before").otherwise("during").alias("period")


def readmissions_within_30_days(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Share of discharges followed by another admission of the patient within 30 days, per class, speciality and period.

    Transfers and overlapping stays are no discharges: the patient must be out
    of hospital.  Discharges too late to be followed for 30 days are left out.

    A patient's history is cut into blocks of 30 days.  A stay is entered in
    the blocks it covers and the one before, so whatever matters to a discharge
    is in its own block and no task needs a patient's whole history.
    """
    st = study_for(spark, folder, params)
    last = F.lit(st.clean_admissions.agg(F.max(epoch_micros("start_datetime"))).first()[0]).cast("long")
    first_block, last_block = (F.floor(F.unix_date(date_of(c)) / READMISSION_DAYS) for c in ("start_datetime", "end_datetime"))
    stays = st.lump_speciality(st.clean_admissions).where("project_id IS NOT NULL").select(
        "project_id", "patient_class", "tfc_name", "is_censored", _period(F.col("end_datetime"), st.cutoff_ts()),
        (F.col("admission_type") == EMERGENCY).alias("emergency"), first_block.alias("first_block"), last_block.alias("last_block"),
        epoch_micros("start_datetime").alias("start"), epoch_micros("end_datetime").alias("end"),
    )
    blocks = F.sequence(F.col("first_block") - 1, F.greatest("first_block", "last_block"))
    admitted = stays.select("project_id", F.explode(blocks).alias("block"), F.col("start").alias("at"), "start", "end", "emergency")
    followed = ~F.col("is_censored") & (F.col("end") >= F.col("start")) & (F.col("end") <= last - _SPAN)
    left = stays.where(followed).select(
        "project_id", F.col("last_block").alias("block"), F.col("end").alias("at"), "patient_class", "tfc_name", "period", F.lit(True).alias("discharge")
    )
    block = Window.partitionBy("project_id", "block")
    until_now = block.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # backwards in time, so that the frame only grows
    from_now = block.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = admitted.unionByName(left, allowMissingColumns=True).select(
        "*", F.max("end").over(until_now).alias("in_hospital_until"),
        F.min("start").over(from_now).alias("next"), F.min(F.when(F.col("emergency"), F.col("start"))).over(from_now).alias("next_emergency"),
    )
    soon = F.col("at") + _SPAN
    counts = rows.where("discharge AND in_hospital_until <= at").groupBy("patient_class", "tfc_name", "period").agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if(F.col("next") <= soon).alias("readmitted"),
        F.count_if(F.col("next_emergency") <= soon).alias("emergency_readmitted"),
    )
    return counts.withColumn("readmitted_pct", ratio("readmitted", "discharges", 100.0))


def speciality_transfer_flows(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Moves of patients from one speciality to the next within a stay, before and during the cutoff period."""
    st = study_for(spark, folder, params)
    episodes = st.extracts.episodes.where("tfc_name IS NOT NULL").select(
        "project_id", "encounter_key", "start_datetime", F.col("tfc_code").cast("string").alias("tfc_code"), "tfc_name"
    ).distinct()
    in_stays = episodes.join(st.clean_admissions.select("project_id", "encounter_key"), ["project_id", "encounter_key"], "left_semi")
    order = Window.partitionBy("project_id", "encounter_key").orderBy("start_datetime", F.col("tfc_code").asc_nulls_last(), "tfc_name")
    moves = in_stays.withColumn("from_tfc_name", F.lag("tfc_name").over(order)).where("from_tfc_name <> tfc_name")
    flow = ["period", "from_tfc_name", "to_tfc_name"]
    per_stay = moves.groupBy(
        _period(F.col("start_datetime"), st.cutoff_ts()), "from_tfc_name", F.col("tfc_name").alias("to_tfc_name"), "encounter_key"
    ).agg(F.count(F.lit(1)).alias("moves"))
    flows = per_stay.groupBy(*flow).agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("stays"))
    # one row per pair of specialities
    moves_out = F.sum("moves").over(Window.partitionBy("period", "from_tfc_name"))
    return flows.withColumn("pct_of_moves_out", ratio(F.col("moves"), moves_out, 100.0))


def treatment_courses(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Runs of consecutive days on which a patient got a drug class, with doses and drugs.

    Doses are counted per patient, class, day and drug before days are put in
    order.  A day less its rank among the days with a dose is the same
    throughout a run.
    """
    st = study_for(spark, folder, params)
    drug_class = ["project_id", "drug_pharmaceutical_class_name"]
    # a code can have several class triples that share the pharmaceutical class
    doses = st.linkable_doses.where("start_date IS NOT NULL AND drug_pharmaceutical_class_name IS NOT NULL").select("admin_id", *drug_class, "start_date", "drug_code")
    once = spread(doses, st.recorded_doses, *drug_class, "start_date").distinct()
    daily = once.groupBy(*drug_class, "start_date", "drug_code").agg(F.count(F.lit(1)).alias("doses"))
    daily = spread(daily, st.recorded_doses, *drug_class)
    run = F.date_sub("start_date", F.dense_rank().over(Window.partitionBy(*drug_class).orderBy("start_date")))
    courses = daily.withColumn("run", run).groupBy(*drug_class, "run").agg(
        F.min("start_date").alias("first_date"), F.max("start_date").alias("last_date"), F.sum("doses").alias("doses"), F.count_distinct("drug_code").alias("drugs")
    )
    return courses.select(*drug_class, "first_date", "last_date", (F.datediff("last_date", "first_date") + 1).alias("therapy_days"), "doses", "drugs")


# ---------------------------------------------------------------------------
# Independent DuckDB SQL, compared with the jobs in the tests.

READMISSIONS_WITHIN_30_DAYS_SQL = with_stages(
    """
SELECT patient_class, tfc_name, period, count(*) AS discharges, count(*) FILTER (WHERE again) AS readmitted,
  count(*) FILTER (WHERE emergency) AS emergency_readmitted, 100.0 * count(*) FILTER (WHERE again) / count(*) AS readmitted_pct
FROM followed GROUP BY ALL
""",
    ctes=f"""
followed AS (
  SELECT s.patient_class, s.tfc_name, CASE WHEN s.end_datetime < DATE '{K.CUTOFF}' THEN 'before' ELSE 'during' END AS period,
    EXISTS (SELECT 1 FROM clean_admissions n WHERE n.project_id = s.project_id AND n.start_datetime > s.end_datetime
      AND n.start_datetime <= s.end_datetime + INTERVAL 720 HOUR) AS again,
    EXISTS (SELECT 1 FROM clean_admissions n WHERE n.project_id = s.project_id AND n.start_datetime > s.end_datetime
      AND n.start_datetime <= s.end_datetime + INTERVAL 720 HOUR AND n.admission_type = 'Emergency') AS emergency
  FROM lumped_stays s
  WHERE s.project_id IS NOT NULL AND NOT s.is_censored AND s.end_datetime >= s.start_datetime
    AND s.end_datetime <= (SELECT max(start_datetime) - INTERVAL 720 HOUR FROM clean_admissions)
    AND NOT EXISTS (SELECT 1 FROM clean_admissions o WHERE o.project_id = s.project_id AND o.encounter_key <> s.encounter_key
      AND o.start_datetime <= s.end_datetime AND o.end_datetime > s.end_datetime))
""",
)

SPECIALITY_TRANSFER_FLOWS_SQL = with_stages(
    """
SELECT period, from_tfc_name, to_tfc_name, count(*) AS moves, count(DISTINCT encounter_key) AS stays,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY period, from_tfc_name) AS pct_of_moves_out
FROM steps WHERE from_tfc_name <> to_tfc_name GROUP BY period, from_tfc_name, to_tfc_name
""",
    ctes=f"""
steps AS (
  SELECT encounter_key, CASE WHEN start_datetime < DATE '{K.CUTOFF}' THEN 'before' ELSE 'during' END AS period, tfc_name AS to_tfc_name,
    lag(tfc_name) OVER (PARTITION BY encounter_key ORDER BY start_datetime, CAST(tfc_code AS VARCHAR) NULLS LAST, tfc_name) AS from_tfc_name
  FROM patient_episodes e
  WHERE tfc_name IS NOT NULL AND EXISTS (SELECT 1 FROM clean_admissions a WHERE a.encounter_key = e.encounter_key AND a.project_id = e.project_id))
""",
)

TREATMENT_COURSES_SQL = with_stages(
    """
SELECT project_id, drug_pharmaceutical_class_name, min(start_date) AS first_date, max(start_date) AS last_date,
  CAST(count(DISTINCT start_date) AS INTEGER) AS therapy_days, count(DISTINCT admin_id) AS doses, count(DISTINCT drug_code) AS drugs
FROM numbered GROUP BY project_id, drug_pharmaceutical_class_name, course
""",
    ctes="""
marked AS (
  SELECT *, coalesce(start_date - lag(start_date) OVER w > 1, true) AS begins
  FROM linkable_doses WHERE start_date IS NOT NULL AND drug_pharmaceutical_class_name IS NOT NULL
  WINDOW w AS (PARTITION BY project_id, drug_pharmaceutical_class_name ORDER BY start_date)),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY project_id, drug_pharmaceutical_class_name ORDER BY start_date) AS course FROM marked)
""",
)
