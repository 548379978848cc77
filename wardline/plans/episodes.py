"""Consultant episodes as a timeline of each stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.numbering import number_rows
from wardline.plans.stages import StudyParams, study_for, with_stages

CARE = ("tfc_code", "tfc_name", "directorate", "consultant_code")


def episode_timeline(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Who was in charge of a stay from when to when, one numbered row per consultant episode.

    Episodes have no key and no end: each lasts until the next of its stay, the
    last until the stay's end.  Of episodes that start together one counts, so
    a stay is covered from start to end without gap or overlap.
    """
    st = study_for(spark, folder, params)
    stays = st.clean_admissions.where("end_datetime >= start_datetime").select("encounter_key", "project_id", "start_datetime", "end_datetime")
    # lowest codes first and NULLs last, combined before the shuffle
    lowest = F.min(F.struct(*[f for c in CARE for f in (F.isnull(c).alias(f"no_{c}"), F.col(c))])).alias("care")
    starts = st.extracts.episodes.groupBy("encounter_key", "project_id", F.col("start_datetime").alias("episode_start")).agg(lowest)
    rows = stays.join(starts, ["encounter_key", "project_id"])
    stay = Window.partitionBy("encounter_key").orderBy("episode_start")
    rows = rows.withColumn("episode_no", F.row_number().over(stay))
    inside = F.greatest(F.least("episode_start", "end_datetime"), F.col("start_datetime"))
    rows = rows.withColumn("in_charge_from", F.when(F.col("episode_no") == 1, F.col("start_datetime")).otherwise(inside))
    rows = rows.withColumn("in_charge_to", F.coalesce(F.lead("in_charge_from").over(stay), F.col("end_datetime")))
    timeline = rows.select("start_datetime", "encounter_key", "project_id", "episode_no", "in_charge_from", "in_charge_to", *[f"care.{c}" for c in CARE])
    numbered = number_rows(timeline, ["start_datetime", "encounter_key", "episode_no"], "episode_id")
    return numbered.select("episode_id", *[c for c in timeline.columns if c != "start_datetime"])


# Independent DuckDB SQL, compared with the job in the tests.
EPISODE_TIMELINE_SQL = with_stages(
    """
SELECT row_number() OVER (ORDER BY stay_start, encounter_key, episode_no) AS episode_id, encounter_key, project_id, episode_no, in_charge_from,
  coalesce(lead(in_charge_from) OVER (PARTITION BY encounter_key ORDER BY episode_no), stay_end) AS in_charge_to,
  tfc_code, tfc_name, directorate, consultant_code
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY encounter_key ORDER BY start_datetime) AS INTEGER) AS episode_no,
    CASE WHEN row_number() OVER (PARTITION BY encounter_key ORDER BY start_datetime) = 1 THEN stay_start
         ELSE greatest(least(start_datetime, stay_end), stay_start) END AS in_charge_from
  FROM first_of_time)
""",
    ctes="""
first_of_time AS (
  SELECT e.*, a.start_datetime AS stay_start, a.end_datetime AS stay_end
  FROM patient_episodes e JOIN clean_admissions a ON a.encounter_key = e.encounter_key AND a.project_id = e.project_id
  WHERE a.end_datetime >= a.start_datetime
  QUALIFY row_number() OVER (PARTITION BY e.encounter_key, e.start_datetime
    ORDER BY e.tfc_code NULLS LAST, e.tfc_name NULLS LAST, e.directorate NULLS LAST, e.consultant_code NULLS LAST) = 1)
""",
)
