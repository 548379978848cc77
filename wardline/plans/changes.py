"""What changed after the cutoff: reasons for admission, specialities in charge, dosing and planned care."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import constants as K
from wardline.functions.dates import date_of, week_start
from wardline.functions.numeric import ratio
from wardline.plans.episodes import EPISODE_TIMELINE_SQL, episode_timeline
from wardline.plans.stages import Study, StudyParams, study_for, with_stages

WORD = r"[\p{L}\p{M}\p{Nd}]+"
PLANNED = ("Elective", "Planned")


def _last_day(p: StudyParams) -> dt.date:
    """The last day of the study; its end is the midnight that follows."""
    return (p.cohort_end - dt.timedelta(microseconds=1)).date()


def _in_window(st: Study):
    """Stay-days from the study's first to its last day."""
    return F.col("date").between(F.lit(st.params.window_start), F.lit(_last_day(st.params)))


def _during(st: Study):
    return F.col("date") >= F.lit(st.params.cutoff)


def admission_reason_shift(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """How often each word stands in the reasons for admission, before and during the cutoff period.

    A word counts once per stay; case, punctuation and order do not matter.
    The statistic is Pearson's for the table of word present or not by period.
    """
    st = study_for(spark, folder, params)
    words = F.array_distinct(F.regexp_extract_all(F.lower("principal_problem"), F.lit(WORD), F.lit(0)))
    stays = st.study_stays.select("covid", words.alias("words")).where(F.size("words") > 0)
    before, during = stays.agg(F.count_if(~F.col("covid")), F.count_if(F.col("covid"))).first()
    counts = stays.select("covid", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(~F.col("covid")).alias("stays_before"), F.count_if(F.col("covid")).alias("stays_during")
    )
    a, b = F.col("stays_before").cast("double"), F.col("stays_during").cast("double")
    c, d = before - a, during - b
    shares = counts.withColumns({"pct_before": ratio(a, F.lit(before), 100.0), "pct_during": ratio(b, F.lit(during), 100.0)})
    return shares.withColumns({
        "ratio": ratio("pct_during", "pct_before"),
        "chi_square": ratio((a * d - b * c) * (a * d - b * c), (a + b) * (c + d) * (a + c) * (b + d), float(before + during)),
    })


def bed_days_by_speciality_in_charge(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Bed days per speciality, credited to a stay's first speciality and to the one in charge on each day.

    Days are matched to spans of dates, one for each date on which the
    speciality in charge may change, so each day meets one span.
    """
    st = study_for(spark, folder, params)
    latest = F.max_by(F.struct("tfc_name"), "episode_no").alias("care")
    spans = episode_timeline(spark, folder, params).groupBy("encounter_key", date_of("in_charge_from").alias("since")).agg(latest)
    spans = spans.withColumn("until", F.lead("since").over(Window.partitionBy("encounter_key").orderBy("since"))).withColumnRenamed("encounter_key", "of")
    days = st.stay_days.where(_in_window(st)).select("encounter_key", "date", "patient_class", F.col("tfc_name").alias("first"))
    inside = (F.col("encounter_key") == F.col("of")) & (F.col("date") >= F.col("since")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    charge = F.when(F.col("care").isNull(), F.col("first")).otherwise(F.col("care.tfc_name")).alias("charge")
    period = F.when(_during(st), "during").otherwise("before").alias("period")
    pairs = days.join(spans, inside, "left").groupBy(period, "patient_class", "first", charge).agg(F.count(F.lit(1)).alias("n"))
    moved = F.when(F.col("first").eqNullSafe(F.col("charge")), 0).otherwise(F.col("n"))
    none = F.lit(0).cast("long")

    def credit(name: str, *values):
        labels = ("bed_days_first", "bed_days_in_charge", "taken_over", "handed_on")
        return F.struct(F.col(name).alias("tfc_name"), *[v.cast("long").alias(label) for label, v in zip(labels, values, strict=True)])

    credits = F.array(credit("first", F.col("n"), none, none, moved), credit("charge", none, F.col("n"), moved, none))
    rows = pairs.select("period", "patient_class", F.inline(credits))
    return rows.groupBy("period", "patient_class", "tfc_name").agg(*[F.sum(c).alias(c) for c in rows.columns[3:]])


def dose_rate_change_decomposition(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """The change in doses per patient-day after the cutoff, split into patient mix and treatment of like patients.

    Patients are alike if class, speciality and type of admission agree.  Both
    effects, summed over a class, equal the change in its dose rate.
    """
    st = study_for(spark, folder, params)
    keys = ["patient_class", "tfc_name", "admission_type"]
    counts = ["patient_days_before", "doses_before", "patient_days_during", "doses_during"]
    during, none = _during(st), F.lit(0).cast("long")
    days = st.lumped_stay_days.where(_in_window(st)).groupBy(*keys).agg(
        F.count_if(~during).alias(counts[0]), none.alias(counts[1]), F.count_if(during).alias(counts[2]), none.alias(counts[3])
    )
    doses = st.linked_admins.where(_in_window(st) & F.col("admin_id").isNotNull()).select("encounter_key", "admin_id", during.alias("during")).distinct()
    per_stay = doses.groupBy("encounter_key").agg(F.count_if(~F.col("during")).alias("b"), F.count_if(F.col("during")).alias("d"))
    given = st.lump_speciality(st.clean_admissions).select("encounter_key", *keys).join(per_stay, "encounter_key").groupBy(*keys).agg(
        none.alias(counts[0]), F.sum("b").alias(counts[1]), none.alias(counts[2]), F.sum("d").alias(counts[3])
    )
    rows = days.unionByName(given).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    of_class = Window.partitionBy("patient_class")
    share_before, share_during = (ratio(c, F.sum(c).over(of_class)) for c in (counts[0], counts[2]))
    rate_before, rate_during = ratio(counts[1], counts[0]), ratio(counts[3], counts[2])
    rows = rows.withColumns({"__sb": share_before, "__sd": share_during, "__rb": F.coalesce(rate_before, rate_during), "__rd": F.coalesce(rate_during, rate_before)})
    return rows.select(
        *keys, *counts, F.expr("(__sd - __sb) * (__rb + __rd) / 2").alias("mix_effect"),
        # no effect either where a class has no patient-days in one period
        F.expr("(__rd - __rb) * (__sb + __sd) / 2").alias("rate_effect"),
    )


def _weeks(p: StudyParams) -> tuple[dt.date, dt.date, dt.date]:
    """First whole week of the study, first week from the cutoff on, and the last week, by their Mondays."""
    first, cut = (d + dt.timedelta(days=-d.weekday() % 7) for d in (p.window_start, p.cutoff))
    end = _last_day(p)
    return first, cut, end - dt.timedelta(days=end.weekday())


def postponed_care_backlog(spark: SparkSession, folder: str, params: StudyParams | None = None) -> DataFrame:
    """Planned admissions below the earlier weekly average, per speciality and week after the cutoff, and added up.

    The sum falls again when postponed care is made up for.
    """
    st = study_for(spark, folder, params)
    first, cut, last = _weeks(st.params)
    planned = st.study_stays.where(F.col("admission_type_orig").isin(*PLANNED)).select("tfc_name", week_start(date_of("start_datetime")).alias("week"))
    counts = planned.where(F.col("week").between(F.lit(first), F.lit(last))).groupBy("tfc_name", "week").agg(F.count(F.lit(1)).alias("n"))
    later = F.col("week") >= F.lit(cut)
    # one entry for each week after the cutoff at most
    by_week = F.map_from_entries(F.collect_list(F.when(later, F.struct("week", "n"))))
    earlier = F.coalesce(F.sum(F.when(~later, F.col("n"))), F.lit(0))
    rows = counts.groupBy("tfc_name").agg((earlier / F.lit((cut - first).days // 7)).alias("expected"), by_week.alias("by_week"))
    weeks = F.explode(F.sequence(F.lit(cut), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week")
    rows = rows.select("tfc_name", weeks, "expected", "by_week").withColumn("admissions", F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0)))
    rows = rows.withColumn("shortfall", F.col("expected") - F.col("admissions"))
    so_far = Window.partitionBy("tfc_name").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("tfc_name", "week", "admissions", "expected", "shortfall", F.sum("shortfall").over(so_far).alias("cumulative_shortfall"))


# ---------------------------------------------------------------------------
# Independent DuckDB SQL, compared with the jobs in the tests.

ADMISSION_REASON_SHIFT_SQL = with_stages(
    """
SELECT word, b AS stays_before, d AS stays_during, 100.0 * b / nullif(nb, 0) AS pct_before, 100.0 * d / nullif(nd, 0) AS pct_during,
  (d / nullif(nd, 0)) / nullif(b / nullif(nb, 0), 0) AS ratio,
  (nb + nd) * pow(CAST(b AS DOUBLE) * (nd - d) - CAST(d AS DOUBLE) * (nb - b), 2)
    / nullif(CAST(b + d AS DOUBLE) * (nb + nd - b - d) * nb * nd, 0) AS chi_square
FROM (SELECT word, count(*) FILTER (WHERE NOT covid) AS b, count(*) FILTER (WHERE covid) AS d FROM said GROUP BY word),
  (SELECT count(DISTINCT encounter_key) FILTER (WHERE NOT covid) AS nb, count(DISTINCT encounter_key) FILTER (WHERE covid) AS nd FROM said)
""",
    ctes=rf"""
said AS (
  SELECT DISTINCT encounter_key, covid, unnest(regexp_extract_all(lower(principal_problem), '{WORD}')) AS word FROM study_stays)
""",
)

_WINDOW_SQL = "date BETWEEN DATE '2019-04-23' AND DATE '2020-09-05'"

BED_DAYS_BY_SPECIALITY_IN_CHARGE_SQL = with_stages(
    """
SELECT period, patient_class, tfc_name, CAST(sum(f) AS BIGINT) AS bed_days_first, CAST(sum(c) AS BIGINT) AS bed_days_in_charge,
  CAST(sum(t) AS BIGINT) AS taken_over, CAST(sum(h) AS BIGINT) AS handed_on
FROM (
  SELECT period, patient_class, first AS tfc_name, 1 AS f, 0 AS c, 0 AS t, CAST(first IS DISTINCT FROM charge AS INTEGER) AS h FROM credited
  UNION ALL
  SELECT period, patient_class, charge, 0, 1, CAST(first IS DISTINCT FROM charge AS INTEGER), 0 FROM credited)
GROUP BY ALL
""",
    ctes=f"""
timeline AS ({EPISODE_TIMELINE_SQL}),
credited AS (
  SELECT CASE WHEN d.date < DATE '{K.CUTOFF}' THEN 'before' ELSE 'during' END AS period, d.patient_class, d.tfc_name AS first,
    CASE WHEN t.episode_no IS NULL THEN d.tfc_name ELSE t.tfc_name END AS charge
  FROM stay_days d LEFT JOIN timeline t ON t.encounter_key = d.encounter_key AND t.in_charge_from < d.date + INTERVAL 1 DAY
  WHERE d.{_WINDOW_SQL}
  QUALIFY row_number() OVER (PARTITION BY d.encounter_key, d.date ORDER BY t.episode_no DESC NULLS LAST) = 1)
""",
)

DOSE_RATE_CHANGE_DECOMPOSITION_SQL = with_stages(
    """
SELECT patient_class, tfc_name, admission_type, pb AS patient_days_before, db AS doses_before, pd AS patient_days_during, dd AS doses_during,
  (sd - sb) * (coalesce(rb, rd) + coalesce(rd, rb)) / 2 AS mix_effect, (coalesce(rd, rb) - coalesce(rb, rd)) * (sb + sd) / 2 AS rate_effect
FROM (
  SELECT *, pb / nullif(sum(pb) OVER w, 0) AS sb, pd / nullif(sum(pd) OVER w, 0) AS sd, db / nullif(pb, 0) AS rb, dd / nullif(pd, 0) AS rd
  FROM alike WINDOW w AS (PARTITION BY patient_class))
""",
    ctes=f"""
alike AS (
  SELECT patient_class, tfc_name, admission_type, count(*) FILTER (WHERE NOT later) AS pb, CAST(coalesce(sum(n) FILTER (WHERE NOT later), 0) AS BIGINT) AS db,
    count(*) FILTER (WHERE later) AS pd, CAST(coalesce(sum(n) FILTER (WHERE later), 0) AS BIGINT) AS dd
  FROM (SELECT s.*, s.date >= DATE '{K.CUTOFF}' AS later, m.n FROM lumped_stay_days s
        LEFT JOIN (SELECT encounter_key, date, count(DISTINCT admin_id) AS n FROM linked_admins GROUP BY ALL) m
          ON m.encounter_key = s.encounter_key AND m.date = s.date
        WHERE s.{_WINDOW_SQL})
  GROUP BY ALL)
""",
)

POSTPONED_CARE_BACKLOG_SQL = with_stages(
    """
SELECT tfc_name, week, admissions, expected, expected - admissions AS shortfall,
  sum(expected - admissions) OVER (PARTITION BY tfc_name ORDER BY week) AS cumulative_shortfall
FROM (
  SELECT s.tfc_name, w.week, (SELECT count(*) FROM planned p WHERE p.tfc_name IS NOT DISTINCT FROM s.tfc_name AND p.week = w.week) AS admissions,
    (SELECT count(*) FROM planned p WHERE p.tfc_name IS NOT DISTINCT FROM s.tfc_name AND p.week < DATE '2020-03-23') / 47 AS expected
  FROM (SELECT DISTINCT tfc_name FROM planned) s
  CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2020-03-23', DATE '2020-08-31', INTERVAL 7 DAY)) AS DATE) AS week) w)
""",
    ctes="""
planned AS (
  SELECT tfc_name, CAST(date_trunc('week', start_datetime) AS DATE) AS week FROM study_stays
  WHERE admission_type_orig IN ('Elective', 'Planned') AND date_trunc('week', start_datetime) BETWEEN DATE '2019-04-29' AND DATE '2020-08-31')
""",
)
