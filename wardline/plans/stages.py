"""Stage tables: cleaned extracts, stays, stay-days and linked events.

A :class:`Study` holds the raw extracts and builds each stage on first use.
Stages that many jobs share (stays, stay-days, linked events) are persisted
once per study so a run of several jobs scans and shuffles the raw data once.
Persisted data is recomputed from lineage if an executor is lost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import constants as K
from wardline.functions.dates import (
    date_of, elapsed_days, elapsed_minutes, iso_week, month_start, ntz, week_start, weekday_name, working_day,
)
from wardline.functions.text import fill_by_keyword, keep_not_matching, not_in_or_null
from wardline.operators.categories import lump_min, top_levels
from wardline.operators.cleaning import (
    add_count, censor_open_end, classify_stay, drop_ambiguous, drop_exact_repeats, drop_short_repeats, earliest_record,
    fill_from_earlier, keep_first_of_key,
)
from wardline.operators.intervals import expand_to_days
from wardline.operators.materialize import materialize, shared_folder
from wardline.operators.linking import link_on_date
from wardline.operators.spreading import spread
from wardline.plans.outputs import application_folder, finished_attempt, write_table
from wardline.sources.extracts import Extracts, input_state, read_extracts

CLASS_COLS = ("drug_therapeutic_class_name", "drug_pharmaceutical_class_name", "drug_pharmaceutical_subclass_name")


@dataclass(frozen=True)
class StudyParams:
    """Parameters of the study; the defaults are the study's own values."""

    cutoff: dt.date = K.CUTOFF
    go_live: dt.date = K.GO_LIVE
    window_start: dt.date = K.WINDOW_START
    cohort_start: dt.datetime = K.COHORT_START
    cohort_end: dt.datetime = K.COHORT_END
    holidays: tuple = K.HOLIDAYS
    order_blocklist: tuple = K.ORDER_BLOCKLIST
    admin_blocklist: tuple = K.ADMIN_BLOCKLIST
    excluded_order_classes: tuple = K.EXCLUDED_ORDER_CLASSES
    top_specialities: int = K.TOP_SPECIALITIES
    min_level_rows: int = K.MIN_LEVEL_ROWS
    max_age_years: float = K.MAX_AGE_YEARS
    short_stay_minutes: float = K.SHORT_STAY_MINUTES
    rolling_rows: int = K.ROLLING_ROWS
    # a NULL procedure count makes the stay's procedure total 0 (True) or is skipped (False)
    null_procedures_zero: bool = True
    # per-class dose rates are per this many patient-days
    dose_rate_scale: float = 100.0


def impute_nutrition(df: DataFrame, name: str = "drug_name") -> DataFrame:
    """Fills missing drug classes of nutrition products from keywords in the name.

    'PN' fills all three class levels; 'PARENTERAL' the therapeutic level only.
    Only NULL classes change.
    """
    lab = K.NUTRITION_LABEL
    ther = fill_by_keyword("drug_therapeutic_class_name", name, K.NUTRITION_KEYWORD_ALL_LEVELS, lab)
    ther = fill_by_keyword(ther, name, K.NUTRITION_KEYWORD_THERAPEUTIC, lab)
    return df.withColumns({
        "drug_therapeutic_class_name": ther,
        "drug_pharmaceutical_class_name": fill_by_keyword("drug_pharmaceutical_class_name", name, K.NUTRITION_KEYWORD_ALL_LEVELS, lab),
        "drug_pharmaceutical_subclass_name": fill_by_keyword("drug_pharmaceutical_subclass_name", name, K.NUTRITION_KEYWORD_ALL_LEVELS, lab),
    })


EPISODE_ORDER = (
    ("start_datetime", False),
    ("tfc_code", True),
    ("tfc_name", True),
    ("directorate", True),
    ("consultant_code", True),
    ("spect_nat_code", True),
    ("spect_nat_name", True),
)


def episode_order():
    """Earliest episode first; ties by lowest treatment function code, then name, NULLs last."""
    return [F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc() for c, nulls_last in EPISODE_ORDER]


CLEAN_ADMISSION_COLS = (
    "encounter_key", "project_id", "start_datetime", "end_datetime", "original_end_date", "is_censored",
    "hosp_days_adms", "los_minutes", "patient_class", "patient_class_booked", "admission_type",
    "admission_source", "principal_problem", "tfc_code", "tfc_name", "directorate", "number_of_stays",
)


def first_treatments(episodes: DataFrame) -> DataFrame:
    """Treatment function and directorate of each admission's first episode, with its keys as ``__p`` and ``__e``."""
    # whole-row repeats collapse map-side before the per-encounter window
    ep = episodes.select("project_id", "encounter_key", "start_datetime", "consultant_code", "spect_nat_code", "spect_nat_name", "tfc_code", "tfc_name", "directorate").distinct()
    return keep_first_of_key(ep, ["project_id", "encounter_key"], episode_order()).select(
        F.col("project_id").alias("__p"), F.col("encounter_key").alias("__e"), "tfc_code", "tfc_name", "directorate"
    )


def build_clean_admissions(admissions: DataFrame, episodes: DataFrame, max_end, short_stay_minutes: float = K.SHORT_STAY_MINUTES) -> DataFrame:
    """Clean stays from raw admission rows and consultant episodes (see :func:`clean_with_treatments`)."""
    return clean_with_treatments(admissions, first_treatments(episodes), max_end, short_stay_minutes)


def clean_with_treatments(admissions: DataFrame, first: DataFrame, max_end, short_stay_minutes: float = K.SHORT_STAY_MINUTES) -> DataFrame:
    """Builds clean stays from raw admission rows and the result of :func:`first_treatments`.

    Open ends are censored at ``max_end`` (a column or literal: the latest end
    time of the whole admissions table); the class follows hospital days;
    the speciality is that of the first episode; short same-day repeats and
    then ambiguous duplicates (same patient, dates and speciality; all
    copies) are dropped.  Every rule is per patient apart from ``max_end``,
    so any subset holding all rows of its patients gives the same stays.
    """
    a = admissions.withColumns({
        "start_date": date_of("start_datetime"),
        "original_end_date": date_of("end_datetime"),
        "patient_class_booked": F.col("patient_class"),
    })
    a = add_count(a, ["project_id"], "number_of_stays")
    a = censor_open_end(a, "end_datetime", max_end if not isinstance(max_end, (dt.datetime, str)) else ntz(max_end))
    a = classify_stay(a, "start_datetime", "end_datetime")
    a = a.withColumn("los_minutes", elapsed_minutes("start_datetime", "end_datetime"))
    a = a.join(first, (F.col("encounter_key") == F.col("__e")) & (F.col("project_id") == F.col("__p")), "left")
    a = drop_short_repeats(a, ["project_id", "start_date"], "los_minutes", short_stay_minutes)
    a = drop_ambiguous(a, ["project_id", "start_date", "original_end_date", "tfc_name"])
    return a.withColumn("number_of_stays", F.col("number_of_stays").cast("bigint")).select(*CLEAN_ADMISSION_COLS)


def _flag_untreated(days: DataFrame, treated: DataFrame) -> DataFrame:
    """Adds ``adm_no_drugs``: no row of ``treated`` belongs to the stay."""
    stays = treated.select(F.col("encounter_key").alias("__t")).distinct()
    return days.join(stays, F.col("encounter_key") == F.col("__t"), "left").withColumn("adm_no_drugs", F.isnull("__t")).drop("__t")


@dataclass
class Study:
    """Lazily built stage tables of one study run."""

    extracts: Extracts
    params: StudyParams = field(default_factory=StudyParams)
    persist: bool = True
    # folder of stage tables under the names of their jobs; without one, stages get folders of their own
    tables: str | None = None
    _persisted: list = field(default_factory=list, repr=False)

    # ---- helpers -------------------------------------------------------
    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialises a shared stage once and cuts its lineage (see :func:`materialize`)."""
        if not self.persist:
            return df
        if self.tables:
            spark, table = df.sparkSession, f"{self.tables}/{name}"
            return spark.read.parquet(finished_attempt(spark, table) or write_table(spark, df, table))
        out = materialize(df)
        if out.is_cached:
            self._persisted.append(out)
        return out

    def release(self) -> None:
        """Drops persisted stages."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def cutoff_ts(self):
        return ntz(self.params.cutoff)

    def in_cohort(self, start: str = "start_datetime"):
        """Study cohort: day cases and inpatients admitted within the window (both ends included)."""
        p = self.params
        return F.col("patient_class").isin(K.INPATIENT, K.DAY_CASE) & F.col(start).between(ntz(p.cohort_start), ntz(p.cohort_end))

    # ---- orders --------------------------------------------------------
    @cached_property
    def clean_orders(self) -> DataFrame:
        """Calendar-enriched drug orders without non-drug products; whole-row repeats once.

        ``first_day_of_week`` is the earliest order date of the same calendar
        year and ISO week over all raw rows, so the first days of an ISO week
        that starts in the previous December join the January week.
        """
        d = date_of("start_datetime")
        o = drop_exact_repeats(self.extracts.orders, "order_id").withColumns({
            "start_date": d,
            "start_dow": weekday_name(d),
            "start_week": iso_week(d),
            "start_year": F.year(d),
            "start_year_month": month_start(d),
            "working_day": working_day(d, self.params.holidays),
        })
        weeks = self.extracts.orders.groupBy(F.year(d).alias("__y"), iso_week(d).alias("__w")).agg(F.min(d).alias("first_day_of_week"))
        o = o.join(weeks, F.col("start_year").eqNullSafe(F.col("__y")) & F.col("start_week").eqNullSafe(F.col("__w")), "left")
        o = o.where(keep_not_matching("drug_name", self.params.order_blocklist))
        cols = [
            "order_id", "project_id", "start_datetime", "end_datetime", "start_date", "start_dow", "start_week",
            "start_year", "start_year_month", "working_day", "first_day_of_week", "drug_code", "drug_name",
            "medication_order_mode_name", *CLASS_COLS, "admins_this_period",
        ]
        return self._keep(o.select(*cols), "clean_medication_orders")

    def orders_of_mode(self, mode: str) -> DataFrame:
        return self.clean_orders.where(F.col("medication_order_mode_name") == F.lit(mode))

    @cached_property
    def linkable_orders(self) -> DataFrame:
        """Inpatient-mode orders with nutrition classes filled and four non-treatment classes removed."""
        o = impute_nutrition(self.orders_of_mode(K.INPATIENT))
        return o.where(not_in_or_null("drug_therapeutic_class_name", self.params.excluded_order_classes))

    # ---- admissions ----------------------------------------------------
    @cached_property
    def first_episodes(self) -> DataFrame:
        """Speciality of each admission's first consultant episode.

        Missing national specialities are filled from the consultant's latest
        strictly earlier coded episode first.  ``n_episodes`` counts distinct
        episode rows of the encounter.
        """
        ep = self.extracts.episodes.distinct()
        filled = fill_from_earlier(ep, "consultant_code", "start_datetime", ["spect_nat_code", "spect_nat_name"], "spect_nat_code")
        counted = add_count(filled, ["project_id", "encounter_key"], "n_episodes")
        first = keep_first_of_key(counted, ["project_id", "encounter_key"], episode_order())
        return first.select(
            "project_id", "encounter_key", "start_datetime", "consultant_code", "spect_nat_code", "spect_nat_name",
            "tfc_code", "tfc_name", "directorate", F.col("n_episodes").cast("bigint"),
        )

    @cached_property
    def clean_admissions(self) -> DataFrame:
        """The clean stay table, one row per surviving admission (see :func:`build_clean_admissions`)."""
        a = self.extracts.admissions
        return self._keep(build_clean_admissions(a, self.extracts.episodes, self.latest_end, self.params.short_stay_minutes), "clean_admissions")

    @cached_property
    def latest_end(self):
        """The latest end time of the whole admissions table, which censors open stays.

        A one-row aggregate (combined map-side) fetched once and used as a
        literal, so plans that use it stay free of subqueries.
        """
        v = self.extracts.admissions.agg(F.max("end_datetime")).first()[0]
        return ntz(v)

    @cached_property
    def latest_start(self):
        """The latest start date among clean stays, which ends the stay-days of open stays."""
        v = self.clean_admissions.agg(F.max(date_of("start_datetime"))).first()[0]
        return F.lit(v).cast("date")

    STAY_DAY_COLS = (
        "encounter_key", "date", "project_id", "start_datetime", "end_datetime", "original_end_date",
        "hosp_days_adms", "patient_class", "tfc_code", "tfc_name", "directorate", "admission_type",
        "admission_source", "principal_problem",
    )

    @cached_property
    def stay_days(self) -> DataFrame:
        """One row per stay and calendar date it covers, both ends included.

        The end date is the original end date, or for open stays the latest
        start date among clean stays.
        """
        s = self.clean_admissions
        s = s.withColumns({"__s": date_of("start_datetime"), "__e": F.coalesce(F.col("original_end_date"), self.latest_start)})
        return self._keep(expand_to_days(s, "__s", "__e").select(*self.STAY_DAY_COLS), "expand_stay_days")

    @cached_property
    def kept_specialities(self) -> DataFrame:
        """The specialities with most stays (ties kept); one row per kept name."""
        return top_levels(self.stay_days, "tfc_name", self.params.top_specialities, unit=["encounter_key"])

    def lump_speciality(self, df: DataFrame) -> DataFrame:
        kept = self.kept_specialities.select(F.col("level").alias("__lvl"), F.lit(True).alias("__kept"))
        j = df.join(kept, F.col("tfc_name").eqNullSafe(F.col("__lvl")), "left")
        return j.withColumn("tfc_name", F.when(F.col("__kept"), F.col("tfc_name")).otherwise(F.lit(K.OTHER_LEVEL))).drop("__lvl", "__kept")

    @cached_property
    def lumped_stay_days(self) -> DataFrame:
        return self.lump_speciality(self.stay_days)

    def with_age(self, df: DataFrame, start: str = "start_datetime") -> DataFrame:
        """Adds sex, date of birth and age in years at admission (negative ages become 0)."""
        dem = self.extracts.demographics.select(F.col("project_id").alias("__dp"), "sex", "date_of_birth")
        j = df.join(dem, F.col("project_id") == F.col("__dp"), "left").drop("__dp")
        age = F.datediff(date_of(start), F.col("date_of_birth")) / F.lit(K.DAYS_PER_YEAR)
        return j.withColumn("age_years", F.when(age < 0, F.lit(0.0)).otherwise(age).cast("double"))

    # ---- theatre -------------------------------------------------------
    @cached_property
    def clean_theatre(self) -> DataFrame:
        """Theatre cases with calendar fields, working-day flag and length; zero or NULL lengths dropped."""
        t = self.extracts.theatre.distinct()
        d = date_of("start_datetime")
        t = t.withColumns({
            "start_date": d,
            "start_dow": weekday_name(d),
            "start_year_month": month_start(d),
            "first_day_of_week": week_start(d),
            "working_day": working_day(d, self.params.holidays),
            "procedure_length": elapsed_minutes("start_datetime", "end_datetime"),
        }).where(F.col("procedure_length") != 0)
        return t.select(
            "case_id", "project_id", "start_datetime", "end_datetime", "start_date", "start_dow", "start_year_month",
            "first_day_of_week", "working_day", "procedure_length", "procedure_cancelled", "procedure_not_performed",
            "number_of_procedures",
        )

    @cached_property
    def completed_theatre(self) -> DataFrame:
        """Theatre cases that were neither cancelled nor left undone."""
        return self.clean_theatre.where((F.col("procedure_cancelled") == 0) & (F.col("procedure_not_performed") == 0))

    @cached_property
    def theatre_on_stay_days(self) -> DataFrame:
        """Completed cases paired with every stay-day of the same patient and date."""
        cases = self.completed_theatre.select("case_id", "project_id", "start_date", "procedure_length", "number_of_procedures")
        days = self.lumped_stay_days.select("encounter_key", "date", "project_id", "patient_class", "tfc_name")
        return link_on_date(days, cases, how="inner").select(
            "encounter_key", "date", "case_id", "project_id", "patient_class", "tfc_name", "procedure_length", "number_of_procedures"
        )

    @cached_property
    def procedures_per_stay(self) -> DataFrame:
        """Linked theatre cases and procedures per stay.

        By default one NULL procedure count makes the stay's total 0;
        ``StudyParams(null_procedures_zero=False)`` skips NULL counts instead.
        Cases are added up per patient and date before they meet the stay-days.
        """
        daily = self.completed_theatre.groupBy("project_id", "start_date").agg(
            F.count(F.lit(1)).alias("__cases"), F.sum("number_of_procedures").alias("__procedures"), F.count_if(F.col("number_of_procedures").isNull()).alias("__unknown")
        )
        t = link_on_date(self.stay_days.select("encounter_key", "date", "project_id"), daily, how="inner")
        total = F.coalesce(F.sum("__procedures"), F.lit(0))
        if self.params.null_procedures_zero:
            total = F.when(F.sum("__unknown") > 0, F.lit(0)).otherwise(F.sum("__procedures"))
        return t.groupBy("encounter_key").agg(
            F.sum("__cases").alias("theatre_booked"),
            total.cast("bigint").alias("theatre_performed"),
        )

    # ---- administrations -----------------------------------------------
    @cached_property
    def class_lookup(self) -> DataFrame:
        """Distinct drug class triples per code among clean orders (a code may have several)."""
        return self.clean_orders.select("drug_code", *CLASS_COLS).distinct()

    @cached_property
    def clean_admins(self) -> DataFrame:
        """Each dose once (earliest documentation), with every class triple of its code and calendar fields."""
        a = earliest_record(self.extracts.admins, "admin_id", "recorded_datetime")
        lk = self.class_lookup.withColumnRenamed("drug_code", "__code")
        a = a.join(lk, F.col("drug_code") == F.col("__code"), "left").drop("__code")
        d = date_of("start_datetime")
        a = a.withColumns({"start_date": d, "start_year_month": month_start(d), "first_day_of_week": week_start(d)})
        return a.select(
            "admin_id", "project_id", "start_datetime", "end_datetime", "recorded_datetime", "drug_code", "drug_name",
            *CLASS_COLS, "start_date", "start_year_month", "first_day_of_week",
        )

    @cached_property
    def recorded_doses(self) -> int:
        """Number of raw dose records, read from the files' metadata where they have it."""
        return self.extracts.admins.count()

    @cached_property
    def linkable_doses(self) -> DataFrame:
        """Doses of real drugs with nutrition classes filled, ready to link."""
        d = self.clean_admins.where(keep_not_matching("drug_name", self.params.admin_blocklist))
        return impute_nutrition(d)

    def _with_doses(self, days: DataFrame) -> DataFrame:
        """Stay-day by dose: doses inside the stay's times, or one placeholder per stay-day that joined none.

        Stay-days and doses are joined on patient and date (an equi-join), and
        the time test is applied after: a stay-day whose joined doses all fall
        outside the stay vanishes.
        """
        doses = self.linkable_doses.select(
            "admin_id", "project_id", "start_date", F.col("start_datetime").alias("dose_start_datetime"), "drug_code", *CLASS_COLS
        )
        j = link_on_date(days, doses, how="left")
        kept = j.where(F.col("admin_id").isNull() | F.col("dose_start_datetime").between(F.col("start_datetime"), F.col("end_datetime")))
        return kept.where(F.col("encounter_key").isNotNull())

    @cached_property
    def dose_links(self) -> DataFrame:
        """The rows of :attr:`linked_admins`, for jobs that count them; not written.

        A patient with many stays and doses has a row for each pair of them, so
        the rows grow faster than the extracts.  Counted where they are joined,
        they are neither shuffled nor stored.
        """
        return self._with_doses(self.lumped_stay_days.select(
            "encounter_key", "date", "project_id", "patient_class", "tfc_name", "start_datetime", "end_datetime",
        ))

    @cached_property
    def stay_day_doses(self) -> DataFrame:
        """Linked rows and doses of each stay-day, in all and in ``classes`` per drug class; a placeholder is a row without a dose.

        The times of a patient's doses on a date are gathered per drug class
        first, so that each stay-day meets one row and no pair of stay-day and
        dose is made.  Times are compared only on the first and last day of a
        stay.
        """
        classes = CLASS_COLS[:2]
        doses = self.linkable_doses.select(F.col("project_id").alias("__p"), F.col("start_date").alias("__ed"), F.col("start_datetime").alias("at"), *classes)
        given = spread(doses, self.recorded_doses, "__p", "__ed").groupBy("__p", "__ed", *classes).agg(F.collect_list("at").alias("times"))
        given = given.groupBy("__p", "__ed").agg(F.collect_list(F.struct(*classes, "times")).alias("given"))
        days = self.lumped_stay_days.where("encounter_key IS NOT NULL")
        j = days.join(given, (F.col("project_id") == F.col("__p")) & (F.col("date") == F.col("__ed")), "left")

        first, last = date_of("start_datetime"), date_of("end_datetime")
        between = (F.col("date") > first) & (F.col("date") < last)
        inside = lambda times: F.filter(times, lambda t: t.between(F.col("start_datetime"), F.col("end_datetime")))
        links = lambda c: F.when(between, F.size(c["times"])).otherwise(F.size(inside(c["times"]))).cast("long")
        met = F.transform("given", lambda c: F.struct(*[c[name].alias(name) for name in classes], links(c).alias("links")))
        placeholder = F.array(F.struct(*[F.lit(None).cast("string").alias(name) for name in classes], F.lit(1).cast("long").alias("links")))
        rows = j.select(
            "project_id", "date", "encounter_key", "patient_class", "tfc_name", first.alias("admitted"), F.isnull("given").alias("__none"),
            F.when(F.isnull("given"), placeholder).otherwise(F.filter(met, lambda c: c["links"] > 0)).alias("classes"),
        ).where(F.size("classes") > 0)
        rows = rows.withColumn("links", F.aggregate("classes", F.lit(0).cast("long"), lambda n, c: n + c["links"]))
        return self._keep(rows.withColumn("doses", F.when(F.col("__none"), 0).otherwise(F.col("links"))).drop("__none"), "stay_day_doses")

    @cached_property
    def linked_admins(self) -> DataFrame:
        """Stay-day by dose with the stay's and the patient's attributes (see :meth:`_with_doses`)."""
        days = self.with_age(self.lumped_stay_days.select(
            "encounter_key", "date", "project_id", "patient_class", "tfc_name", "hosp_days_adms",
            F.col("start_datetime"), F.col("end_datetime"),
        ))
        out = self._with_doses(_flag_untreated(days, self.stay_day_doses.where("doses > 0")))
        return self._keep(out.select(
            "encounter_key", "date", "admin_id", "project_id", "patient_class", "tfc_name", "hosp_days_adms",
            F.col("start_datetime").alias("stay_start_datetime"), F.col("end_datetime").alias("stay_end_datetime"),
            "dose_start_datetime", "drug_code", *CLASS_COLS, "adm_no_drugs", "age_years",
        ), "linked_administrations")

    # ---- orders on stay-days ------------------------------------------
    @cached_property
    def young_stay_days(self) -> DataFrame:
        """Stay-days of patients aged 25 or under at admission."""
        days = self.with_age(self.lumped_stay_days.select(
            "encounter_key", "date", "project_id", "patient_class", "tfc_name", "hosp_days_adms", "start_datetime", "end_datetime",
        ))
        return days.where(F.col("age_years").isNotNull() & (F.col("age_years") <= F.lit(float(self.params.max_age_years))))

    @cached_property
    def stay_day_orders(self) -> DataFrame:
        """Stay-day by inpatient order of the same patient and date, for patients aged 25 or under.

        The age filter is applied to stay-days before the order join (age is a
        stay attribute), so no order row is linked only to be dropped.
        """
        orders = self.linkable_orders.select(
            "order_id", "project_id", "start_date", F.col("start_datetime").alias("order_start_datetime"),
            "drug_code", "drug_name", "drug_therapeutic_class_name", "admins_this_period",
        )
        days = self.young_stay_days
        ordered = link_on_date(days, orders.where("order_id IS NOT NULL").select("project_id", "start_date").distinct(), how="inner")
        out = link_on_date(_flag_untreated(days, ordered), orders, how="left").where(F.col("encounter_key").isNotNull())
        return self._keep(out.select(
            "encounter_key", "date", "order_id", "project_id", "patient_class", "tfc_name",
            F.col("start_datetime").alias("stay_start_datetime"), F.col("end_datetime").alias("stay_end_datetime"),
            "hosp_days_adms", "order_start_datetime", "drug_code", "drug_name", "drug_therapeutic_class_name",
            "admins_this_period", "adm_no_drugs", "sex", "age_years",
        ), "stay_day_orders")

    @cached_property
    def stay_summary(self) -> DataFrame:
        """One row per stay of patients aged 25 or under, with order, dose and theatre totals.

        Orders are added up per patient and date before they meet the stay-days,
        so work grows with the stay-days, not with pairs of them and orders.
        """
        daily = self.linkable_orders.groupBy("project_id", "start_date").agg(F.count("order_id").alias("__orders"), F.sum("admins_this_period").alias("__admins"))
        per = link_on_date(self.young_stay_days, daily, how="left").groupBy("encounter_key", "sex", "age_years").agg(
            F.coalesce(F.sum("__orders"), F.lit(0)).alias("total_drugs_ordered"),
            F.coalesce(F.sum("__admins"), F.lit(0)).cast("bigint").alias("total_drugs_admin"),
        )
        stays = self.lump_speciality(self.clean_admissions).select(
            F.col("encounter_key").alias("__e"), "project_id", "patient_class", "tfc_name", "start_datetime", "end_datetime",
            "original_end_date", "hosp_days_adms", "principal_problem", "admission_type", "admission_source",
        )
        proc = self.procedures_per_stay.select(F.col("encounter_key").alias("__pe"), "theatre_performed")
        s = per.join(stays, F.col("encounter_key") == F.col("__e"), "inner").join(proc, F.col("encounter_key") == F.col("__pe"), "left")
        s = s.withColumns({
            "theatre_performed_per_adms": F.coalesce(F.col("theatre_performed"), F.lit(0)).cast("bigint"),
            "los_days": elapsed_days("start_datetime", "end_datetime"),
            "los_minutes": elapsed_minutes("start_datetime", "end_datetime"),
            "covid": F.col("start_datetime") >= self.cutoff_ts(),
        }).withColumns({
            "theatre_procedure_ever": F.col("theatre_performed_per_adms") > 0,
            "drugs_per_los": F.try_divide(F.col("total_drugs_ordered").cast("double"), F.col("los_days")),
        })
        # both category counts below read the summary; compute it once
        s = materialize(s, "stay-totals") if self.persist else s
        n = self.params.min_level_rows
        s = lump_min(s, "admission_type", n, keep_original="admission_type_orig")
        s = lump_min(s, "admission_source", n, keep_original="admission_source_orig")
        return self._keep(s.select(
            "encounter_key", "project_id", "patient_class", "tfc_name", "start_datetime", "end_datetime",
            "original_end_date", "hosp_days_adms", "sex", "age_years", "principal_problem", "admission_type",
            "admission_source", "admission_type_orig", "admission_source_orig",
            F.col("total_drugs_ordered").cast("bigint"), "total_drugs_admin", "theatre_performed_per_adms",
            "theatre_procedure_ever", "los_days", "los_minutes", "drugs_per_los", "covid",
        ), "stay_summary")

    @cached_property
    def study_stays(self) -> DataFrame:
        """Stay summary rows of the study cohort (day cases and inpatients in the admission window)."""
        return self.stay_summary.where(self.in_cohort())


_STUDIES: dict = {}


def _study_key(spark: SparkSession, folder: str, params: StudyParams | None) -> tuple:
    return id(spark), folder, params or StudyParams(), input_state(spark, folder)


@contextmanager
def using_study(spark: SparkSession, folder: str, params: StudyParams | None, study: Study) -> Iterator[None]:
    """Lets the jobs called meanwhile read ``study`` instead of the session's shared one."""
    key = _study_key(spark, folder, params)
    shared = _STUDIES.get(key)
    _STUDIES[key] = study
    try:
        yield
    finally:
        _STUDIES.pop(key)
        if shared:
            _STUDIES[key] = shared


def study_for(spark: SparkSession, folder: str, params: StudyParams | None = None) -> Study:
    """The study over the extracts in ``folder``, shared by the jobs of one session until an input file changes."""
    key = _study_key(spark, folder, params)
    st = _STUDIES.get(key)
    if st is None:
        extracts = read_extracts(spark, folder)
        tables = application_folder(spark, folder, params) if shared_folder(extracts.admissions) else None
        st = Study(extracts, params or StudyParams(), tables=tables)
        _STUDIES[key] = st
    return st


# ---------------------------------------------------------------------------
# Independent DuckDB SQL for the stage tables, written separately from the
# DataFrame code above, over the raw extracts registered as views under their
# names.  The jobs' DuckDB queries start from these CTEs.

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_HOLIDAYS_SQL = ", ".join(f"DATE '{h}'" for h in K.HOLIDAYS)
_ORDER_BLOCK_SQL = " OR ".join(f"contains(drug_name, '{p}')" for p in K.ORDER_BLOCKLIST)
_ADMIN_BLOCK_SQL = " OR ".join(f"contains(drug_name, '{p}')" for p in K.ADMIN_BLOCKLIST)


def working_day_sql(d: str) -> str:
    return f"CAST(CASE WHEN dayofweek({d}) IN (0, 6) THEN 0 WHEN {d} IN ({_HOLIDAYS_SQL}) THEN 0 ELSE 1 END AS INTEGER)"


def _impute_sql(prefix: str = "") -> str:
    return f"""
      CASE WHEN {prefix}drug_therapeutic_class_name IS NULL AND (contains({prefix}drug_name, 'PN') OR contains({prefix}drug_name, 'PARENTERAL'))
           THEN 'Parenteral nutrition' ELSE {prefix}drug_therapeutic_class_name END AS drug_therapeutic_class_name,
      CASE WHEN {prefix}drug_pharmaceutical_class_name IS NULL AND contains({prefix}drug_name, 'PN')
           THEN 'Parenteral nutrition' ELSE {prefix}drug_pharmaceutical_class_name END AS drug_pharmaceutical_class_name,
      CASE WHEN {prefix}drug_pharmaceutical_subclass_name IS NULL AND contains({prefix}drug_name, 'PN')
           THEN 'Parenteral nutrition' ELSE {prefix}drug_pharmaceutical_subclass_name END AS drug_pharmaceutical_subclass_name"""


STAGE_CTES_SQL = f"""
adm_max AS (SELECT max(end_datetime) AS max_end FROM patient_hospital_admissions),
ep_first AS (
  SELECT project_id, encounter_key, tfc_code, tfc_name, directorate FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, encounter_key ORDER BY start_datetime, tfc_code NULLS LAST,
      tfc_name NULLS LAST, directorate NULLS LAST, consultant_code NULLS LAST, spect_nat_code NULLS LAST, spect_nat_name NULLS LAST) AS rn
    FROM patient_episodes) WHERE rn = 1),
adm_base AS (
  SELECT a.encounter_key, a.project_id, a.start_datetime,
    coalesce(a.end_datetime, m.max_end) AS end_datetime,
    CAST(a.end_datetime AS DATE) AS original_end_date,
    a.end_datetime IS NULL AS is_censored,
    CAST(datediff('day', CAST(a.start_datetime AS DATE), CAST(coalesce(a.end_datetime, m.max_end) AS DATE)) + 1 AS INTEGER) AS hosp_days_adms,
    (epoch_us(coalesce(a.end_datetime, m.max_end)) - epoch_us(a.start_datetime)) / 60000000.0 AS los_minutes,
    a.patient_class AS patient_class_booked, a.admission_type, a.admission_source, a.principal_problem,
    e.tfc_code, e.tfc_name, e.directorate,
    count(*) OVER (PARTITION BY a.project_id) AS number_of_stays,
    CAST(a.start_datetime AS DATE) AS start_date
  FROM patient_hospital_admissions a CROSS JOIN adm_max m
  LEFT JOIN ep_first e ON e.encounter_key = a.encounter_key AND e.project_id = a.project_id),
adm_short AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY project_id, start_date) AS n_same_day FROM adm_base)
  WHERE NOT (n_same_day > 1 AND los_minutes < 60)),
clean_admissions AS (
  SELECT encounter_key, project_id, start_datetime, end_datetime, original_end_date, is_censored, hosp_days_adms, los_minutes,
    CASE WHEN hosp_days_adms = 1 THEN 'Day Case' WHEN hosp_days_adms > 1 THEN 'Inpatient' END AS patient_class,
    patient_class_booked, admission_type, admission_source, principal_problem, tfc_code, tfc_name, directorate, number_of_stays
  FROM (SELECT *, count(*) OVER (PARTITION BY project_id, start_date, original_end_date, tfc_name) AS n_dup FROM adm_short)
  WHERE n_dup = 1),
max_start AS (SELECT max(CAST(start_datetime AS DATE)) AS ms FROM clean_admissions),
stay_days AS (
  SELECT encounter_key, CAST(d AS DATE) AS date, project_id, start_datetime, end_datetime, original_end_date, hosp_days_adms,
    patient_class, tfc_code, tfc_name, directorate, admission_type, admission_source, principal_problem
  FROM (SELECT c.*, unnest(generate_series(CAST(CAST(c.start_datetime AS DATE) AS TIMESTAMP),
                                           CAST(coalesce(c.original_end_date, ms) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
        FROM clean_admissions c CROSS JOIN max_start
        WHERE coalesce(c.original_end_date, ms) >= CAST(c.start_datetime AS DATE))),
spec_kept AS (
  SELECT tfc_name FROM (SELECT tfc_name, rank() OVER (ORDER BY count(DISTINCT encounter_key) DESC) AS r FROM stay_days GROUP BY tfc_name)
  WHERE r <= {K.TOP_SPECIALITIES}),
lumped_stay_days AS (
  SELECT sd.* REPLACE (CASE WHEN EXISTS (SELECT 1 FROM spec_kept k WHERE k.tfc_name IS NOT DISTINCT FROM sd.tfc_name)
                            THEN sd.tfc_name ELSE 'Other/missing' END AS tfc_name) FROM stay_days sd),
lumped_stays AS (
  SELECT s.* REPLACE (CASE WHEN EXISTS (SELECT 1 FROM spec_kept k WHERE k.tfc_name IS NOT DISTINCT FROM s.tfc_name)
                           THEN s.tfc_name ELSE 'Other/missing' END AS tfc_name) FROM clean_admissions s),
orders_cal AS (
  SELECT *, dayname(start_date) AS start_dow, CAST(weekofyear(start_date) AS INTEGER) AS start_week,
    CAST(year(start_date) AS INTEGER) AS start_year, CAST(date_trunc('month', start_date) AS DATE) AS start_year_month,
    {working_day_sql('start_date')} AS working_day
  FROM (SELECT *, CAST(start_datetime AS DATE) AS start_date FROM patient_medication_orders)),
clean_orders AS (
  SELECT DISTINCT order_id, project_id, start_datetime, end_datetime, start_date, start_dow, start_week, start_year, start_year_month,
    working_day, first_day_of_week, drug_code, drug_name, medication_order_mode_name, drug_therapeutic_class_name,
    drug_pharmaceutical_class_name, drug_pharmaceutical_subclass_name, admins_this_period
  FROM (SELECT *, min(start_date) OVER (PARTITION BY start_year, start_week) AS first_day_of_week FROM orders_cal)
  WHERE drug_name IS NOT NULL AND NOT ({_ORDER_BLOCK_SQL})),
linkable_orders AS (
  SELECT * FROM (
    SELECT order_id, project_id, start_datetime, start_date, drug_code, drug_name, admins_this_period, {_impute_sql()}
    FROM clean_orders WHERE medication_order_mode_name = 'Inpatient')
  WHERE drug_therapeutic_class_name IS NULL OR drug_therapeutic_class_name NOT IN ({_sql_list(K.EXCLUDED_ORDER_CLASSES)})),
clean_theatre AS (
  SELECT case_id, project_id, start_datetime, end_datetime, start_date, dayname(start_date) AS start_dow,
    CAST(date_trunc('month', start_date) AS DATE) AS start_year_month, CAST(date_trunc('week', start_date) AS DATE) AS first_day_of_week,
    {working_day_sql('start_date')} AS working_day, procedure_length, procedure_cancelled, procedure_not_performed, number_of_procedures
  FROM (SELECT *, CAST(start_datetime AS DATE) AS start_date,
               (epoch_us(end_datetime) - epoch_us(start_datetime)) / 60000000.0 AS procedure_length
        FROM (SELECT DISTINCT * FROM patient_theatre_list))
  WHERE procedure_length <> 0),
class_lookup AS (
  SELECT DISTINCT drug_code, drug_therapeutic_class_name, drug_pharmaceutical_class_name, drug_pharmaceutical_subclass_name FROM clean_orders),
admins_once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY admin_id ORDER BY recorded_datetime) AS rn FROM patient_medication_admins) WHERE rn = 1),
clean_admins AS (
  SELECT a.admin_id, a.project_id, a.start_datetime, a.end_datetime, a.recorded_datetime, a.drug_code, a.drug_name,
    l.drug_therapeutic_class_name, l.drug_pharmaceutical_class_name, l.drug_pharmaceutical_subclass_name,
    CAST(a.start_datetime AS DATE) AS start_date, CAST(date_trunc('month', CAST(a.start_datetime AS DATE)) AS DATE) AS start_year_month,
    CAST(date_trunc('week', CAST(a.start_datetime AS DATE)) AS DATE) AS first_day_of_week
  FROM admins_once a LEFT JOIN class_lookup l ON l.drug_code = a.drug_code),
linkable_doses AS (
  SELECT admin_id, project_id, start_datetime, start_date, drug_code, drug_name, {_impute_sql()}
  FROM clean_admins WHERE drug_name IS NOT NULL AND NOT ({_ADMIN_BLOCK_SQL})),
days_age AS (
  SELECT d.encounter_key, d.date, d.project_id, d.patient_class, d.tfc_name, d.hosp_days_adms, d.start_datetime, d.end_datetime, g.sex,
    CASE WHEN datediff('day', g.date_of_birth, CAST(d.start_datetime AS DATE)) < 0 THEN 0.0
         ELSE datediff('day', g.date_of_birth, CAST(d.start_datetime AS DATE)) / 365.25 END AS age_years
  FROM lumped_stay_days d LEFT JOIN patient_demographics g ON g.project_id = d.project_id),
stay_day_orders AS (
  SELECT d.encounter_key, d.date, o.order_id, d.project_id, d.patient_class, d.tfc_name, d.start_datetime AS stay_start_datetime,
    d.end_datetime AS stay_end_datetime, d.hosp_days_adms, o.start_datetime AS order_start_datetime, o.drug_code, o.drug_name,
    o.drug_therapeutic_class_name, o.admins_this_period, count(o.order_id) OVER (PARTITION BY d.encounter_key) = 0 AS adm_no_drugs,
    d.sex, d.age_years
  FROM days_age d LEFT JOIN linkable_orders o ON o.project_id = d.project_id AND o.start_date = d.date
  WHERE d.age_years IS NOT NULL AND d.age_years <= {K.MAX_AGE_YEARS}),
theatre_on_stay_days AS (
  SELECT d.encounter_key, d.date, t.case_id, d.project_id, d.patient_class, d.tfc_name, t.procedure_length, t.number_of_procedures
  FROM lumped_stay_days d JOIN clean_theatre t ON t.project_id = d.project_id AND t.start_date = d.date
  WHERE t.procedure_cancelled = 0 AND t.procedure_not_performed = 0),
procedures_per_stay AS (
  SELECT encounter_key, count(*) AS theatre_booked,
    CAST(CASE WHEN count(*) FILTER (WHERE number_of_procedures IS NULL) > 0 THEN 0 ELSE sum(number_of_procedures) END AS BIGINT) AS theatre_performed
  FROM theatre_on_stay_days GROUP BY encounter_key),
linked_admins AS (
  SELECT d.encounter_key, d.date, o.admin_id, d.project_id, d.patient_class, d.tfc_name, d.hosp_days_adms,
    d.start_datetime AS stay_start_datetime, d.end_datetime AS stay_end_datetime, o.start_datetime AS dose_start_datetime, o.drug_code,
    o.drug_therapeutic_class_name, o.drug_pharmaceutical_class_name, o.drug_pharmaceutical_subclass_name,
    count(o.admin_id) OVER (PARTITION BY d.encounter_key) = 0 AS adm_no_drugs, d.age_years
  FROM days_age d LEFT JOIN linkable_doses o ON o.project_id = d.project_id AND o.start_date = d.date
  WHERE o.admin_id IS NULL OR o.start_datetime BETWEEN d.start_datetime AND d.end_datetime),
per_stay AS (
  SELECT encounter_key, count(order_id) AS total_drugs_ordered, CAST(coalesce(sum(admins_this_period), 0) AS BIGINT) AS total_drugs_admin,
    any_value(sex) AS sex, any_value(age_years) AS age_years
  FROM stay_day_orders GROUP BY encounter_key),
summary_base AS (
  SELECT s.encounter_key, s.project_id, s.patient_class, s.tfc_name, s.start_datetime, s.end_datetime, s.original_end_date,
    s.hosp_days_adms, p.sex, p.age_years, s.principal_problem, s.admission_type AS admission_type_orig,
    s.admission_source AS admission_source_orig, p.total_drugs_ordered, p.total_drugs_admin,
    CAST(coalesce(pr.theatre_performed, 0) AS BIGINT) AS theatre_performed_per_adms,
    (epoch_us(s.end_datetime) - epoch_us(s.start_datetime)) / 86400000000.0 AS los_days,
    (epoch_us(s.end_datetime) - epoch_us(s.start_datetime)) / 60000000.0 AS los_minutes,
    s.start_datetime >= TIMESTAMP '{K.CUTOFF} 00:00:00' AS covid
  FROM per_stay p JOIN lumped_stays s ON s.encounter_key = p.encounter_key
  LEFT JOIN procedures_per_stay pr ON pr.encounter_key = p.encounter_key),
stay_summary AS (
  SELECT encounter_key, project_id, patient_class, tfc_name, start_datetime, end_datetime, original_end_date, hosp_days_adms, sex,
    age_years, principal_problem,
    CASE WHEN admission_type_orig IS NULL THEN NULL
         WHEN count(*) OVER (PARTITION BY admission_type_orig) < {K.MIN_LEVEL_ROWS} THEN 'Other/missing' ELSE admission_type_orig END AS admission_type,
    CASE WHEN admission_source_orig IS NULL THEN NULL
         WHEN count(*) OVER (PARTITION BY admission_source_orig) < {K.MIN_LEVEL_ROWS} THEN 'Other/missing' ELSE admission_source_orig END AS admission_source,
    admission_type_orig, admission_source_orig, total_drugs_ordered, total_drugs_admin, theatre_performed_per_adms,
    theatre_performed_per_adms > 0 AS theatre_procedure_ever, los_days, los_minutes,
    CASE WHEN los_days = 0 THEN NULL ELSE total_drugs_ordered / los_days END AS drugs_per_los, covid
  FROM summary_base),
study_stays AS (
  SELECT * FROM stay_summary WHERE patient_class IN ('Inpatient', 'Day Case')
    AND start_datetime BETWEEN TIMESTAMP '{K.COHORT_START}' AND TIMESTAMP '{K.COHORT_END}'),
pd_days AS (SELECT date, patient_class, count(*) AS patient_days FROM stay_days GROUP BY ALL)
"""


def with_stages(body: str, ctes: str = "") -> str:
    """A DuckDB query: the stage CTEs, then ``ctes`` (more named subqueries), then ``body``."""
    extra = (",\n" + ctes.strip()) if ctes.strip() else ""
    return "WITH " + STAGE_CTES_SQL.strip() + extra + "\n" + body


CLEAN_ADMISSIONS_SQL = with_stages("SELECT * FROM clean_admissions")
STAY_DAYS_SQL = with_stages("SELECT * FROM stay_days")
CLEAN_ORDERS_SQL = with_stages("SELECT * FROM clean_orders")
CLEAN_THEATRE_SQL = with_stages("SELECT * FROM clean_theatre")
CLEAN_ADMINS_SQL = with_stages("SELECT * FROM clean_admins")
STAY_DAY_ORDERS_SQL = with_stages("SELECT * FROM stay_day_orders")
STAY_SUMMARY_SQL = with_stages("SELECT * FROM stay_summary")
LINKED_ADMINS_SQL = with_stages("SELECT * FROM linked_admins")
THEATRE_ON_STAY_DAYS_SQL = with_stages("SELECT * FROM theatre_on_stay_days")
PROCEDURES_PER_STAY_SQL = with_stages("SELECT * FROM procedures_per_stay")
