"""What must hold between the figures of jobs on changes after the cutoff, whatever the data."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.plans import changes
from wardline.plans.stages import study_for


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_both_effects_add_up_to_the_change_in_dose_rate(spark, folder):
    rows = changes.dose_rate_change_decomposition(spark, folder)
    sums = rows.groupBy("patient_class").agg(*[F.sum(c).alias(c) for c in rows.columns[3:]]).where("patient_days_before > 0 AND patient_days_during > 0").collect()
    assert sums
    for r in sums:
        change = r.doses_during / r.patient_days_during - r.doses_before / r.patient_days_before
        assert r.mix_effect + r.rate_effect == pytest.approx(change, abs=1e-9)


def test_bed_days_move_between_specialities_but_none_is_lost(spark, folder):
    rows = changes.bed_days_by_speciality_in_charge(spark, folder)
    assert rows.where("bed_days_in_charge <> bed_days_first + taken_over - handed_on").count() == 0
    totals = rows.groupBy("period", "patient_class").agg(F.sum("bed_days_first").alias("a"), F.sum("bed_days_in_charge").alias("b"))
    assert totals.where("a <> b").count() == 0
    days = study_for(spark, folder).stay_days.where("date BETWEEN '2019-04-23' AND '2020-09-05'").count()
    assert totals.agg(F.sum("a")).first()[0] == days


def test_every_speciality_has_all_weeks_after_the_cutoff(spark, folder):
    per = changes.postponed_care_backlog(spark, folder).groupBy("tfc_name").agg(F.count("*").alias("n"), F.min("week").cast("string").alias("a"), F.max("week").cast("string").alias("b"))
    assert {(r.n, r.a, r.b) for r in per.collect()} == {(24, "2020-03-23", "2020-08-31")}
