"""Approximate jobs stay within their error bounds of the exact answers."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.functions.dates import week_start
from wardline.plans import approx
from wardline.plans.stages import study_for


def test_weekly_distinct_patients_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.week, r.patient_class): r.patients for r in approx.approx_weekly_distinct_patients(spark, folder).collect()}
    exact = study_for(spark, folder).stay_days.groupBy(week_start("date").alias("week"), "patient_class").agg(
        F.count_distinct("project_id").alias("n")
    )
    # weeks whose stay-days all lack a patient id count 0 patients
    exact = {(r.week, r.patient_class): r.n for r in exact.collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_stay_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    s = study_for(spark, folder).study_stays
    got = approx.approx_stay_quantiles(spark, folder).collect()
    assert got
    for r in got:
        col = r.variable
        covid = r.period == "during"
        vals = sorted(x[0] for x in s.where((F.col("patient_class") == r.patient_class) & (F.col("covid") == covid))
                      .where(F.col(col).isNotNull()).select(F.col(col).cast("double")).collect())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            exact_rank = max(1, -(-int(q * n * 1000000) // 1000000))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (col, q, v)
            assert min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n + 1


def test_heavy_drugs_bounds(spark):
    folder = data_dir("sf0.01")
    got = {(r.period, r.drug_code): r.doses for r in approx.approx_heavy_drugs(spark, folder).collect()}
    la = study_for(spark, folder).linked_admins.where(F.col("admin_id").isNotNull())
    period = F.when(F.col("date") < F.lit("2020-03-23").cast("date"), "before").otherwise("during")
    exact = la.groupBy(period.alias("period"), "drug_code").count().collect()
    totals = {}
    for r in exact:
        totals[r.period] = totals.get(r.period, 0) + r["count"]
    for r in exact:
        share = r["count"] / totals[r.period]
        if share > 0.01:
            assert abs(got[(r.period, r.drug_code)] - r["count"]) <= 0.001 * totals[r.period]
        if share < 0.009:
            assert (r.period, r.drug_code) not in got


def test_weeks_with_only_unknown_patients_are_kept(spark, monkeypatch):
    import datetime as dt
    from types import SimpleNamespace

    from wardline.plans import approx

    days = spark.createDataFrame(
        [(None, dt.date(2020, 1, 7), "Inpatient"), (5, dt.date(2020, 1, 15), "Inpatient")], "project_id long, date date, patient_class string"
    )
    monkeypatch.setattr(approx, "study_for", lambda *_: SimpleNamespace(stay_days=days))
    found = {r.patients for r in approx.approx_weekly_distinct_patients(spark, "").collect()}
    assert found == {0, 1}
