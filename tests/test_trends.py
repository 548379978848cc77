"""The change of level and trend against a least-squares fit of the whole model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardline.operators.trends import trend_change
from wardline.plans import comparisons


def fitted(t, after, y):
    """Coefficients and standard errors of ``y = a + b*t + after*(c + d*t)``."""
    x = np.column_stack([np.ones(len(t)), t, after, after * t])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ beta) ** 2).sum() / (len(t) - 4)
    return beta, np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))


def test_equals_fit_of_whole_model(spark):
    rng = np.random.default_rng(5)
    t = np.arange(-9.0, 7.0)
    after = (t >= 0).astype(float)
    y = 40 + 1.5 * t - after * (12 + 0.7 * t) + rng.normal(0, 2, len(t))
    rows = [("a", float(i), bool(s), float(v)) for i, s, v in zip(t, after, y, strict=True)] + [("a", 7.0, True, None)]
    got = trend_change(spark.createDataFrame(rows, "k string, t double, after boolean, v double"), ["k"], "t", "after", "v").first()
    beta, errors = fitted(t, after, y)
    assert (got.n_before, got.n_during) == (9, 7)
    assert [got.expected_level, got.trend_before, got.level_change, got.trend_change] == pytest.approx(beta.tolist())
    assert [got.level_change_se, got.trend_change_se] == pytest.approx(errors[2:].tolist())


def test_short_sides(spark):
    few = [("four", -2.0, False, 1.0), ("four", -1.0, False, 2.0), ("four", 0.0, True, 5.0), ("four", 1.0, True, 5.0)]
    one = [("one", -2.0, False, 1.0), ("one", -1.0, False, 2.0), ("one", 0.0, True, 5.0)]
    none = [("none", -1.0, False, None), ("none", 0.0, True, None)]
    df = trend_change(spark.createDataFrame(few + one + none, "k string, t double, after boolean, v double"), ["k"], "t", "after", "v")
    got = {r[0]: tuple(r)[1:] for r in df.collect()}
    assert got["four"] == (2, 2, pytest.approx(3.0), pytest.approx(1.0), pytest.approx(2.0), pytest.approx(-1.0), None, None)
    assert got["one"] == (2, 1, *[None] * 6)
    assert got["none"] == (0, 0, *[None] * 6)


def test_weekly_measures(spark):
    folder = data_dir("sf0.01")
    got = {(r.stratum, r.variable): r for r in comparisons.weekly_trend_change(spark, folder).collect()}
    weeks = comparisons.weekly_day_case_activity(spark, folder).select("covid", "weekly_admissions", F.datediff("week", F.lit("2020-03-23")).alias("days")).toPandas()
    beta, errors = fitted(weeks.days.to_numpy() / 7, weeks.covid.to_numpy(float), weeks.weekly_admissions.to_numpy(float))
    row = got["Day Case", "weekly_admissions"]
    assert [row.expected_level, row.trend_before, row.level_change, row.trend_change] == pytest.approx(beta.tolist())
    assert [row.level_change_se, row.trend_change_se] == pytest.approx(errors[2:].tolist())
    assert len(got) == 13
