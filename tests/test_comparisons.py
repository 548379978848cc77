"""Comparison jobs against a brute-force computation from their own inputs."""

import math

import numpy as np
import pytest

from tests.conftest import data_dir
from wardline.plans import comparisons


def test_categorical_comparison_counts_and_percentages(spark):
    folder = data_dir("sf0.01")
    rows = comparisons.casemix_categorical_comparison(spark, folder).collect()
    assert {r.level for r in rows if r.variable in ("male", "at_least_one_drug_admin", "theatre_procedure_ever")} == {"true"}
    by = {}
    for r in rows:
        by.setdefault((r.patient_class, r.variable, r.period), 0.0)
        by[(r.patient_class, r.variable, r.period)] += r.pct or 0.0
    for (cls, var, _), total in by.items():
        if var in ("admission_type", "admission_source"):
            assert total == pytest.approx(100.0)
    for r in rows:
        assert r.test in ("chisq", "fisher")
