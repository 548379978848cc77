"""Medians and log-rank tests of unfinished durations, worked day by day."""

import math
import random

import pytest
from wardline.operators.survival import compare_durations

SCHEMA = "k string, days int, open boolean, before boolean"


def by_day(rows):
    """Medians, statistic and p-value from (days, open, before), following the definitions day by day."""
    medians, excess, variance = [], 0.0, 0.0
    for side in (True, False):
        left, median = 1.0, None
        sample = [(d, o) for d, o, b in rows if b == side]
        for t in sorted({d for d, o in sample if not o}):
            left *= 1 - sum(d == t and not o for d, o in sample) / sum(d >= t for d, _ in sample)
            if median is None and left <= 0.5 + 1e-9:
                median = t
        medians.append(median)
    for t in sorted({d for d, o, _ in rows if not o}):
        n, n0 = sum(d >= t for d, _, _ in rows), sum(d >= t and b for d, _, b in rows)
        e, e0 = sum(d == t and not o for d, o, _ in rows), sum(d == t and not o and b for d, o, b in rows)
        excess += e0 - e * n0 / n
        variance += e * n0 * (n - n0) * (n - e) / (n * n * (n - 1)) if n > 1 else 0
    chi = excess**2 / variance if variance > 0 else None
    return (*medians, chi, None if chi is None else math.erfc(math.sqrt(chi / 2)))


def check(row, rows):
    median0, median1, chi, p = by_day(rows)
    assert (row.n_before, row.n_during) == (sum(b for *_, b in rows), sum(not b for *_, b in rows))
    assert (row.open_before, row.open_during) == (sum(o and b for _, o, b in rows), sum(o and not b for _, o, b in rows))
    assert (row.median_before, row.median_during) == (median0, median1)
    assert row.chi_square == (None if chi is None else pytest.approx(chi, abs=1e-9))
    assert row.p_value == (None if p is None else pytest.approx(p))


def test_groups_of_all_kinds(spark):
    rng = random.Random(3)
    groups = {
        "mixed": [(rng.randint(1, 30), rng.random() < 0.2, rng.random() < 0.6) for _ in range(300)],
        "even": [(d, False, b) for d in (2, 3, 5, 9) for b in (True, False)],
        "open": [(4, True, True), (5, True, False)],
        "one side": [(4, False, True), (7, False, True)],
        None: [(1, False, True), (6, True, True), (2, False, False)],
    }
    df = spark.createDataFrame([(k, *r) for k, rows in groups.items() for r in rows], SCHEMA)
    got = {r.k: r for r in compare_durations(df, ["k"], "days", "open", "before").collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        check(got[k], rows)
    assert got["even"].median_before == 3
    assert compare_durations(df.limit(0), ["k"], "days", "open", "before").count() == 0
