"""Order statistics, date filling and interval merging against brute force, on numbers made up here."""

import collections
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.operators.intervals import census, interval_blocks, merge_intervals
from wardline.operators.linking import link_in_interval
from wardline.operators.numbering import number_rows
from wardline.operators.variables import summarise_variables


def test_variables_are_summarised_by_their_values(spark):
    rows = [("a", "x", float(i), None, True) for i in range(12)] + [("a", "y", None, None, False), (None, "x", 1.0, None, None), (None, "x", 1.0, None, None)]
    df = spark.createDataFrame(rows, "g string, p string, size double, none string, flag boolean")
    found = {(r.g, r.variable, r.period, r.level, r.level_number): r for r in summarise_variables(df, ["g"], "p", ["x", "y"], ["size", "none", "flag"]).collect()}
    r = found["a", "size", "x", None, None]
    assert (r.kind, r.n_valid, r.n_missing, r.median, r.p25, r.n) == ("continuous", 12, 0, 5.5, 2.75, None)
    assert found["a", "size", "y", None, None].n_missing == 1 and found["a", "size", "y", None, None].median is None
    assert found["a", "none", "x", None, None].kind == "continuous"
    assert (found["a", "flag", "x", "true", None].pct, found["a", "flag", "y", "true", None].n) == (100.0, 0)
    assert (found[None, "size", "x", None, 1.0].n, found[None, "size", "y", None, 1.0].pct) == (2, None)


def test_merged_intervals_count_each_owner_once(spark):
    rng = random.Random(8)
    rows = [(rng.randint(0, 9), s, s + rng.choice([0, 1, 5, -2, 30])) for s in (rng.randint(0, 99) for _ in range(120))]
    df = spark.createDataFrame(rows, "who int, a long, b long")
    merged = merge_intervals(df, "a", "b", ["who"])
    here = collections.defaultdict(set)
    for who, a, b in rows:
        for t in range(a, b + 1):
            here[t].add(who)
    assert {r.date: r.n for r in census(merged, "a", "b").collect()} == {t: len(w) for t, w in here.items()}


def test_long_intervals_need_few_blocks_and_find_all_points(spark):
    rng, base = random.Random(3), dt.datetime(2019, 1, 1)
    stays = [(i, rng.randint(0, 3), s, s + dt.timedelta(days=rng.choice([-1, 0, 1, 7, 8, 30, 400, 900]), hours=rng.randint(0, 9))) for i, s in ((i, base + dt.timedelta(hours=rng.randint(0, 9000))) for i in range(80))]
    points = [(i, rng.choice([0, 1, 2, 3, None]), base + dt.timedelta(hours=rng.randint(0, 30000)) if i % 9 else None) for i in range(300)]
    stay_rows = spark.createDataFrame(stays, "stay int, who int, a timestamp_ntz, b timestamp_ntz")
    assert interval_blocks(stay_rows, "a", "b").groupBy("stay").count().agg(F.max("count")).first()[0] <= 9
    found = link_in_interval(stay_rows, spark.createDataFrame(points, "point int, who int, t timestamp_ntz"), "a", "b", "t", patient="who")
    assert sorted((r.stay, r.point) for r in found.collect()) == sorted((s, p) for s, w, a, b in stays for p, v, t in points if v == w and t and a <= t <= b)


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id * 7919 % 5000 as v", "id as n")
    for _ in range(2):
        rows = number_rows(df, ["v"], "no").collect()
        assert sorted(r.no for r in rows) == list(range(1, 5001)) and all(r.no == r.v + 1 for r in rows)
    assert number_rows(df.limit(0), ["v"], "no").count() == 0
