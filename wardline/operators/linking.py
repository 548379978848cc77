"""Linking point events to stays and stay-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.intervals import block_of, interval_blocks


def link_on_date(
    days: DataFrame,
    events: DataFrame,
    patient: str = "project_id",
    day: str = "date",
    event_day: str = "start_date",
    how: str = "left",
) -> DataFrame:
    """Joins each stay-day to every event of the same patient on that calendar date.

    No time test: a date shared by two stays links to both.  ``events`` must
    not carry other columns named like ``days``'s (rename first).  NULL
    patients never match.

    With ``how="left"`` a stay-day without events keeps one row with NULL
    event columns.  It is planned as an inner join plus those placeholder
    rows, found by an anti join against the distinct (patient, day) keys of
    the events: a patient-day with very many events can then be split by
    adaptive skew handling on either side of the inner join, and the anti
    join's right side holds one row per key.
    """
    ev = events.withColumnRenamed(patient, "__p").withColumnRenamed(event_day, "__ed")
    cond = (F.col(patient) == F.col("__p")) & (F.col(day) == F.col("__ed"))
    linked = days.join(ev, cond, "inner").drop("__p", "__ed")
    if how == "inner":
        return linked
    if how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    keys = ev.select("__p", "__ed").distinct()
    empty = days.join(keys, cond, "left_anti")
    return linked.unionByName(empty, allowMissingColumns=True)


def link_in_interval(
    stays: DataFrame,
    events: DataFrame,
    start: str,
    end: str,
    event_ts: str,
    patient: str = "project_id",
) -> DataFrame:
    """Pairs each event with every stay of its patient with ``start <= event_ts <= end``.

    A pure inequality join would plan a nested loop over all stays and events
    of a patient; instead stays are cut into blocks of days and joined to
    events on (patient, block), leaving the exact time test as a residual
    condition.  Long stays are cut into long blocks (see
    :func:`interval_blocks`); only events of patients who have such stays are
    looked up in them too.  Each (stay, event) pair is produced once, because
    an event lies in one block of each length.  ``events`` must not share
    column names with ``stays`` except ``patient``.
    """
    blocks = interval_blocks(stays, start, end)
    ev = events.where(F.col(event_ts).isNotNull()).withColumnRenamed(patient, "__p")
    scales = blocks.where("__scale > 0").select(F.col(patient).alias("__sp"), "__scale").distinct()
    longer = ev.join(scales, F.col("__p") == F.col("__sp")).drop("__sp")
    ev = ev.withColumn("__scale", F.lit(0)).unionByName(longer).withColumn("__in", block_of(F.unix_date(F.to_date(event_ts)))).withColumnRenamed("__scale", "__length")
    cond = (
        (F.col(patient) == F.col("__p"))
        & (F.col("__scale") == F.col("__length"))
        & (F.col("__block") == F.col("__in"))
        & (F.col(event_ts) >= F.col(start))
        & (F.col(event_ts) <= F.col(end))
    )
    return blocks.join(ev, cond, "inner").drop("__p", "__in", "__block", "__scale", "__length")
