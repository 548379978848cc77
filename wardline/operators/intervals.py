"""Intervals: expansion to calendar days and census counts straight from intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def expand_to_days(df: DataFrame, start_date: str, end_date: str, date_col: str = "date") -> DataFrame:
    """One row per calendar date from ``start_date`` to ``end_date``, both included.

    Reversed intervals yield no rows (``sequence`` would count backwards).
    Output grows with total interval length; use :func:`census` when only
    counts per day are needed.
    """
    return df.where(F.col(end_date) >= F.col(start_date)).withColumn(
        date_col, F.explode(F.sequence(F.col(start_date), F.col(end_date)))
    )


#: Days that an interval may span before it is cut into longer blocks.
SHORT_DAYS = 8


def interval_blocks(df: DataFrame, start_ts: str, end_ts: str) -> DataFrame:
    """A row for each block of days that an interval touches, numbered by ``__scale`` and ``__block``.

    Blocks are 2 ** scale days long, and an interval is cut into blocks of the
    length that gives it at most nine, however long it is.  Reversed intervals
    yield no rows.
    """
    first, last = (F.unix_date(F.to_date(c)) for c in (start_ts, end_ts))
    span = F.datediff(end_ts, start_ts)
    scale = F.when(span < SHORT_DAYS, 0).otherwise(F.floor(F.log2(span)) - 2).cast("int")
    cut = df.where(F.col(end_ts) >= F.col(start_ts)).withColumn("__scale", scale)
    return cut.withColumn("__block", F.explode(F.sequence(block_of(first), block_of(last))))


def block_of(day: Column) -> Column:
    """The block of length 2 ** ``__scale`` that a day, counted from 1970, lies in."""
    return F.floor(day / F.pow(F.lit(2.0), F.col("__scale")))


def census(
    df: DataFrame,
    start_date: str,
    end_date: str,
    by: Sequence[str] = (),
    date_col: str = "date",
    count_col: str = "n",
    keep_zero: bool = False,
) -> DataFrame:
    """Intervals present on each date, without expanding intervals to days.

    Dates may also be whole numbers, such as hours since a fixed time.

    Each interval contributes +1 at its start date and -1 the day after its
    end date; a running sum over the change points of each group gives the
    count, which holds until the next change point.  Work is proportional to
    the number of intervals plus the number of output days, not to total
    interval length.  NULL ``by`` values form their own group; reversed or
    open (NULL end) intervals are never present.  With ``keep_zero`` days of
    count 0 between the first and last change point are emitted too.
    """
    ok = df.where(F.col(start_date).isNotNull() & F.col(end_date).isNotNull() & (F.col(end_date) >= F.col(start_date)))
    deltas = ok.select(*by, F.col(start_date).alias("__d"), F.lit(1).alias("__delta")).unionByName(
        ok.select(*by, (F.col(end_date) + 1).alias("__d"), F.lit(-1).alias("__delta"))
    )
    points = deltas.groupBy(*by, "__d").agg(F.sum("__delta").alias("__delta"))
    w = Window.partitionBy(*by).orderBy("__d")
    running = points.select(
        *by,
        "__d",
        F.sum("__delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(count_col),
        F.lead("__d").over(w).alias("__next"),
    ).where(F.col("__next").isNotNull())
    if not keep_zero:
        running = running.where(F.col(count_col) > 0)
    return running.select(
        *by,
        F.explode(F.sequence(F.col("__d"), F.col("__next") - 1)).alias(date_col),
        F.col(count_col).cast("bigint").alias(count_col),
    )


def merge_intervals(df: DataFrame, start: str, end: str, by: Sequence[str]) -> DataFrame:
    """Joins the intervals of each ``by`` group that overlap or follow each other without a gap.

    ``start`` and ``end`` are dates or whole numbers, both included.  Reversed
    and open intervals are left out.  A group's intervals meet in one window,
    so ``by`` should hold the id of a person or thing.
    """
    ok = df.where(F.col(end) >= F.col(start)).select(*by, start, end)
    w = Window.partitionBy(*by).orderBy(start, end)
    reached = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col(start) > reached + 1, F.lit(True)).cast("int")
    runs = ok.withColumn("__new", fresh).withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*by, "__run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("__run")
