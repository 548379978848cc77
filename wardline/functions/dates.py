"""Calendar and elapsed-time expressions.

All of them are time-zone free: timestamps are wall-clock ``timestamp_ntz``
values, so differences are taken on the day-time interval ``end - start`` and
weekday names come from ``dayofweek``.  Nothing here depends on the session
time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.constants import HOLIDAYS, MONTH_NAMES, WEEKDAY_NAMES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | _dt.date | _dt.datetime | None) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``), the same in every session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ", timespec="microseconds")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def date_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from ``start`` to ``end`` (negative when reversed)."""
    iv = _col(end) - _col(start)
    secs = (
        F.extract(F.lit("DAY"), iv) * 86400
        + F.extract(F.lit("HOUR"), iv) * 3600
        + F.extract(F.lit("MINUTE"), iv) * 60
        + F.extract(F.lit("SECOND"), iv)
    )
    return secs.cast("double")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, exact (decimal arithmetic)."""
    iv = _col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = (
        F.extract(F.lit("DAY"), iv) * 86400
        + F.extract(F.lit("HOUR"), iv) * 3600
        + F.extract(F.lit("MINUTE"), iv) * 60
        + F.extract(F.lit("SECOND"), iv)
    )
    return (secs * 1000000).cast("long")


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    return elapsed_seconds(start, end) / 60.0


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    return elapsed_seconds(start, end) / 86400.0


def weekday_name(d: str | Column) -> Column:
    """English weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(_col(d)))


def week_start(d: str | Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def iso_week(d: str | Column) -> Column:
    return F.weekofyear(_col(d))


def iso_year(d: str | Column) -> Column:
    """Year that owns the ISO week of the date."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d))


def working_day(d: str | Column, holidays=HOLIDAYS) -> Column:
    """0 on Saturday, Sunday and holidays, else 1; a NULL date gives 1."""
    d = _col(d)
    hol = [F.lit(h).cast("date") for h in holidays]
    return (
        F.when(F.dayofweek(d).isin(1, 7), F.lit(0))
        .when(d.isin(*hol), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )


def add_calendar(df: DataFrame, ts: str, prefix: str = "start", parts=("date", "dow", "week", "year", "year_month", "first_day_of_week")) -> DataFrame:
    """Adds calendar columns derived from timestamp ``ts`` in one projection.

    ``<prefix>_date``, ``<prefix>_dow`` (weekday name), ``<prefix>_week`` (ISO
    week), ``<prefix>_year`` (calendar year), ``<prefix>_year_month`` (first of
    the month) and ``first_day_of_week`` (Monday on or before the date).
    """
    d = date_of(ts)
    exprs = {
        "date": (f"{prefix}_date", d),
        "dow": (f"{prefix}_dow", weekday_name(d)),
        "week": (f"{prefix}_week", iso_week(d)),
        "year": (f"{prefix}_year", F.year(d)),
        "year_month": (f"{prefix}_year_month", month_start(d)),
        "first_day_of_week": ("first_day_of_week", week_start(d)),
    }
    return df.withColumns({exprs[p][0]: exprs[p][1] for p in parts})


def date_text(d: str | Column) -> Column:
    """A date as text, e.g. ``"23 March 2020"`` (day, English month name, year)."""
    d = _col(d)
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.concat_ws(" ", F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.element_at(months, F.month(d)), F.year(d).cast("string"))
