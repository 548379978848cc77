"""Column expressions: calendar parts, elapsed time, text predicates, safe arithmetic."""

from wardline.functions.dates import (
    add_calendar,
    date_text,
    date_of,
    elapsed_days,
    elapsed_minutes,
    elapsed_seconds,
    epoch_micros,
    iso_week,
    iso_year,
    month_start,
    ntz,
    weekday_name,
    week_start,
    working_day,
)
from wardline.functions.text import contains_any, fill_by_keyword, not_in_or_null, remove_all, remove_first, sentence_case, snake_case
from wardline.functions.numeric import ratio

__all__ = [
    "add_calendar", "date_text", "date_of", "elapsed_days", "elapsed_minutes", "elapsed_seconds", "epoch_micros", "iso_week",
    "iso_year", "month_start", "ntz", "weekday_name", "week_start", "working_day",
    "contains_any", "fill_by_keyword", "not_in_or_null", "remove_all", "remove_first", "sentence_case", "snake_case",
    "ratio",
]
