"""Text predicates and keyword rules."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: str | Column, patterns) -> Column:
    """True when ``text`` contains any of the literal substrings (case-sensitive).

    NULL text gives NULL, so ``where(~contains_any(...))`` also drops NULL text.
    """
    text = _col(text)
    return reduce(lambda a, b: a | b, [text.contains(p) for p in patterns])


def keep_not_matching(text: str | Column, patterns) -> Column:
    """Filter predicate: text is not NULL and contains none of the patterns."""
    text = _col(text)
    return text.isNotNull() & ~contains_any(text, patterns)


def not_in_or_null(value: str | Column, values) -> Column:
    """Keeps rows whose value is outside ``values``; NULL values are kept."""
    value = _col(value)
    return ~F.coalesce(value.isin(*values), F.lit(False))


def fill_by_keyword(value: str | Column, text: str | Column, keyword: str, label: str) -> Column:
    """Fills a NULL ``value`` with ``label`` when ``text`` contains ``keyword``."""
    value, text = _col(value), _col(text)
    return F.when(value.isNull() & F.coalesce(text.contains(keyword), F.lit(False)), F.lit(label)).otherwise(value)


def snake_case(name: str) -> str:
    """Column-name form of a category: lower case, non-alphanumerics to ``_``."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip().lower()).strip("_")
    return s or "blank"


def column_names(levels, taken=()) -> dict[str, str]:
    """A column name of its own for each level: the snake-cased level, numbered from 2 where the name is taken."""
    used, names = {t.lower() for t in taken}, {}
    for level in levels:
        base = name = snake_case(level)
        n = 1
        while name in used:
            n += 1
            name = f"{base}_{n}"
        used.add(name)
        names[level] = name
    return names


def sentence_case(text: str | Column) -> Column:
    """First letter upper case, the rest lower case (unlike ``initcap``, which capitalises every word)."""
    text = _col(text)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def remove_first(text: str | Column, literal: str) -> Column:
    """Removes the first occurrence of ``literal`` (a plain string, not a pattern)."""
    text = _col(text)
    pos = F.instr(text, literal)
    head = F.substring(text, 1, pos - 1)
    tail = F.substring(text, pos + len(literal), 1 << 30)
    return F.when(pos > 0, F.concat(head, tail)).otherwise(text)


def remove_all(text: str | Column, literal: str) -> Column:
    """Removes every occurrence of ``literal``."""
    return F.regexp_replace(_col(text), re.escape(literal), "")
