"""Record cleaning: group counts, censoring, stay classes and duplicate rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.constants import DAY_CASE, INPATIENT
from wardline.functions.dates import date_of, elapsed_minutes, epoch_micros
from wardline.operators.materialize import materialize

#: Repeated keys that are sent to every task at most.
REPEATED_KEYS = 1_000_000


def add_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Puts the number of rows sharing ``keys`` on every row; NULL equals NULL.

    Counted with a partial (map-side) aggregation and joined back null-safely,
    so a key holding a large share of the rows is pre-reduced before the
    shuffle and the join can be split by adaptive skew handling.
    """
    alias = {k: f"__k_{i}" for i, k in enumerate(keys)}
    counts = df.groupBy(*[F.col(k).alias(a) for k, a in alias.items()]).agg(F.count(F.lit(1)).alias(name))
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in alias.items()]
    return df.join(counts, on=cond, how="inner").drop(*alias.values())


def merge_repeats(df: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies ``merge`` to the rows whose ``key`` occurs more than once; the others stay as they are.

    Only the keys are shuffled to find the repeated ones, not whole rows.  With
    very many repeated keys ``merge`` gets all rows, which it must leave as
    they are where a key occurs once.
    """
    counts = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    repeated = materialize(counts.where("__n > 1").select("__k"), "repeated-keys")
    if repeated.count() > REPEATED_KEYS:
        return merge(df)
    of = lambda how: df.join(F.broadcast(repeated), F.col(key).eqNullSafe(F.col("__k")), how)
    return of("left_anti").unionByName(merge(of("left_semi")))


def drop_exact_repeats(df: DataFrame, key: str | None = None) -> DataFrame:
    """Keeps one copy of rows repeated whole; rows with a ``key`` of their own are not compared."""
    return merge_repeats(df, key, DataFrame.distinct) if key else df.distinct()


def keep_first_of_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under ``order`` (a row_number, not a limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def earliest_record(df: DataFrame, key: str, by: str) -> DataFrame:
    """Keeps, per ``key``, the row with the smallest ``by``; only rows of repeated keys are compared."""
    others = [c for c in df.columns if c not in (key, by)]

    def earliest(rows: DataFrame) -> DataFrame:
        packed = rows.groupBy(key).agg(F.min(F.struct(F.col(by), *[F.col(c) for c in others])).alias("__r"))
        return packed.select(key, *[F.col(f"__r.{c}").alias(c) for c in [by, *others]]).select(*df.columns)

    return merge_repeats(df, key, earliest)


def censor_open_end(df: DataFrame, end: str, at: Column, flag: str | None = "is_censored") -> DataFrame:
    """Fills a NULL ``end`` with ``at`` (typically a table-wide scalar) and flags the row."""
    out = df
    if flag:
        out = out.withColumn(flag, F.col(end).isNull())
    return out.withColumn(end, F.coalesce(F.col(end), at))


def classify_stay(df: DataFrame, start: str, end: str, days_col: str = "hosp_days_adms", class_col: str = "patient_class") -> DataFrame:
    """Hospital days = calendar days from start to end, both counted.

    One day is a day case, more is an inpatient stay; zero or negative days
    (end before start) leave the class NULL.
    """
    days = (F.datediff(date_of(end), date_of(start)) + 1).cast("int")
    return df.withColumn(days_col, days).withColumn(
        class_col,
        F.when(F.col(days_col) == 1, F.lit(DAY_CASE)).when(F.col(days_col) > 1, F.lit(INPATIENT)),
    )


def drop_short_repeats(df: DataFrame, keys: Sequence[str], minutes: str, min_minutes: float) -> DataFrame:
    """Drops short records when their key (patient and start date) occurs more than once.

    Every short record of a repeated key goes, so all of them may.
    """
    counted = add_count(df, keys, "__n")
    return counted.where(~((F.col("__n") > 1) & (F.col(minutes) < F.lit(min_minutes)))).drop("__n")


def drop_ambiguous(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drops every row whose key occurs more than once (not de-duplication: all copies go)."""
    return add_count(df, keys, "__n").where(F.col("__n") == 1).drop("__n")


def fill_from_earlier(
    df: DataFrame,
    group: str,
    ts: str,
    cols: Sequence[str],
    test: str,
) -> DataFrame:
    """Fills NULL ``cols`` from the latest strictly earlier row of the same ``group`` whose ``test`` is set.

    The group (e.g. a consultant) can be very large, so the look-back is done
    in two levels instead of one window over the whole group: within a day,
    a running maximum over the group's rows of that day ordered by time;
    across days, a running maximum over one row per (group, day).  Rows with
    a NULL group are not filled.  When several candidates share the latest
    instant, the largest value wins.
    """
    day = date_of(ts)
    micros = epoch_micros(ts)
    cand = F.when(
        F.col(group).isNotNull() & F.col(test).isNotNull(),
        F.struct(F.col(ts).alias("t"), *[F.col(c).alias(c) for c in cols]),
    )
    base = df.withColumns({"__g": F.col(group), "__d": day, "__us": micros, "__cand": cand})
    within = Window.partitionBy("__g", "__d").orderBy("__us").rangeBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("__same", F.max("__cand").over(within))
    per_day = base.where(F.col("__g").isNotNull()).groupBy("__g", "__d").agg(F.max("__cand").alias("__last"))
    across = Window.partitionBy("__g").orderBy("__d").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_day.select(F.col("__g").alias("__pg"), F.col("__d").alias("__pd"), F.max("__last").over(across).alias("__prev"))
    out = base.join(prev, (F.col("__g") == F.col("__pg")) & (F.col("__d") == F.col("__pd")), "left")
    # a same-day candidate is later than any earlier day's, so it wins when present
    fill = F.coalesce(F.col("__same"), F.col("__prev"))
    found = F.col(test).isNull() & F.col("__g").isNotNull() & fill.isNotNull()
    out = out.withColumns({c: F.when(found, fill[c]).otherwise(F.col(c)) for c in cols})
    return out.drop("__g", "__d", "__us", "__cand", "__same", "__pg", "__pd", "__prev")
