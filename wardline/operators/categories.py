"""Category lumping: keep the top levels or the frequent ones, relabel the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.constants import OTHER_LEVEL


def top_levels(df: DataFrame, col: str, n: int, unit: Sequence[str] | None = None) -> DataFrame:
    """Levels of ``col`` whose count ranks in the top ``n``, ties kept.

    The count is of distinct ``unit`` tuples (e.g. stays) when given, else of
    rows; NULL is a level.  rank = 1 + levels with a strictly larger count.
    Returns one row per kept level: ``(level, n_units, level_rank)``.  The
    ranking window runs over one row per level, not over the data.
    """
    base = df.select(col, *unit).distinct() if unit else df.select(col)
    counts = base.groupBy(F.col(col).alias("level")).agg(F.count(F.lit(1)).alias("n_units"))
    w = Window.orderBy(F.desc("n_units"))
    return counts.withColumn("level_rank", F.rank().over(w)).where(F.col("level_rank") <= n)


def lump_top_n(df: DataFrame, col: str, n: int, unit: Sequence[str] | None = None, other: str = OTHER_LEVEL) -> DataFrame:
    """Keeps the ``n`` most frequent levels of ``col`` (ties kept); the rest become ``other``.

    NULL stays NULL only when NULL itself ranks among the kept levels.
    """
    kept = top_levels(df, col, n, unit).select(F.col("level").alias("__lvl"), F.lit(True).alias("__kept"))
    joined = df.join(kept, F.col(col).eqNullSafe(F.col("__lvl")), "left")
    return joined.withColumn(col, F.when(F.col("__kept"), F.col(col)).otherwise(F.lit(other))).drop("__lvl", "__kept")


def lump_min(
    df: DataFrame,
    col: str,
    min_count: int,
    other: str = OTHER_LEVEL,
    null_as_other: bool = False,
    keep_original: str | None = None,
    rows: str | None = None,
) -> DataFrame:
    """Relabels levels held by fewer than ``min_count`` rows as ``other``.

    ``rows`` names a column that tells how many rows each row stands for.

    NULL stays NULL unless ``null_as_other`` (then NULL becomes ``other`` after
    lumping, like an explicit missing level).  ``keep_original`` names a column
    that keeps the raw value.
    """
    out = df if keep_original is None else df.withColumn(keep_original, F.col(col))
    rare = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("__lvl"))
        .agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("__n"))
        .where(F.col("__n") < min_count)
        .select("__lvl", F.lit(True).alias("__rare"))
    )
    out = out.join(rare, F.col(col) == F.col("__lvl"), "left")
    lumped = F.when(F.col("__rare"), F.lit(other)).otherwise(F.col(col))
    if null_as_other:
        lumped = F.coalesce(lumped, F.lit(other))
    return out.withColumn(col, lumped).drop("__lvl", "__rare")
