"""Straight lines fitted before and after a moment, and how they differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trend_change(df: DataFrame, keys: Sequence[str], time: str, after: str, value: str) -> DataFrame:
    """Least-squares fit of ``value = a + b*time + after*(c + d*time)`` per group, in one aggregation.

    The fit is that of two separate lines, so the sums of each side suffice:
    ``a`` and ``b`` come from the rows before, ``c`` and ``d`` are the
    differences of the other line.  ``time`` is 0 at the moment of change;
    NULL values are left out.  Estimates are NULL when a side has under two
    distinct times, standard errors also when there are under five rows.
    """
    y, x = F.col(value).cast("double"), F.col(time).cast("double")
    sums = []
    for side, rows in (("0", ~F.col(after)), ("1", F.col(after))):
        part = F.when(rows, y)
        sums += [
            F.regr_count(part, x).alias(f"n{side}"), F.regr_slope(part, x).alias(f"slope{side}"), F.regr_intercept(part, x).alias(f"level{side}"),
            F.regr_avgx(part, x).alias(f"mean{side}"), F.regr_sxx(part, x).alias(f"sxx{side}"), F.regr_syy(part, x).alias(f"syy{side}"), F.regr_sxy(part, x).alias(f"sxy{side}"),
        ]
    fits = df.groupBy(*keys).agg(*sums)
    # rounding can leave a perfect fit just below zero
    squares = F.greatest(F.lit(0.0), F.expr("syy0 - sxy0 * sxy0 / nullif(sxx0, 0) + syy1 - sxy1 * sxy1 / nullif(sxx1, 0)"))
    variance = F.when(F.expr("n0 + n1 > 4"), squares / F.expr("nullif(n0 + n1 - 4, 0)"))
    known = F.expr("sxx0 > 0 AND sxx1 > 0")
    estimates = {
        "expected_level": F.col("level0"),
        "trend_before": F.col("slope0"),
        "level_change": F.expr("level1 - level0"),
        "trend_change": F.expr("slope1 - slope0"),
        "level_change_se": F.sqrt(variance * F.expr("1 / n0 + mean0 * mean0 / nullif(sxx0, 0) + 1 / n1 + mean1 * mean1 / nullif(sxx1, 0)")),
        "trend_change_se": F.sqrt(variance * F.expr("1 / nullif(sxx0, 0) + 1 / nullif(sxx1, 0)")),
    }
    return fits.select(
        *keys, F.col("n0").cast("bigint").alias("n_before"), F.col("n1").cast("bigint").alias("n_during"),
        *[F.when(known, e).alias(name) for name, e in estimates.items()],
    )
