"""Durations of which some are unfinished: how long they last, and whether two samples differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.stats import chisq_p

#: A share that rounding leaves this little above one half counts as one half.
ROUNDING = 1e-9


def compare_durations(df: DataFrame, keys: Sequence[str], days: str, unfinished: str, before: str) -> DataFrame:
    """Kaplan-Meier medians of two samples per group, and the log-rank test between them.

    ``days`` are whole numbers; an ``unfinished`` duration lasts at least so
    long.  Rows are counted per group and day first, so later steps see one
    row a day.  A median is NULL while over half have not ended; the test is
    NULL where its variance is 0.
    """
    ended = ~F.col(unfinished)
    counts = df.groupBy(*keys, F.col(days).alias("day")).agg(
        F.count_if(before).alias("all0"), F.count_if(~F.col(before)).alias("all1"),
        F.count_if(F.col(before) & ended).alias("ended0"), F.count_if(~F.col(before) & ended).alias("ended1"),
    )
    at_least = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    counts = counts.withColumns({"risk0": F.sum("all0").over(at_least), "risk1": F.sum("all1").over(at_least)})
    up_to = Window.partitionBy(*keys).orderBy("day")
    left = {f"left{i}": F.product(F.when(F.col(f"risk{i}") > 0, 1 - F.col(f"ended{i}") / F.col(f"risk{i}")).otherwise(1.0)).over(up_to) for i in (0, 1)}
    steps = counts.withColumns(left).withColumns({"ended": F.expr("ended0 + ended1"), "risk": F.expr("risk0 + risk1")})
    half = 0.5 + ROUNDING
    out = steps.groupBy(*keys).agg(
        F.sum("all0").alias("n_before"), F.sum(F.expr("all0 - ended0")).alias("open_before"), F.min(F.when(F.col("left0") <= half, F.col("day"))).cast("int").alias("median_before"),
        F.sum("all1").alias("n_during"), F.sum(F.expr("all1 - ended1")).alias("open_during"), F.min(F.when(F.col("left1") <= half, F.col("day"))).cast("int").alias("median_during"),
        F.sum(F.expr("ended0 - ended * risk0 / risk")).alias("excess"),
        F.sum(F.expr("CASE WHEN risk > 1 THEN ended * (risk0 / risk) * (risk1 / risk) * ((risk - ended) / (risk - 1)) ELSE 0D END")).alias("variance"),
    )
    out = out.withColumn("chi_square", F.when(F.col("variance") > 0, F.expr("excess * excess / nullif(variance, 0)")))
    return out.withColumn("p_value", F.when(F.col("variance") > 0, chisq_p("chi_square", F.lit(1.0)))).drop("excess", "variance")
