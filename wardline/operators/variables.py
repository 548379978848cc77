"""Summaries of many variables at once, each by what its values are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardline.operators.materialize import materialize
from wardline.operators.selection import match, prefixed, quantile, running_counts

CONTINUOUS, CATEGORICAL = "continuous", "categorical"


def value_counts(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Rows per ``keys``, variable and value; text and booleans in ``level``, numbers in ``level_number``.

    Missing values are counted too, with NULL in both.  All columns are read in one pass.
    """
    numeric = {f.name for f in df.schema if isinstance(f.dataType, NumericType)}
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(v).alias("variable"),
            F.lit(None).cast("string").alias("level") if v in numeric else F.col(v).cast("string").alias("level"),
            F.col(v).cast("double").alias("level_number") if v in numeric else F.lit(None).cast("double").alias("level_number"),
        )
        for v in variables
    ]))
    return df.select(*keys, cells.alias("c")).groupBy(*keys, "c.variable", "c.level", "c.level_number").agg(F.count(F.lit(1)).alias("n"))


def summarise_variables(df: DataFrame, by: Sequence[str], period: str, periods: Sequence[str], variables: Sequence[str], min_distinct: int = 10) -> DataFrame:
    """Summarises ``variables`` per ``by`` and period, each in the way its values call for.

    Numbers with ``min_distinct`` or more distinct values in a ``by`` group are
    continuous: one row per period with quartiles.  Other variables are
    categorical: one row per period and value that the group has, with its
    count and share of the valid rows.  A variable without any value counts as
    continuous.  Every period appears, and missing values are counted.
    """
    keys = [*by, "variable"]
    counts = materialize(value_counts(df, [*by, period], variables), "value-counts", columnar=False)
    valid = F.coalesce(F.col("level").isNotNull() | F.col("level_number").isNotNull(), F.lit(False))

    # one row per variable, then one per period
    def in_period(p, test):
        return F.coalesce(F.sum(F.when((F.col(period) == p) & test, F.col("n"))), F.lit(0))

    groups = counts.groupBy(*keys).agg(
        F.array(*[F.struct(F.lit(p).alias("period"), in_period(p, valid).alias("n_valid"), in_period(p, ~valid).alias("n_missing")) for p in periods]).alias("__periods"),
        F.count_distinct("level_number").alias("__distinct"),
        F.count_if(valid).alias("__values"),
    )
    kind = F.when((F.col("__values") == 0) | (F.col("__distinct") >= min_distinct), CONTINUOUS).otherwise(CATEGORICAL)
    groups = groups.select(*keys, kind.alias("kind"), F.explode("__periods").alias("__p")).select(*keys, "kind", "__p.*")

    measured = groups.where(F.col("kind") == CONTINUOUS)
    numbers = counts.where("level_number is not null").withColumnRenamed(period, "period").join(
        measured.select(*prefixed([*keys, "period"], "__m_")), match([*keys, "period"], "__m_"), "left_semi"
    )
    places = running_counts(numbers.select(*keys, "period", "level_number", "n"), [*keys, "period"], "level_number", ["n"])
    quartiles = places.groupBy(*prefixed([*keys, "period"], "__q_")).agg(
        quantile("level_number", "n", 0.5).alias("median"), quantile("level_number", "n", 0.25).alias("p25"), quantile("level_number", "n", 0.75).alias("p75")
    )
    measured = measured.join(quartiles, match([*keys, "period"], "__q_"), "left").drop(*[f"__q_{k}" for k in [*keys, "period"]])

    levels = counts.where(valid).groupBy(*prefixed(keys, "__l_"), "level", "level_number").agg(
        F.array(*[F.struct(F.lit(p).alias("period"), in_period(p, F.lit(True)).alias("n")) for p in periods]).alias("__periods")
    ).select("*", F.explode("__periods").alias("__lp")).drop("__periods")
    listed = groups.where(F.col("kind") == CATEGORICAL).join(levels, [*match(keys, "__l_"), F.col("period") == F.col("__lp.period")])
    share = F.when(F.col("n_valid") > 0, 100.0 * F.col("__lp.n") / F.col("n_valid"))
    listed = listed.select(*keys, "period", "level", "level_number", "kind", "n_valid", "n_missing", F.col("__lp.n").alias("n"), share.alias("pct"))
    return listed.unionByName(measured, allowMissingColumns=True)
