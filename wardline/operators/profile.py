"""Column profiles of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, and distinct values counting NULL as one more value.

    All columns are profiled in one aggregate over one scan.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}"), F.count_distinct(F.col(f"`{c}`")).alias(f"__dist_{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__null_{i}").alias("n_null"),
            (F.col(f"__dist_{i}") + F.when(F.col(f"__null_{i}") > 0, 1).otherwise(0)).alias("n_distinct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.col("__rows").alias("n_rows"), F.explode(F.array(*rows)).alias("p")).select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name"),
        F.col("n_rows").cast("bigint"),
        F.col("p.n_null").cast("bigint").alias("n_null"),
        F.col("p.n_distinct").cast("bigint").alias("n_distinct"),
    )
