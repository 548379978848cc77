"""Gapless row numbers for tables without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.materialize import materialize

#: Bits of Spark's generated ids that count the rows of a partition; the others are the partition's number.
ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: 1, 2, ... through the whole table, without gaps, in the order of ``order``.

    The table is cut into ranges that are sorted one by one, so no task sorts
    it all; a row's number is its place in its range plus the rows of all
    ranges before.  ``order`` must leave no ties for the numbers to be the same
    in every run.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    # ranges come from a sample; stored rows keep the numbers they got
    stored = materialize(ranged, "numbered")
    part = F.shiftright("__at", ROW_BITS)
    sizes = stored.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    # one row a range
    before = F.coalesce(F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("__part", before.alias("__before"))
    number = F.col("__before") + F.col("__at").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return stored.withColumn("__part", part).join(F.broadcast(offsets), "__part").withColumn(name, number).select(*df.columns, name)
