"""Dealing rows out over tasks so that a task's share stays small however large a table gets."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task gets on average at most.
TASK_ROWS = 200_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffles ``df``, which has about ``rows`` rows, by ``keys`` over as many tasks as that number calls for.

    The usual shuffle sizes its tasks by compressed bytes.  Dates and repeated
    ids compress so well that a task would get millions of rows, and tables
    for grouping or sorting them take many times those bytes in memory.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return df.repartition(tasks, *keys)
