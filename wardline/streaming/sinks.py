"""Sinks for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces, in place, exactly the partitions of ``path`` present in ``df``.

    Used from ``foreachBatch`` with update-mode aggregations: each micro-batch
    carries the new totals of the groups it changed, and each group is its own
    partition, so the table is updated in place.  Re-running a batch after a
    failure writes the same partitions again (idempotent).
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def partition_overwriter(path: str, partition_by: Sequence[str]):
    """A ``foreachBatch`` function that calls :func:`overwrite_partitions`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch, path, partition_by)

    return write
