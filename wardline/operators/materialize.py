"""Cutting lineage of intermediate tables that several jobs or plan branches read."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def shared_folder(df: DataFrame) -> str | None:
    """The session's checkpoint folder (``spark.checkpoint.dir``), a shared filesystem on a cluster."""
    spark = df.sparkSession
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    return d or None


def materialize(df: DataFrame, name: str = "stage", columnar: bool = True) -> DataFrame:
    """Computes ``df`` once and returns a DataFrame that starts from the result.

    With a checkpoint folder:

    * ``columnar`` (stage tables read by many jobs): the result is written
      there as a Parquet table and read back, so later jobs read only the
      columns they need with filters pushed into the scan, and adaptive
      execution sees the table's real size;
    * otherwise (an intermediate that one plan reads whole in several
      branches): a reliable ``checkpoint()`` into the same folder.

    Either way plans built on the result stay small and lost executors never
    force a recomputation from the raw tables.  Each call writes a new folder;
    none is removed or overwritten.  Without a checkpoint folder the data is
    persisted to memory and disk instead.
    """
    folder = shared_folder(df)
    if folder is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    if not columnar:
        sc = df.sparkSession.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    path = os.path.join(folder, f"wardline-{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
