"""Extract rows that arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.extracts import EXTRACT_SCHEMAS


def read_arrivals(spark: SparkSession, name: str, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Rows of the extract ``name`` arriving as Parquet files in ``source_dir``, oldest file first.

    Every batch joins its rows to whole tables, so many small files cost as
    many joins; with ``None`` a batch takes all files that have arrived.
    """
    stream = spark.readStream.schema(EXTRACT_SCHEMAS[name])
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source_dir)
