"""Streaming daily theatre counts: completed cases linked to the fixed stay-day table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.dates import date_of, elapsed_minutes
from wardline.sources.extracts import EXTRACT_SCHEMAS
from wardline.streaming.arrivals import read_arrivals
from wardline.streaming.sinks import partition_overwriter


def read_theatre_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    return read_arrivals(spark, "patient_theatre_list", source_dir, files_per_batch)


def theatre_daily_stream(theatre: DataFrame, stay_days: DataFrame) -> DataFrame:
    """Running count of linked completed cases per date and class.

    Whole-row repeats count once (streaming de-duplication on all columns);
    zero-length and NULL-length cases are dropped; a case on a date shared by
    two stays counts for both, as in the batch job.
    """
    cols = EXTRACT_SCHEMAS["patient_theatre_list"].fieldNames()
    t = theatre.dropDuplicates(cols)
    t = t.where(
        (elapsed_minutes("start_datetime", "end_datetime") != 0)
        & (F.col("procedure_cancelled") == 0)
        & (F.col("procedure_not_performed") == 0)
    ).select(F.col("project_id").alias("__p"), date_of("start_datetime").alias("__d"))
    # stay-days grow with the hospital's history, so they are shuffled, not sent whole to every task
    days = stay_days.select("date", "project_id", "patient_class").hint("merge")
    j = t.join(days, (F.col("__p") == F.col("project_id")) & (F.col("__d") == F.col("date")), "inner")
    return j.groupBy("date", "patient_class").agg(F.count(F.lit(1)).alias("theatre_encounter"))


def start_theatre_daily(theatre: DataFrame, stay_days: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps ``table_dir`` (partitioned by date and class) updated in place."""
    w = (
        theatre_daily_stream(theatre, stay_days)
        .writeStream.outputMode("update")
        .foreachBatch(partition_overwriter(table_dir, ["date", "patient_class"]))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_theatre_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    t = spark.read.option("basePath", table_dir).parquet(table_dir)
    return t.select(F.col("date").cast("date"), F.col("patient_class").cast("string"), F.col("theatre_encounter").cast("bigint"))
