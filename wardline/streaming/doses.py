"""Streaming dose linking and running daily dose counts.

Administrations arrive in documentation order, so a dose given on one day
may be documented days later, and some doses are documented twice.  Each
``admin_id`` is kept once, with its earliest-documented record, whatever its
arrival time, then joined to the fixed stay-day table on patient and dose
date, keeping doses inside the stay's times.  Running daily counts stream
over the linked table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline import constants as K
from wardline.functions.dates import date_of
from wardline.functions.text import keep_not_matching
from wardline.plans.stages import CLASS_COLS, impute_nutrition
from wardline.sources.extracts import EXTRACT_SCHEMAS, file_system
from wardline.streaming.arrivals import read_arrivals
from wardline.streaming.sinks import overwrite_partitions, partition_overwriter

LINK_COLS = (
    "encounter_key", "date", "admin_id", "project_id", "patient_class", "dose_start_datetime", "drug_code", *CLASS_COLS,
)


def read_admin_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Administrations arriving as Parquet files in ``source_dir``, oldest file first."""
    return read_arrivals(spark, "patient_medication_admins", source_dir, files_per_batch)


def link_doses(doses: DataFrame, stay_days: DataFrame, class_lookup: DataFrame, blocklist=K.ADMIN_BLOCKLIST) -> DataFrame:
    """Stay-day by dose rows for doses (one record per admin_id) inside their stay, with drug classes.

    ``stay_days`` (encounter_key, date, project_id, patient_class,
    start_datetime, end_datetime) and ``class_lookup`` (drug_code and the
    three class names) are the fixed batch inputs.  Stay-days are as many as
    the hospital's history is long, so they are shuffled, never sent whole to
    the driver and every task; their compressed files look small enough for that.
    """
    d = doses.where(keep_not_matching("drug_name", blocklist))
    lk = class_lookup.withColumnRenamed("drug_code", "__code")
    d = impute_nutrition(d.join(F.broadcast(lk), F.col("drug_code") == F.col("__code"), "left").drop("__code"))
    d = d.select(
        "admin_id", F.col("project_id").alias("__p"), date_of("start_datetime").alias("__d"),
        F.col("start_datetime").alias("dose_start_datetime"), "drug_code", *CLASS_COLS,
    )
    days = stay_days.select("encounter_key", "date", "project_id", "patient_class", "start_datetime", "end_datetime").hint("merge")
    cond = (
        (F.col("__p") == F.col("project_id"))
        & (F.col("__d") == F.col("date"))
        & F.col("dose_start_datetime").between(F.col("start_datetime"), F.col("end_datetime"))
    )
    return d.join(days, cond, "inner").select(*LINK_COLS)


def first_records(doses: DataFrame) -> DataFrame:
    """Each ``admin_id`` of a stream once, when it first arrives, with its earliest-documented record of that batch.

    Spark's state store keeps one entry per id, and a batch only touches those
    of its own ids.  An id is new if the first batch it came in is the latest.
    """
    others = [c for c in doses.columns if c not in ("admin_id", "recorded_datetime")]
    seen = doses.withColumn("__batch", F.current_timestamp()).groupBy("admin_id").agg(
        F.min(F.struct("recorded_datetime", *others)).alias("__r"), F.min("__batch").alias("__first"), F.max("__batch").alias("__last")
    )
    return seen.where("__first = __last").select("admin_id", "__r.*").select(*doses.columns)


class DoseLinker:
    """Appends linked doses to ``<table_dir>/linked`` as administrations arrive.

    Each ``admin_id`` is linked once (see :func:`first_records`).  The table is
    partitioned by batch id and each batch overwrites only its own partition,
    so a batch replayed after a stop writes the same rows again: no dose is
    lost or repeated.  For more ids than fit into memory, choose the RocksDB
    state store in ``spark.sql.streaming.stateStore.providerClass``.
    """

    def __init__(self, spark: SparkSession, stay_days: DataFrame, class_lookup: DataFrame, table_dir: str,
                 blocklist=K.ADMIN_BLOCKLIST):
        self.spark = spark
        self.stay_days = stay_days
        self.class_lookup = class_lookup
        self.blocklist = blocklist
        self.linked_dir = os.path.join(table_dir, "linked")
        none = spark.createDataFrame([], EXTRACT_SCHEMAS["patient_medication_admins"])
        self.schema = self._link(none).schema.add("batch_id", "long")
        # readers may come before the first linked dose
        fs, p, _ = file_system(spark, self.linked_dir)
        fs.mkdirs(p)

    def _link(self, doses: DataFrame) -> DataFrame:
        return link_doses(doses, self.stay_days, self.class_lookup, self.blocklist)

    def process_batch(self, first: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        overwrite_partitions(self._link(first).select("*", tag), self.linked_dir, ["batch_id"])

    def start(self, admins: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = first_records(admins).writeStream.outputMode("update").foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def table(self) -> DataFrame:
        """All linked doses so far."""
        return self.spark.read.schema(self.schema).parquet(self.linked_dir).select(*LINK_COLS)

    def linked_stream(self) -> DataFrame:
        """The linked table as a stream of newly appended rows (for downstream running counts)."""
        return self.spark.readStream.schema(self.schema).parquet(self.linked_dir)


def start_dose_linking(
    admins: DataFrame, stay_days: DataFrame, class_lookup: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> tuple[DoseLinker, StreamingQuery]:
    """Starts linking arriving administrations into ``table_dir``; returns the linker and its query."""
    linker = DoseLinker(admins.sparkSession, stay_days, class_lookup, table_dir)
    return linker, linker.start(admins, checkpoint, available_now)


def daily_dose_count_stream(linked: DataFrame) -> DataFrame:
    """Running count of distinct linked doses per dose date and stay class.

    ``linked`` is the stream of linked rows (see :meth:`DoseLinker.linked_stream`).
    A dose appears once per class triple and once per stay sharing its date;
    de-duplication on (admin_id, patient_class) counts it once per class.
    """
    once = linked.dropDuplicates(["admin_id", "patient_class"])
    return once.groupBy("date", "patient_class").agg(F.count(F.lit(1)).alias("n"))


def start_daily_dose_counts(linked: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps ``table_dir`` (partitioned by date and class) updated in place with running counts.

    Late records update the counts of earlier days: update mode emits the new
    total of every changed (date, class), whose partition is overwritten.
    """
    w = (
        daily_dose_count_stream(linked)
        .writeStream.outputMode("update")
        .foreachBatch(partition_overwriter(table_dir, ["date", "patient_class"]))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running-count table as (date, patient_class, n)."""
    t = spark.read.option("basePath", table_dir).parquet(table_dir)
    return t.select(F.col("date").cast("date"), F.col("patient_class").cast("string"), F.col("n").cast("bigint"))
