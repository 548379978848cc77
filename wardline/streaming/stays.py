"""Incremental maintenance of the clean stay table as admission records arrive.

Every cleaning rule is per patient except censoring, which fills open ends
with the latest end time of the whole table.  Rows are therefore bucketed by
a hash of the patient id; each micro-batch

1. appends its raw rows to a raw store partitioned by (batch, bucket);
2. advances the running latest end time;
3. recomputes the clean stays of the buckets it touched, plus the buckets
   holding open stays when the latest end time moved, from the raw store;
4. overwrites exactly those bucket partitions of the stay table.

Inserts, updates and deletes by encounter key all follow from the rewrite of
the affected buckets; untouched buckets are never rewritten.  Every affected
bucket also gets one marker row (NULL encounter key), so a bucket whose stays
all vanished under the duplicate rules is still overwritten.  Replaying a
micro-batch after a stop writes the same partitions again.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline import constants as K
from wardline.functions.dates import ntz
from wardline.operators.materialize import materialize
from wardline.plans.stages import CLEAN_ADMISSION_COLS, clean_with_treatments, first_treatments
from wardline.streaming.arrivals import read_arrivals
from wardline.streaming.sinks import overwrite_partitions


def bucket_of(patient: str = "project_id", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(patient)), F.lit(buckets)).cast("int")


def read_admission_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    return read_arrivals(spark, "patient_hospital_admissions", source_dir, files_per_batch)


class StayMerge:
    """Maintains ``<table_dir>/stays`` from arriving admission rows and static episodes."""

    def __init__(self, spark: SparkSession, episodes: DataFrame, table_dir: str, buckets: int = 64,
                 short_stay_minutes: float = K.SHORT_STAY_MINUTES):
        self.spark = spark
        self.episodes = episodes
        self.buckets = buckets
        self.short = short_stay_minutes
        self.raw_dir = os.path.join(table_dir, "raw")
        self.meta_dir = os.path.join(table_dir, "latest_end")
        self.stays_dir = os.path.join(table_dir, "stays")

    @cached_property
    def treatments(self) -> DataFrame:
        """First treatment per admission; episodes are static, so it is found once for all batches."""
        return materialize(first_treatments(self.episodes), "first-treatments")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        rows = batch.withColumn("bucket", bucket_of(buckets=self.buckets)).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(rows, self.raw_dir, ["batch_id", "bucket"])
        raw = spark.read.parquet(self.raw_dir).where(F.col("batch_id") <= batch_id)

        prev = None
        if self._exists(self.meta_dir):
            prev = spark.read.parquet(self.meta_dir).where(F.col("batch_id") < batch_id).select(F.max("latest_end")).first()[0]
        batch_max = rows.select(F.max("end_datetime")).first()[0]
        latest = max([v for v in (prev, batch_max) if v is not None], default=None)
        overwrite_partitions(
            spark.createDataFrame([(batch_id, latest)], "batch_id int, latest_end timestamp_ntz"), self.meta_dir, ["batch_id"]
        )

        touched = rows.select("bucket").distinct()
        if latest != prev:
            touched = touched.unionByName(raw.where(F.col("end_datetime").isNull()).select("bucket").distinct()).distinct()
        # the affected bucket list is bounded by the bucket count
        affected = [r[0] for r in touched.collect()]
        if not affected:
            return
        subset = raw.where(F.col("bucket").isin(affected)).drop("batch_id", "bucket")
        stays = clean_with_treatments(subset, self.treatments, ntz(latest), self.short)
        stays = stays.withColumn("bucket", bucket_of(buckets=self.buckets))
        markers = spark.createDataFrame([(b,) for b in affected], "bucket int").select(
            *[F.lit(None).cast(stays.schema[c].dataType).alias(c) for c in CLEAN_ADMISSION_COLS], "bucket"
        )
        overwrite_partitions(stays.unionByName(markers), self.stays_dir, ["bucket"])

    def start(self, admissions: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = admissions.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def table(self) -> DataFrame:
        """The current clean stay table (markers removed)."""
        t = self.spark.read.parquet(self.stays_dir)
        return t.where(F.col("encounter_key").isNotNull()).select(*CLEAN_ADMISSION_COLS)
