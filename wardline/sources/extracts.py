"""The six raw extracts: declared schemas, readers and stage-table writers.

Extracts arrive as Parquet (the default) or as headed CSV files.  CSV is read
with the declared schema in PERMISSIVE mode, and rows that do not parse go to a
quarantine table instead of silently becoming NULLs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.materialize import materialize

_TS = T.TimestampNTZType()

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "patient_hospital_admissions": T.StructType([
        T.StructField("encounter_key", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("start_datetime", _TS),
        T.StructField("end_datetime", _TS),
        T.StructField("patient_class", T.StringType()),
        T.StructField("hospital_service", T.StringType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("admission_source", T.StringType()),
        T.StructField("principal_problem", T.StringType()),
    ]),
    "patient_episodes": T.StructType([
        T.StructField("encounter_key", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("start_datetime", _TS),
        T.StructField("consultant_code", T.StringType()),
        T.StructField("spect_nat_code", T.StringType()),
        T.StructField("spect_nat_name", T.StringType()),
        T.StructField("tfc_code", T.StringType()),
        T.StructField("tfc_name", T.StringType()),
        T.StructField("directorate", T.StringType()),
    ]),
    "patient_medication_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("start_datetime", _TS),
        T.StructField("end_datetime", _TS),
        T.StructField("drug_code", T.LongType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("medication_order_mode_name", T.StringType()),
        T.StructField("drug_therapeutic_class_name", T.StringType()),
        T.StructField("drug_pharmaceutical_class_name", T.StringType()),
        T.StructField("drug_pharmaceutical_subclass_name", T.StringType()),
        T.StructField("admins_this_period", T.IntegerType()),
    ]),
    "patient_medication_admins": T.StructType([
        T.StructField("admin_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("start_datetime", _TS),
        T.StructField("end_datetime", _TS),
        T.StructField("drug_code", T.LongType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("recorded_datetime", _TS),
    ]),
    "patient_theatre_list": T.StructType([
        T.StructField("case_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("start_datetime", _TS),
        T.StructField("end_datetime", _TS),
        T.StructField("procedure_cancelled", T.IntegerType()),
        T.StructField("procedure_not_performed", T.IntegerType()),
        T.StructField("number_of_procedures", T.IntegerType()),
    ]),
    "patient_demographics": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("sex", T.StringType()),
    ]),
}


@dataclass(frozen=True)
class Extracts:
    """The six raw extracts as DataFrames."""

    admissions: DataFrame
    episodes: DataFrame
    orders: DataFrame
    admins: DataFrame
    theatre: DataFrame
    demographics: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "patient_hospital_admissions": self.admissions,
            "patient_episodes": self.episodes,
            "patient_medication_orders": self.orders,
            "patient_medication_admins": self.admins,
            "patient_theatre_list": self.theatre,
            "patient_demographics": self.demographics,
        }


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Casts declared columns to their declared types; extra columns pass through."""
    have = set(df.columns)
    exprs = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*exprs, *extra)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.csv`` where there is one, else ``<folder>/<name>.parquet``."""
    csv = os.path.join(folder, f"{name}.csv")
    fs, p, _ = file_system(spark, csv)
    if fs.exists(p):
        return ingest_csv_extract(spark, csv, name)[0]
    return _conform(spark.read.parquet(os.path.join(folder, f"{name}.parquet")), EXTRACT_SCHEMAS[name])


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Reads the six extracts of a folder with their declared schemas."""
    r = lambda n: read_extract(spark, folder, n)
    return Extracts(
        admissions=r("patient_hospital_admissions"),
        episodes=r("patient_episodes"),
        orders=r("patient_medication_orders"),
        admins=r("patient_medication_admins"),
        theatre=r("patient_theatre_list"),
        demographics=r("patient_demographics"),
    )


CORRUPT = "_corrupt_record"


def ingest_csv_extract(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Reads a headed CSV extract with its declared schema.

    Returns ``(typed, quarantine)``.  ``typed`` holds rows that parsed; empty
    fields and ``NA`` are NULL.  ``quarantine`` holds the raw text of rows that
    did not fit the schema (wrong type or wrong field count), with the file
    they came from, so that nothing is dropped silently.
    """
    schema = EXTRACT_SCHEMAS[name]
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("nullValue", "NA")
        .option("emptyValue", None)
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm[:ss][.SSSSSS]]")
        .option("multiLine", False)
        .schema(with_corrupt)
        .csv(path)
        .withColumn("_source_file", F.col("_metadata.file_path"))
    )
    # parse once: typed rows and quarantine both come from the written result
    raw = materialize(raw, f"ingest-{name}")
    typed = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT, "_source_file")
    # the fields that did parse travel with the raw line, for diagnosis
    quarantine = raw.where(F.col(CORRUPT).isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_source_file").alias("source_file"), F.col(CORRUPT).alias("raw_line"),
        F.to_json(F.struct(*[F.col(f.name) for f in schema.fields])).alias("parsed_fields"),
    )
    return typed, quarantine


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, the path as Hadoop's own object, and the JVM."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def input_state(spark: SparkSession, folder: str) -> str:
    """Names, sizes and times of the extracts' files in ``folder``; it changes whenever one of them does."""
    found = []
    for name in EXTRACT_SCHEMAS:
        for ending in ("parquet", "csv"):
            fs, p, _ = file_system(spark, os.path.join(folder, f"{name}.{ending}"))
            if fs.exists(p):
                files = fs.listFiles(p, True)
                while files.hasNext():
                    f = files.next()
                    found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return " ".join(sorted(found))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stage tables and streaming checkpoints go below it.  When the setting is
    missing (a local test session) a folder under the session's warehouse is used.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), "_checkpoints")
    return d


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes a stage table as Parquet, replacing an earlier version."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_routed(df: DataFrame, col: str, routes: dict[str, str]) -> None:
    """Writes the rows whose ``col`` equals each key to the path it maps to.

    Rows with any other value, or NULL, go to no path.  The input is scanned
    once per route, each scan pruned by the pushed-down equality filter.
    """
    for value, path in routes.items():
        write_stage(df.where(F.col(col) == F.lit(value)), path)
