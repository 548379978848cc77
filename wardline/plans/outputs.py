"""Stage and analysis tables under stable names.

A table lies in ``<folder>/run=<key>/<name>/attempt=<id>/``.  The key stands
for the input files, with their sizes and times, the study parameters and the
package's source, so new data, other parameters or changed code lead to new
tables.  An attempt counts once it
holds Spark's ``_SUCCESS`` marker; nothing is ever deleted.
"""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.extracts import checkpoint_dir, file_system, input_state


@functools.cache
def source_digest() -> str:
    """SHA-256 of the package's modules, apart from those for text corpora, which no table depends on."""
    digest, folders = hashlib.sha256(), [resources.files("wardline")]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir() and entry.name != "llm":
                folders.append(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.name.encode() + b"\0" + entry.read_bytes())
    return digest.hexdigest()


def run_folder(spark: SparkSession, folder: str, out_dir: str, params=None) -> str:
    """The folder of all tables for the present input files and parameters."""
    from wardline.plans.stages import StudyParams

    state = f"{input_state(spark, folder)} {params or StudyParams()!r} {source_digest()}"
    return os.path.join(out_dir, f"run={uuid.uuid5(uuid.NAMESPACE_URL, state).hex[:16]}")


def finished_attempt(spark: SparkSession, table_dir: str) -> str | None:
    """The first attempt folder of a table that holds ``_SUCCESS``, if any."""
    fs, p, jvm = file_system(spark, table_dir)
    if not fs.exists(p):
        return None
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        if st.isDirectory() and st.getPath().getName().startswith("attempt="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                return st.getPath().toString()
    return None


def write_table(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Writes ``df`` to a fresh attempt folder of ``table_dir`` and returns its path."""
    path = os.path.join(table_dir, f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    fs, p, _ = file_system(spark, path)
    return fs.makeQualified(p).toString()


def application_folder(spark: SparkSession, folder: str, params=None) -> str:
    """Where the running application keeps its tables for the present input files and parameters."""
    return run_folder(spark, folder, os.path.join(checkpoint_dir(spark), "tables", spark.sparkContext.applicationId), params)


def written(*also: tuple[str, Callable]) -> Callable:
    """Makes a job write its table under its own name and return what it has written.

    ``also`` names further tables, each with a function of the job's result.
    The job takes ``out_dir``; by default the tables go where the study keeps
    its stages, below the checkpoint folder in a place of the running
    application's own; such a table is not written twice.
    """

    def decorate(job: Callable) -> Callable:
        @functools.wraps(job)
        def run(spark: SparkSession, folder: str, params=None, out_dir: str | None = None) -> DataFrame:
            from wardline.plans.stages import study_for

            base = run_folder(spark, folder, out_dir, params) if out_dir else study_for(spark, folder, params).tables or application_folder(spark, folder, params)
            table = os.path.join(base, job.__name__)
            path = finished_attempt(spark, table)
            if path is None:
                rows = job(spark, folder, params=params)
                path = finished_attempt(spark, table) or write_table(spark, rows, table)
            result = spark.read.parquet(path)
            for name, part in also:
                if finished_attempt(spark, os.path.join(base, name)) is None:
                    write_table(spark, part(result), os.path.join(base, name))
            return result

        return run

    return decorate
