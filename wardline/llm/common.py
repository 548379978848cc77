"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that a task turns into Python objects at a time.
SLICE_BYTES = 4 << 20
#: Words, chunks or the like that a task remembers at a time.
CACHE_ENTRIES = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_bucket(id_col: str, buckets: int, bucket: int):
    """True where crc32 of the id as text falls into ``bucket`` of ``buckets``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % buckets == bucket


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows holding about ``SLICE_BYTES`` of text, so that memory follows bytes, not rows."""
    if batch.num_rows == 0:
        return
    column = batch.column(text)
    if column.nbytes <= SLICE_BYTES:
        yield batch
        return
    start = size = 0
    for i, n in enumerate(pa.compute.binary_length(column).to_pylist()):
        size += n or 0
        if size >= SLICE_BYTES:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


class Remembered(dict):
    """A table of distinct strings to results that computes the missing ones in one call and stays bounded."""

    def __init__(self, compute: Callable[[list], Iterable], entries: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def learn(self, keys: Iterable) -> None:
        """Makes sure that all keys are present; forgets the rest if the table has become too large."""
        keys = set(keys)
        if len(self) > self.entries:
            self.clear()
        missing = [k for k in keys if k not in self]
        if missing:
            self.update(zip(missing, self.compute(missing), strict=True))
