"""Finding strings that occur in several places by exchanging each chunk's distinct keys.

Rows are dealt into chunks.  A chunk sends every distinct key once, with its
smallest owner, however often the key occurs there, so no key is frequent
enough to overload the task where it meets the other chunks' keys.

A chunk's keys are cut into ranges, one for each bucket.  Among very many
chunks these would become tiny, so keys then travel by way of wide ranges,
where those of several chunks are put together before they are cut further.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = "chunk int, bucket int, keys binary, owners binary"
#: Text of a chunk on average at most; a task holds one chunk at a time, so its memory does not grow with the table.
CHUNK_BYTES = 8 << 20
#: Rows that a chunk sends its keys in at most; beyond that they travel in two steps.
MOST_ROWS = 4096
#: Owner of rows without an id: they come after all others.
NO_OWNER = np.iinfo(np.int64).max


def chunk_count(docs: DataFrame, text: str = "text", most_bytes: int = CHUNK_BYTES) -> int:
    """So many chunks that one has ``most_bytes`` of text on average, and at least one for every shuffle partition."""
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("binary")))).first()[0] or 0
    return max(-(-size // most_bytes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_chunks(docs: DataFrame, chunks: int, text: str = "text", id_col: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """``chunk, owner, doc_id, text``: whole texts as binary, empty where null; ``row`` has the columns ``carry``, if any."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    doc_id = F.col(id_col).cast("long")
    chunk = F.pmod(F.xxhash64(id_col, F.octet_length(body)), F.lit(chunks)).cast("int")
    return docs.select(chunk.alias("chunk"), F.coalesce(doc_id, F.lit(int(NO_OWNER))).alias("owner"), doc_id.alias("doc_id"), body.alias("text"), *([F.struct(*carry).alias("row")] if carry else []))


def least_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their smallest owners."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return keys[first], owners[first]


def ranges(chunks: int) -> int:
    """So many key ranges that a chunk cuts its keys into: one a chunk, or the root of that where rows would become too many."""
    return chunks if chunks <= MOST_ROWS else ceil(sqrt(chunks))


def _cuts(keys: np.ndarray, count: int) -> list[int]:
    """Where each of ``count`` equal ranges of all keys begins and ends in sorted keys."""
    ends = np.searchsorted(keys, (np.arange(1, count, dtype=np.float64) / count * 2.0**64).astype(np.uint64))
    return [0, *ends.tolist(), len(keys)]


def to_buckets(chunk: int, keys: np.ndarray, owners: np.ndarray, buckets: int) -> pa.Table:
    """Rows of ``KEYS`` for sorted distinct keys; a bucket holds a range of keys."""
    cuts = _cuts(keys, buckets)
    rows = [(chunk, b, keys[i:j].tobytes(), owners[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if j > i]
    return _key_table(rows)


def _key_table(rows: list[tuple], *more: str) -> pa.Table:
    names = ["chunk", "bucket", "keys", "owners", *more]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.int32() if i < 2 else pa.binary()) for i, c in enumerate(columns)], names)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_py(), kind) for v in table[column]])


def meet(sent: DataFrame, chunks: int, total: bool = False) -> DataFrame:
    """For every chunk the keys that other chunks have sent too, with the smallest owner of all, in the form of ``KEYS``.

    If ``total`` is set, the owners are counts, and their sum comes back.
    """
    wide = ranges(chunks)
    schema = KEYS + ", source binary"

    def together(table: pa.Table) -> pa.Table:
        """Keys of several chunks in one wide range, cut into narrow ones."""
        keys, owners = _joined(table, "keys", np.uint64), _joined(table, "owners", np.int64)
        source = np.repeat(table["chunk"].to_numpy(), [len(k.as_py()) // 8 for k in table["keys"]]).astype(np.int32)
        order = np.argsort(keys, kind="stable")
        keys, owners, source = keys[order], owners[order], source[order]
        cuts, group = _cuts(keys, wide * wide), int(source[0]) // wide
        parts = [(b, slice(cuts[b], cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts)).tolist()]
        return _key_table([(group, b, keys[p].tobytes(), owners[p].tobytes(), source[p].tobytes()) for b, p in parts], "source")

    def apart(table: pa.Table) -> pa.Table:
        """The same way back: the answers of one wide range, dealt to their chunks."""
        table = table.sort_by("bucket")
        keys, owners, source = (_joined(table, c, t) for c, t in (("keys", np.uint64), ("owners", np.int64), ("source", np.int32)))
        order = np.argsort(source, kind="stable")
        keys, owners, source = keys[order], owners[order], source[order]
        starts = np.flatnonzero(np.append(True, source[1:] != source[:-1])[: len(source)]).tolist()
        bucket = table["bucket"][0].as_py() // wide
        return _key_table([(int(source[i]), bucket, keys[i:j].tobytes(), owners[i:j].tobytes()) for i, j in zip(starts, [*starts[1:], len(source)], strict=True)])

    def run(table: pa.Table) -> pa.Table:
        """Keys of one bucket that several chunks have sent; answers go back in the rows that they came in."""
        keys, owners = _joined(table, "keys", np.uint64), _joined(table, "owners", np.int64)
        row = np.repeat(np.arange(table.num_rows), [len(k.as_py()) // 8 for k in table["keys"]])
        source = _joined(table, "source", np.int32) if relayed else None
        order = np.lexsort((owners, keys))
        keys, owners, row = keys[order], owners[order], row[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        shared = np.repeat(sizes > 1, sizes)
        answers = np.add.reduceat(owners, starts) if total and len(starts) else owners[starts]
        keys, owners, row, order = keys[shared], np.repeat(answers, sizes)[shared], row[shared], order[shared]
        back = np.argsort(row, kind="stable")
        keys, owners, order = keys[back], owners[back], order[back]
        cuts = np.searchsorted(row[back], np.arange(table.num_rows + 1)).tolist()
        found = [keys, owners] + ([source[order]] if relayed else [])
        parts = [pa.array([values[i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)], pa.binary()) for values in found]
        return pa.table([table["chunk"], table["bucket"], *parts], table.column_names)

    relayed = wide < chunks
    if not relayed:
        return sent.groupBy("bucket").applyInArrow(run, KEYS)
    several = F.floor(F.col("chunk") / wide)
    narrow = sent.groupBy(several.alias("group"), "bucket").applyInArrow(together, schema)
    answered = narrow.groupBy("bucket").applyInArrow(run, schema)
    return answered.groupBy("chunk", F.floor(F.col("bucket") / wide).alias("range")).applyInArrow(apart, KEYS)


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys that came back to a chunk, sorted, with their smallest owners."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = table.sort_by("bucket")
    return tuple(np.concatenate([np.frombuffer(v.as_py(), kind) for v in table[c]]) for c, kind in (("keys", np.uint64), ("owners", np.int64)))


def found_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each key in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def text_slices(table: pa.Table, most_bytes: int = 4 << 20) -> Iterator[tuple[np.ndarray, list, list[bytes]]]:
    """A chunk's owners, ids and texts, in runs of about ``most_bytes`` of text."""
    owners, ids, texts, size = [], [], [], 0
    for batch in table.select(["owner", "doc_id", "text"]).to_batches():
        for owner, doc_id, text in zip(*(batch.column(c) for c in range(3)), strict=True):
            owners.append(owner.as_py())
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= most_bytes:
                yield np.array(owners, np.int64), ids, texts
                owners, ids, texts, size = [], [], [], 0
    if ids:
        yield np.array(owners, np.int64), ids, texts
