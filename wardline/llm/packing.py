"""Packing documents into fixed-length training sequences with minimum bin slack.

Every document is cut at multiples of the sequence length: the full pieces fill
sequences of their own, and one remainder is left.  Only the number of pieces
of each length, at most one count per length, goes to the driver.  There a
bitset of reachable sums picks the multiset of lengths that fills the next
sequence closest to its end; the pattern is repeated as often as the counts
allow, so the work depends on the sequence length, not on the corpus.  Pieces
then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import Remembered, read_table, slices, tokenizer_path
from wardline.operators.materialize import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
#: A character that is a token of its own and hardly occurs in texts.
DIVIDER = "\x01"
STOP = re.compile(r"(?<=[^\W_])([.,])(?=[ \n]|$)")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@functools.cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer for each file and Python process, so that tasks run there one after another share its table."""
    return WordTokenizer(tokenizer_file)


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct blank-separated chunk once.

    For tokenizers whose tokens never span white space.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.divider = self._ids(DIVIDER)
        self.table = Remembered(self._encode)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, words: list[str]) -> list[bytes]:
        """Encodes all words in one run with a divider between them; where a word holds the divider, one by one."""
        ids = self._ids(f" {DIVIDER} ".join(words))
        cuts = np.flatnonzero(ids == self.divider[0])
        if len(self.divider) > 1 or len(cuts) != len(words) - 1:
            return [self._ids(w).tobytes() for w in words]
        flat, starts = ids.tobytes(), [0, *(4 * cuts + 4).tolist()]
        return [flat[a:b] for a, b in zip(starts, [*(4 * cuts).tolist(), len(flat)], strict=True)]

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        # a stop or comma after a letter or digit is a token of its own; set apart, it leaves fewer distinct words
        words = STOP.sub(r" \1", text).replace("\n", " ").split(" ")
        self.table.learn(words)
        return b"".join(map(self.table.__getitem__, words))


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The pieces of every document's ids, each document closed by ``end_id``.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``.  A null or empty
    text has the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, body in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = encode(body or "") + end
                    n = len(ids) // 4
                    rows += [(doc, at, min(size, n - at), zlib.crc32(ids[4 * at : 4 * (at + size)]), n) for at in range(0, n, size)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, PIECES)


def padding(filled: int, size: int) -> int:
    """Tokens that a sequence is filled up with: none where its length is a power of two, else up to ``size``."""
    return 0 if filled & (filled - 1) == 0 else size - filled


def _fill(counts: dict[int, int], lengths: list[int], size: int) -> dict[int, int]:
    """Lengths and their numbers for the next sequence: the longest piece left and those that leave least padding with it."""
    first = lengths[0]
    reach, steps, full = 1 << first, [], 1 << size
    mask = (full << 1) - 1
    for length in lengths:
        left = min(counts[length] - (length == first), (size - first) // length)
        before, chunk = reach, 1
        while left > 0:
            take = min(chunk, left)
            reach |= reach << (take * length) & mask
            left, chunk = left - take, chunk * 2
        if reach != before:
            steps.append((length, before))
        if reach & full:
            break
    total = reach.bit_length() - 1
    if padding(total, size):
        powers = [1 << p for p in range(size.bit_length()) if reach >> (1 << p) & 1]
        total = powers[-1] if powers else total
    picked = {first: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            picked[length] = picked.get(length, 0) + 1
    return picked


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where pieces go, by length and rank among equal lengths (from 0).

    Each row holds: length, first rank, how many pieces of this length a
    sequence takes, the first sequence, and the offset of the first piece.  A
    row is valid up to the next row of the same length.
    """
    counts = {k: v for k, v in counts.items() if v}
    ranks, rows, sequence = dict.fromkeys(counts, 0), [], 0
    lengths = sorted(counts, reverse=True)
    while lengths:
        picked = _fill(counts, lengths, size)
        times, offset = min(counts[k] // n for k, n in picked.items()), 0
        for length, n in picked.items():
            rows.append((length, ranks[length], n, sequence, offset))
            offset += length * n
            ranks[length] += times * n
            counts[length] -= times * n
        lengths = [k for k in lengths if counts[k]]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` (from 0) and ``offset`` (gapless from 0 in each sequence) to pieces of at most ``size`` tokens.

    Pieces of one length may be any share of all rows: they are ranked in
    salted groups, whose offsets come from their counts.
    """
    spark = pieces.sparkSession
    salts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted = materialize(pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(salts)).cast("int")), "pieces")
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, size)
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(own) - 1).join(starts, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = 1 << 40
        keys = plan[:, 0] * step + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * step + rank, side="right") - 1]
            at = rank - row[:, 1]
            placed = [pa.array(row[:, 3] + at // row[:, 2]), pa.array(row[:, 4] + at % row[:, 2] * length)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in range(batch.num_columns - 1)] + placed, [*names, "sequence_id", "offset"])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return ranked.select(*names, F.col("rank").cast("long").alias("rank")).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Packs whole documents into sequences of at most ``size`` tokens; one row for each piece.  No rows give no pieces."""
    return pack_pieces(cut_documents(docs, tokenizer_file, size, text=text, id_col=id_col), size)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of ``documents``, packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
