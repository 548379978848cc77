"""Near duplicates by a set similarity join on word n-grams with vertical partitioning.

All n-grams have one global order, rare ones before frequent ones, which is
cut into fragments of three sections.  A fragment's key is made of the n-grams
that its sections begin with.  An n-gram that only one of two sets has changes
one key at most, and at a similarity of 0.8 over half of all keys stay equal in
large sets, so similar sets share a key even without their most frequent ones,
which are left out: the chance to miss a pair is below 1e-9 at the limit and
far less above it.  Texts that merely share a passage or some common phrases
seldom share a rare key, so clusters do not grow together with the corpus.

Sets that share a key and are similar in size form clusters.  Within a cluster
the overlap of a pair is counted fragment by fragment and summed, until the
rest can no longer decide it.

Only links that join two groups are kept, so a large group of copies costs as
many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardline.llm.common import read_table, slices
from wardline.llm.components import connected_components
from wardline.llm.grams import joined, mixed, shingles
from wardline.operators.materialize import materialize

FRAGMENTS = 40
SECTIONS = 3
#: Keys that two similar sets of more than a few n-grams per fragment have in common at least.
COMMON_KEYS = 3
#: N-grams that the global order puts last, which bounds what tasks are sent; any order gives the same links.
FREQUENT_GRAMS = 200_000
#: Sets of up to this size may lie in so few fragments that one n-gram touches them all.
SMALL_SET = 9
BLOCK_SETS = 1024
SKETCH_BITS = 2048


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, and the least share of the union that two sets have in common, in hundredths."""

    words: int = 5
    percent: int = 80

    def most_apart(self, total: np.ndarray) -> np.ndarray:
        """Most elements that only one of two linked sets has, by the sum of their sizes."""
        return total * (100 - self.percent) // (100 + self.percent)


def _fragment(grams: np.ndarray, sections: int = 1) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(FRAGMENTS * sections) >> np.uint64(32)).astype(np.int64)


def frequent_grams(docs: DataFrame, size: int) -> np.ndarray:
    """The n-grams that most texts share, as an array sorted by n-gram with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [shingles(t or b"", size) for t in part.column("text").to_pylist()]
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                # an n-gram that many texts share comes up again within a slice
                grams, n = grams[n > 1], n[n > 1]
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    counts = docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).filter("n > 3")
    top = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT_GRAMS).toArrow()
    grams, n = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(grams)
    return np.stack([grams[order], n[order].astype(np.uint64)])


def fragment_keys(grams: np.ndarray, frequent: np.ndarray, like: Similarity) -> np.ndarray:
    """The rarest keys of a set's fragments, as many as it takes to have one in common with any similar set."""
    rank, n = np.zeros(len(grams), np.uint64), len(grams)
    if frequent.shape[1]:
        at = np.minimum(np.searchsorted(frequent[0], grams), frequent.shape[1] - 1)
        rank = np.where(frequent[0][at] == grams, frequent[1][at], rank)
    section = _fragment(grams, SECTIONS)
    order = np.lexsort((rank, section))
    first = order[np.append(True, np.diff(section[order]) > 0)[:n]]
    heads, ranks = np.zeros(FRAGMENTS * SECTIONS, np.uint64), np.full(FRAGMENTS * SECTIONS, 2**64 - 1, np.uint64)
    heads[section[first]], ranks[section[first]] = grams[first], rank[first]
    used = heads.reshape(FRAGMENTS, SECTIONS).any(axis=1)
    keys, ranks = joined(heads, SECTIONS)[::SECTIONS][used], ranks.reshape(FRAGMENTS, SECTIONS).min(axis=1)[used]
    apart = int(like.most_apart(n + 100 * n // like.percent))
    needed = len(keys) + 1 - COMMON_KEYS if n >= 4 * FRAGMENTS else apart + 1
    keys = keys[np.lexsort((keys, ranks))][:needed]
    if 0 < n <= SMALL_SET:
        scrambled = mixed(grams)
        keys = np.append(keys, scrambled.sum(dtype=np.uint64))
        if 100 * (n - 1) >= like.percent * n:
            keys = np.append(keys, keys[-1] - scrambled)
    return keys


def _sketches(docs: DataFrame, like: Similarity, frequent: np.ndarray) -> DataFrame:
    """For each text the size and a fingerprint of its set, and the keys of its fragments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [shingles(t or b"", like.words) for t in part.column("text").to_pylist()]
                keys = [fragment_keys(s, frequent, like) for s in sets]
                ends = np.cumsum([0] + [len(k) for k in keys])
                flat = np.concatenate(keys).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                    [*names, "n", "same", "keys"],
                )

    names = ["row", "doc_id", "text_hash"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*names, "text").mapInArrow(run, f"row long, doc_id {kind}, text_hash long, n long, same binary, keys array<long>")


def _overlap(a: list[np.ndarray], b: list[np.ndarray], apart: int) -> bool:
    """Whether at most ``apart`` elements are in one set only; partial overlaps are summed until that is certain."""
    for x, y in zip(a, b, strict=True):
        if len(x) or len(y):
            apart -= len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))
            if apart < 0:
                return False
    return True


def joining_links(rows: np.ndarray, sets: list[np.ndarray], like: Similarity) -> list[tuple[int, int]]:
    """Links between similar sets that are enough to connect all that are linked.

    The number of odd bits in which two sets' sketches differ never exceeds
    the number of elements that only one of them has, which rules out most
    pairs before any set is read.
    """
    sizes = np.array([len(s) for s in sets])
    sketch = np.stack([np.packbits(np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2 == 1).view(np.uint64) for s in sets])
    group, fragments, links = np.arange(len(sets)), {}, []

    def cut(i: int) -> list[np.ndarray]:
        if i not in fragments:
            fragments[i] = np.split(sets[i], np.searchsorted(_fragment(sets[i]), np.arange(1, FRAGMENTS)))
        return fragments[i]

    for i in range(1, len(sets)):
        apart = like.most_apart(sizes[:i] + sizes[i])
        close = np.bitwise_count(sketch[:i] ^ sketch[i]).sum(axis=1, dtype=np.int64) <= apart
        close &= np.abs(sizes[:i] - sizes[i]) <= apart
        while (near := np.flatnonzero(close & (group[:i] != group[i]))).size:
            j = near[0]
            close[j] = False
            if _overlap(cut(i), cut(j), int(apart[j])):
                links.append((int(rows[i]), int(rows[j])))
                group[group == group[i]] = group[j]
    return links


def _links(members: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Joining links ``a, b`` within clusters; ``members`` has ``row, doc_id, text_hash, cluster``.

    Clusters of more than ``BLOCK_SETS`` sets are cut into blocks, and every
    pair of blocks is a piece of work of its own.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams = [shingles(t or b"", like.words).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(grams, pa.binary())], [*names, "grams"])

    names = ["row", "cluster", "blocks", "block"]
    # rows without an id are told apart by their text alone
    nameless = docs.filter("doc_id is null").groupBy("doc_id", "text_hash").agg(F.first("text").alias("text"))
    texts = docs.filter("doc_id is not null").select("doc_id", "text_hash", "text").union(nameless)
    texts = texts.join(placed.withColumnsRenamed({"doc_id": "of", "text_hash": "of_hash"}), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))).select(*names, "text")
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j")))
    work = texts.mapInArrow(sets, "row long, cluster long, blocks int, block int, grams binary").select("cluster", F.explode(every).alias("pair"), "row", "grams")
    key = ["cluster", "pair"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, found, links = None, [], [], []
        for batch in batches:
            pairs = batch.column("pair")
            keys = zip(batch.column("cluster").to_pylist(), pairs.field("i").to_pylist(), pairs.field("j").to_pylist(), strict=True)
            for k, row, grams in zip(keys, batch.column("row").to_pylist(), batch.column("grams"), strict=True):
                if k != now:
                    links += joining_links(np.array(rows), found, like) if len(rows) > 1 else []
                    now, rows, found = k, [], []
                rows.append(row)
                found.append(np.frombuffer(grams.as_py(), np.uint64))
        links += joining_links(np.array(rows), found, like) if len(rows) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in links], pa.int64()) for c in (0, 1)], ["a", "b"])

    return work.repartition(*key).sortWithinPartitions(*key, "row").mapInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, like: Similarity, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, leads`` for every row.

    Two texts link when at least ``like.percent`` hundredths of the union of
    their shingle sets is common; a component is named after the smallest id
    that links reach.  Texts without words link with nothing.  A null id never
    names a component unless no other id is there.  Rows of equal id and text
    are returned as often as they occur.  ``leads`` marks the row that a
    component is named after; without any id, one of its texts.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), body.alias("text"), F.xxhash64(text).alias("text_hash"), F.octet_length(body).alias("n_bytes"))
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    sketches = materialize(_sketches(numbered, like, frequent_grams(rows, like.words)), "sketches")
    least = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("least")
    first = sketches.filter("n > 0").groupBy("same").agg(F.min("row").alias("row"), least)
    keys = sketches.join(first.select("row"), "row", "left_semi").select("row", "n", F.explode("keys").alias("key"))
    by_size = Window.partitionBy("key").orderBy("n", "row")
    # sets of one key whose sizes can match follow one another
    gap = F.coalesce((100 * F.lag("n").over(by_size) < like.percent * F.col("n")).cast("int"), F.lit(0))
    runs = keys.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_size))
    pairs = runs.withColumn("a", F.first("row").over(Window.partitionBy("key", "run").orderBy("n", "row"))).select("a", F.col("row").alias("b")).filter("a <> b")
    clusters = connected_components(pairs).withColumnRenamed("node", "row").withColumnRenamed("component", "cluster")
    members = sketches.select("row", "doc_id", "text_hash").join(clusters, "row")
    links = materialize(_links(members, rows, like), "links")
    linked = connected_components(links).withColumnRenamed("node", "row")
    named = materialize(first.join(linked, "row", "left").withColumn("component", F.coalesce("component", "row")), "named")
    names = named.groupBy("component").agg(F.min("least").alias("least"))
    sets = named.select("same", "component").join(names, "component").select("same", "least")
    leads = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_hash") == F.col("least.text_hash"))
    with_words = sketches.filter("n > 0").join(sets, "same").select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.col("least.doc_id").alias("component_id"), leads.alias("leads"))
    return with_words.union(sketches.filter("n = 0").select("doc_id", "text_hash", "n", "doc_id", F.lit(True)))


def drop_near_duplicates(docs: DataFrame, like: Similarity | None = None) -> DataFrame:
    """Keeps one row of each component, that of the smallest id, with the columns of the input.

    Rows that are equal in id and text stay or go together.
    """
    groups = similar_groups(docs, like or Similarity())
    others = groups.filter("not leads").select(F.col("doc_id").alias("__of"), F.col("text_hash").alias("__of_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__of")) & (F.xxhash64("text") == F.col("__of_hash"))
    return docs.join(others, same, "left_anti")


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the documents of ``documents`` whose sets of 4-word shingles share 85 hundredths or more."""
    return similar_groups(read_table(spark, folder, "documents"), Similarity(4, 85)).drop("text_hash", "leads")
