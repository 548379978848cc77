"""How far the sources of each language differ in the words they use.

Equal texts are collapsed first: each is split into words once and counts as
often as each source has it.  A language keeps the words that enough of its
documents have.  Every source then gives each kept word a share, and two
sources differ by the sum of the differences of their shares.  Words that a
source never uses all have the same share there, so the sum only needs the
words that occur in one of both.

A null language, source or text counts as empty.  All results are whole
numbers: shares are rounded down in billionths plus one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import read_table, slices
from wardline.operators.materialize import materialize

#: What separates words: ASCII apart from letters.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Cells of the table of shares that a task fills at a time.
CELLS = 2_000_000


@dataclass(frozen=True)
class Audit:
    """What is compared, and how much of it by one task."""

    #: Documents of a language that a kept word occurs in at least.
    min_docs: int = 30
    #: Added to each count.
    extra: int = 5
    #: Words reported for a source.
    top_terms: int = 50
    #: Sources of a language that one task compares with as many others.
    task_sources: int = 256
    #: Word counts that one task compares, on average.
    task_counts: int = 50_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang, text, copies``: each text of a language once, with the number of its copies by source.

    Copies are added up before they are shuffled, and texts are shuffled once,
    by their SHA-256, which stands for the text.
    """
    rows = docs.filter("text <> ''").select("lang", "source", "text", F.unhex(F.sha2("text", 256)).alias("key"))
    copies = rows.groupBy("lang", "key", "source").agg(F.count("*").alias("n")).groupBy("lang", "key").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    return rows.groupBy("lang", "key").agg(F.first("text").alias("text")).join(copies, ["lang", "key"]).select("lang", "text", "copies")


def _weighted_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each word by language and source, in one slice of distinct texts."""
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), BETWEEN_WORDS)
    term = words.flatten().dictionary_encode()
    size = len(term.dictionary) + 1
    text = pc.list_parent_indices(words).to_numpy(zero_copy_only=False).astype(np.int64)
    pairs, n = np.unique(text * size + term.indices.to_numpy(), return_counts=True)
    text, code = pairs // size, pairs % size

    copies = batch.column("copies")
    source = copies.flatten().field("source").dictionary_encode()
    lang = batch.column("lang").dictionary_encode()
    owner = pc.list_parent_indices(copies).to_numpy(zero_copy_only=False).astype(np.int64)
    group = lang.indices.to_numpy()[owner].astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    weight = copies.flatten().field("n").to_numpy()

    # every word of a text counts once for each source that has the text
    each = np.bincount(owner, minlength=batch.num_rows)
    first = np.cumsum(each) - each
    row = np.repeat(np.arange(len(text)), each[text])
    copy = np.arange(len(row)) - np.repeat(np.cumsum(each[text]) - each[text], each[text]) + first[text[row]]
    found, place = np.unique(group[copy] * size + code[row], return_inverse=True)
    total, docs = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    np.add.at(total, place, weight[copy] * n[row])
    np.add.at(docs, place, weight[copy])
    group, code = found // size, found % size
    columns = [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))), term.dictionary.take(pa.array(code)), pa.array(total), pa.array(docs)]
    result = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
    return result.filter(pc.not_equal(result.column("term"), ""))


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each word and documents with it, over :func:`distinct_texts`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _weighted_terms(part)

    found = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, extra: int) -> Column:
    """One plus the whole billionths of ``(n + extra) / total``, exact for any count."""
    return (F.call_function("div", (n + extra).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)"), total.cast("decimal(20,0)")) + 1).cast("long")


def _distances(key: tuple, table: pa.Table, task_sources: int) -> pa.Table:
    """Adds up how far all sources of two blocks are apart over some words, beyond their distance at an unused word."""
    rows = table.filter(pc.is_null(table["term"]))
    source, at = np.unique(rows["number"].to_numpy(), return_index=True)
    none, block = rows["share"].to_numpy()[at], source // task_sources
    rows = table.filter(pc.is_valid(table["term"]))
    row, share = np.searchsorted(source, rows["number"].to_numpy()), rows["share"].to_numpy()
    term = rows["term"].combine_chunks().dictionary_encode()
    words, term = len(term.dictionary), term.indices.to_numpy()
    order = np.argsort(term, kind="stable")
    unused, step = np.abs(none[:, None] - none), max(1, CELLS // len(source))
    apart = -words * unused
    for start in range(0, words, step):
        part = order[slice(*np.searchsorted(term[order], [start, start + step]))]
        shares = np.repeat(none[:, None], min(step, words - start), axis=1)
        shares[row[part], term[part] - start] = share[part]
        for i in range(len(source)):
            apart[i] += np.abs(shares - shares[i]).sum(axis=1)
    # two sources of one block meet in every comparison of that block; only its comparison with itself counts
    a, b = np.nonzero((block[:, None] != block) | (key[1].as_py() == key[2].as_py()))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "number": source[a], "other": source[b], "apart": apart[a, b]})


def source_distances(shares: DataFrame, groups: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    ``groups`` has a row for each source: its ``number`` in the language, its
    share ``unused`` of a word that it does not use, the language's number of
    ``words``, its last block of sources (``blocks``), and the number of tasks
    that share its words (``parts``).  ``shares`` has the same columns and
    ``term, share`` for each word that a source uses.  Languages with very many
    sources are compared block by block, so that no task holds them all.
    """
    used = shares.select("lang", "number", "term", "share", "blocks", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part"))
    # each task also learns of the sources without any of its words
    every = groups.select("lang", "number", F.lit(None).cast("string").alias("term"), F.col("unused").alias("share"), "blocks", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = used.union(every).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "blocks"))).withColumn("own", F.floor(F.col("number") / audit.task_sources))
    rows = rows.select("lang", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "part", "number", "term", "share")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _distances(key, table, audit.task_sources)

    apart = rows.groupBy("lang", "low", "high", "part").applyInArrow(compare, "lang string, number long, other long, apart long").groupBy("lang", "number", "other").agg(F.sum("apart").alias("apart"))
    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pairs = apart.filter("number <> other").join(groups, ["lang", "number"]).join(others, ["lang", "other"])
    return pairs.select("lang", "source", "item", (F.col("words") * F.abs(F.col("unused") - F.col("other_unused")) + F.col("apart")).alias("value"))


def source_divergence(docs: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` ranks the other sources of the language, the most different
    first; part ``term`` the words that the source uses more than its language
    does.  Ties go to the smaller item.  Sources without any kept word take
    part in the pairs; an empty table gives an empty result, and other columns
    of ``docs`` are ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    word = Window.partitionBy("lang", "term")
    counts = term_counts(distinct_texts(docs)).select("lang", "source", "term", "n", F.sum("n").over(word).alias("lang_n"), F.sum("docs").over(word).alias("lang_docs"))
    kept = materialize(counts.filter(F.col("lang_docs") >= audit.min_docs).drop("lang_docs"), "source-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("words"), F.count("*").alias("counts"))
    groups = docs.select("lang", "source").distinct().withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "lang_total", "words", "counts"])
    groups = groups.withColumns({
        "total": F.col("total") + F.col("words") * audit.extra,
        "lang_total": F.col("lang_total") + F.col("words") * audit.extra,
        "parts": (F.col("counts") / audit.task_counts).cast("int") + 1,
        "blocks": F.floor(F.max("number").over(Window.partitionBy("lang")) / audit.task_sources),
    })
    groups = materialize(groups.withColumn("unused", F.when(F.col("words") > 0, _share(F.lit(0), F.col("total"), audit.extra)).otherwise(0)), "sources")

    shares = kept.join(groups, ["lang", "source"]).withColumns({"share": _share(F.col("n"), F.col("total"), audit.extra), "usual": _share(F.col("lang_n"), F.col("lang_total"), audit.extra)})
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(shares, groups, audit).withColumn("rank", F.row_number().over(first))
    terms = shares.filter("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= audit.top_terms)
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).union(terms.select("lang", "source", F.lit("term").alias("part"), *columns))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compares the sources of ``documents``."""
    return source_divergence(read_table(spark, folder, "documents"))
