"""Repeated passages by recompression.

Each round names runs of equal tokens and pairs of neighbours by their
content, so equal stretches of text get equal symbols inside, wherever they
stand.  Whether two neighbours form a pair depends on their own names only;
each symbol therefore has a known range, the few words that settle it.  A
window of words stands for the highest symbol that is settled inside it.

The chunks exchange these symbols.  Only where a window's symbol occurs in
another document does the window itself go round, to verify the repeat and to
learn the first document that has it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.chunks import KEYS, chunk_count, found_in, in_chunks, least_owners, meet, ranges, received, text_slices, to_buckets
from wardline.llm.common import read_table
from wardline.llm.grams import joined, mixed, word_hashes

WINDOW_WORDS = 13
LEVELS = 2
KEPT = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]


@dataclass
class Symbols:
    """Symbols of one level: names, first words, and how many words before and after these settle them."""

    name: np.ndarray
    start: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _neighbour(values: np.ndarray, step: int) -> np.ndarray:
    return np.roll(values, -step)


def name_runs(words: np.ndarray, text: np.ndarray) -> Symbols:
    """Names runs of equal words; ``text`` numbers the text of each word.  A run is settled by itself and a word on either side."""
    first = np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))[: len(words)]
    start = np.flatnonzero(first)
    length = np.diff(np.append(start, len(words)))
    name = np.where(length > 1, mixed(words[start] + length.astype(np.uint64), 3), words[start])
    return Symbols(name, start, np.ones_like(start), length + 1)


def name_pairs(old: Symbols, text: np.ndarray, level: int) -> tuple[Symbols, np.ndarray]:
    """Names each pair of a left and a right symbol, by a bit of their names; returns all symbols and which are new pairs."""
    right = (mixed(old.name, level + 4) >> np.uint64(40) & np.uint64(1)).astype(bool)
    same = text[old.start] == text[_neighbour(old.start, 1)]
    if len(same):
        same[-1] = False
    pair = ~right & _neighbour(right, 1) & same
    second = np.append(False, pair[:-1])[: len(pair)]
    reach = _neighbour(old.start + old.after, 1) - old.start
    name = np.where(pair, mixed(mixed(old.name, level) + _neighbour(old.name, 1), level + 8), old.name)
    # a symbol left alone is settled by the neighbour that it might have joined
    joint = np.maximum(old.before, old.start - _neighbour(old.start - old.before, 1))
    before = np.where(pair, joint, np.where(right, old.start - _neighbour(old.start - old.before, -1), old.before))
    after = np.where(pair | ~right, np.where(same, reach, 1 << 20), old.after)
    before = np.where(right & ~_neighbour(same, -1), 1 << 20, before)
    keep = ~second
    return Symbols(name[keep], old.start[keep], np.maximum(before, old.before)[keep], np.maximum(after, old.after)[keep]), pair[keep]


def window_symbols(words: np.ndarray, text: np.ndarray, size: int = WINDOW_WORDS) -> np.ndarray:
    """For the window at each word the symbol that it stands for: the highest settled in it, of these the least.

    Symbols are returned scrambled, as the least ones would crowd the low key ranges.
    Windows that run over the end of a text get a value too, which means nothing.
    """
    n, found = len(words), []
    symbols = name_runs(words, text)
    for level in range(LEVELS):
        symbols, new = name_pairs(symbols, text, level)
        found.append(Symbols(symbols.name[new], symbols.start[new], symbols.before[new], symbols.after[new]))
    none = np.uint64(2**64 - 1)
    best = np.full(n, none)
    for rank, s in enumerate(reversed(found)):
        value, before, after = np.full(n + size, none), np.full(n + size, size), np.full(n + size, size + 1)
        value[s.start] = mixed(s.name, rank) >> np.uint64(2) | np.uint64(rank << 62)
        before[s.start], after[s.start] = s.before, s.after
        left = np.flatnonzero(best == none)
        least = best[left]
        for d in range(size):
            at = left + d
            inside = (before[at] <= d) & (after[at] <= size - d)
            least = np.where(inside, np.minimum(least, value[at]), least)
        best[left] = least
    left = np.flatnonzero(best == none)
    if len(left):
        value = np.append(mixed(words, 9) >> np.uint64(2) | np.uint64(LEVELS << 62), np.full(size, none))
        best[left] = np.min([value[left + d] for d in range(size)], axis=0)
    return mixed(best, 10)


def _windows(texts: list[bytes], size: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, fingerprints and text numbers of all words, and the starts of whole windows."""
    split = [t.split() for t in texts]
    lengths = np.array([len(w) for w in split])
    text = np.repeat(np.arange(len(split)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
    return split, word_hashes([w for words in split for w in words]), text, np.flatnonzero(left >= size)


def repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, keep_text: bool = False, text: str = "text", id_col: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """Removes words in windows of ``size`` words that also start in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every
    row, and the columns ``carry``, if any, in the struct ``row``.  If
    ``keep_text`` is set, ``kept_text`` holds the kept words joined by spaces,
    or the text as it was where nothing is removed; else it is null.  A row
    without an id counts as the last of all, rows of equal id do not count as
    earlier than one another, and a null text has no words.
    """
    count = chunk_count(docs, text)
    buckets = ranges(count)
    texts = in_chunks(docs, count, text, id_col, carry)
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    if carry:
        result += f", row {texts.schema['row'].dataType.simpleString()}"

    def symbols(table: pa.Table) -> pa.Table:
        keys, owners = [], []
        for owner, _, bodies in text_slices(table):
            _, words, number, starts = _windows(bodies, size)
            if len(starts):
                k, o = least_owners(window_symbols(words, number, size)[starts], owner[number[starts]])
                keys.append(k)
                owners.append(o)
        return _sent(table, keys, owners, buckets)

    def windows(table: pa.Table, back: pa.Table) -> pa.Table:
        shared, _ = received(back)
        parts, keys, owners = [], [], []
        for owner, _, bodies in text_slices(table):
            _, words, number, starts = _windows(bodies, size)
            if len(starts):
                symbol = window_symbols(words, number, size)[starts]
                # most windows end here; those whose symbol is known from here alone wait for the whole chunk
                own, windows = owner[number[starts]], joined(words, size)[starts]
                parts.append((symbol, own, windows, found_in(symbol, shared) >= 0))
        local = _several(parts)
        for symbol, own, names, open_ in parts:
            open_ = open_ | (found_in(symbol, local) >= 0)
            k, o = least_owners(names[open_], own[open_])
            keys.append(k)
            owners.append(o)
        return _sent(table, keys, owners, buckets)

    def keep(table: pa.Table, back: pa.Table) -> pa.Table:
        known, first = received(back)
        parts, rows = [], []
        for owner, ids, bodies in text_slices(table):
            _, words, number, starts = _windows(bodies, size)
            # words are split again below: those of a whole chunk would take many times the memory of its text
            parts.append((ids, bodies, number, starts, joined(words, size)[starts] if len(starts) else words[:0], owner[number[starts]]))
        here, least = least_owners(np.concatenate([p[4] for p in parts]), np.concatenate([p[5] for p in parts]))
        for ids, bodies, number, starts, names, own in parts:
            earlier = least[found_in(names, here)] < own if len(names) else np.zeros(0, bool)
            at = found_in(names, known)
            earlier[at >= 0] |= first[at[at >= 0]] < own[at >= 0]
            change = np.zeros(len(number) + size + 1, np.int64)
            change[starts[earlier]] += 1
            change[starts[earlier] + size] -= 1
            gone, begin = np.cumsum(change)[: len(number)] > 0, 0
            for doc_id, body in zip(ids, bodies, strict=True):
                words = body.split()
                mask = gone[begin : begin + len(words)]
                begin += len(words)
                kept = b" ".join([w for w, g in zip(words, mask.tolist(), strict=True) if not g] if mask.any() else words)
                rows.append((doc_id, len(words), int(mask.sum()), hashlib.sha256(kept).hexdigest(), (kept if mask.any() else body).decode() if keep_text else None))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        found = pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], KEPT)
        return found.append_column("row", table["row"]) if carry else found

    by_chunk = texts.groupBy("chunk")
    shared = meet(by_chunk.applyInArrow(symbols, KEYS), count)
    first = meet(by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(windows, KEYS), count)
    return by_chunk.cogroup(first.groupBy("chunk")).applyInArrow(keep, result)


def _sent(table: pa.Table, keys: list[np.ndarray], owners: list[np.ndarray], buckets: int) -> pa.Table:
    chunk = table["chunk"][0].as_py() if table.num_rows else 0
    if not keys:
        return to_buckets(chunk, np.zeros(0, np.uint64), np.zeros(0, np.int64), buckets)
    return to_buckets(chunk, *least_owners(np.concatenate(keys), np.concatenate(owners)), buckets)


def _several(parts: list[tuple]) -> np.ndarray:
    """Symbols that documents with different ids of one chunk have, sorted."""
    if not parts:
        return np.zeros(0, np.uint64)
    keys, owners = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    return np.unique(keys[1:][(keys[1:] == keys[:-1]) & (owners[1:] != owners[:-1])])


def cut_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows with their repeated passages removed from ``text``, and ``n_chars``, if there, brought up to date."""
    others = [c for c in docs.columns if c != "text"]
    kept = repeated_passages(docs, size, keep_text=True, carry=others).select("row.*", F.col("kept_text").alias("text"))
    if "n_chars" in others:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``documents`` without 13-word passages that an earlier one has."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")
