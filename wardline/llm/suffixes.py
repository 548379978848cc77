"""Repeated byte strings by a distributed merge sort of suffixes.

Every string of 100 bytes has an anchor: of the places where at least 50 of
its bytes follow, the one whose next eight bytes hash lowest.  Equal strings
have equal anchors, so suffixes are sorted from anchors only, and only from
those whose 50 bytes occur more than once.

Each chunk sorts its suffixes and sends them as front-coded runs; a loser tree
merges the runs and yields the common prefixes of neighbours on the way.  They
tell which suffixes agree on how many bytes.  Together with fingerprints of
the bytes before the anchors, this settles for every string around an anchor
whether it also starts earlier.

Suffixes that begin alike have to be merged in one place.  Where there are too
many of them, as after a line that most documents have, the chunks exchange
fingerprints of the single strings around these anchors instead, each distinct
one once with its earliest place.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from wardline.llm.chunks import KEYS, chunk_count, found_in, in_chunks, meet, ranges, received, text_slices, to_buckets
from wardline.llm.common import read_table
from wardline.llm.grams import mixed
from wardline.llm.merging import decoded, front_coded, merge

STRING_BYTES = 100
#: Places that a string's anchor is chosen from; the bytes after an anchor that lie in the string are at least the rest.
PLACES = 51
SLICE_BYTES = 2 << 20
#: Anchors with the same bytes behind them whose suffixes are merged; of more, the strings are compared one by one.
MOST_SUFFIXES = 1000
#: A row has a run of suffixes, or strings with the owners and places where they start first, or the keys of frequent anchors.
RUNS = "chunk int, bucket int, shared binary, lengths binary, rests binary, before binary, owner binary, row binary, place binary, least binary, most binary, strings binary, frequent binary"
#: What comes back: spans of rows, or strings that start earlier in another chunk, or the keys as they were sent.
SPANS = "chunk int, row binary, start binary, stop binary, strings binary, frequent binary"


@dataclass
class Anchors:
    """Anchors of the strings of some texts, in order: place in the joined texts, text number, and the least and most bytes before the anchor in its strings."""

    joined: bytes
    ends: np.ndarray
    place: np.ndarray
    text: np.ndarray
    least: np.ndarray
    most: np.ndarray


def find_anchors(texts: list[bytes], size: int = STRING_BYTES, places: int = PLACES) -> Anchors:
    """Anchors of all strings of ``size`` bytes that lie in one text."""
    joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    none = np.zeros(0, np.int64)
    if len(joined) < size:
        return Anchors(joined, ends, none, none, none, none)
    n = len(joined) - size + 1
    padded = joined + bytes(2 * places)
    eight = np.ndarray((n + places - 1,), "<u8", padded, strides=(1,)).astype(np.uint64)
    value = mixed(eight) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(eight), dtype=np.uint64)
    # least value of every run of places: from block minima taken forwards and backwards
    blocks = np.full(-(-len(value) // places) * places, np.uint64(2**64 - 1))
    blocks[: len(value)] = value
    blocks = blocks.reshape(-1, places)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(back[:n], ahead[places - 1 : places - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    string = np.arange(n)
    text = np.searchsorted(ends, string, side="right")
    whole = string + size <= ends[text]
    string, anchor, text = string[whole], anchor[whole], text[whole]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(anchor)])
    last = np.append(first[1:], len(anchor)) - 1 if len(first) else first
    return Anchors(joined, ends, anchor[first], text[first], anchor[first] - string[last], anchor[first] - string[first])


def _anchor_keys(a: Anchors, size: int, places: int) -> np.ndarray:
    """Fingerprint of the bytes that follow an anchor in every one of its strings."""
    length, joined = size - places + 1, a.joined
    return np.fromiter((xxh3_64_intdigest(joined[p : p + length]) for p in a.place.tolist()), np.uint64, len(a.place))


def _surroundings(a: Anchors, size: int, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint of all bytes that any string of an anchor may have, and where they begin and end."""
    begin = np.maximum(a.place - places + 1, (a.ends - np.diff(a.ends, prepend=0))[a.text])
    stop, joined = np.minimum(a.place + size, a.ends[a.text]), a.joined
    keys = np.fromiter((xxh3_64_intdigest(joined[i:j]) for i, j in zip(begin.tolist(), stop.tolist(), strict=True)), np.uint64, len(begin))
    return mixed(keys + (a.place - begin).astype(np.uint64) * np.uint64(1 << 32 | 1)), begin, stop


def _row_keys(ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Fingerprint of a row's id and text."""
    return mixed(np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts)) + mixed(ids.view(np.uint64)))


def _first_of_each(keys: np.ndarray, owners: np.ndarray, places: np.ndarray) -> np.ndarray:
    """True where no equal key has a smaller owner and place."""
    order = np.lexsort((places, owners, keys))
    k, o, p = keys[order], owners[order], places[order]
    start = np.append(True, k[1:] != k[:-1])[: len(k)]
    at = np.maximum.accumulate(np.where(start, np.arange(len(k)), 0)) if len(k) else order
    first = np.empty(len(k), bool)
    first[order] = (o == o[at]) & (p == p[at])
    return first


def _strings(a: Anchors, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all strings of the chosen anchors, where they start in the joined texts, and the number of each one's anchor."""
    at = np.flatnonzero(chosen)
    n = a.most[at] - a.least[at] + 1
    anchor = np.repeat(at, n)
    start = (a.place - a.most)[anchor] + np.arange(len(anchor)) - np.repeat(np.cumsum(n) - n, n)
    joined = a.joined
    return np.fromiter((xxh3_64_intdigest(joined[i : i + size]) for i in start.tolist()), np.uint64, len(start)), start, anchor


def _earliest(keys: np.ndarray, owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys with their smallest owner and its smallest place."""
    order = np.lexsort((places, owners, keys))
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return keys[first], owners[order][first], places[order][first]


def _known_elsewhere(sent: list[dict]) -> list[tuple]:
    """Rows of ``SPANS`` with the strings of each chunk that start earlier in another one."""
    found = [tuple(np.frombuffer(r[c], t) for c, t in (("strings", np.uint64), ("owner", np.int64), ("place", np.int64))) for r in sent]
    keys, owner, place = (np.concatenate([f[i] for f in found]) for i in range(3))
    later = ~_first_of_each(keys, owner, place)
    cuts = np.cumsum([0] + [len(f[0]) for f in found]).tolist()
    return [(r["chunk"], None, None, None, keys[i:j][later[i:j]].tobytes(), None) for r, i, j in zip(sent, cuts, cuts[1:], strict=False) if later[i:j].any()]


def _chunk_anchors(table: pa.Table, size: int, places: int):
    for owner, ids, texts in text_slices(table, SLICE_BYTES):
        a = find_anchors(texts, size, places)
        begins = a.ends - np.diff(a.ends, prepend=0)
        yield a, owner[a.text], a.place - begins[a.text], _row_keys(owner, texts), (ids, texts, begins)


def resolve(shared: np.ndarray, before: np.ndarray, owner: np.ndarray, place: np.ndarray, least: np.ndarray, most: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in merged order, the bytes around each anchor that lie in a string which also starts earlier.

    ``before`` has the bytes before the anchors, the nearest first.  Returns
    start and stop in the text; they are equal where there are none.
    """
    start, stop = place.copy(), place.copy()
    order = np.lexsort((place, owner))
    changed = np.append(False, (owner[order][1:] != owner[order][:-1]) | (place[order][1:] != place[order][:-1]))
    age = np.empty(len(order), np.int64)
    age[order] = np.cumsum(changed)
    fingerprint = np.zeros(len(place), np.uint64)
    for ahead in range(before.shape[1] + 1):
        if ahead:
            fingerprint = mixed(fingerprint + before[:, ahead - 1])
        chosen = np.flatnonzero((least <= ahead) & (ahead <= most))
        alike = np.cumsum(shared < size - ahead).astype(np.uint64)
        key = mixed(mixed(alike[chosen], 5) + fingerprint[chosen])
        later = chosen[~_first_of_each(key, age[chosen], age[chosen])]
        start[later] = np.minimum(start[later], place[later] - ahead)
        stop[later] = np.maximum(stop[later], place[later] - ahead + size)
    return start, stop


def repeated_strings(docs: DataFrame, size: int = STRING_BYTES, places: int = PLACES, keep_text: bool = False, text: str = "text", id_col: str = "doc_id", most_suffixes: int = MOST_SUFFIXES) -> DataFrame:
    """Removes every byte covered by a string of ``size`` bytes that also starts earlier: in a document with a smaller id, or further ahead in the same one.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for
    every row; ``kept`` has the remaining bytes if ``keep_text`` is set, else
    null.  A null text is empty.  A row without an id comes after all others;
    rows with equal ids count as one document at the same places.
    """
    count = chunk_count(docs, text)
    buckets = ranges(count)
    texts = in_chunks(docs, count, text, id_col)

    def anchors(table: pa.Table) -> pa.Table:
        keys = [_anchor_keys(a, size, places) for a, *_ in _chunk_anchors(table, size, places)]
        found, n = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.uint64), return_counts=True)
        return to_buckets(table["chunk"][0].as_py(), found, n.astype(np.int64), buckets)

    def runs(table: pa.Table, back: pa.Table) -> pa.Table:
        known, total = received(back)
        parts = []
        for a, owner, place, rows, _ in _chunk_anchors(table, size, places):
            key = _anchor_keys(a, size, places)
            around, begin, stop = _surroundings(a, size, places)
            parts.append((key, around, owner, place, rows[a.text], a.least, a.most, a, begin, stop))
        if not parts:
            return _table([], RUNS)
        key, around, owner, place, row, least, most = (np.concatenate([p[i] for p in parts]) for i in range(7))
        values, n = np.unique(key, return_counts=True)
        at = found_in(values, known)
        n[at >= 0] = total[at[at >= 0]]
        n = n[np.searchsorted(values, key)]
        first = _first_of_each(around, owner, place)
        chosen, singly = (n > 1) & (n <= most_suffixes) & first, (n > most_suffixes) & first
        suffixes, before, strings, offset = [], [], [], 0
        for _, _, own, where, *_, a, begin, stop in parts:
            if (alone := singly[offset : offset + len(begin)]).any():
                name, start, anchor = _strings(a, alone, size)
                strings.append(_earliest(name, own[anchor], where[anchor] - a.place[anchor] + start))
            for i in np.flatnonzero(chosen[offset : offset + len(begin)]).tolist():
                p = int(a.place[i])
                suffixes.append(a.joined[p : stop[i]])
                before.append(a.joined[begin[i] : p][::-1].ljust(places - 1, b"\0"))
            offset += len(begin)
        at = np.flatnonzero(chosen)
        bucket = (key[at] >> np.uint64(33)).astype(np.int64) % count
        order = sorted(range(len(at)), key=lambda i: (bucket[i], suffixes[i]))
        cuts = np.searchsorted(bucket[order], np.arange(count + 1)).tolist()
        rows, chunk = [], table["chunk"][0].as_py()
        for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if j > i:
                part = order[i:j]
                own = at[part]
                columns = (owner[own], row[own], place[own], least[own].astype(np.uint8), most[own].astype(np.uint8))
                rows.append((chunk, b, *front_coded([suffixes[x] for x in part]), b"".join([before[x] for x in part]), *(c.tobytes() for c in columns), None, None))
        if strings:
            name, own, where = _earliest(*(np.concatenate([s[i] for s in strings]) for i in range(3)))
            bucket = (name >> np.uint64(33)).astype(np.int64) % count
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(count + 1)).tolist()
            for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if j > i:
                    part = order[i:j]
                    rows.append((chunk, b, *[None] * 4, own[part].tobytes(), None, where[part].tobytes(), None, None, name[part].tobytes(), None))
            rows.append((chunk, chunk, *[None] * 10, np.unique(key[singly]).tobytes()))
        return _table(rows, RUNS)

    def merged(table: pa.Table) -> pa.Table:
        sent = table.to_pylist()
        rows = [(r["chunk"], None, None, None, None, r["frequent"]) for r in sent if r["frequent"]]
        if strings := [r for r in sent if r["strings"]]:
            rows += _known_elsewhere(strings)
        sent = [r for r in sent if r["shared"] is not None]
        return _table(rows + (_repeats(sent) if sent else []), SPANS)

    def _repeats(sent: list[dict]) -> list[tuple]:
        run, at, shared = merge([(r["shared"], decoded(r["shared"], r["lengths"], r["rests"])) for r in sent])
        place_of = np.cumsum([0] + [len(r["lengths"]) for r in sent])[run] + at
        owner, row, place, least, most = (np.concatenate([np.frombuffer(r[c], t) for r in sent])[place_of] for c, t in (("owner", np.int64), ("row", np.uint64), ("place", np.int64), ("least", np.uint8), ("most", np.uint8)))
        before = np.frombuffer(b"".join([r["before"] for r in sent]), np.uint8).reshape(-1, places - 1)[place_of]
        start, stop = resolve(shared, before, owner, place, least, most, size)
        rows = []
        for i, r in enumerate(sent):
            own = np.flatnonzero((run == i) & (stop > start))
            if len(own):
                rows.append((r["chunk"], row[own].tobytes(), start[own].tobytes(), stop[own].tobytes(), None, None))
        return rows

    def _repeated_singly(parts: list[tuple], first: np.ndarray, frequent: np.ndarray, elsewhere: np.ndarray) -> list[np.ndarray]:
        """For each part where strings of frequent anchors start that also start earlier."""
        found, offset = [], 0
        for _, owner, place, _, a, _ in parts:
            chosen = first[offset : offset + len(place)] & (found_in(_anchor_keys(a, size, places), frequent) >= 0)
            offset += len(place)
            name, start, anchor = _strings(a, chosen, size)
            found.append((name, owner[anchor], place[anchor] - a.place[anchor] + start, start))
        name, owner, place = (np.concatenate([f[i] for f in found]) for i in range(3))
        later = ~_first_of_each(name, owner, place) | (found_in(name, elsewhere) >= 0)
        cuts = np.cumsum([0] + [len(f[0]) for f in found]).tolist()
        return [f[3][later[i:j]] for f, i, j in zip(found, cuts, cuts[1:], strict=False)]

    def keep(table: pa.Table, back: pa.Table) -> pa.Table:
        columns = (("row", np.uint64), ("start", np.int64), ("stop", np.int64), ("strings", np.uint64), ("frequent", np.uint64))
        row, start, stop, elsewhere, frequent = (np.concatenate([np.zeros(0, t), *(np.frombuffer(v.as_py(), t) for v in back[c] if v.is_valid)]) for c, t in columns)
        order = np.argsort(row, kind="stable")
        row, start, stop = row[order], start[order], stop[order]
        parts = [(*_surroundings(a, size, places)[:1], owner, place, rows, a, more) for a, owner, place, rows, more in _chunk_anchors(table, size, places)]
        first = _first_of_each(*(np.concatenate([p[i] for p in parts]) for i in range(3)))
        singly = _repeated_singly(parts, first, np.sort(frequent), np.sort(elsewhere)) if len(frequent) else [np.zeros(0, np.int64)] * len(parts)
        results, offset = [], 0
        for (_, _, place, rows, a, (ids, texts, begins)), strings in zip(parts, singly, strict=True):
            change = np.zeros(len(a.joined) + 1, np.int32)
            np.add.at(change, strings, 1)
            np.add.at(change, strings + size, -1)
            again = ~first[offset : offset + len(place)]
            offset += len(place)
            np.add.at(change, (a.place - a.most)[again], 1)
            np.add.at(change, (a.place - a.least)[again] + size, -1)
            low, high = np.searchsorted(row, rows), np.searchsorted(row, rows, side="right")
            for i in np.flatnonzero(high > low).tolist():
                np.add.at(change, begins[i] + start[low[i] : high[i]], 1)
                np.add.at(change, begins[i] + stop[low[i] : high[i]], -1)
            gone = np.cumsum(change)[:-1] > 0
            for doc_id, body, begin in zip(ids, texts, begins.tolist(), strict=True):
                mask = gone[begin : begin + len(body)]
                removed = int(np.count_nonzero(mask))
                spans = int(mask[0]) + int(np.count_nonzero(mask[1:] & ~mask[:-1])) if removed else 0
                kept = np.frombuffer(body, np.uint8)[~mask].tobytes() if removed else body
                results.append((doc_id, len(body), removed, spans, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*results, strict=True), kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    by_chunk = texts.groupBy("chunk")
    shared = meet(by_chunk.applyInArrow(anchors, KEYS), count, total=True)
    spans = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(runs, RUNS).groupBy("bucket").applyInArrow(merged, SPANS)
    return by_chunk.cogroup(spans.groupBy("chunk")).applyInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table([pa.array(c, pa.int32() if k == "int" else pa.binary()) for c, k in zip(columns, kinds, strict=True)], list(names))


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``documents`` without 100-byte strings that occur earlier."""
    return repeated_strings(read_table(spark, folder, "documents")).drop("kept")
