"""Shared beginnings of conversations as a tree.

Every distinct sequence of first turns is a node, below the node of the
sequence without its last turn; the root has no turns.  Text that several
conversations begin with needs to be computed only once, and each node says how
much that saves.

Conversations become rows of turn numbers and are sorted, so that all members
of a node lie next to each other.  Spark cuts the sorted order into ranges.
Each task sorts its range as a padded table, one turn a column: a node starts
where a column or one before it changes from row to row, and one pass over
these starts adds up all nodes of all depths.  Only nodes that hold the first or last row
of a range can go on in another range; these few are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.materialize import materialize

#: Turns in the range of one task, on average.
RANGE_TURNS = 500_000
#: Cells of the padded table that a task fills at a time.
CELLS = 4_000_000
ID_BYTES = 16

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"
PART = f"{NODE}, part int, edge int, up int, turn binary, chars long, ends array<long>"
EDGE = f"{NODE}, part int, edge int, first boolean"


class PrefixTree(NamedTuple):
    """``nodes``: one row a node, known by its smallest member ``conv_id`` and its ``depth``.
    ``ends``: the members without further turns, as ascending lists ``members`` in the order of ``part``."""

    nodes: DataFrame
    ends: DataFrame


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path``: the turns of each conversation in order, as ids of role and text and the text's length.

    ``turns`` has ``conv_id, turn, role, text``.  A null turn comes first;
    equal turn numbers are ordered by role and text.  A null role or text
    counts as empty.  Rows without a conversation id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")))
    name = F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 2 * ID_BYTES)
    path = F.array_sort(F.collect_list(F.struct("place", name.alias("id"), F.length("text").alias("chars"))))
    return rows.groupBy("conv_id").agg(path.alias("path")).select("conv_id", F.transform("path", lambda t: F.struct(t["id"], t["chars"])).alias("path"))


class _Nodes(NamedTuple):
    """Nodes of one range, by depth; the first is the root."""

    conv: np.ndarray
    depth: np.ndarray
    parent: np.ndarray
    convs: np.ndarray
    chars: np.ndarray
    turn: np.ndarray
    end: np.ndarray
    order: np.ndarray


def _nodes(conv: np.ndarray, length: np.ndarray, turn: np.ndarray, chars: np.ndarray) -> _Nodes:
    """All nodes of some conversations whose turns lie one after another in ``turn`` and ``chars``."""
    first = np.cumsum(length) - length
    order, at = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    found = [(np.array([conv.min()]), np.array([0]), np.array([-1]), np.array([len(conv)]), np.array([0]), np.array([-1]))]
    live, depth, count = np.flatnonzero(length), 0, 1
    while len(live):
        # rows that share all turns so far are sorted by the next few
        rows = order[live]
        width = int(min(length[rows].max() - depth, max(1, CELLS // len(live))))
        place = depth + np.arange(width)
        there = place < length[rows][:, None]
        table = np.where(there, turn[np.minimum(first[rows][:, None] + place, len(turn) - 1)] + 1, 0)
        sort = np.lexsort((*table.T[::-1], at[rows]))
        order[live] = rows = rows[sort]
        table, there = np.column_stack([at[rows], table[sort]]), there[sort]
        change = np.ones(table.shape, bool)
        change[1:] = np.logical_or.accumulate(table[1:] != table[:-1], axis=1)
        column, row = np.nonzero(there.T)
        starts = np.flatnonzero(change[:, 1:].T[there.T])
        number = np.zeros(there.shape, np.int64)
        number[row, column] = count + np.cumsum(change[:, 1:].T[there.T]) - 1
        head, level = row[starts], column[starts]
        above = np.where(level > 0, number[head, level - 1], at[rows[head]])
        last = first[rows[head]] + depth + level
        found.append((np.minimum.reduceat(conv[rows[row]], starts), depth + level + 1, above, np.diff(np.append(starts, len(row))), chars[last], turn[last]))
        at[rows] = number[np.arange(len(rows)), there.sum(axis=1) - 1]
        depth, count = depth + width, count + len(starts)
        live = live[length[rows] > depth]
    return _Nodes(*(np.concatenate(c) for c in zip(*found, strict=True)), at, order)


def _range_nodes(table: pa.Table, part: int) -> pa.RecordBatch:
    """Nodes of one range; those at its edges lack what other ranges add."""
    conv = table["conv_id"].to_numpy()
    keys, chars = table["key"].combine_chunks(), table["chars"].combine_chunks().flatten().to_numpy().astype(np.int64)
    ids = np.frombuffer(b"".join(keys.to_pylist()), f"S{ID_BYTES}")
    length = np.diff(np.frombuffer(keys.buffers()[1], np.int32, len(keys) + 1, 4 * keys.offset)) // ID_BYTES
    names, turn = np.unique(ids, return_inverse=True)
    n = _nodes(conv, length.astype(np.int64), turn, chars)

    edges = set()
    for row in n.order[[0, -1]]:
        node = n.end[row]
        while node >= 0:
            edges.add(int(node))
            node = n.parent[node]
    edges = np.array(sorted(edges))
    edge = np.full(len(n.conv), -1)
    edge[edges] = np.arange(len(edges))
    inner = edge < 0

    children = np.bincount(n.parent[1:][inner[1:]], minlength=len(n.conv))
    leaves, saved = inner & (children == 0), np.where(inner, (n.convs - 1) * n.chars, 0)
    leaves = leaves.astype(np.int64)
    bounds = np.searchsorted(n.depth, np.arange(1, n.depth[-1] + 2))
    for low, high in zip(bounds[-2::-1], bounds[:0:-1], strict=True):
        below = low + np.flatnonzero(inner[low:high])
        np.add.at(leaves, n.parent[below], leaves[below])
        np.add.at(saved, n.parent[below], saved[below])

    up = np.where(n.parent >= 0, edge[n.parent], -1)
    ended = np.lexsort((conv, n.end))
    ends = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(n.end, minlength=len(n.conv)))), pa.int32()), pa.array(conv[ended]))
    turns = [None] * len(n.conv)
    for i in edges[1:]:
        turns[i] = names[n.turn[i]].ljust(ID_BYTES, b"\0")
    columns = {
        "conv_id": n.conv, "depth": n.depth.astype(np.int32), "parent_conv_id": pa.array(n.conv[n.parent], mask=(up >= 0) | (n.parent < 0)),
        "n_convs": n.convs, "n_children": children, "n_leaves": leaves, "saved_chars": saved, "part": np.full(len(n.conv), part, np.int32),
        "edge": pa.array(edge, pa.int32(), mask=inner), "up": up.astype(np.int32), "turn": pa.array(turns, pa.binary()), "chars": n.chars, "ends": ends,
    }
    return pa.RecordBatch.from_pydict(columns)


def _joined_edges(rows: Iterator[dict]) -> list[dict]:
    """Puts the edge nodes of all ranges together; ``rows`` come in the order of ranges and, in each, parents first."""
    nodes, known, named, places = [], {}, {}, []
    for r in rows:
        parent = named.get((r["part"], r["up"]), -1)
        at = known.setdefault((parent, r["turn"]), len(nodes))
        places.append((r["part"], r["edge"], at, at == len(nodes)))
        named[r["part"], r["edge"]] = at
        if at == len(nodes):
            nodes.append(r | {"parent": parent})
        else:
            nodes[at]["conv_id"] = min(nodes[at]["conv_id"], r["conv_id"])
            for c in ("n_convs", "n_children", "n_leaves", "saved_chars"):
                nodes[at][c] += r[c]
    for node in nodes[1:]:
        nodes[node["parent"]]["n_children"] += 1
    for node in reversed(nodes):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_chars"] += (node["n_convs"] - 1) * node["chars"]
        if node["parent"] >= 0:
            above = nodes[node["parent"]]
            above["n_leaves"] += node["n_leaves"]
            above["saved_chars"] += node["saved_chars"]
            node["parent_conv_id"] = above["conv_id"]
    return [nodes[at] | {"part": part, "edge": edge, "first": first} for part, edge, at, first in places]


def prefix_tree(paths: DataFrame, range_turns: int = RANGE_TURNS) -> PrefixTree:
    """The tree of all conversations of ``paths``, which has a row ``conv_id, path`` for each, like :func:`turn_paths`.

    ``n_convs`` counts the members of a node, ``n_children`` the nodes right
    below it, ``n_leaves`` the nodes without any below them in its subtree, and
    ``saved_chars`` adds up, over the subtree, the last text of a node for each
    member but one.  Conversations without turns end at the root.  An empty
    table has no nodes.

    A range holds whole conversations, so the turns of one conversation must
    fit into a task, at about a hundred bytes each.  The edges of all ranges
    meet in one task: two paths for each range, however many conversations
    there are.
    """
    key = F.unhex(F.array_join(F.transform("path", lambda t: t["id"]), ""))
    rows = materialize(paths.select("conv_id", key.alias("key"), F.transform("path", lambda t: t["chars"]).alias("chars")), "paths")
    turns = rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = max(rows.sparkSession.sparkContext.defaultParallelism, turns // range_turns + 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            yield _range_nodes(pa.Table.from_batches(found), TaskContext.get().partitionId())

    parts = materialize(rows.repartitionByRange(ranges, "key", "conv_id").mapInArrow(build, PART), "prefixes")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _joined_edges(r for b in batches for r in b.to_pylist())
        schema = pa.schema([(f.name, pa.bool_() if f.name == "first" else pa.int32() if f.name in ("depth", "part", "edge") else pa.int64()) for f in edge_fields])
        yield pa.RecordBatch.from_pylist(found, schema)

    edge_rows = parts.filter("edge is not null").drop("ends")
    edge_fields = parts.select(*NODE_COLUMNS, "part", "edge", F.lit(True).alias("first")).schema.fields
    edges = materialize(edge_rows.coalesce(1).sortWithinPartitions("part", "edge").mapInArrow(join, EDGE), "edges")

    above = edges.select("part", F.col("edge").alias("up"), F.col("conv_id").alias("above"))
    inner = parts.filter("edge is null").join(above, ["part", "up"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    nodes = inner.select(*NODE_COLUMNS).union(edges.filter("first").select(*NODE_COLUMNS))
    shared = parts.filter("edge is not null").select("part", "edge", "ends").join(edges.select("part", "edge", "conv_id", "depth"), ["part", "edge"])
    ends = parts.filter("edge is null").unionByName(shared, allowMissingColumns=True).filter(F.size("ends") > 0)
    return PrefixTree(nodes, ends.select("conv_id", "depth", "part", F.col("ends").alias("members")))


def nodes_with_digests(tree: PrefixTree) -> DataFrame:
    """The nodes with ``ends_sha256``, the hex SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    The lists of a node are hashed one after another, so even a conversation
    that very many others equal takes no more memory than one list.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv, depth, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == (conv, depth):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv, depth), sha256()
                state.update(",".join(map(str, members)).encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    lists = tree.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").select("conv_id", "depth", "members")
    found = lists.mapInArrow(digest, "conv_id long, depth int, ends_sha256 string")
    return tree.nodes.join(found, ["conv_id", "depth"], "left").fillna(sha256().hexdigest(), ["ends_sha256"])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int32()), pa.array(digest, pa.string())], ["conv_id", "depth", "ends_sha256"])
