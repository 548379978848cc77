"""The tree of shared beginnings against sets of prefixes, on conversations made up here."""

import collections
import hashlib
import random

import pytest

from wardline.llm import prefix_tree
from wardline.llm.prefix_tree import turn_paths

SCHEMA = "conv_id long, turn int, role string, text string, depth int, part int"


def _rows():
    """Invented turns: shared beginnings, equal conversations, odd ones and a long one."""
    rng = random.Random(6)
    rows = []
    for c in range(150):
        rows += [(c * 7 % 151, t, rng.choice(["user", "bot"]), rng.choice(["a", "é b", ""])) for t in range(rng.randint(1, 6))]
    rows += [(1000 + c, t, "user", "the same") for c in range(80) for t in range(3)]
    rows += [(2000 + c, t, "user", "the same" if t < 300 else f"{c}") for c in range(3) for t in range(303 + c)]
    rows += [(3000, None, None, None), (3000, None, "user", "first"), (3000, 1, "user", None), (3000, 1, "user", None), (None, 1, "user", "nobody")]
    return rows


def _expected(rows):
    talks = collections.defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((-1 if turn is None else turn, role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in talks.items()}
    members = collections.defaultdict(list)
    for c, path in talks.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    nodes = {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}
    ends = collections.defaultdict(list)
    for c, path in sorted(talks.items()):
        ends[min(members[path]), len(path)].append(c)
    return nodes, ends


@pytest.mark.parametrize("range_turns", [prefix_tree.RANGE_TURNS, 40])
def test_nodes_equal_sets_of_prefixes(spark, range_turns):
    rows = _rows()
    turns = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA).repartition(3)
    tree = prefix_tree.prefix_tree(turn_paths(turns), range_turns)
    nodes, ends = _expected(rows)
    found = tree.nodes.collect()
    assert len(found) == len(nodes)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == nodes
    lists = collections.defaultdict(list)
    for r in tree.ends.orderBy("part").collect():
        lists[r.conv_id, r.depth] += r.members
    assert lists == ends
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_tree.nodes_with_digests(tree).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest() for n in nodes}


def test_deep_tables_are_cut_into_columns(spark, monkeypatch):
    import numpy as np

    rng = np.random.default_rng(3)
    length = rng.integers(0, 9, 200)
    turn = rng.integers(0, 2, length.sum())
    whole = prefix_tree._nodes(np.arange(200), length, turn, turn)
    monkeypatch.setattr(prefix_tree, "CELLS", 300)
    cut = prefix_tree._nodes(np.arange(200), length, turn, turn)
    assert sorted(zip(whole.conv, whole.depth, whole.convs, strict=True)) == sorted(zip(cut.conv, cut.depth, cut.convs, strict=True))
    assert (whole.conv[whole.end] == cut.conv[cut.end]).all()


def test_no_conversations_have_no_nodes(spark):
    tree = prefix_tree.prefix_tree(turn_paths(spark.createDataFrame([], SCHEMA)))
    assert tree.nodes.count() == 0 and tree.ends.count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(5, []), (4, [])], "conv_id long, path array<struct<id: string, chars: int>>")
    tree = prefix_tree.prefix_tree(paths)
    assert [tuple(r) for r in tree.nodes.collect()] == [(4, 0, None, 2, 0, 1, 0)]
    assert sorted(c for r in tree.ends.collect() for c in r.members) == [4, 5]
