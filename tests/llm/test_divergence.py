"""Comparison of sources against a count in plain Python, on texts made up here."""

import collections
import itertools
import random
import re

import pytest

from wardline.llm.divergence import Audit, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, number int"


def _expected(rows, audit):
    docs = [((r[2] or ""), (r[3] or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))) for r in rows]
    result = []
    for lang in {d[0] for d in docs}:
        seen = collections.Counter(w for a, _, words in docs if a == lang for w in set(words))
        kept = {w for w, n in seen.items() if n >= audit.min_docs}
        counts = {s: collections.Counter() for a, s, _ in docs if a == lang}
        for a, s, words in docs:
            if a == lang:
                counts[s].update(w for w in words if w in kept)
        everyone = sum(counts.values(), collections.Counter())

        def share(count, kept=kept):
            total = count.total() + audit.extra * len(kept)
            return {w: 1 + 10**9 * (count[w] + audit.extra) // total for w in kept}

        shares, usual = {s: share(c) for s, c in counts.items()}, share(everyone)
        for s, p in shares.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), t) for t, q in shares.items() if t != s]
            terms = [(usual[w] - p[w], w) for w in kept if counts[s][w] and p[w] > usual[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, audit.top_terms)):
                ranked = sorted(found, key=lambda f: (f[0], f[1].encode()))[:most]
                result += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("audit", [Audit(9, 5, 4), Audit(9, 5, 4, task_sources=2, task_counts=100)])
def test_sources_are_compared_like_in_a_plain_count(spark, audit):
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉéßX", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice(["", "\x00 1,2", "_a"]), lang, f"s{rng.randint(0, 6)}") for i, lang in itertools.product(range(60), ["x", "y"])]
    rows += [(i, "the same text", "x", f"s{i % 3}") for i in range(20)] + [(1, "ab " * 3000, None, None), (1, None, "x", "quiet"), (2, "", "y", "quiet"), (3, "é", "lone", None), (None, "zz", "z", "a"), (None, "zz", "z", "b")]
    table = spark.createDataFrame([(*r, "term", 1) for r in rows], SCHEMA).repartition(5)
    expected = _expected(rows, audit)
    assert sorted(map(tuple, source_divergence(table, audit).collect())) == expected
    assert {r[2] for r in expected} == {"pair", "term"}


def test_sources_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
