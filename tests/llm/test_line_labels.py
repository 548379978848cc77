"""Line labels and counts against plain Python and all label sequences, on texts made up here."""

import collections
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardline.llm import line_labels
from wardline.llm.common import in_bucket

ODD = [None, "", " \n\n\t", "a", "a b", "x y z x y z", "é\x1cü b\xa0c\n#<|", "same\nsame\n \nsame", "one two three\n\none two three\n", "A\x0bB\x0cC\r\nD"]


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    again = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)]


def test_counts_equal_a_plain_count():
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(["ab", "é", " ", "  ", "\n", "#", "ab ab", "\t", "日本"], k=rng.randint(1, 60))) for _ in range(300)] + ["w v " * 5000]
    counts, lines = line_labels.measure(pa.array(texts))
    assert np.stack([counts[c] for c in line_labels.COUNTS], axis=1).tolist() == [_plain(t) for t in texts]
    for owner, place, words in zip(lines.owner, lines.place, lines.words, strict=True):
        assert len(re.findall(r"[^\x20\x09-\x0D]+", texts[owner].split("\n")[place])) == words > 0
    assert all(len(c) == 0 for c in line_labels.measure(pa.array([], pa.string()))[0].values())


def test_decoding_and_probabilities_equal_all_label_sequences():
    rng = np.random.default_rng(1)
    model = line_labels.LineModel(np.zeros((64, 2)), rng.normal(size=2), rng.normal(size=(2, 2)))
    owner = np.repeat([0, 2, 3, 7], [1, 4, 3, 4])
    scores = rng.normal(size=(len(owner), 2))
    found = line_labels.likeliest_labels(scores, owner, model)
    near, moves = line_labels._expected(scores, line_labels._steps(owner), model.start, model.moves)
    all_moves = np.zeros((2, 2))
    for o in np.unique(owner):
        rows = np.flatnonzero(owner == o)
        sequences = list(itertools.product((0, 1), repeat=len(rows)))
        value = np.array([model.start[s[0]] + sum(scores[r, k] for r, k in zip(rows, s, strict=True)) + sum(model.moves[a, b] for a, b in itertools.pairwise(s)) for s in sequences])
        assert tuple(found[rows]) == sequences[value.argmax()]
        share = np.exp(value) / np.exp(value).sum()
        assert near[rows, 1] == pytest.approx([sum(p for p, s in zip(share, sequences, strict=True) if s[i]) for i in range(len(rows))])
        for p, s in zip(share, sequences, strict=True):
            for a, b in itertools.pairwise(s):
                all_moves[a, b] += p
    assert moves == pytest.approx(all_moves)


def test_poor_texts_are_found_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = line_labels.train_lines(docs, labels.filter(~in_bucket("doc_id", 4, 2)))
    rows = line_labels.judged_texts(docs, model).join(labels.filter(in_bucket("doc_id", 4, 2)), "doc_id").filter("not base_failed")
    n = {(r.quality, r.kept): r["count"] for r in rows.groupBy("quality", "kept").count().collect()}
    assert n[1, True] >= 0.97 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] >= 0.9 * (n[0, False] + n.get((0, True), 0))


def test_odd_texts_and_tables(spark):
    model = line_labels.fit_lines([], [])
    docs = spark.createDataFrame([(None, t, "clash", 1) for t in ODD] + [(1, "word " + " ".join(map(str, range(80))), "clash", 1)] * 2, "doc_id long, text string, kept string, n_words int")
    rows = line_labels.judged_texts(docs, model).collect()
    assert len(rows) == docs.count() and [r.kept for r in rows].count(True) == 2
    kept = line_labels.drop_poor_texts(docs, model)
    assert kept.columns == docs.columns and kept.count() == 2
    assert line_labels.judged_texts(docs.filter(F.lit(False)), model).count() == 0
