"""Documents made up here, followed through all stages of the corpus pipeline."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from wardline.llm import similar
from wardline.llm.similar import Similarity


def _documents():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    rows = [(i, text(120)) for i in range(400)]
    # an invented insult marks the toxic ones
    toxic = {i: f"{t[:200]} you grumblewort, {t[200:]} grumblewort" for i, t in rows if i % 5 == 0}
    rows = [(i, toxic.get(i, t)) for i, t in rows]
    long, passage = text(200), text(40)
    rows += [(1000, long), (1001, long), (None, long), (None, long + " end"), (1002, "start " + long), (1003, f"{text(60)} {passage}"), (1004, f"{passage} {text(60)}")]
    rows += [(1005, None), (1006, "")]
    return rows, [(i, int(i in toxic), 1) for i in range(300)]


def test_each_stage_does_its_part(spark, tmp_path):
    rows, labels = _documents()
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in rows], "doc_id long, text string, lang string, text_hash int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "text_hash"]
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    toxic = {i for i, t in rows if "grumblewort" in (t or "")}
    ids = {i for i, _ in kept["toxicity"]}
    assert len(ids & toxic) <= 0.1 * len(toxic) and len({i for i, _ in rows} - toxic - ids) <= 5
    texts = [t or "" for _, t in kept["exact duplicates"]]
    assert sorted(texts) == sorted({t or "" for _, t in kept["toxicity"]})
    near = [i for i, t in kept["near duplicates"] if t and rows[400][1] in t]
    assert near == [1001]
    assert len(kept["near duplicates"]) == len(kept["exact duplicates"]) - 2
    cut = dict(kept["repeated passages"])
    assert dict(rows)[1003] == cut[1003] and len(cut[1004].split()) == 60

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() == len({i for i, _ in kept["repeated passages"]})


def test_texts_without_ids_keep_their_links(spark):
    rng = random.Random(2)
    text = " ".join(rng.choices(["ab", "cd", "efg", "h", "ijk", "lm"], k=90))
    rows = [(None, text), (None, text), (3, text + " one"), (7, "two " + text), (None, "else " * 3), (9, "something else")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_hash string").coalesce(1)
    found = similar.similar_groups(docs, Similarity())
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect() if r.n_shingles > 50) == [(0, 3), (0, 3), (3, 3), (7, 3)]
    kept = similar.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text[:4] for r in kept.collect()) == sorted([text[:4], "else", "some"])
