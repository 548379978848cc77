"""The text operators against brute force, exact round trips and held-out accuracy, on small rows made up here.

Every table has null and empty texts, null ids, repeated rows, ties, very long
texts and extra columns whose names clash with those that the operators use.
"""

import collections
import hashlib
import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import chunks, components, exact_dedup, html, language, merging, neighbours, packing, passages, pieces, similar, suffixes, toxicity
from wardline.llm.common import tokenizer_path
from wardline.llm.components import connected_components
from wardline.operators.materialize import materialize

SCHEMA = "doc_id long, text string, row string, chunk int, cluster string, name int"


def _rows():
    """Invented texts: copies, near copies, shared passages, odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = text(220), text(30)
    rows = [(i, text(rng.randint(1, 90))) for i in range(40)]
    rows += [(100 + i, base if i % 2 else base.replace(" ", "  ", i)) for i in range(6)]
    rows += [(200 + i, " ".join(w if rng.random() > 0.02 else "edited" for w in base.split())) for i in range(12)]
    rows += [(300 + i, f"{text(20)} {passage}\n{text(15)}") for i in range(8)]
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "a"), (404, "ab " * 700), (405, text(6000)), (None, base), (None, None)]
    rows += [(406, "same"), (406, "same"), (407, "▁mark\x00 \x01 <|endoftext|> 'S  x"), (408, "same " * 13), (409, "same " * 13)]
    return [(i, t, "row", 1, "cluster", 2) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return [(i, t or "") for i, t, *_ in _rows()]


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_equal_a_dictionary_of_texts(spark, docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[t].append(i)
    found = exact_dedup.mark_exact_duplicates(docs).select("doc.text", "doc_id", "keep_id", "group_size", "kept").collect()
    assert len(found) == len(texts)
    for r in found:
        ids = groups[r.text or ""]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_exact_duplicates(_empty(spark)).count() == 0


def test_a_large_group_of_copies_is_spread_and_kept_whole(spark):
    rows = [(i, "copy " * 2000 if i % 3 else f"other {i}") for i in range(3000)]
    found = exact_dedup.mark_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).drop("doc").collect()
    assert len(found) == 3000 and sum(r.kept for r in found) == 1001
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id % 3} == {(2999, 2000)}


def _order(i):
    return float("inf") if i is None else i


@pytest.mark.parametrize("most_rows", [5, chunks.MOST_ROWS])
def test_repeated_passages_equal_a_search_of_all_windows(spark, docs, texts, monkeypatch, most_rows):
    monkeypatch.setattr(chunks, "MOST_ROWS", most_rows)
    first = {}
    for i, t in texts:
        w = t.encode().split()
        for j in range(len(w) - 12):
            k = tuple(w[j : j + 13])
            first[k] = min(first.get(k, float("inf")), _order(i))
    expected = []
    for i, t in texts:
        w = t.encode().split()
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if first[tuple(w[j : j + 13])] < _order(i):
                gone[j : j + 13] = [True] * 13
        kept = b" ".join(a for a, g in zip(w, gone, strict=True) if not g)
        expected.append((i, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = [tuple(r) for r in passages.repeated_passages(docs).drop("kept_text").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert passages.cut_repeated_passages(docs).columns == docs.columns
    assert passages.repeated_passages(_empty(spark)).count() == 0


def test_chunks_do_not_grow_with_the_table(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('word ', 1 + id % 40) as text")
    count = chunks.chunk_count(docs, most_bytes=10_000)
    sizes = chunks.in_chunks(docs, count).groupBy("chunk").agg(F.sum(F.octet_length("text")).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] < 25_000
    assert chunks.chunk_count(_empty(spark)) == 8


def test_window_symbols_fill_all_key_ranges_alike():
    words = np.random.default_rng(1).integers(1 << 62, size=60_000, dtype=np.uint64)
    symbols = np.unique(passages.window_symbols(words, np.zeros(len(words), np.int64)))
    sent = chunks.to_buckets(0, symbols, np.zeros(len(symbols), np.int64), 8)
    sizes = [len(k.as_py()) for k in sent["keys"]]
    assert len(sizes) == 8
    assert max(sizes) < 1.2 * min(sizes)


@pytest.mark.parametrize("most_suffixes, most_rows", [(0, chunks.MOST_ROWS), (20, 5), (suffixes.MOST_SUFFIXES, chunks.MOST_ROWS)])
def test_repeated_strings_equal_a_search_of_all_strings(spark, docs, texts, monkeypatch, most_suffixes, most_rows):
    monkeypatch.setattr(chunks, "MOST_ROWS", most_rows)
    # invented lines that many documents have between different texts, one shorter and one longer than a string
    rng = random.Random(5)
    short, long = ("".join(rng.choices("abcdefgh ", k=n)) for n in (90, 170))
    lines = [(None if i % 20 == 0 else 1000 + i // 2, "".join(rng.choices("xyz ", k=rng.randint(0, 60))) + (short, long)[i % 3 > 0] + "".join(rng.choices("uvw ", k=rng.randint(20, 80)))) for i in range(150)]
    docs, texts = docs.select("doc_id", "text").union(spark.createDataFrame(lines, "doc_id long, text string")), texts + lines
    first = {}
    for i, t in texts:
        b = t.encode()
        for j in range(len(b) - 99):
            first[b[j : j + 100]] = min(first.get(b[j : j + 100], (float("inf"), j)), (_order(i), j))
    expected = []
    for i, t in texts:
        b = t.encode()
        gone = bytearray(len(b))
        for j in range(len(b) - 99):
            if first[b[j : j + 100]] < (_order(i), j):
                gone[j : j + 100] = b"\1" * 100
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        expected.append((i, len(b), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest()))
    found = [tuple(r) for r in suffixes.repeated_strings(docs, most_suffixes=most_suffixes).drop("kept").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert suffixes.repeated_strings(_empty(spark)).count() == 0


@pytest.mark.parametrize("like", [similar.Similarity(), similar.Similarity(4, 85)])
@pytest.mark.parametrize("union", [5, 7, 10, 15, 40, 150, 170, 900])
def test_sets_at_the_limit_share_a_fragment_key(like, union):
    rng = np.random.default_rng(union)
    common = np.unique(rng.integers(0, 2**64, 5000, dtype=np.uint64))
    frequent = np.stack([common, rng.integers(4, 5000, len(common)).astype(np.uint64)])
    apart = union * (100 - like.percent) // 100
    for _ in range(300):
        grams = rng.permutation(np.append(rng.choice(common, union // 2, replace=False), rng.integers(0, 2**64, union - union // 2, dtype=np.uint64)))
        cut = rng.integers(0, apart + 1)
        a, b = (similar.fragment_keys(np.sort(g), frequent, like) for g in (grams[cut:], np.append(grams[:cut], grams[apart:])))
        assert np.intersect1d(a, b).size


def test_merging_runs_sorts_and_knows_common_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted(bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 7))]
        coded = [merging.front_coded(r) for r in runs]
        assert [merging.decoded(*c) for c in coded] == runs
        run, at, shared = merging.merge([(c[0], r) for c, r in zip(coded, runs, strict=True)])
        merged = [runs[i][j] for i, j in zip(run, at, strict=True)]
        assert merged == sorted(sum(runs, [])) and list(shared)[1:] == merging.common_prefixes(merged)[1:]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(spark, docs, texts, size, percent):
    sets = []
    for _, t in texts:
        w = t.encode().lower().split()
        sets.append(frozenset(tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))) if w else frozenset())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = [(i, len(s), least[g] if s else i) for (i, _), s, g in zip(texts, sets, group, strict=True)]
    found = similar.similar_groups(docs, similar.Similarity(size, percent)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_similar_groups_of_an_empty_table(spark):
    assert similar.similar_groups(_empty(spark), similar.Similarity()).count() == 0
    assert similar.drop_near_duplicates(_empty(spark)).columns == _empty(spark).columns


def test_rounds_of_few_links_are_written_to_one_file(spark, monkeypatch):
    files = []

    def written(df, *args, **kwargs):
        files.append(df.rdd.getNumPartitions())
        return materialize(df, *args, **kwargs)

    monkeypatch.setattr(components, "materialize", written)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.component for r in connected_components(spark.range(50).selectExpr("id a", "id + 1 b")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {0} and len(files) > 2 and set(files[1:]) == {1}


def test_connected_components_follow_long_chains(spark):
    edges = spark.range(200).selectExpr("id as a", "id + 1 as b").where("a <> 99")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 if i < 100 else 100 for i in range(201)}


def test_pieces_equal_the_library(spark, docs, texts):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [(i, ids, model.decode(ids)) for i, t in texts for ids in [model.encode(t, add_bos=True, add_eos=True)]]
    assert sorted([tuple(r) for r in pieces.encode_pieces(docs, path).collect()], key=str) == sorted(expected, key=str)
    assert pieces.encode_pieces(_empty(spark), path).count() == 0


def test_packing_places_every_token_once(spark, docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = collections.Counter()
    for i, t in texts:
        a = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4")
        ids.update((i, at, len(a[at : at + 64]), zlib.crc32(a[at : at + 64].tobytes()), len(a)) for at in range(0, len(a), 64))
    found = packing.pack_documents(docs, path, size=64).collect()
    assert collections.Counter(tuple(r)[:5] for r in found) == ids
    filled = collections.Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(filled) == list(range(len(filled))) and max(filled.values()) <= 64
    assert sum(packing.padding(n, 64) for n in filled.values()) <= 0.05 * filled.total()
    assert packing.pack_documents(_empty(spark), path).count() == 0


def test_main_text_leaves_out_everything_else():
    # made-up pages
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a> <a>News</a></nav>"
        "<div class='ad'>Buy now this great thing</div><article><h1>Ships &amp; sea</h1><p>The <b>old</b>est ship\n sailed.<br>It &lt;sank&gt;.</p>"
        "<aside>Read more of this</aside><p>Nobody saw it go down that night.</p></article>"
        "<div id=comments><p>I think that this is a very good article indeed</p></div><footer>Contact &copy;</footer>"
    )
    weights = html.learn_weights([page] * 20)
    expected = "Ships & sea The oldest ship sailed. It <sank>. Nobody saw it go down that night."
    assert html.main_text(page, weights) == expected
    assert html.main_text(page.replace("article>", "div>"), weights) == expected
    assert html.main_text("", weights) == "" and html.main_text("<p", weights) in ("", "<p")


@pytest.mark.parametrize("name", ["content has-sidebar", "no-comments", "header-fixed"])
@pytest.mark.parametrize("tag", ["article", "section"])
def test_main_text_stays_in_a_wrapper_named_after_its_surroundings(name, tag):
    # an invented page
    body = "The river rose all night and the bridge was closed by noon"
    page = f"<body><div class='{name}'><{tag}><p>{body}</p></{tag}><div class='comments'>Nice post, thanks</div></div><div class='related'><{tag}>More news</{tag}></div><div class='site-footer'>Contact us</div></body>"
    assert html.main_text(page, html.PageWeights()) == body


ARTICLE = "<article><p>The river rose all night.</p>{}<p>The bridge was closed by noon.</p></article>"


@pytest.mark.parametrize(
    "page, text",
    [  # invented pages
        (f"<body><form action=x>{ARTICLE.format('')}<div class=footer>Contact</div></form></body>", ""),
        ("<body><form><div><p>The river rose all night.</p><p>The bridge was closed by noon.</p></div></form></body>", ""),
        (f"<body><nav>Home</nav>{ARTICLE.format('<div class=market-share>Shares fell a little.</div>')}</body>", "Shares fell a little."),
        (f"<body>{ARTICLE.format('<p><a>One</a> <a>two</a> <a>three</a> <a>four</a></p>')}<p>More news</p></body>", "One two three four"),
        (f"<body>{ARTICLE.format('<div class=share-buttons>Send this</div><div id=ad-1>Buy</div>')}<article class='comment'>I was there and saw it all</article></body>", ""),
        (f"<body>{ARTICLE.format('<p title=it&#39;s>')}<div class='comments'><article>I was there and saw it</article></div></body>", ""),
    ],
)
def test_marked_articles_are_whole_and_without_their_surroundings(page, text):
    weights = html.PageWeights({"p": 0.8}, {"a": -2.0, "/a": -2.0})
    assert html.main_text(page, weights) == " ".join(f"The river rose all night. {text} The bridge was closed by noon.".split())


@pytest.mark.parametrize("tag", ["<div>", "<form>", "<script>", "<div class=ad>", "<a href='", "<b", "<p title=\""])
def test_unclosed_tags_take_linear_time(tag):
    begin = time.perf_counter()
    html.main_text((tag + "word ") * (1_000_000 // (len(tag) + 5)), html.PageWeights())
    assert time.perf_counter() - begin < 8


def test_page_texts_of_null_and_empty_pages(spark, tmp_path):
    rows = [(1, "u", None), (1, "u", None), (2, None, ""), (None, "v", f"<body>{ARTICLE.format('')}</body>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name, table in (("some", pages), ("none", pages.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/pages.parquet")
    found = sorted(map(tuple, html.page_texts(spark, f"{tmp_path}/some").collect()), key=str)
    assert found == [(1, "u", "", 0), (1, "u", "", 0), (2, None, "", 0), (None, "v", "The river rose all night. The bridge was closed by noon.", 56)]
    assert html.page_texts(spark, f"{tmp_path}/none").count() == 0


def test_long_comments_are_not_the_main_text():
    # an invented page
    page = f"<body><p>A short note on rivers</p><div class='comments'>{'I disagree with this. ' * 20}</div></body>"
    assert html.main_text(page, html.PageWeights()) == "A short note on rivers"


def test_neighbours_find_nine_of_ten(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id]))
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(found[q]))
    assert len(found) == 150 and hits >= 0.9 * 150 * 20
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_across_cells_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 256)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    x = np.random.default_rng(6).standard_normal((2000, 12))
    x[::7, 8:] = 0
    rows = [(i, v[:8].tolist() if i % 7 == 0 else v.tolist()) for i, v in enumerate(x)]
    found = collections.defaultdict(set)
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect():
        assert r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id]))
        found[r.query_id].add(r.vec_id)
    hits = sum(len(found[q] & set([i for i in np.argsort(-(x @ x[q])).tolist() if i != q][:20])) for q in range(0, 2000, 20))
    assert len(found) == 100 and hits >= 0.9 * 100 * 20


def test_languages_are_told_apart_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = language.document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    known = rows.where("lang is not null and text is not null")
    assert known.where("lang = lang_pred").count() >= 0.97 * known.count()
    assert language.LanguageTagger(language.fit_languages([], [])).tag([None, "", "12 3"]) == [("und", 0.0)] * 3


def test_long_words_are_read_whole():
    # two invented languages without blanks; the texts begin and end alike
    rng = random.Random(4)
    first, second = ("".join(rng.choices(letters, k=4000)) for letters in ("日本語文字列", "漢中国言葉書"))
    model = language.fit_languages([first, second], ["a", "b"])
    edge = first[:20]
    texts = [edge + "".join(rng.choices(letters, k=300)) + edge for letters in ("日本語文字列", "漢中国言葉書")]
    assert [found for found, _ in language.LanguageTagger(model).tag(texts)] == ["a", "b"]


def test_language_probabilities_equal_all_sequences():
    rng = np.random.default_rng(5)
    scores, start, moves, lengths = rng.normal(size=(4, 2, 3)), rng.normal(size=3), rng.normal(size=(3, 3)), [4, 2]
    near = language._marginals(scores, np.array(lengths), start, moves)
    for chain, n in enumerate(lengths):
        sequences = np.array(list(itertools.product(range(3), repeat=n)))
        value = start[sequences[:, 0]] + sum(scores[t, chain, sequences[:, t]] for t in range(n)) + sum(moves[sequences[:, t], sequences[:, t + 1]] for t in range(n - 1))
        share = np.exp(value) / np.exp(value).sum()
        for t in range(n):
            assert near[t, chain] == pytest.approx([share[sequences[:, t] == k].sum() for k in range(3)])


def test_languages_of_odd_tables(spark):
    model = language.fit_languages(["ab ab", "cd cd"], ["x", "y"])
    docs = spark.createDataFrame([(1, None, "clash"), (1, "ab", "clash"), (None, "12", "clash")], "doc_id long, text string, lang_pred string")
    found = docs.select("lang_pred", language.tag_language(model).alias("tag")).select("lang_pred", "tag.*").collect()
    assert [tuple(r)[:2] for r in found] == [("clash", "und"), ("clash", "x"), ("clash", "und")]
    assert docs.limit(0).select(language.tag_language(model).alias("tag")).count() == 0


def test_toxic_texts_are_found_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.8 * (n[1, 1] + n.get((1, 0), 0)) and n[1, 1] >= 0.8 * (n[1, 1] + n.get((0, 1), 0))
    assert 0 <= toxicity.WindowScorer(toxicity.fit_toxicity([], [])).score("") < 0.5
