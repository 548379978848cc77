"""Main text of web pages as the maximum-scoring run of words and tags.

A page is a sequence of text nodes and tags.  Words score positive and tags
negative, with weights learnt from pages whose authors mark the article
themselves; one linear scan finds the run with the largest sum.  Menus, forms,
adverts and the like are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table

#: Pages that weights are learnt from at most (on average; they are drawn by a hash of their ids).
TRAINING_PAGES = 2000
#: Elements without any main text.
DROPPED = set("aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Names of elements around the main text, and what such names are joined with.
AROUND = "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav|navbar|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored|subscribe"
PARTS = "area|bar|block|box|buttons?|container|form|item|links?|list|section|slot|thread|unit|widget|wrap|wrapper|[0-9]+"
#: A class or id that says what its element is, and one that may also say what is around it, as in ``no-comments``.
CLEAR_NAME = re.compile(rf"(?:(?:site|page|post)[_-])?(?:{AROUND})(?:[_-](?:{AROUND}|{PARTS}))*", re.I)
VAGUE_NAME = re.compile(rf"(?:^|[_-])(?:{AROUND})(?=$|[_-])", re.I)
#: Elements that stand inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup, with the tags that end them.
RAW = {n: re.compile(rf"</{n}\s*>", re.I) for n in ("script", "style", "textarea", "title", "noscript", "template")}
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s<>/]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>=]+|=)*+)>|<[!?/][^<>]*>", re.S)
NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ARTICLE = ("article", "main")
#: Share of a page's words that a marked article holds at least; a smaller one is a teaser.
ARTICLE_SHARE = 0.25


@dataclass(frozen=True)
class PageWeights:
    """Weight of a word by the element it follows, and of a tag by its name."""

    word: dict[str, float] = field(default_factory=dict)
    tag: dict[str, float] = field(default_factory=dict)


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Tags as ``(name, "", attributes)``, closing ones with a slash, and text as ``("", text, "")``."""
    at, endless = 0, set()
    for found in iter(lambda: MARKUP.search(html, at), None):
        if found.start() > at:
            yield "", html[at : found.start()], ""
        at = found.end()
        if not found.group(2):
            continue
        name = found.group(2).lower()
        yield found.group(1) + name, "", found.group(3)
        if name in RAW and not found.group(1) and name not in endless:
            end = RAW[name].search(html, at)
            if end:
                at = end.end()
                yield "/" + name, "", ""
            else:
                endless.add(name)
    if at < len(html):
        yield "", html[at:], ""


class _Page:
    """The tokens of a page, where each element ends, and the words before each token."""

    def __init__(self, html: str):
        self.tokens = list(_tokens(html))
        self.end, self.words, opened = {}, [0], {}
        for i, (name, text, _) in enumerate(self.tokens):
            self.words.append(self.words[-1] + len(text.split()))
            if name[:1] == "/":
                if opened.get(name[1:]):
                    self.end[opened[name[1:]].pop()] = i
            elif name and name not in VOID:
                opened.setdefault(name, []).append(i)
        self.articles = [i for i in sorted(self.end) if self.tokens[i][0] in ARTICLE and not any(map(CLEAR_NAME.fullmatch, self.names(i)))]

    def names(self, i: int) -> list[str]:
        rest = self.tokens[i][2]
        return [n for a, b, c in NAMED.findall(rest) for n in (a or b or c).split()] if rest else []

    def wraps_article(self, i: int) -> bool:
        """Whether an element has all marked articles, or the first one and most words, or just most words where none is marked."""
        end = self.end[i]
        if self.articles:
            if not i < self.articles[0] < end:
                return False
            if self.articles[-1] < end:
                return True
        return 2 * (self.words[end] - self.words[i]) > self.words[-1]

    def is_dropped(self, i: int, in_article: bool) -> bool:
        """Whether an element has no main text: by its kind, or by a name of its own, or outside an article by a part of its name."""
        name = self.tokens[i][0]
        if name in DROPPED:
            return name != "form" or not self.wraps_article(i)
        if name in ("html", "body"):
            return False
        names = self.names(i)
        if any(map(CLEAR_NAME.fullmatch, names)):
            return not (self.articles and self.wraps_article(i))
        return not in_article and name not in ARTICLE and any(map(VAGUE_NAME.search, names)) and not self.wraps_article(i)


def page_parts(html: str) -> list[tuple[str, str, bool]]:
    """Tags as ``(name, "", dropped)``, closing ones with a slash, and text as ``("", text, dropped)``.

    An element that is dropped ends at its closing tag; without one it is
    taken for a slip of the author's and only the tag itself is dropped.
    An element that wraps the article is not dropped for its class or id.
    """
    page, parts, skip, article = _Page(html), [], -1, -1
    for i, (name, text, _) in enumerate(page.tokens):
        if i > skip and i in page.end:
            if page.is_dropped(i, i <= article):
                skip = page.end[i]
            elif name == "article":
                article = max(article, page.end[i])
        parts.append((name, text, i <= skip))
    return parts


def learn_weights(pages: list[str]) -> PageWeights:
    """Log-odds of words and tags to lie in the element that a page marks as its article; pages without one are passed over."""
    words, tags = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for html in pages:
        parts = page_parts(html)
        names = [name for name, _, _ in parts]
        mark = next((a for a in ARTICLE if a in names and "/" + a in names), None)
        if not mark:
            continue
        inside, last = False, ""
        for name, text, dropped in parts:
            if name.strip("/") == mark:
                inside = name == mark
            elif name:
                tags[inside][name] += 1
                last = name if name.strip("/") not in INLINE else last
            elif not dropped:
                words[inside][last] += len(text.split())

    def odds(counts: dict[bool, Counter], key: str) -> float:
        return log((counts[True][key] + 1) / (counts[False][key] + 1))

    return PageWeights(
        {k: max(-4.0, min(1.0, odds(words, k))) for k in words[True] | words[False]},
        {k: max(-4.0, min(-0.05, odds(tags, k) - 1)) for k in tags[True] | tags[False]},
    )


def _marked(parts: list[tuple[str, str, bool]]) -> list[bool] | None:
    """Which parts lie in an element that the page marks as its article; None if there is none worth the name."""
    total = sum(len(text.split()) for _, text, dropped in parts if not dropped)
    for mark in ARTICLE:
        depth, inside, words = 0, [], 0
        for name, text, dropped in parts:
            if not dropped:
                depth = max(0, depth + (name == mark) - (name == "/" + mark))
                words += len(text.split()) if depth else 0
            inside.append(depth > 0)
        if words and words >= ARTICLE_SHARE * total:
            return inside
    return None


def main_text(html: str, weights: PageWeights) -> str:
    """Text of the best-scoring run of a page: blocks in page order, white space turned into single spaces.

    Where a page marks its article, tags inside cost nothing and words outside
    count against a run and are left out of it.
    """
    found, texts, scores, last = page_parts(html), [], [], ""
    marked = _marked(found)
    for i, (name, text, dropped) in enumerate(found):
        if name:
            inline = name.strip("/") in INLINE
            texts.append("" if inline else " ")
            scores.append(0.0 if marked and marked[i] else weights.tag.get(name, -0.5))
            last = last if inline else name
        elif dropped:
            texts.append("")
            scores.append(0.0)
        else:
            inside = not marked or marked[i]
            texts.append(unescape(text) if inside else " ")
            scores.append(len(text.split()) * (1.0 if marked and inside else weights.word.get(last, 1.0) if inside else -1.0))
    best = total = 0.0
    begin = start = stop = 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, start, stop = total, begin, i + 1
    return " ".join("".join(texts[start:stop]).split())


def train_pages(pages: DataFrame, at_most: int = TRAINING_PAGES, html: str = "html", id_col: str = "page_id") -> PageWeights:
    """Learns weights from a table of pages."""
    share = min(1.0, at_most / max(pages.count(), 1))
    drawn = pages.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)).filter(F.col(html).isNotNull())
    return learn_weights(drawn.select(html).toArrow()[0].to_pylist())


def extract_text(weights: PageWeights, html: str | Column = "html") -> Column:
    """Main text of a column of pages; null and empty pages have an empty text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(h.as_py() or "", weights) for h in batch], pa.string())

    return extract(F.col(html) if isinstance(html, str) else html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``pages`` and its length in characters."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", extract_text(train_pages(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
