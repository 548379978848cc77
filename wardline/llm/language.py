"""Language of texts by a linear-chain conditional random field over words.

Each word gets a score for every language from its beginning and end, its
inner letter triples and its own entry in the learnt lexicon; learnt
transitions say how languages follow one another in code-switched text.  The
forward-backward algorithm turns both into a probability for each word and
language, and a text's language is the one with the largest share.  Words of
more than 16 letters are read in pieces of 16.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import CACHE_ENTRIES, in_bucket, read_table, slices

#: Labelled texts that a model is fitted on at most (on average; they are drawn by a hash of their ids).
TRAINING_TEXTS = 600
BUCKETS = 1 << 15
CHAIN_WORDS = 64
UNKNOWN = "und"
#: Letters of a place in a chain.  Longer words, as in scripts without blanks, take several places.
PLACE = re.compile(r"\S{1,16}")


@dataclass(frozen=True)
class LanguageModel:
    """Languages in sorted order, weights of hashed word features, start and transition weights."""

    languages: tuple[str, ...]
    features: np.ndarray
    start: np.ndarray
    moves: np.ndarray


def word_features(words: list[str]) -> np.ndarray:
    """Hash buckets of each word's beginning, end, letter triples and lexicon entry, one row a word; ``BUCKETS`` where there is none."""
    letters = np.array([f"^{w}$" for w in words], "U18").view(np.uint32).reshape(len(words), 18).astype(np.uint64)
    ends = np.array([w[-4:].rjust(4) for w in words], "U4").view(np.uint32).reshape(len(words), 4).astype(np.uint64)
    odd = np.random.default_rng(0).integers(1 << 62, size=18, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    triples = letters[:, :-2] * odd[0] + letters[:, 1:-1] * odd[1] + letters[:, 2:] * odd[2]
    others = [letters[:, :4] @ odd[3:7], letters @ odd, ends @ odd[7:11], ends[:, 1:] @ odd[11:14], ends[:, 2:] @ odd[14:16]]
    found = np.column_stack([triples, *others])
    found = ((found ^ found >> np.uint64(29)) * odd[17] >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
    found[:, :16][letters[:, 2:] == 0] = BUCKETS
    return found


def _emissions(words: list[str], features: np.ndarray) -> np.ndarray:
    return features[word_features(words)].sum(axis=1)


def _marginals(scores: np.ndarray, lengths: np.ndarray, start: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over chains, longest first: ``scores`` is (step, chain, language); rows past a chain's end stay 0."""
    steps = len(scores)
    active = [int((lengths > t).sum()) for t in range(steps)]
    weight = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, move = np.zeros_like(weight), np.exp(moves)
    for t in range(steps):
        n = active[t]
        ahead[t, :n] = weight[t, :n] * (ahead[t - 1, :n] @ move if t else np.exp(start))
        ahead[t, :n] /= ahead[t, :n].sum(axis=1, keepdims=True)
    back = np.ones_like(weight[0])
    for t in range(steps - 1, -1, -1):
        n = active[t]
        if t + 1 < steps and (k := active[t + 1]):
            back[:k] = (weight[t + 1, :k] * back[:k]) @ move.T
            back[:k] /= back[:k].sum(axis=1, keepdims=True)
        weight_t = ahead[t, :n] * back[:n]
        ahead[t, :n] = weight_t / weight_t.sum(axis=1, keepdims=True)
    return ahead


def _letters(text: str) -> list[str]:
    return [w for w in PLACE.findall(text.lower()) if any(map(str.isalpha, w))]


def fit_languages(texts: list[str], languages: list[str], rounds: int = 30, switch_words: int = 12, seed: int = 7) -> LanguageModel:
    """Fits all weights by gradient steps on the chains' log-likelihood.

    Training chains join short stretches of different texts, so that
    transitions between languages are seen.  Without any text the only answer
    is the unknown language.
    """
    names = tuple(sorted(set(languages))) or (UNKNOWN,)
    k, index, tokens, tags = len(names), {}, [], []
    stretches = []
    for text, language in zip(texts, languages, strict=True):
        words = [index.setdefault(w, len(index)) for w in _letters(text)]
        stretches += [(words[i : i + switch_words], names.index(language)) for i in range(0, len(words), switch_words)]
    model = LanguageModel(names, np.zeros((BUCKETS + 1, k), np.float32), np.zeros(k, np.float32), np.zeros((k, k), np.float32))
    if not index or k == 1:
        return model
    # stretches stay in order for a while, then another text follows
    blocks = [stretches[i : i + 3] for i in range(0, len(stretches), 3)]
    for b in np.random.default_rng(seed).permutation(len(blocks)):
        for words, tag in blocks[b]:
            tokens += words
            tags += [tag] * len(words)
    chains = max(1, len(tokens) // CHAIN_WORDS)
    steps = min(CHAIN_WORDS, len(tokens) // chains)
    token, tag = (np.array(a[: chains * steps]).reshape(chains, steps).T for a in (tokens, tags))
    buckets, truth = word_features(list(index)), np.eye(k, dtype=np.float32)[tag]
    weights, squares = [model.features, model.start, model.moves], [np.full(w.shape, 1e-6, np.float32) for w in (model.features, model.start, model.moves)]
    n = token.size
    for _ in range(rounds):
        features, start, moves = weights
        scores = features[buckets].sum(axis=1)[token]
        near = _marginals(scores, np.full(chains, steps), start, moves)
        missing = truth - near
        by_word = np.stack([np.bincount(token.ravel(), missing[..., j].ravel(), len(index)) for j in range(k)], axis=1)
        by_feature = np.stack([np.bincount(buckets.ravel(), np.repeat(by_word[:, j], buckets.shape[1]), BUCKETS + 1) for j in range(k)], axis=1)
        by_feature[BUCKETS] = 0
        pairs = np.einsum("tci,tcj->ij", truth[:-1], truth[1:]) - np.einsum("tci,tcj->ij", near[:-1], near[1:])
        for w, s, g in zip(weights, squares, (by_feature / n - 1e-6 * features, missing[0].mean(axis=0), pairs / n), strict=True):
            s += np.square(g, dtype=np.float32)
            w += (0.5 * g / np.sqrt(s)).astype(np.float32)
    return model


class LanguageTagger:
    """Tags texts in one task, scoring each distinct word once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.filled = 0
        self.scores = np.zeros((1024, len(self.model.languages)), np.float32)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Row of each word's scores; -1 for words without a letter."""
        missing = [w for w in set(words) if w not in self.index]
        spelt = [w for w in missing if any(map(str.isalpha, w))]
        self.index.update(dict.fromkeys(missing, -1))
        if spelt:
            first = self.filled
            while first + len(spelt) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[first : first + len(spelt)] = _emissions(spelt, self.model.features)
            self.index.update(zip(spelt, range(first, first + len(spelt)), strict=True))
            self.filled += len(spelt)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def tag(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of each text's words; the unknown language for a text without letters."""
        if len(self.index) > CACHE_ENTRIES:
            self._forget()
        split = [PLACE.findall((t or "").lower()) for t in texts]
        numbers = self._numbers([w for words in split for w in words])
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in split])[numbers >= 0]
        numbers = numbers[numbers >= 0]
        if not len(numbers):
            return [(UNKNOWN, 0.0)] * len(texts)
        words = np.bincount(owner, minlength=len(texts))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(words) - words, words)
        head = np.flatnonzero(place % CHAIN_WORDS == 0)
        lengths = np.diff(np.append(head, len(owner)))
        order = np.argsort(-lengths, kind="stable")
        chain = np.empty_like(order)
        chain[order] = np.arange(len(order))
        chain, step = np.repeat(chain, lengths), place % CHAIN_WORDS
        scores = np.zeros((int(lengths.max()), len(order), len(self.model.languages)), np.float32)
        scores[step, chain] = self.scores[numbers]
        near = _marginals(scores, lengths[order], self.model.start, self.model.moves)[step, chain]
        share = np.stack([np.bincount(owner, near[:, j], len(texts)) for j in range(near.shape[1])], axis=1) / np.maximum(words, 1)[:, None]
        best = share.argmax(axis=1)
        return [(self.model.languages[b], min(1.0, float(s[b]))) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, share, words, strict=True)]


def train_languages(docs: DataFrame, at_most: int = TRAINING_TEXTS) -> LanguageModel:
    """Fits a model on the texts of ``docs`` whose ``lang`` is known; of more than ``at_most`` rows about that many are drawn by a hash of the id."""
    known = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    n = docs.filter("lang is not null").count()
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, at_most / max(n, 1)) * (1 << 20)).select("text", "lang").toArrow()
    return fit_languages(drawn["text"].to_pylist(), drawn["lang"].to_pylist())


def tag_language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct column ``lang_pred, score`` for a text column."""

    @F.arrow_udf("lang_pred string, score double")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = LanguageTagger(model)
        for batch in batches:
            found = []
            for part in slices(pa.RecordBatch.from_arrays([batch], ["text"])):
                found += tagger.tag(part.column("text").to_pylist())
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return tag(F.col(text) if isinstance(text, str) else text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``documents``, learnt from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_languages(docs.filter(~in_bucket("doc_id", 3, 1)))
    tagged = docs.select("doc_id", in_bucket("doc_id", 3, 1).alias("held_out"), tag_language(model).alias("tag"))
    return tagged.select("doc_id", "held_out", "tag.lang_pred", "tag.score")
