"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on word beginnings that mark toxic
texts and one on those of ordinary texts.  Each window of a text, a word in a
fixed frame, is compressed with either; a window that the toxic dictionary
compresses well, and much better than the ordinary one, counts as a hit.  The
two limits are calibrated on the training texts, and the share of hits gives
the text's score.  Distinct windows are compressed once in each task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import Remembered, in_bucket, read_table

#: Labelled texts that a model is fitted on at most (on average; they are drawn by a hash of their ids).
TRAINING_TEXTS = 6000
THRESHOLD = 0.3
#: Both dictionaries hold the frame before each entry, so it always matches and a word needs no match of its own.
FRAME = b"\x01\x02\x03\x04\x05\x06\x07\x08 "
BEGINNINGS = range(3, 11)
DICTIONARY_BYTES = 8000
#: Distinct words whose lengths a task keeps; workers hold on to that memory in later stages.
REMEMBERED_WORDS = 250_000


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, the limits on bytes saved, and the weights of the score."""

    toxic: bytes
    ordinary: bytes
    least_saved: int = 0
    least_gain: int = 5
    weights: tuple[float, ...] = (-2.0, 0.0, 0.0)


class WindowScorer:
    """Bytes that each dictionary saves on a window, for one model."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.toxic, self.ordinary = self._compressor(model.toxic), self._compressor(model.ordinary)
        self.saved = Remembered(self._compress, REMEMBERED_WORDS)

    @staticmethod
    def _compressor(content: bytes):
        import zstandard as zstd

        options = zstd.ZstdCompressionParameters.from_level(
            5, min_match=5, strategy=zstd.STRATEGY_GREEDY, window_log=16, hash_log=12, chain_log=14, search_log=10,
            write_content_size=False, write_checksum=False, write_dict_id=False, format=zstd.FORMAT_ZSTD1_MAGICLESS,
        )
        dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=options)
        return zstd.ZstdCompressor(dict_data=dictionary, compression_params=options)

    def _compress(self, words: list[str]) -> Iterator[tuple[int, int]]:
        for word in words:
            window = FRAME + word.encode()
            saved = len(window) - len(self.toxic.compress(window))
            # the ordinary length matters only where the toxic dictionary does well
            yield saved, saved - len(window) + len(self.ordinary.compress(window)) if saved >= 0 else 0

    def savings(self, text: str) -> list[tuple[int, int]]:
        """For each word: bytes saved by the toxic dictionary, and how many more than by the ordinary one."""
        words = text.lower().split()
        self.saved.learn(words)
        return [self.saved[w] for w in words]

    def score(self, text: str) -> float:
        """Probability that the text is toxic, from 0 to 1."""
        least, gain = self.model.least_saved, self.model.least_gain
        savings = self.savings(text)
        return _probability(sum(s >= least and g >= gain for s, g in savings), len(savings), self.model.weights)


def _features(hits: int, words: int) -> tuple[float, float, float]:
    return 1.0, math.log1p(hits), math.log((hits + 0.2) / (words + 40)) + 5


def _probability(hits: int, words: int, weights: tuple[float, ...]) -> float:
    z = sum(w * x for w, x in zip(weights, _features(hits, words), strict=True))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _beginnings(text: str) -> set[str]:
    return {w[:n] for w in set(text.lower().split()) for n in BEGINNINGS if len(w) >= n}


def _dictionary(entries: list[str]) -> bytes:
    """The entries in their frames, the best last, where zstandard's offsets are shortest; none begins with another."""
    chosen: list[str] = []
    size = 0
    for entry in entries:
        if not any(entry.startswith(c) or c.startswith(entry) for c in chosen):
            chosen.append(entry)
            size += len(entry.encode()) + len(FRAME)
            if size > DICTIONARY_BYTES:
                break
    return b"".join(FRAME + c.encode() for c in reversed(chosen)) or FRAME


def fit_toxicity(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Trains dictionaries, limits and weights.  Without examples of both kinds every text gets a low score."""
    seen = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        seen[label].update(_beginnings(text))
    bad, good = sum(toxic), len(toxic) - sum(toxic)
    if not bad or not good:
        return ToxicityModel(FRAME, FRAME)
    share, marks = bad / (bad + good), []
    chance = math.log(len(seen[True]) + 1) + 3
    for entry, n in seen[True].items():
        other = seen[False][entry]
        rate = n / (n + other)
        if n >= 3 and rate > 2.5 * share:
            evidence = n * math.log(rate / share) + (other and other * math.log((1 - rate) / (1 - share)))
            if evidence > chance:
                marks.append((-evidence, -len(entry), entry))
    common = [e for e, n in seen[False].most_common(6000) if len(e) >= 5 and seen[True][e] / bad < 1.2 * n / good]
    model = ToxicityModel(_dictionary([m[2] for m in sorted(marks)]), _dictionary(common))
    return _calibrated(model, texts, np.array(toxic, float))


def _calibrated(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Takes the limits whose logistic fit has the least loss."""
    scorer, best = WindowScorer(model), (math.inf, model)
    savings = [Counter(scorer.savings(t)) for t in texts]
    for least in (-1, 0, 1, 2):
        for gain in (0, 3, 5, 6):
            hits = [(sum(n for (s, g), n in c.items() if s >= least and g >= gain), c.total()) for c in savings]
            x = np.array([_features(*h) for h in hits])
            w = np.array([-2.0, 0.0, 0.0])
            for _ in range(25):  # Newton steps on the logistic loss
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (p - toxic) + 0.1 * w)
            p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
            loss = -(toxic * np.log(p) + (1 - toxic) * np.log(1 - p)).sum()
            if loss < best[0]:
                best = (loss, ToxicityModel(model.toxic, model.ordinary, least, gain, tuple(w.tolist())))
    return best[1]


def train_toxicity(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fits a model on documents that ``labels`` marks as toxic 0 or 1.

    Of more than ``at_most`` labelled ids about that many are drawn by a hash
    of the id, so the texts fetched to the driver stay bounded.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    n = known.count()
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, at_most / max(n, 1)) * (1 << 20))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toArrow()
    return fit_toxicity([t or "" for t in rows["text"].to_pylist()], rows["toxic"].to_pylist())


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Score column for a text column; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WindowScorer(model)
        for batch in batches:
            yield pa.array([scorer.score(t.as_py() or "") for t in batch], pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)


def learnable(labels: DataFrame) -> DataFrame:
    """The labels that a model may learn from; the others are held out."""
    return labels.filter(~in_bucket("doc_id", 4, 2))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below the threshold, with the columns of the input."""
    return docs.filter(toxicity_score(model) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learnt from the part of ``labels`` that is not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, learnable(read_table(spark, folder, "labels")))
    scored = docs.select("doc_id", in_bucket("doc_id", 4, 2).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
