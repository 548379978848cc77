"""Quality of texts from their lines: counts, and which lines are content or boilerplate.

A linear-chain conditional random field sees how each line is written (length,
capitals, digits, marks, repeats) and learnt weights say which kind of line
tends to follow which.  The Viterbi algorithm finds the likeliest labels of all
lines of a text at once, so a short odd line between content stays content.  A
text is kept if enough of its words are in content lines.

Words are what ASCII blanks separate, lines what ``\\n`` separates.  Lines
without a word have no label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, slices

#: Labelled texts that a model is fitted on at most (on average; they are drawn by a hash of their ids).
TRAINING_TEXTS = 3000
#: Lines of one text that a model is fitted on at most.
TRAINING_LINES = 200
#: Words that a text needs, and the share of them in repeated windows that it may have.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Share of a kept text's words that are in content lines at least.
CONTENT_SHARE = 0.5
#: Words of a window that counts as repeated.
WINDOW = 3

BLANK, CAPITAL, LETTER, INSIDE, DIGIT, SYMBOL, STOP, MARK = range(8)
SHARES = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
LENGTHS = np.array([2, 4, 8, 16, 32, 64, 128])
SPELLING = np.array([2.5, 3.5, 4.5, 5.5, 6.5, 8, 12])
FEATURES, BINS = 8, 8


def _kinds() -> np.ndarray:
    kinds = np.full(256, MARK, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = BLANK
    kinds[ord("A") : ord("Z") + 1] = CAPITAL
    kinds[ord("a") : ord("z") + 1] = LETTER
    kinds[0xC0:] = LETTER
    kinds[0x80:0xC0] = INSIDE  # of a character of several bytes
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[list(b"#*$%&|<>")] = SYMBOL
    kinds[list(b".,;:?'\"()-")] = STOP
    return kinds


KINDS = _kinds()


def _numbered(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers of byte strings that lie one after another; equal strings have equal numbers."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(strings))])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers of pairs of numbers; equal pairs have equal numbers."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1].astype(np.int64)


@dataclass
class Lines:
    """Lines with a word of several texts: the text each belongs to, its place there, its words and its features."""

    owner: np.ndarray
    place: np.ndarray
    words: np.ndarray
    features: np.ndarray


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], Lines]:
    """Counts of each text, and its lines; a null text counts as empty.

    ``n_repeat_words`` are the words in windows of three that a text has more
    than once, ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    count = len(texts)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join([f"{t or ''}\n" for t in texts.to_pylist()]).encode(), np.uint8)
    kind, newline = KINDS[data], data == 0x0A
    line = np.cumsum(newline) - newline
    last = np.flatnonzero(newline)
    owner = np.searchsorted(np.cumsum(sizes + 1), last, side="right")
    kinds = np.bincount(line * 8 + kind, minlength=8 * len(last)).reshape(-1, 8)

    full = kind != BLANK
    starts = np.flatnonzero(full & np.concatenate([[True], ~full[:-1]]))
    word_line = line[starts]
    words = np.bincount(word_line, minlength=len(last))
    inside = np.cumsum(full)
    ends = np.append(inside[starts[1:]] - 1, inside[-1]) if len(starts) else starts
    word = _numbered(data[full], np.diff(ends, prepend=0))
    text = owner[word_line]

    repeated = np.zeros(len(word), bool)
    if len(word) >= WINDOW:
        window, whole = word[: 1 - WINDOW], text[: 1 - WINDOW] == text[WINDOW - 1 :]
        for i in range(1, WINDOW):
            window = _paired(window, word[i : len(word) - WINDOW + 1 + i])
        window = _paired(window[whole], text[: 1 - WINDOW][whole])
        again = np.flatnonzero(whole)[np.bincount(window)[window] > 1]
        for i in range(WINDOW):
            repeated[again + i] = True

    name = _paired(_numbered(data[~newline], np.diff(last, prepend=-1) - 1), owner)
    copy = np.zeros(len(last), bool)
    spoken = np.flatnonzero(words)
    copy[spoken] = True
    copy[spoken[np.unique(name[spoken], return_index=True)[1]]] = False

    letters = kinds.sum(axis=1) - kinds[:, BLANK] - kinds[:, INSIDE]
    counts = {
        "n_words": np.bincount(text, minlength=count),
        "word_chars": np.bincount(owner, letters, count).astype(np.int64),
        "n_symbols": np.bincount(owner, kinds[:, SYMBOL], count).astype(np.int64),
        "n_dup_lines": np.bincount(owner[copy], minlength=count),
        "n_repeat_words": np.bincount(text[repeated], minlength=count),
    }
    of, n = kinds[spoken], words[spoken]
    shares = [of[:, k] / letters[spoken] for k in (CAPITAL, DIGIT, SYMBOL, STOP, MARK)]
    bins = [np.searchsorted(SHARES, s, side="right") for s in shares]
    bins += [np.searchsorted(LENGTHS, n, side="right"), np.searchsorted(SPELLING, letters[spoken] / n, side="right"), copy[spoken] * 1]
    features = np.stack(bins, axis=1) + np.arange(FEATURES) * BINS
    place = np.arange(len(last)) - np.searchsorted(owner, owner)
    return counts, Lines(owner[spoken], place[spoken], n, features)


@dataclass(frozen=True)
class LineModel:
    """Weights of both labels (content, boilerplate): of the features, of a first line, and of one label after another."""

    features: np.ndarray
    start: np.ndarray
    moves: np.ndarray


def _steps(owner: np.ndarray) -> list[np.ndarray]:
    """For each step the rows of all chains that are that long, longest chain first; a chain is a run of equal owners."""
    if not len(owner):
        return []
    head = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))
    length = np.diff(np.append(head, len(owner)))
    order = np.argsort(-length, kind="stable")
    head, active = head[order], len(owner) and np.searchsorted(-length[order], -np.arange(length.max()), side="left")
    return [head[:n] + t for t, n in enumerate(active)]


def likeliest_labels(scores: np.ndarray, owner: np.ndarray, model: LineModel) -> np.ndarray:
    """Viterbi decoding of all chains at once; equal scores go to the first label."""
    steps, best = _steps(owner), scores.astype(float)
    came = np.zeros(scores.shape, np.int8)
    for t, rows in enumerate(steps):
        if t == 0:
            best[rows] += model.start
            continue
        through = best[rows - 1][:, :, None] + model.moves
        came[rows] = through.argmax(axis=1)
        best[rows] += through.max(axis=1)
    label = best.argmax(axis=1)
    for rows in reversed(steps[1:]):
        label[rows - 1] = came[rows, label[rows]]
    return label


def _expected(scores: np.ndarray, steps: list[np.ndarray], start: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label of each line, and expected number of each move, by the forward-backward algorithm."""
    weight, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    ahead, back, pairs = weight.copy(), np.ones_like(weight), np.zeros_like(moves)
    for t, rows in enumerate(steps):
        ahead[rows] *= ahead[rows - 1] @ move if t else np.exp(start)
        ahead[rows] /= ahead[rows].sum(axis=1, keepdims=True)
    for rows in reversed(steps[1:]):
        after = weight[rows] * back[rows]
        both = ahead[rows - 1][:, :, None] * move * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[rows - 1] = after @ move.T
        back[rows - 1] /= back[rows - 1].sum(axis=1, keepdims=True)
    near = ahead * back
    return near / near.sum(axis=1, keepdims=True), pairs


def fit_lines(texts: list[str | None], good: list[bool], rounds: int = 150) -> LineModel:
    """Fits the field on texts marked good or not, by gradient steps on the likelihood.

    Labels of single lines are not needed: the lines of good texts count as
    content, those of other texts as boilerplate, and lines that both have
    even out.  Without any text every line is content.
    """
    model = LineModel(np.zeros((FEATURES * BINS, 2)), np.zeros(2), np.zeros((2, 2)))
    lines = measure(pa.array(texts, pa.string()))[1]
    kept = lines.place < TRAINING_LINES
    owner, features = lines.owner[kept], lines.features[kept]
    if not len(owner):
        return model
    truth = np.eye(2)[1 - np.array(good, int)[owner]]
    steps, weights = _steps(owner), [model.features, model.start, model.moves]
    squares = [np.full(w.shape, 1e-6) for w in weights]
    follows = np.flatnonzero(np.diff(owner) == 0)
    seen = truth[follows].T @ truth[follows + 1]
    for _ in range(rounds):
        near, pairs = _expected(weights[0][features].sum(axis=1), steps, weights[1], weights[2])
        missing = truth - near
        by_feature = np.stack([np.bincount(features.ravel(), np.repeat(missing[:, k], FEATURES), FEATURES * BINS) for k in range(2)], axis=1)
        gradients = by_feature, missing[steps[0]].sum(axis=0), seen - pairs
        for w, s, g in zip(weights, squares, gradients, strict=True):
            g = g / len(owner) - 1e-4 * w
            s += g * g
            w += 0.3 * g / np.sqrt(s)
    return model


def train_lines(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_TEXTS) -> LineModel:
    """Fits a model on the documents that ``labels`` gives a ``quality`` of 1 (good) or 0.

    Of more than ``at_most`` labelled ids about that many are drawn by a hash
    of the id, so the texts fetched to the driver stay bounded.
    """
    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, at_most / max(known.count(), 1)) * (1 << 20))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "good").toArrow()
    return fit_lines(rows["text"].to_pylist(), rows["good"].to_pylist())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_quality(model: LineModel, text: str | Column = "text") -> Column:
    """Struct column of the counts of a text, its ``content_words``, and the numbers of its ``boilerplate_lines`` (from 0)."""

    @F.arrow_udf(", ".join(f"{c} long" for c in (*COUNTS, "content_words")) + ", boilerplate_lines array<int>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for part in slices(pa.RecordBatch.from_arrays([batch], ["text"])):
                counts, lines = measure(part.column("text"))
                label = likeliest_labels(model.features[lines.features].sum(axis=1), lines.owner, model)
                content = np.bincount(lines.owner, lines.words * (label == 0), part.num_rows).astype(np.int64)
                odd = np.bincount(lines.owner[label == 1], minlength=part.num_rows)
                places = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(odd)), pa.int32()), pa.array(lines.place[label == 1], pa.int32()))
                found.append(pa.StructArray.from_arrays([*(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(content), places], [*COUNTS, "content_words", "boilerplate_lines"]))
            yield pa.concat_arrays(found) if found else pa.array([], judge_type)

    judge_type = pa.struct([*((c, pa.int64()) for c in (*COUNTS, "content_words")), ("boilerplate_lines", pa.list_(pa.int32()))])
    return judge(F.col(text) if isinstance(text, str) else text)


def judged_texts(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the boilerplate lines of every text.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``kept`` the others whose words are mostly in content lines.  A null or
    empty text has no words and fails; repeated ids are judged row by row.
    """
    found = docs.select("doc_id", line_quality(model).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("content_words") >= CONTENT_SHARE * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", kept).select("doc_id", *COUNTS, "base_failed", "kept", "content_words", "boilerplate_lines")


def drop_poor_texts(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows whose text is kept, with the columns of the input."""
    q = line_quality(model)
    enough = (q["n_words"] >= LEAST_WORDS) & (q["n_repeat_words"] <= MOST_REPEATED * q["n_words"])
    return docs.filter(enough & (q["content_words"] >= CONTENT_SHARE * q["n_words"]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, folder, "documents")
    return judged_texts(docs, train_lines(docs, read_table(spark, folder, "labels")))
