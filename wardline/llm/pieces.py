"""SentencePiece encoding and decoding with a table of distinct marked words.

The library writes a white-space mark before each word.  When no piece of the
vocabulary has a mark after another character, no piece spans two marked
words, so a text's ids are the ids of its marked words one after another.
Each task segments every distinct marked word once and joins the ids back by
position; decoding joins the words' decoded forms in the same way.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.common import Remembered, read_table, slices, tokenizer_path

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")


@functools.cache
def piece_codec(model_file: str) -> PieceCodec:
    """One codec for each file and Python process, so that tasks run there one after another share its table."""
    return PieceCodec(model_file)


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does, word by word.

    For models without text normalisation that mark white space in front of
    words, each run of marks belonging to the word that follows; other models
    are refused.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.first = np.array([p.startswith(MARK) for p in pieces])
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces of this model cross white-space marks")
        if self.model.encode("  A ﬁ ", out_type=str)[0].lstrip(MARK) == "A" or self.model.decode(self.model.encode("  ﬁ ")) != "  ﬁ ":
            raise ValueError("this model normalises text or drops white space")
        self.table = Remembered(self._segment)

    def _segment(self, words: list[str]) -> list[tuple[bytes, str]]:
        """Segments words with one mark in a single run, which their first pieces divide again, and others one by one."""
        plain = [w for w in words if w[1:2] not in ("", " ")]
        run = " ".join([w[1:] for w in plain])
        ids = np.array(self.model.encode(run), "<u4")
        decoded = self.model.decode(ids.tolist()).split(" ") if plain else []
        starts = np.flatnonzero(self.first[ids]) * 4
        flat = ids.tobytes()
        ends = [*starts[1:].tolist(), len(flat)]
        found = dict(zip(plain, zip([flat[a:b] for a, b in zip(starts.tolist(), ends, strict=False)], [" " + d for d in decoded], strict=True), strict=True))
        for word in set(words) - set(plain):
            # a mark at the end of a text has no word that the library would put it in front of
            ids = self.model.encode("a ")[len(self.model.encode("a")) :] if word == " " else self.model.encode(word[1:])
            found[word] = (np.array(ids, "<u4").tobytes(), " " + self.model.decode(ids) if word != " " else " ")
        return [found[w] for w in words]

    def split(self, text: str) -> list[str]:
        """The marked words of a text; the library puts one mark in front of any text that is not empty."""
        return MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else []

    def __call__(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian unsigned 32-bit integers, without begin and end, and the decoded text."""
        words = self.split(text)
        self.table.learn(words)
        found = [self.table[w] for w in words]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])[1:]


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Piece ids and decoded text of every row, with begin and end ids.

    Returns ``id_col, piece_ids array<int>, decoded string``, one row for each
    row of the input whatever its id.  A null text counts as empty and has the
    begin and end ids only.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, decoded in _coded(batches, model_file):
            flat, ends = np.frombuffer(b"".join(ids), "<i4"), np.cumsum([0] + [len(i) // 4 for i in ids])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())), pa.array(decoded, pa.string())],
                ["id", "piece_ids", "decoded"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece_ids array<int>, decoded string").withColumnRenamed("id", id_col)


def piece_digests(docs: DataFrame, model_file: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Like ``encode_pieces``, with the number of ids and SHA-256 digests of ids and decoded text in place of both."""
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, decoded in _coded(batches, model_file):
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string()),
                ],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)


def _coded(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[str]]]:
    codec = piece_codec(model_file)
    begin, end = (np.array([i], "<u4").tobytes() for i in (codec.model.bos_id(), codec.model.eos_id()))
    for batch in batches:
        for part in slices(batch):
            coded = [codec(t or "") for t in part.column("text").to_pylist()]
            yield part, [begin + ids + end for ids, _ in coded], [d for _, d in coded]


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document of ``documents``."""
    return piece_digests(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
