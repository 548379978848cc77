"""Turns raw documents into packed training sequences.

Toxic documents go first, then exact and near copies, then passages that an
earlier document already has; what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import exact_dedup, packing, passages, similar, toxicity
from wardline.llm.common import read_table, tokenizer_path
from wardline.operators.materialize import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's ``labels``, does not call toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, toxicity.learnable(read_table(spark, folder, "labels"))))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more on 5-word shingles."""
    return similar.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier one has."""
    return passages.cut_repeated_passages(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again before the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
