"""From raw documents to packed training sequences, one stored step after the other.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns where every piece lies in the
training sequences.  ``run`` writes each stage's result to the cluster's
shared folder, so a failed stage can start again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordimpact.llm import contamination, packing, personal, similarity, toxicity
from wordimpact.llm.tables import kept
from wordimpact.llm.tokens import tokenizer_file
from wordimpact.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return similarity.one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return contamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return personal.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces get their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name)
    return docs
