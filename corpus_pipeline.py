"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet and read
again as the next stage's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import exact_duplicates, mixture, near_duplicates, packing, quality, tables, tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return docs.where(quality.score(F.col("text"), quality.train_on_folds(spark, docs, data_dir)) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_duplicates.without_copies(docs)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.one_of_each_group(docs, n=5, percent=80)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the proportions that the mixture gives their sources."""
    return mixture.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece with their place in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer.default_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", different_documents),
    ("source mixing", mixed_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``data_dir``."""
    docs = tables.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir))
    return docs
