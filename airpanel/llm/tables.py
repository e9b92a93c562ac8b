"""Corpus tables: reading them, and writing intermediate results to the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.session import shared_dir

SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
HEAVY_KEYS = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder that all executors share, and read back.

    Later steps then start from files that outlive any executor instead of from the lineage.
    The folders lie under ``corpus/`` in the folder of ``spark.checkpoint.dir``; they may be
    deleted when the results that were built on them have been written.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined(rows: DataFrame, side: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``side``, which has each key once and the number of its rows in ``weight``.

    A key that holds a thousandth (one in HEAVY_KEYS) of all ``total`` rows or more is heavy. There are a thousand
    at most, which are sent to all tasks, and their rows stay where they are. Only the other rows are shuffled.
    """
    heavy = F.col(weight) * HEAVY_KEYS >= total
    others = [c for c in side.columns if c not in keys]
    met = rows.join(F.broadcast(side.where(heavy).select(*keys, F.struct(*others).alias("heavy"))), keys, "left")
    rest = met.where("heavy is null").drop("heavy").join(side.where(~heavy), keys)
    return met.where("heavy is not null").select(*[c for c in met.columns if c != "heavy"], "heavy.*").unionByName(rest)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def hashed_sample(df: DataFrame, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, those with the smallest hash of the column ``by``; equal values count once.

    Only rows under a hash that leaves a few times as many are compared with each other, so no task gets a
    share of every partition.
    """
    share = min(1.0, 4 * rows / max(1, df.count()))
    last = int(-2 ** 63 + share * (2 ** 64 - 1))
    hashed = df.withColumn("hash_of_row", F.xxhash64(by)).where(F.col("hash_of_row") <= min(last, 2 ** 63 - 1))
    return hashed.dropDuplicates(["hash_of_row"]).orderBy("hash_of_row").limit(rows).drop("hash_of_row")
