"""Writers for result tables.

Yearly tables are written partitioned so that readers prune by year (and group or metric).
Tables that change after they were written are kept by ``sources.versions``. Before a
partitioned write the rows are rebalanced on the partition columns: adaptive execution then
splits a large partition value over several tasks and packs small ones together, so each
folder gets a few well-sized files instead of one file per upstream task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airpanel.session import shared_dir


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the table at ``path`` with ``df``, one folder per partition value."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(*partition_by)
       .parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder that all executors share, and read back.

    Later steps start from its files instead of the lineage. The folders lie under ``staging/`` in the
    folder of ``spark.checkpoint.dir``; they may be deleted when the results built on them are written.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/staging/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a written table with a declared schema (partition columns included), in column order."""
    return spark.read.schema(schema).parquet(path).select(*columns)
