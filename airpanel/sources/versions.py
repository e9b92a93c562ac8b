"""Partitioned tables whose partitions are replaced without a moment in which rows are missing.

New partitions are written to a folder of their own. A short list then names, for every partition, the folder
that holds it; the list is renamed into place as the last step. Whoever reads the table follows the newest
list, so a job that stops half-way leaves the table as it was, and running it again puts things right.
One job at a time may write to a table. Folders that the newest list doesn't name may be deleted when
nothing reads them any more.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airpanel.sources.paths import file_system

LISTS = "_lists"


def _newest(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the newest list and the batch that holds each partition; (0, {}) without a table."""
    files, pattern = file_system(spark, f"{path}/{LISTS}/[0-9]*.json")
    found = list(files.globStatus(pattern) or [])
    if not found:
        return 0, {}
    newest = max(found, key=lambda f: f.getPath().getName()).getPath()
    stream = files.open(newest)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(newest.getName().removesuffix(".json")), json.loads(text)


def _commit(spark: SparkSession, path: str, number: int, batches: dict[str, str]) -> None:
    """Put the list ``number`` in place in one step."""
    files, draft = file_system(spark, f"{path}/{LISTS}/.{uuid.uuid4().hex}")
    _, final = file_system(spark, f"{path}/{LISTS}/{number:012d}.json")
    stream = files.create(draft)
    try:
        stream.write(bytearray(json.dumps(batches), "utf-8"))
    finally:
        stream.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another job has written to {path} in the meantime")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Make the rows of ``df`` the content of the partitions they lie in; all other partitions stay."""
    spark, batch = df.sparkSession, uuid.uuid4().hex
    number, batches = _newest(spark, path)
    folder = f"{path}/batch={batch}"
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)
    files, pattern = file_system(spark, "/".join([folder, *[f"{c}=*" for c in partition_by]]))
    for status in files.globStatus(pattern) or []:
        batches["/".join(status.getPath().toString().split("/")[-len(partition_by):])] = batch
    _commit(spark, path, number + 1, batches)


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as the newest list has it; without one, no rows. Filters on partition columns skip folders."""
    _, batches = _newest(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    own = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    folders = [f"{path}/batch={batch}/{partition}" for partition, batch in batches.items()]
    return spark.read.schema(own).option("basePath", path).parquet(*folders).select(*schema.names)
