"""Yearly county AQI statistics kept current while daily AQI rows stream in.

Two versioned tables, both partitioned by year: the distinct daily rows of the state seen so far,
and the yearly statistics. Each micro-batch replaces only the years it touches: it merges its
rows into those years' daily rows (exact copies collapse, so a repeat arriving late counts once
and a replayed batch changes nothing) and recomputes their statistics exactly, including the
percentiles, from the merged daily rows. A stop between the two writes is mended by the replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.operators import annual
from airpanel.sources import sinks, versions
from airpanel.streaming.readings import partition_filter, partitions_of


def upsert_daily_aqi(spark: SparkSession, batch: DataFrame, daily_path: str, stats_path: str,
                     state: str, schema: T.StructType) -> None:
    """Merge one batch of raw daily AQI rows and refresh the statistics of the years it touches."""
    rows = sinks.staged(batch.where(F.col("state_name") == state).withColumn("year", F.year("date")))
    years = partitions_of(rows, ["year"])
    if not years:
        return
    stored = T.StructType([*schema.fields, T.StructField("year", T.IntegerType())])
    before = versions.read(spark, daily_path, stored).where(partition_filter(["year"], years))
    merged = sinks.staged(before.unionByName(rows).dropDuplicates())
    versions.replace_partitions(merged, daily_path, ["year"])
    versions.replace_partitions(annual.aqi_stats(merged.drop("year"), state), stats_path, ["year"])


def start_aqi_stats_stream(spark: SparkSession, source: str, daily_path: str, stats_path: str, checkpoint: str,
                           state: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                           file_filter: str | None = None):
    """Stream daily AQI files from ``source`` until none are left, keeping the statistics current."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_daily_aqi(batch.sparkSession, batch, daily_path, stats_path, state, schema)

    return (reader.parquet(source).writeStream.foreachBatch(each)
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
