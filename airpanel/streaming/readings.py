"""Incremental upkeep of the readings table and the yearly statistics built on it.

The readings table (partitioned by ``grp`` and ``year``) keeps one row per reading key with its
latest revision and the sorted set of revision dates seen so far. A new batch of raw rows is
merged partition by partition: only the (grp, year) partitions the batch touches are read, merged
and replaced. Merging is idempotent - the revision set is a set and the winner is a deterministic
maximum - so a batch replayed after a failure, or a repeat that arrives years after its first copy,
changes nothing. Both tables are versioned (see ``sources.versions``): a stop at any moment leaves
them as they were before the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.operators import annual, ingest
from airpanel.sources import sinks, versions

PARTITIONS = ["grp", "year"]
COUNTY = [*PARTITIONS, "state_code", "county_code"]
STORED_COLUMNS = ingest.READING_COLUMNS + ["revision_dates"]


def _with_revisions(rows: DataFrame) -> DataFrame:
    return rows.select(*ingest.READING_COLUMNS, F.array("date_of_last_change").alias("revision_dates"))


def merge_versions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Per reading key: the latest revision (ties: largest mean) and the union of revision dates.

    ``existing`` holds stored rows (with ``revision_dates``); ``batch`` holds tagged raw rows.
    """
    rows = existing.select(*STORED_COLUMNS).unionByName(_with_revisions(batch))
    ordered, whole = ingest.revision_windows()
    dates = F.array_sort(F.array_distinct(F.flatten(F.collect_list("revision_dates").over(whole))))
    return (rows.withColumn("_rn", F.row_number().over(ordered))
                .withColumn("revision_dates", dates)
                .where(F.col("_rn") == 1)
                .select(*STORED_COLUMNS))


def partition_filter(columns: list[str], values: list[tuple]) -> Column:
    conds = [reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, vals)]) for vals in values]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def partitions_of(df: DataFrame, columns: list[str]) -> list[tuple]:
    """Distinct partition values; bounded by groups x years, not by the data."""
    return [tuple(r) for r in df.select(*columns).distinct().collect()]


def stored_schema(spark: SparkSession) -> T.StructType:
    from airpanel.plans.exposure import READINGS_SCHEMA

    fields = [f for f in READINGS_SCHEMA.fields if f.name != "n_versions"]
    return T.StructType(fields + [T.StructField("revision_dates", T.ArrayType(T.DateType()))])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings with ``n_versions`` derived from the revision set."""
    return (versions.read(spark, path, stored_schema(spark))
            .withColumn("n_versions", F.size("revision_dates").cast("int")))


def upsert_readings(spark: SparkSession, raw_batch: DataFrame, path: str, quarantine_path: str,
                    batch_id: int | None = None) -> DataFrame | None:
    """Merge a raw batch into the readings table at ``path``.

    Returns the touched groups (grp, year, state_name, county_name), or None if the batch has no good row.
    A county that the batch gives another name is touched under both names.

    Rows with a null key or an unparsable file name go to the quarantine table, one partition per
    batch id, so a replayed batch overwrites its own quarantine rows instead of adding them twice.
    """
    parts = ingest.split_readings(raw_batch)
    if batch_id is not None:
        (parts.quarantined.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(quarantine_path))
    good = sinks.staged(parts.good.select(*ingest.READING_COLUMNS))
    names = [*COUNTY, "state_name", "county_name"]
    own = sinks.staged(good.select(*names).distinct())
    hit = partitions_of(own, PARTITIONS)
    if not hit:
        return None
    existing = versions.read(spark, path, stored_schema(spark)).where(partition_filter(PARTITIONS, hit))
    before = existing.select(*names).distinct().join(own, COUNTY, "left_semi")
    groups = sinks.staged(own.unionByName(before).select(*PARTITIONS, "state_name", "county_name").distinct())
    versions.replace_partitions(merge_versions(existing, good), path, PARTITIONS)
    return groups


def read_particle_stats(spark: SparkSession, path: str) -> DataFrame:
    from airpanel.plans.exposure import PARTICLE_STATS_SCHEMA

    return versions.read(spark, path, PARTICLE_STATS_SCHEMA).select(*annual.PARTICLE_COLUMNS)


def refresh_particle_stats(spark: SparkSession, readings_path: str, stats_path: str, touched: DataFrame,
                           state: str) -> None:
    """Recompute the yearly particle statistics of the touched groups of one state.

    Only the touched (grp, year) partitions of the readings are read, and of these only the touched
    counties. The statistics of all other groups are carried over as they stand.
    """
    groups = (touched.where(F.col("state_name") == state)
              .select("year", "grp", F.col("county_name").alias("county")).distinct())
    hit = partitions_of(groups, PARTITIONS)
    if not hit:
        return
    readings = read_readings(spark, readings_path).where(partition_filter(PARTITIONS, hit))
    own = readings.join(F.broadcast(groups.withColumnRenamed("county", "county_name")), [*PARTITIONS, "county_name"], "left_semi")
    others = (read_particle_stats(spark, stats_path).where(F.col("year").isin(sorted({year for _, year in hit})))
              .join(groups, annual.PARTICLE_GROUP, "left_anti"))
    versions.replace_partitions(others.unionByName(annual.particle_stats(own, state)), stats_path, ["year"])


def late_data_report(before: DataFrame, late: DataFrame, after: DataFrame, state: str) -> DataFrame:
    """What a late batch changes in the yearly statistics of one state, one row per group that it reaches.

    ``before`` and ``after`` are the stored readings without and with the batch, ``late`` its raw rows. A reading
    counts as inserted if its key is new, else as replaced, once however many versions of it arrive.
    """
    keys, group = ingest.READING_KEY, annual.PARTICLE_GROUP
    county = F.col("county_name").alias("county")
    came = ingest.split_readings(late).good.select(*keys).distinct()
    known = before.select(*keys, F.lit(1).alias("known"))
    reached = sinks.staged(after.where(F.col("state_name") == state).join(came, keys).join(known, keys, "left")
                           .groupBy("year", "grp", county)
                           .agg(F.count_if(F.col("known").isNull()).alias("inserted"), F.count("known").alias("replaced")))

    def stats(readings: DataFrame, name: str) -> DataFrame:
        own = readings.join(reached.select("year", "grp", F.col("county").alias("county_name")), ["year", "grp", "county_name"], "left_semi")
        return annual.particle_stats(own, state).select(
            *group, F.col("particle").alias(f"particle_{name}"), F.col("avg_val").alias(f"avg_{name}"), F.col("days_recorded").alias(f"days_{name}"))

    return (reached.join(stats(before, "before"), group, "left").join(stats(after, "after"), group, "left")
            .select(*group, "inserted", "replaced", "particle_before", "particle_after", "avg_before", "avg_after", "days_before", "days_after"))


def start_readings_stream(spark: SparkSession, source: str, path: str, checkpoint: str, quarantine_path: str,
                          schema: T.StructType, max_files_per_trigger: int | None = None,
                          file_filter: str | None = None):
    """Stream raw reading files from ``source`` into the readings table until none are left.

    The stream's own checkpoint records which files each micro-batch took, so a restart resumes
    after the last committed batch; a batch cut short is replayed and merges idempotently.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_readings(batch.sparkSession, batch, path, quarantine_path, batch_id)

    return (reader.parquet(source).writeStream.foreachBatch(each)
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
