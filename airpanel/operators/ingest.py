"""Ingestion of the raw daily files into typed, deduplicated tables.

Daily readings arrive as yearly files per source group and are revised later: the same
monitor, parameter, instrument and day can come again with a newer ``date_of_last_change``.
The readings table keeps one row per reading key with the latest revision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airpanel.functions.text import nan_to_null, source_group, source_year

READING_KEY = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local", "source_file"]

READING_COLUMNS = READING_KEY + [
    "grp", "year", "parameter_name", "units_of_measure", "state_name", "county_name", "city_name",
    "arithmetic_mean", "first_max_value", "aqi", "date_of_last_change",
]

AQI_KEY = ["state_code", "county_code", "date"]

ROWS_PER_TASK = 200_000


def dealt_by_reading(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, ``count`` in number, with all versions of a reading in one task.

    The number of tasks follows that of the rows, so a task sorts or groups the same amount in memory
    however large the table is.
    """
    return rows.repartition(max(1, math.ceil(count / ROWS_PER_TASK)), *READING_KEY)


@dataclass
class Split:
    """Rows fit for the table and rows set aside with the reason."""

    good: DataFrame
    quarantined: DataFrame


def tag_readings(raw: DataFrame) -> DataFrame:
    """Add source group and year from the file path and turn NaN means into null."""
    return (raw.withColumn("grp", source_group(F.col("source_file")))
               .withColumn("year", source_year(F.col("source_file")))
               .withColumn("arithmetic_mean", nan_to_null(F.col("arithmetic_mean"))))


def rejection() -> Column:
    """Why a raw reading is set aside, null for a good one."""
    bad_key = F.lit(False)
    for k in READING_KEY:
        bad_key = bad_key | F.col(k).isNull()
    file = F.col("source_file")
    bad_name = F.coalesce(source_group(file) == "", F.lit(True)) | source_year(file).isNull()
    return F.when(bad_key, F.lit("null key")).when(bad_name, F.lit("file name"))


def set_aside(raw: DataFrame, origin: str) -> DataFrame:
    """The readings that ingestion leaves out, as delivered; copies of a row are counted, not repeated."""
    bad = raw.withColumn("reason", rejection()).where(F.col("reason").isNotNull())
    return (bad.groupBy(*bad.columns).agg(F.count(F.lit(1)).alias("copies"))
               .select(F.lit(origin).alias("origin"), *READING_KEY, "arithmetic_mean", "date_of_last_change",
                       "reason", "copies"))


def split_readings(raw: DataFrame) -> Split:
    """Separate rows with a null key column or an unparsable file name from the rest."""
    flagged = tag_readings(raw).withColumn("_reason", rejection())
    return Split(
        good=flagged.where(F.col("_reason").isNull()).drop("_reason"),
        quarantined=flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
    )


def revision_windows() -> tuple[WindowSpec, WindowSpec]:
    """The versions of a reading, the one to keep first: a window up to each row, and one over all of them.

    Both have the same order, so Spark computes them in one pass.
    """
    ordered = Window.partitionBy(*READING_KEY).orderBy(F.col("date_of_last_change").desc(),
                                                       F.col("arithmetic_mean").desc_nulls_last())
    return ordered, ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def latest_revision(good: DataFrame, extra: list[str] | None = None, count: int | None = None) -> DataFrame:
    """One row per reading key: the latest ``date_of_last_change`` wins, then the largest mean.

    ``n_versions`` counts the distinct revisions of the key. Rows equal in key and revision
    date are copies of one another, so distinct revision dates are distinct rows.

    The key is fine-grained (one monitor-day), so the single shuffle on it is never skewed;
    the window sorts within each partition. With the ``count`` of the rows, partitions are small
    enough to be sorted in memory; without it they spill if needed.
    """
    rows = good.select(*READING_COLUMNS, *(extra or []))
    if count is not None:
        rows = dealt_by_reading(rows, count)
    ordered, whole = revision_windows()
    return (rows.withColumn("_rn", F.row_number().over(ordered))
                .withColumn("n_versions", F.size(F.collect_set("date_of_last_change").over(whole)).cast("int"))
                .where(F.col("_rn") == 1)
                .drop("_rn"))


def ingest_readings(raw: DataFrame, count: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantined) for a raw daily-reading DataFrame of ``count`` rows, if that is known."""
    parts = split_readings(raw)
    return latest_revision(parts.good, count=count), parts.quarantined


def state_readings(raw: DataFrame, state: str) -> DataFrame:
    """The readings of one state, as ``ingest_readings`` has them, without moving those of other states.

    A revision may change the state's name but not its code, which is part of the key. So all versions
    under a code that ever carries the name are compared, and the name decides afterwards.
    """
    codes = raw.where(F.col("state_name") == state).select("state_code").distinct()
    own = raw.join(F.broadcast(codes), "state_code", "left_semi")
    return ingest_readings(own, own.count())[0].where(F.col("state_name") == state)


def ingest_aqi(raw: DataFrame) -> DataFrame:
    """One row per county and day: copies collapse; among distinct rows the largest AQI wins,
    then the most reporting sites. The key is a county-day, so no group is ever large."""
    w = Window.partitionBy(*AQI_KEY).orderBy(F.col("aqi").desc_nulls_last(),
                                              F.col("number_of_sites_reporting").desc_nulls_last(),
                                              F.col("defining_parameter"), F.col("category"),
                                              F.col("state_name"), F.col("county_name"))
    return (raw.withColumn("year", F.year("date"))
               .withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") == 1)
               .select("state_code", "county_code", "date", "year", "state_name", "county_name", "aqi",
                       "category", "defining_parameter", "number_of_sites_reporting"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per source file: input rows, exact repeats, superseded revisions and suspicious means.

    Rows that ingestion sets aside leave nothing in the readings table, so all of them count as superseded.

    Hardly any two rows share a reading, so nothing is gained by combining them before the shuffle. The
    narrow rows are dealt out by reading first, and flags are summed in place: (key, revision) -> key.
    Only the last level, the sums per file, has another shuffle, of one row per task and file.
    """
    x = F.col("arithmetic_mean")
    rows = dealt_by_reading(raw.select(*READING_KEY, "date_of_last_change", x), raw.count())
    flags = rows.select(
        *READING_KEY, "date_of_last_change",
        x.isNull().cast("int").alias("_null"),
        F.isnan(x).cast("int").alias("_nan"),
        (x < 0).cast("int").alias("_neg"),
        (F.datediff("date_of_last_change", "date_local") > 365).cast("int").alias("_late"),
    )
    sums = [F.sum(c).alias(c) for c in ("_rows", "_null", "_nan", "_neg", "_late")]
    per_version = (flags.groupBy(*READING_KEY, "date_of_last_change")
                        .agg(F.count(F.lit(1)).alias("_rows"),
                             *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c)
                               for c in ("_null", "_nan", "_neg", "_late")]))
    per_key = (per_version.groupBy(*READING_KEY)
                          .agg(*sums, F.count(F.lit(1)).alias("_versions"))
                          .withColumn("_good", rejection().isNull()))
    return (per_key.groupBy("source_file")
                   .agg(F.sum("_rows").alias("rows"),
                        F.sum("_versions").alias("_distinct"),
                        F.count_if("_good").alias("_kept"),
                        F.sum("_null").alias("null_means"),
                        F.sum("_nan").alias("nan_means"),
                        F.sum("_neg").alias("negative_means"),
                        F.sum("_late").alias("late_rows"))
                   .select("source_file", "rows",
                           (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
                           (F.col("_distinct") - F.col("_kept")).alias("superseded"),
                           "null_means", "nan_means", "negative_means", "late_rows"))
