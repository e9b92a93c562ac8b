"""Streaming jobs: the readings table and the yearly AQI statistics kept current as files arrive.

Each job streams the input table's files with an explicit schema, processes everything that is
there (``availableNow``) and returns the resulting table. The stream checkpoints live in the
shared folder, so a job started again after a stop resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpanel.session import HOME_STATE, table_path
from airpanel.sources import versions
from airpanel.sources.tables import SCHEMAS, stream_source
from airpanel.streaming import aqi as aqi_stream
from airpanel.streaming import readings as reading_stream

STREAM_READINGS_COLUMNS = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local",
                           "source_file", "arithmetic_mean", "date_of_last_change", "n_versions"]
STREAM_AQI_COLUMNS = ["year", "county", "days_recorded", "avg_val", "variance", "min_val", "percentile_10",
                      "percentile_90", "max_val", "sites_avg"]


def stream_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily readings into the readings table; latest revision per key, revisions counted."""
    path = table_path(spark, data_dir, "stream_readings")
    source, only = stream_source(spark, data_dir, "daily_reading")
    query = reading_stream.start_readings_stream(
        spark, source, path, table_path(spark, data_dir, "stream_readings_checkpoint"),
        table_path(spark, data_dir, "stream_readings_quarantine"), SCHEMAS["daily_reading"], file_filter=only)
    query.awaitTermination()
    return reading_stream.read_readings(spark, path).select(*STREAM_READINGS_COLUMNS)


def stream_daily_aqi_stats(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Stream daily county AQI and keep the state's yearly statistics current, year by year."""
    stats_path = table_path(spark, data_dir, f"stream_aqi_stats_{state}")
    source, only = stream_source(spark, data_dir, "daily_aqi")
    query = aqi_stream.start_aqi_stats_stream(
        spark, source, table_path(spark, data_dir, f"stream_aqi_daily_{state}"), stats_path,
        table_path(spark, data_dir, f"stream_aqi_checkpoint_{state}"), state, SCHEMAS["daily_aqi"], file_filter=only)
    query.awaitTermination()
    from airpanel.plans.exposure import AQI_STATS_SCHEMA

    return versions.read(spark, stats_path, AQI_STATS_SCHEMA).select(*STREAM_AQI_COLUMNS)


# --- the same results in SQL -------------------------------------------------------------------

def _stream_sql() -> tuple[str, str]:
    from airpanel.plans.exposure import ANNUAL_AQI_STATS_SQL, READINGS_CTE

    return (f"WITH {READINGS_CTE}\nSELECT {', '.join(STREAM_READINGS_COLUMNS)} FROM readings",
            f"SELECT {', '.join(STREAM_AQI_COLUMNS)} FROM ({ANNUAL_AQI_STATS_SQL})")


STREAM_DAILY_READINGS_SQL, STREAM_DAILY_AQI_STATS_SQL = _stream_sql()
