"""Typed readers for the input tables.

Every table is read with a declared schema, so no inference pass runs over the files and a
column that changes type upstream fails loudly instead of silently turning into text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airpanel.sources.paths import is_folder

S, I, D, DT = T.StringType(), T.IntegerType(), T.DoubleType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_READING = _schema(
    ("state_code", S), ("county_code", S), ("site_num", S), ("parameter_code", S), ("poc", I),
    ("latitude", D), ("longitude", D), ("datum", S), ("parameter_name", S), ("sample_duration", S),
    ("pollutant_standard", S), ("date_local", DT), ("units_of_measure", S), ("event_type", S),
    ("observation_count", I), ("observation_percent", D), ("arithmetic_mean", D),
    ("first_max_value", D), ("first_max_hour", I), ("aqi", I), ("method_code", S),
    ("method_name", S), ("local_site_name", S), ("address", S), ("state_name", S),
    ("county_name", S), ("city_name", S), ("cbsa_name", S), ("date_of_last_change", DT),
    ("source_file", S),
)

READING_SUPPLEMENT = T.StructType([DAILY_READING[name] for name in (
    "state_code", "county_code", "site_num", "parameter_code", "poc", "latitude", "longitude", "parameter_name",
    "date_local", "units_of_measure", "arithmetic_mean", "first_max_value", "aqi", "state_name", "county_name",
    "city_name", "date_of_last_change", "source_file")])

DAILY_AQI = _schema(
    ("state_name", S), ("county_name", S), ("state_code", S), ("county_code", S), ("date", DT),
    ("aqi", I), ("category", S), ("defining_parameter", S), ("defining_site", S),
    ("number_of_sites_reporting", I),
)

ANNUAL_AQI = _schema(
    ("state", S), ("county", S), ("year", I), ("days_with_aqi", I), ("good_days", I),
    ("moderate_days", I), ("unhealthy_for_sensitive_groups_days", I), ("unhealthy_days", I),
    ("very_unhealthy_days", I), ("hazardous_days", I), ("max_aqi", I), ("percentile_90_aqi", I),
    ("median_aqi", I), ("days_co", I), ("days_no2", I), ("days_ozone", I), ("days_pm25", I),
    ("days_pm10", I), ("source_file", S),
)

ED_VISITS = _schema(
    ("county", S), ("year", S), ("strata", S), ("strata_name", S), ("age_group", S),
    ("number_of_ed_visits", S), ("age_adjusted_ed_visit_rate", S), ("comment", S),
)

ASTHMA_DEATHS = _schema(
    ("county", S), ("years", S), ("number_of_deaths", S), ("age_adjusted_mortality_rate", D),
    ("comment", S), ("year", S), ("age", S),
)

ASTHMA_PREVALENCE = _schema(
    ("county", S), ("years", S), ("age_group", S), ("current_prevalence", D),
    ("lifetime_prevalence", D), ("comment", S),
)

COUNTY_REF = _schema(
    ("fips", S), ("state_code", S), ("county_code", S), ("state_name", S), ("county_name", S),
)

COUNTY_SHAPES = T.StructType([
    T.StructField("id", S, True),
    T.StructField("type", S, True),
    T.StructField("properties", T.StructType([
        T.StructField("name", S, True), T.StructField("state", S, True),
        T.StructField("lsad", S, True), T.StructField("census_area", D, True),
    ]), True),
    T.StructField("geometry", T.StructType([
        T.StructField("type", S, True),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(D))), True),
    ]), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "daily_reading": DAILY_READING,
    "reading_supplement": READING_SUPPLEMENT,
    "daily_aqi": DAILY_AQI,
    "annual_aqi": ANNUAL_AQI,
    "ed_visits": ED_VISITS,
    "asthma_deaths": ASTHMA_DEATHS,
    "asthma_prevalence": ASTHMA_PREVALENCE,
    "county_ref": COUNTY_REF,
    "county_shapes": COUNTY_SHAPES,
}


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_file(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream one input table from.

    A table stored as a folder of files is streamed as that folder; a table stored as one file
    is streamed from its parent folder with a filter that admits only that file name.
    """
    path = table_file(data_dir, name)
    if is_folder(spark, path):
        return path, None
    return os.path.dirname(path) or ".", os.path.basename(path)
