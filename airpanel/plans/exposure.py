"""Exposure jobs: daily files in, typed tables and yearly county statistics out.

Each job takes ``(spark, data_dir)``, reads the input tables of that folder and returns a
DataFrame. Jobs that produce a table also write it, partitioned, to the shared folder of the
session (``spark.checkpoint.dir``), and return the written table so later steps start from
stored data instead of re-running the lineage.

The ``*_SQL`` constants state the same results in plain SQL over the input tables (registered
as views under their names); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.functions.text import source_group, source_year
from airpanel.operators import air_quality, annual, ingest, nearest
from airpanel.operators.views import POLLUTANTS
from airpanel.plans.store import built, stored
from airpanel.session import HOME_STATE
from airpanel.sources import sinks
from airpanel.sources.csv_files import read_csv, write_csv
from airpanel.sources.paths import find_files, last_parts
from airpanel.sources.tables import DAILY_READING, read_table

READINGS_SCHEMA = T.StructType([
    T.StructField("state_code", T.StringType()), T.StructField("county_code", T.StringType()),
    T.StructField("site_num", T.StringType()), T.StructField("parameter_code", T.StringType()),
    T.StructField("poc", T.IntegerType()), T.StructField("date_local", T.DateType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("parameter_name", T.StringType()), T.StructField("units_of_measure", T.StringType()),
    T.StructField("state_name", T.StringType()), T.StructField("county_name", T.StringType()),
    T.StructField("city_name", T.StringType()), T.StructField("arithmetic_mean", T.DoubleType()),
    T.StructField("first_max_value", T.DoubleType()), T.StructField("aqi", T.IntegerType()),
    T.StructField("date_of_last_change", T.DateType()), T.StructField("n_versions", T.IntegerType()),
    T.StructField("grp", T.StringType()), T.StructField("year", T.IntegerType()),
])
READINGS_OUTPUT = ingest.READING_COLUMNS + ["n_versions"]


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings (latest revision per key) as a lazy DataFrame."""
    raw = read_table(spark, data_dir, "daily_reading")
    return ingest.ingest_readings(raw, raw.count())[0]


def _write_readings(spark: SparkSession, data_dir: str, folder: str) -> None:
    raw = read_table(spark, data_dir, "daily_reading")
    readings, quarantined = ingest.ingest_readings(raw, raw.count())
    sinks.write_partitioned(readings.select(*READINGS_OUTPUT), f"{folder}/table", ["grp", "year"])
    sinks.write_table(quarantined, f"{folder}/quarantine")


def ingest_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily readings into the readings table (partitioned by grp and year).

    Rows with a null key column or a file name without group and year go to a quarantine
    table beside it. Every run writes the whole table to a new folder, so a rerun after a stop
    gives the same result.
    """
    return readings_table(spark, data_dir, again=True)


def readings_table(spark: SparkSession, data_dir: str, again: bool = False) -> DataFrame:
    """The stored readings table (built first if there is none for these inputs)."""
    return stored(spark, data_dir, "readings", READINGS_SCHEMA, READINGS_OUTPUT,
                  lambda folder: _write_readings(spark, data_dir, folder), again)


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, exact repeats, superseded revisions, null/NaN/negative means, late rows."""
    return ingest.quality_report(read_table(spark, data_dir, "daily_reading"))


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of both deliveries that ingestion sets aside, with the reason."""
    first, later = (ingest.set_aside(read_table(spark, data_dir, name), name)
                    for name in ("daily_reading", "reading_supplement"))
    return first.unionByName(later)


PARTICLE_STATS_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()), T.StructField("county", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("particle", T.StringType()),
    T.StructField("measurement", T.StringType()), T.StructField("days_recorded", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["avg_val", "variance", "min_val", *annual.QUANTILE_COLUMNS, "max_val"]],
    T.StructField("year", T.IntegerType()),
])


def annual_particle_stats(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Per (year, source group, county) of one state: labels, distinct days and statistics of daily
    means of its readings, written as the yearly table partitioned by year."""
    return particle_stats_table(spark, data_dir, state, again=True)


def particle_stats_table(spark: SparkSession, data_dir: str, state: str = HOME_STATE, again: bool = False) -> DataFrame:
    """The stored yearly particle statistics of one state."""
    def write(folder: str) -> None:
        readings = ingest.state_readings(read_table(spark, data_dir, "daily_reading"), state)
        sinks.write_partitioned(annual.particle_stats(readings, state), f"{folder}/table", ["year"])

    return stored(spark, data_dir, f"particle_stats_{state}", PARTICLE_STATS_SCHEMA, annual.PARTICLE_COLUMNS, write, again)


def both_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings of the first delivery and of the supplement, with the columns that both have."""
    first, later = (read_table(spark, data_dir, name) for name in ("daily_reading", "reading_supplement"))
    return first.select(*later.columns).unionByName(later)


def all_particle_stats_table(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """The stored yearly particle statistics of one state over the readings of both deliveries."""
    def write(folder: str) -> None:
        readings = ingest.state_readings(both_deliveries(spark, data_dir), state)
        sinks.write_partitioned(annual.particle_stats(readings, state), f"{folder}/table", ["year"])

    return stored(spark, data_dir, f"all_particle_stats_{state}", PARTICLE_STATS_SCHEMA, annual.PARTICLE_COLUMNS, write)


def published_readings(spark: SparkSession, folder: str, years: list[int] | None = None,
                       groups: list[str] | None = None) -> DataFrame:
    """Raw readings from the published CSV files below ``folder``, told apart by folder and file name.

    With ``years`` or ``groups`` only the files that carry these in their names are opened.
    """
    files = find_files(spark, folder, "*.csv").withColumn("name", last_parts(F.col("path")))
    if years is not None:
        files = files.where(source_year(F.col("name")).isin(years))
    if groups is not None:
        files = files.where(source_group(F.col("name")).isin(groups))
    columns = T.StructType([f for f in DAILY_READING if f.name != "source_file"])
    rows = read_csv(spark, sorted(r["path"] for r in files.select("path").collect()), columns)
    return rows.withColumn("source_file", last_parts(F.col("file"))).drop("file")


def csv_yearly_stats(spark: SparkSession, folder: str, out: str, state: str = HOME_STATE,
                     years: list[int] | None = None, groups: list[str] | None = None) -> DataFrame:
    """Yearly county statistics from the published CSV files, exported as CSV to ``out`` and read from there."""
    readings = ingest.state_readings(published_readings(spark, folder, years, groups), state)
    write_csv(annual.particle_stats(readings, state), out)
    schema = T.StructType([PARTICLE_STATS_SCHEMA[c] for c in annual.PARTICLE_COLUMNS])
    return read_csv(spark, [out], schema).drop("file")


def approx_particle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particle statistics of every state with quantile sketches; days are counted exactly."""
    return annual.approx_particle_stats(readings_table(spark, data_dir))


AQI_STATS_SCHEMA = T.StructType([
    T.StructField("county", T.StringType()), T.StructField("definition", T.LongType()),
    T.StructField("aqi", T.DoubleType()), T.StructField("days_recorded", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["avg_val", "variance", "min_val", *annual.QUANTILE_COLUMNS, "max_val", "sites_avg"]],
    T.StructField("year", T.IntegerType()),
])


def aqi_stats_frame(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    return annual.aqi_stats(read_table(spark, data_dir, "daily_aqi"), state)


def annual_aqi_stats(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Per (year, county) of one state: statistics of daily county AQI, written partitioned by year."""
    return stored(spark, data_dir, f"aqi_stats_{state}", AQI_STATS_SCHEMA, annual.AQI_COLUMNS, lambda folder:
                  sinks.write_partitioned(aqi_stats_frame(spark, data_dir, state), f"{folder}/table", ["year"]), again=True)


DAILY_AQI_SCHEMA = T.StructType([
    T.StructField("state_code", T.StringType()), T.StructField("county_code", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("state_name", T.StringType()),
    T.StructField("county_name", T.StringType()), T.StructField("aqi", T.IntegerType()),
    T.StructField("category", T.StringType()), T.StructField("defining_parameter", T.StringType()),
    T.StructField("number_of_sites_reporting", T.IntegerType()), T.StructField("year", T.IntegerType()),
])
DAILY_AQI_OUTPUT = ["state_code", "county_code", "date", "year", "state_name", "county_name", "aqi",
                    "category", "defining_parameter", "number_of_sites_reporting"]


def ingest_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily county AQI into one row per county and day, written partitioned by year."""
    rows = ingest.ingest_aqi(read_table(spark, data_dir, "daily_aqi"))
    return stored(spark, data_dir, "daily_aqi", DAILY_AQI_SCHEMA, DAILY_AQI_OUTPUT,
                  lambda folder: sinks.write_partitioned(rows, f"{folder}/table", ["year"]), again=True)


def unhealthy_episodes(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Episodes of days that are unhealthy for sensitive groups, per county of every state."""
    return annual.unhealthy_episodes(ingest.ingest_aqi(read_table(spark, data_dir, "daily_aqi")), threshold)


def aqi_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily county AQI of all states, with values from monitor readings where none was published."""
    published = ingest.ingest_aqi(read_table(spark, data_dir, "daily_aqi"))
    return air_quality.fill_aqi_gaps(published, readings_table(spark, data_dir))


def ozone_design_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties against the ozone standard, over the readings of both deliveries."""
    raw = both_deliveries(spark, data_dir)
    return air_quality.ozone_design_values(ingest.ingest_readings(raw, raw.count())[0])


ANNUAL_AQI_COLUMNS = ["state", "county", "year", "days_with_aqi", "good_days", "median_aqi", "days_co",
                      "days_no2", "days_ozone", "days_pm25", "days_pm10", "good_pct"]
_YEAR_IN_NAME = r"(20[0-9]{2})"


def annual_aqi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly summary rows with the year taken from the file name; files without one are skipped."""
    raw = read_table(spark, data_dir, "annual_aqi")
    named = raw.withColumn("_y", F.regexp_extract("source_file", _YEAR_IN_NAME, 1))
    return (named.where(F.col("_y") != "").dropDuplicates()
                 .withColumn("year", F.col("_y").cast("int"))
                 .withColumn("good_pct", F.try_divide(F.lit(100.0) * F.col("good_days"), F.col("days_with_aqi")))
                 .select(*ANNUAL_AQI_COLUMNS))


def skipped_annual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the yearly summaries without a 20xx year in the name, with their row counts."""
    raw = read_table(spark, data_dir, "annual_aqi")
    return (raw.where(F.regexp_extract("source_file", _YEAR_IN_NAME, 1) == "")
               .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")))


def exposure_all_counties(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Yearly ozone, NO and NO2 level of every county of one state, the nearest monitored county's where it has none."""
    levels = nearest.county_levels(readings_table(spark, data_dir), list(POLLUTANTS))
    return nearest.borrowed_levels(sinks.staged(levels), read_table(spark, data_dir, "county_ref").where(F.col("state_name") == state),
                                   nearest.centres(read_table(spark, data_dir, "county_shapes")))


def aqi_day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county-year: days and good days from the daily AQI rows against the yearly summaries."""
    daily = ingest.ingest_aqi(read_table(spark, data_dir, "daily_aqi"))
    return annual.aqi_day_reconciliation(daily, annual_aqi_rows(spark, data_dir))


def load_annual_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the yearly county AQI summaries; the skipped files and their row counts are written
    beside the result so the loss is visible."""
    built(spark, data_dir, "annual_aqi_skipped",
          lambda folder: sinks.write_table(skipped_annual_files(spark, data_dir), f"{folder}/table"), again=True)
    return annual_aqi_rows(spark, data_dir)


# --- the same results in SQL -------------------------------------------------------------------

READINGS_CTE = r"""
tagged AS (
  SELECT *, regexp_extract(source_file, 'daily_(.*)_', 1) AS grp,
         TRY_CAST(NULLIF(regexp_extract(source_file, '([0-9]{4})\.csv', 1), '') AS INTEGER) AS year,
         CASE WHEN isnan(arithmetic_mean) THEN NULL ELSE arithmetic_mean END AS am
  FROM (SELECT DISTINCT * FROM daily_reading)
  WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND site_num IS NOT NULL
    AND parameter_code IS NOT NULL AND poc IS NOT NULL AND date_local IS NOT NULL
    AND source_file IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_local, source_file
                            ORDER BY date_of_last_change DESC, am DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_local, source_file) AS nv
  FROM tagged WHERE grp <> '' AND year IS NOT NULL
),
readings AS (
  SELECT state_code, county_code, site_num, parameter_code, poc, date_local, source_file, grp, year,
         parameter_name, units_of_measure, state_name, county_name, city_name, am AS arithmetic_mean,
         first_max_value, aqi, date_of_last_change, CAST(nv AS INTEGER) AS n_versions
  FROM ranked WHERE rn = 1
)"""

READINGS_QUARANTINE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS origin, state_code, county_code, site_num, parameter_code, poc, date_local, source_file, arithmetic_mean,
       date_of_last_change, reason, copies
FROM (SELECT *, count(*) AS copies,
             CASE WHEN state_code IS NULL OR county_code IS NULL OR site_num IS NULL OR parameter_code IS NULL OR poc IS NULL
                       OR date_local IS NULL OR source_file IS NULL THEN 'null key'
                  WHEN regexp_extract(source_file, 'daily_(.*)_', 1) = ''
                       OR regexp_extract(source_file, '([0-9]{{4}})\\.csv', 1) = '' THEN 'file name' END AS reason
      FROM {name} GROUP BY ALL)
WHERE reason IS NOT NULL""" for name in ("daily_reading", "reading_supplement"))

INGEST_DAILY_READINGS_SQL = f"WITH {READINGS_CTE}\nSELECT * FROM readings"

PARTICLE_STATS_CTE = READINGS_CTE + r""",
pbase AS (
  SELECT year, grp, county_name AS county, date_local, site_num, poc, parameter_code, source_file,
         city_name, parameter_name, units_of_measure, arithmetic_mean AS x
  FROM readings WHERE state_name = 'Aurelia'
),
pfirst AS (
  SELECT year, grp, county, city_name AS city, parameter_name AS particle, units_of_measure AS measurement
  FROM (SELECT *, row_number() OVER (PARTITION BY year, grp, county
                                     ORDER BY date_local, site_num, poc, parameter_code, source_file) AS rn
        FROM pbase) WHERE rn = 1
),
pagg AS (
  SELECT year, grp, county, count(DISTINCT date_local) AS days_recorded, avg(x) AS avg_val,
         var_samp(x) AS variance, min(x) AS min_val,
         quantile_cont(x, 0.10) AS percentile_10, quantile_cont(x, 0.25) AS percentile_25,
         quantile_cont(x, 0.75) AS percentile_75, quantile_cont(x, 0.90) AS percentile_90,
         max(x) AS max_val
  FROM pbase GROUP BY year, grp, county
),
particle_stats AS (
  SELECT a.year, a.grp, a.county, f.city, f.particle, f.measurement, a.days_recorded, a.avg_val,
         a.variance, a.min_val, a.percentile_10, a.percentile_25, a.percentile_75, a.percentile_90, a.max_val
  FROM pagg a JOIN pfirst f USING (year, grp, county)
)"""

ANNUAL_PARTICLE_STATS_SQL = f"WITH {PARTICLE_STATS_CTE}\nSELECT * FROM particle_stats"

ANNUAL_AQI_STATS_SQL = r"""
WITH base AS (SELECT DISTINCT * FROM daily_aqi WHERE state_name = 'Aurelia')
SELECT CAST(year(date) AS INTEGER) AS year, county_name AS county,
       count(DISTINCT defining_parameter) AS definition, avg(aqi::DOUBLE) AS aqi,
       count(DISTINCT date) AS days_recorded, avg(aqi::DOUBLE) AS avg_val, var_samp(aqi::DOUBLE) AS variance,
       min(aqi)::DOUBLE AS min_val,
       quantile_cont(aqi::DOUBLE, 0.10) AS percentile_10, quantile_cont(aqi::DOUBLE, 0.25) AS percentile_25,
       quantile_cont(aqi::DOUBLE, 0.75) AS percentile_75, quantile_cont(aqi::DOUBLE, 0.90) AS percentile_90,
       max(aqi)::DOUBLE AS max_val, avg(number_of_sites_reporting::DOUBLE) AS sites_avg
FROM base GROUP BY 1, 2
"""

INGEST_DAILY_AQI_SQL = r"""
SELECT state_code, county_code, date, CAST(year(date) AS INTEGER) AS year, state_name, county_name, aqi,
       category, defining_parameter, number_of_sites_reporting
FROM (SELECT *, row_number() OVER (PARTITION BY state_code, county_code, date
                                   ORDER BY aqi DESC NULLS LAST, number_of_sites_reporting DESC NULLS LAST,
                                            defining_parameter, category, state_name, county_name) AS rn
      FROM daily_aqi)
WHERE rn = 1
"""

UNHEALTHY_EPISODES_SQL = f"""
WITH bad AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY state_code, county_code ORDER BY date) AS INTEGER) AS run
             FROM ({INGEST_DAILY_AQI_SQL}) WHERE aqi > 100)
SELECT state_code, county_code, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days,
       max(aqi) AS peak_aqi, arg_min(date, -aqi * 100000 + (date - DATE '1970-01-01')) AS peak_date, avg(aqi) AS mean_aqi
FROM bad WHERE date IS NOT NULL GROUP BY state_code, county_code, run"""

ANNUAL_AQI_CTE = r"""
annual AS (
  SELECT state, county, CAST(regexp_extract(source_file, '(20[0-9]{2})', 1) AS INTEGER) AS year,
         days_with_aqi, good_days, median_aqi, days_co, days_no2, days_ozone, days_pm25, days_pm10,
         CASE WHEN days_with_aqi = 0 OR days_with_aqi IS NULL THEN NULL
              ELSE 100.0::DOUBLE * good_days / days_with_aqi END AS good_pct
  FROM (SELECT DISTINCT * FROM annual_aqi)
  WHERE regexp_extract(source_file, '(20[0-9]{2})', 1) <> ''
)"""

LOAD_ANNUAL_AQI_SQL = f"WITH {ANNUAL_AQI_CTE}\nSELECT * FROM annual"

READING_QUALITY_REPORT_SQL = r"""
WITH f AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE arithmetic_mean IS NULL) AS null_means,
         count(*) FILTER (WHERE isnan(arithmetic_mean)) AS nan_means,
         count(*) FILTER (WHERE arithmetic_mean < 0) AS negative_means,
         count(*) FILTER (WHERE date_of_last_change - date_local > 365) AS late_rows
  FROM daily_reading GROUP BY source_file
),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM daily_reading) GROUP BY source_file),
k AS (SELECT source_file, count(*) AS keys
      FROM (SELECT DISTINCT state_code, county_code, site_num, parameter_code, poc, date_local, source_file
            FROM daily_reading
            WHERE regexp_matches(source_file, 'daily_(.+)_') AND regexp_matches(source_file, '[0-9]{4}\.csv')
              AND COLUMNS(['state_code', 'county_code', 'site_num', 'parameter_code', 'poc', 'date_local', 'source_file']) IS NOT NULL)
      GROUP BY source_file)
SELECT f.source_file, f.rows, f.rows - d.distinct_rows AS exact_repeats, d.distinct_rows - coalesce(k.keys, 0) AS superseded,
       f.null_means, f.nan_means, f.negative_means, f.late_rows
FROM f JOIN d USING (source_file) LEFT JOIN k USING (source_file)
"""

SKIPPED_ANNUAL_FILES_SQL = """
SELECT source_file, count(*) AS rows FROM annual_aqi
WHERE NOT regexp_matches(source_file, '20[0-9]{2}') GROUP BY source_file
"""

AQI_GAP_FILL_SQL = f"""
WITH {READINGS_CTE},
published AS ({INGEST_DAILY_AQI_SQL}),
days AS (SELECT state_code, county_code, date_local AS date, max(aqi) AS aqi,
                min_by(parameter_name, (-aqi, parameter_name)) AS name, count(DISTINCT site_num) AS sites
         FROM readings WHERE aqi IS NOT NULL GROUP BY ALL)
SELECT state_code, county_code, date, aqi, category, defining_parameter, number_of_sites_reporting, 'published' AS source
FROM published
UNION ALL
SELECT state_code, county_code, date, aqi,
       CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate' WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN aqi <= 200 THEN 'Unhealthy' WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END,
       CASE name WHEN 'Carbon monoxide' THEN 'CO' WHEN 'Nitrogen dioxide (NO2)' THEN 'NO2' WHEN 'Sulfur dioxide' THEN 'SO2'
                 ELSE name END, CAST(sites AS INTEGER), 'readings'
FROM days ANTI JOIN published USING (state_code, county_code, date)
"""

# The latest revision of each key has the largest date of change, as among the readings of one delivery.
OZONE_DESIGN_VALUES_SQL = """
WITH raw AS (
  SELECT state_code, county_code, site_num, parameter_code, poc, date_local, source_file, parameter_name, units_of_measure,
         first_max_value, arithmetic_mean, date_of_last_change FROM daily_reading
  UNION ALL
  SELECT state_code, county_code, site_num, parameter_code, poc, date_local, source_file, parameter_name, units_of_measure,
         first_max_value, arithmetic_mean, date_of_last_change FROM reading_supplement),
kept AS (
  SELECT * FROM raw
  WHERE COLUMNS(['state_code', 'county_code', 'site_num', 'parameter_code', 'poc', 'date_local', 'source_file']) IS NOT NULL
    AND regexp_matches(source_file, 'daily_(.+)_') AND regexp_matches(source_file, '[0-9]{4}[.]csv')
  QUALIFY row_number() OVER (
    PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_local, source_file
    ORDER BY date_of_last_change DESC, CASE WHEN NOT isnan(arithmetic_mean) THEN arithmetic_mean END DESC NULLS LAST) = 1),
days AS (
  SELECT state_code, county_code, site_num, date_local, max(first_max_value) AS level FROM kept
  WHERE parameter_name = 'Ozone' AND units_of_measure = 'Parts per million'
    AND first_max_value IS NOT NULL AND NOT isnan(first_max_value) GROUP BY ALL),
years AS (
  SELECT state_code, county_code, site_num, year(date_local) AS year, level FROM days
  QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num, year(date_local) ORDER BY level DESC, date_local) = 4),
sites AS (
  SELECT a.state_code, a.county_code, a.site_num, a.year, (a.level + b.level + c.level) / 3 AS v
  FROM years a JOIN years b ON (b.state_code, b.county_code, b.site_num, b.year) = (a.state_code, a.county_code, a.site_num, a.year - 1)
  JOIN years c ON (c.state_code, c.county_code, c.site_num, c.year) = (a.state_code, a.county_code, a.site_num, a.year - 2))
SELECT state_code, county_code, CAST(year AS INTEGER) AS year, min_by(site_num, (-v, site_num)) AS site_num, max(v) AS design_value,
       count(*) AS n_sites, round(max(v), 12) >= 0.071 AS exceeds
FROM sites GROUP BY ALL
"""

EXPOSURE_ALL_COUNTIES_SQL = f"""
WITH {READINGS_CTE},
levels AS (
  SELECT state_code || county_code AS fips, year, parameter_name AS pollutant, avg(arithmetic_mean) AS value
  FROM readings WHERE parameter_name IN ('Ozone', 'Nitric oxide (NO)', 'Nitrogen dioxide (NO2)')
  GROUP BY ALL HAVING avg(arithmetic_mean) IS NOT NULL),
rings AS (SELECT id, geometry.coordinates[1] AS ring FROM county_shapes WHERE len(geometry.coordinates[1]) > 0),
opened AS (SELECT id, CASE WHEN len(ring) > 1 AND ring[1] = ring[-1] THEN ring[:-2] ELSE ring END AS ring FROM rings),
centres AS (SELECT id AS fips, radians(list_avg(list_transform(ring, lambda p: p[1]))) AS lon,
                   radians(list_avg(list_transform(ring, lambda p: p[2]))) AS lat FROM opened),
wanted AS (
  SELECT c.fips, c.county_name AS county, w.year, w.pollutant
  FROM county_ref c CROSS JOIN (SELECT DISTINCT year, pollutant FROM levels) w WHERE c.state_name = 'Aurelia'),
own AS (SELECT fips, county, year, pollutant, value, fips AS donor_fips, 0.0::DOUBLE AS distance_km
        FROM wanted JOIN levels USING (fips, year, pollutant)),
pairs AS (
  SELECT w.*, l.value, l.fips AS donor_fips,
         2 * 6371 * asin(least(1, sqrt(sin((d.lat - c.lat) / 2) ** 2
                                       + cos(c.lat) * cos(d.lat) * sin((d.lon - c.lon) / 2) ** 2))) AS distance_km
  FROM wanted w ANTI JOIN own USING (fips, year, pollutant) JOIN centres c USING (fips)
  JOIN levels l ON l.year = w.year AND l.pollutant = w.pollutant JOIN centres d ON d.fips = l.fips)
SELECT fips, county, year, pollutant, value, donor_fips, distance_km FROM own
UNION ALL
SELECT fips, county, year, pollutant, value, donor_fips, distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY fips, year, pollutant ORDER BY distance_km, donor_fips) = 1
"""

AQI_DAY_RECONCILIATION_SQL = f"""WITH d AS ({INGEST_DAILY_AQI_SQL}),
ds AS (SELECT lower(state_name) AS s, county_name AS county, CAST(year(date) AS INTEGER) AS year,
              min(state_name) AS sd, count(DISTINCT date) AS daily_days,
              count(DISTINCT CASE WHEN category = 'Good' THEN date END) AS daily_good
       FROM d GROUP BY 1, 2, 3),
{ANNUAL_AQI_CTE},
ss AS (SELECT lower(state) AS s, county, year, min(state) AS st, max(days_with_aqi) AS summary_days,
              max(good_days) AS summary_good
       FROM annual GROUP BY 1, 2, 3)
SELECT coalesce(ds.sd, ss.st) AS state, coalesce(ds.county, ss.county) AS county, coalesce(ds.year, ss.year) AS year,
       daily_days, summary_days, daily_good, summary_good,
       daily_days - summary_days AS days_diff, daily_good - summary_good AS good_diff
FROM ds FULL OUTER JOIN ss ON ds.s = ss.s AND ds.county = ss.county AND ds.year = ss.year"""
