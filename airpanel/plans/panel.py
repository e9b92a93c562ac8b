"""Panel jobs: exposure-outcome panel, its reshapes, demeaning and imputation, and the AQI
summaries that feed the simple regressions and trend charts.

``FROM_YEAR`` splits history (training) from the new years that are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators import panel as P
from airpanel.plans import exposure
from airpanel.plans import health as health_plans
from airpanel.session import HOME_STATE

FROM_YEAR = 2023


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.particle_stats_table(spark, data_dir)


def _ed(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_plans.ed_clean_frame(spark, data_dir)


def pollutant_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly county means of ozone, NO and NO2 side by side."""
    return P.pollutant_wide(_stats(spark, data_dir))


def exposure_outcome_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant levels of each county-year with its child and adult ED rates."""
    return P.exposure_outcome(pollutant_wide(spark, data_dir), _ed(spark, data_dir))


def county_baseline(spark: SparkSession, data_dir: str, from_year: int = FROM_YEAR) -> DataFrame:
    """Mean ED rate per county over the history years, added back to predicted differences."""
    return P.county_baseline(exposure_outcome_panel(spark, data_dir), from_year)


def demean_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutants and ED rate minus each county's own mean (ages pooled)."""
    return P.demean_by(exposure_outcome_panel(spark, data_dir), ["county"], [*P.POLLUTANT_COLUMNS, "rate"])


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training matrix of the interaction regression: demeaned, gaps filled, incomplete rows dropped."""
    return P.impute_group_mean(demean_county(spark, data_dir))


def impute_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-model panel with gaps filled by the overall mean of each pollutant."""
    tree = P.tree_panel(_stats(spark, data_dir), _ed(spark, data_dir))
    return P.fill_with(tree, P.column_means(tree, P.POLLUTANT_COLUMNS))


def impute_demean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-model panel with pollutants demeaned within county, plus the age code."""
    demeaned = P.demean_by(impute_global_mean(spark, data_dir), ["county"], P.POLLUTANT_COLUMNS)
    return demeaned.select("year", "county", "age", P.age_code(F.col("age")).alias("age_code"), "rate",
                           *P.POLLUTANT_COLUMNS)


def hist_demean(spark: SparkSession, data_dir: str, from_year: int = FROM_YEAR) -> DataFrame:
    """New-year pollutant levels relative to each county's historical panel mean."""
    new = pollutant_wide(spark, data_dir).where(F.col("year") >= from_year)
    history = exposure_outcome_panel(spark, data_dir).where(F.col("year") < from_year)
    return P.hist_demean(new, history)


def latest_non_null(spark: SparkSession, data_dir: str, from_year: int = FROM_YEAR) -> DataFrame:
    """Most recent non-null yearly mean of each pollutant per county, from ``from_year`` on."""
    return P.latest_non_null(pollutant_wide(spark, data_dir).where(F.col("year") >= from_year))


def forecast_features(spark: SparkSession, data_dir: str, from_year: int = FROM_YEAR) -> DataFrame:
    """Latest county-demeaned pollutant levels, one row per county and age, for scoring."""
    latest = P.latest_features(hist_demean(spark, data_dir, from_year))
    return P.for_both_ages(latest).select("county", "age", *P.POLLUTANT_COLUMNS, "reference_year")


def feature_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance and count of each model feature per age group."""
    return P.feature_variance(exposure_outcome_panel(spark, data_dir), [*P.POLLUTANT_COLUMNS, "rate"])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per panel column and rows with any null."""
    return P.null_profile(exposure_outcome_panel(spark, data_dir), P.PANEL_COLUMNS)


def demean_particle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant and age: county-demeaned yearly level and ED rate."""
    return P.demean_particle_age(_stats(spark, data_dir), _ed(spark, data_dir))


def aqi_outcome_join(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Median AQI of each home-state county-year next to its child and adult ED rates."""
    return P.aqi_outcome(exposure.annual_aqi_rows(spark, data_dir), _ed(spark, data_dir), state)


def range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of year, median AQI and ED rate per age group."""
    return P.range_profile(aqi_outcome_join(spark, data_dir))


def good_day_pct(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Share of good-air days per county and year of one state."""
    return P.good_day_pct(exposure.annual_aqi_rows(spark, data_dir), state)


def pollutant_days_long(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Days each pollutant defined the AQI, per county, year and pollutant."""
    return P.pollutant_days_long(exposure.annual_aqi_rows(spark, data_dir), state)


def pollution_index(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Pollution burden per county-year: sum of standardised defining-day counts."""
    return P.pollution_index(exposure.annual_aqi_rows(spark, data_dir), state)


def pollution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of the pollution index over years."""
    idx = pollution_index(spark, data_dir)
    return idx.agg(F.regr_slope("pollution_index", "year").alias("slope"),
                   F.regr_intercept("pollution_index", "year").alias("intercept"),
                   F.regr_r2("pollution_index", "year").alias("r2"),
                   F.count(F.lit(1)).alias("n"))


# --- the same results in SQL -------------------------------------------------------------------

WIDE_CTE = """
wide AS (
  SELECT * FROM (
    SELECT year, county,
           avg(avg_val) FILTER (WHERE particle = 'Ozone') AS ozone,
           avg(avg_val) FILTER (WHERE particle = 'Nitric oxide (NO)') AS "no",
           avg(avg_val) FILTER (WHERE particle = 'Nitrogen dioxide (NO2)') AS no2
    FROM particle_stats
    WHERE particle IN ('Ozone', 'Nitric oxide (NO)', 'Nitrogen dioxide (NO2)') AND year IS NOT NULL AND county IS NOT NULL
    GROUP BY year, county)
  WHERE ozone IS NOT NULL OR "no" IS NOT NULL OR no2 IS NOT NULL
),
panel AS (SELECT w.year, w.county, e.age, e.rate, w.ozone, w."no", w.no2 FROM wide w JOIN ed_clean e USING (year, county))"""

PANEL_CTE = f"{exposure.PARTICLE_STATS_CTE}, {health_plans.ED_CLEAN_CTE}, {WIDE_CTE}"

POLLUTANT_WIDE_SQL = f"WITH {PANEL_CTE}\nSELECT * FROM wide"
EXPOSURE_OUTCOME_PANEL_SQL = f"WITH {PANEL_CTE}\nSELECT * FROM panel"
COUNTY_BASELINE_SQL = f"""WITH {PANEL_CTE}
SELECT county, avg(rate) AS baseline_mean, count(*) AS n FROM panel WHERE year < 2023 GROUP BY county"""

DEMEAN_CTE = PANEL_CTE + """,
demeaned AS (
  SELECT year, county, age, rate - avg(rate) OVER w AS rate, ozone - avg(ozone) OVER w AS ozone,
         "no" - avg("no") OVER w AS "no", no2 - avg(no2) OVER w AS no2
  FROM panel WINDOW w AS (PARTITION BY county)
)"""
DEMEAN_COUNTY_SQL = f"WITH {DEMEAN_CTE}\nSELECT * FROM demeaned"
IMPUTE_GROUP_MEAN_CTE = DEMEAN_CTE + """,
imputed AS (
  SELECT * FROM (
    SELECT year, county, age, CAST(age = 'child' AS INTEGER) AS is_child, rate,
           coalesce(ozone, avg(ozone) OVER w) AS ozone, coalesce("no", avg("no") OVER w) AS "no",
           coalesce(no2, avg(no2) OVER w) AS no2
    FROM demeaned WINDOW w AS (PARTITION BY county))
  WHERE rate IS NOT NULL AND ozone IS NOT NULL AND "no" IS NOT NULL AND no2 IS NOT NULL
)"""
IMPUTE_GROUP_MEAN_SQL = f"WITH {IMPUTE_GROUP_MEAN_CTE}\nSELECT * FROM imputed"

TREE_CTE = f"""{exposure.PARTICLE_STATS_CTE}, {health_plans.ED_CLEAN_CTE},
tp AS (
  SELECT s.year, s.county, e.age, e.rate, s.ozone, s."no", s.no2
  FROM (SELECT year, county, count(avg_val) AS nv,
               avg(avg_val) FILTER (WHERE particle = 'Ozone') AS ozone,
               avg(avg_val) FILTER (WHERE particle = 'Nitric oxide (NO)') AS "no",
               avg(avg_val) FILTER (WHERE particle = 'Nitrogen dioxide (NO2)') AS no2
        FROM particle_stats GROUP BY year, county) s
  JOIN ed_clean e USING (year, county) WHERE s.nv > 0
),
filled AS (
  SELECT year, county, age, rate, coalesce(ozone, avg(ozone) OVER ()) AS ozone,
         coalesce("no", avg("no") OVER ()) AS "no", coalesce(no2, avg(no2) OVER ()) AS no2
  FROM tp
)"""
IMPUTE_GLOBAL_MEAN_SQL = f"WITH {TREE_CTE}\nSELECT * FROM filled"
IMPUTE_DEMEAN_SQL = f"""WITH {TREE_CTE}
SELECT year, county, age, CAST(CASE age WHEN 'child' THEN 1 WHEN 'adult' THEN 0 END AS INTEGER) AS age_code, rate,
       ozone - avg(ozone) OVER w AS ozone, "no" - avg("no") OVER w AS "no", no2 - avg(no2) OVER w AS no2
FROM filled WINDOW w AS (PARTITION BY county)"""

HIST_CTE = PANEL_CTE + """,
hist AS (SELECT county, avg(ozone) AS h_ozone, avg("no") AS h_no, avg(no2) AS h_no2 FROM panel WHERE year < 2023 GROUP BY county),
hd AS (
  SELECT w.year, w.county, w.ozone - h.h_ozone AS ozone, w."no" - h.h_no AS "no", w.no2 - h.h_no2 AS no2
  FROM wide w JOIN hist h USING (county) WHERE w.year >= 2023
)"""
HIST_DEMEAN_SQL = f"WITH {HIST_CTE}\nSELECT * FROM hd"


def _latest_sql(src: str) -> str:
    return f"""
SELECT county, pollutant, max(year) AS year, arg_max(value, year) AS value FROM (
  SELECT county, 'ozone' AS pollutant, year, ozone AS value FROM {src}
  UNION ALL SELECT county, 'no', year, "no" FROM {src}
  UNION ALL SELECT county, 'no2', year, no2 FROM {src})
WHERE value IS NOT NULL GROUP BY county, pollutant"""


LATEST_NON_NULL_SQL = f"""WITH {PANEL_CTE}, new_wide AS (SELECT * FROM wide WHERE year >= 2023)
{_latest_sql('new_wide')}"""
FORECAST_FEATURES_CTE = HIST_CTE + f""",
latest AS ({_latest_sql('hd')}),
features AS (
  SELECT * FROM (
    SELECT county, max(value) FILTER (WHERE pollutant = 'ozone') AS ozone,
           max(value) FILTER (WHERE pollutant = 'no') AS "no", max(value) FILTER (WHERE pollutant = 'no2') AS no2,
           max(year) AS reference_year
    FROM latest GROUP BY county)
  WHERE ozone IS NOT NULL AND "no" IS NOT NULL AND no2 IS NOT NULL
)"""
FORECAST_FEATURES_SQL = f"""WITH {FORECAST_FEATURES_CTE}
SELECT county, age, ozone, "no", no2, reference_year FROM features, (VALUES ('child'), ('adult')) a(age)"""

FEATURE_VARIANCE_SQL = f"""WITH {PANEL_CTE}
SELECT age, 'ozone' AS feature, var_samp(ozone) AS variance, count(ozone) AS n FROM panel GROUP BY age
UNION ALL SELECT age, 'no', var_samp("no"), count("no") FROM panel GROUP BY age
UNION ALL SELECT age, 'no2', var_samp(no2), count(no2) FROM panel GROUP BY age
UNION ALL SELECT age, 'rate', var_samp(rate), count(rate) FROM panel GROUP BY age"""

_PANEL_COLS = ["year", "county", "age", "rate", "ozone", "no", "no2"]
NULL_PROFILE_SQL = f"""WITH {PANEL_CTE},
c AS (SELECT count(*) AS rows, {", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "c_{c}"' for c in _PANEL_COLS)},
             count(*) FILTER (WHERE {" OR ".join(f'"{c}" IS NULL' for c in _PANEL_COLS)}) AS c_any FROM panel)
""" + "\nUNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, "c_{c}" AS null_count, "c_{c}"::DOUBLE / NULLIF(rows, 0) AS null_fraction, rows FROM c"""
     for c in _PANEL_COLS]
    + ["SELECT '*any*', c_any, c_any::DOUBLE / NULLIF(rows, 0), rows FROM c"])

DEMEAN_PARTICLE_AGE_SQL = f"""WITH {exposure.PARTICLE_STATS_CTE}, {health_plans.ED_CLEAN_CTE},
x AS (SELECT * FROM (SELECT particle, year, county, age, avg(avg_val) AS x, max(rate) AS rate
                     FROM particle_stats JOIN ed_clean USING (year, county) GROUP BY particle, year, county, age)
      WHERE x IS NOT NULL)
SELECT particle, age, county, year, x - avg(x) OVER w AS x_demeaned, rate - avg(rate) OVER w AS y_demeaned,
       avg(x) OVER w AS x_mean
FROM x WINDOW w AS (PARTITION BY particle, age, county)"""

AQI_JOIN_CTE = f"""{exposure.ANNUAL_AQI_CTE}, {health_plans.ED_CLEAN_CTE},
a AS (SELECT county, year, avg(median_aqi::DOUBLE) AS median_aqi FROM annual WHERE lower(state) = 'aurelia' GROUP BY county, year),
aqi_join AS (SELECT a.county, a.year, e.age, a.median_aqi, e.rate FROM a JOIN ed_clean e USING (county, year))"""
AQI_OUTCOME_JOIN_SQL = f"WITH {AQI_JOIN_CTE}\nSELECT * FROM aqi_join"
RANGE_PROFILE_SQL = f"""WITH {AQI_JOIN_CTE}
SELECT age, min(year) AS min_year, max(year) AS max_year, min(median_aqi) AS min_x, max(median_aqi) AS max_x,
       min(rate) AS min_y, max(rate) AS max_y,
       count(*) FILTER (WHERE median_aqi IS NOT NULL AND rate IS NOT NULL) AS n, count(DISTINCT county) AS n_counties
FROM aqi_join GROUP BY age"""

GOOD_DAY_PCT_SQL = f"""WITH {exposure.ANNUAL_AQI_CTE}
SELECT county, year, avg(good_pct) AS pct FROM annual WHERE lower(state) = 'aurelia' GROUP BY county, year"""

POLLUTANT_DAYS_LONG_SQL = f"""WITH {exposure.ANNUAL_AQI_CTE},
h AS (SELECT * FROM annual WHERE lower(state) = 'aurelia')
SELECT county, year, pollutant, max(days) AS days FROM (
  SELECT county, year, 'CO' AS pollutant, days_co AS days FROM h
  UNION ALL SELECT county, year, 'NO2', days_no2 FROM h
  UNION ALL SELECT county, year, 'Ozone', days_ozone FROM h
  UNION ALL SELECT county, year, 'PM2.5', days_pm25 FROM h
  UNION ALL SELECT county, year, 'PM10', days_pm10 FROM h)
GROUP BY county, year, pollutant"""

_DAYS = ["days_co", "days_no2", "days_ozone", "days_pm25", "days_pm10"]
POLLUTION_INDEX_CTE = f"""{exposure.ANNUAL_AQI_CTE},
r AS (SELECT * FROM annual WHERE lower(state) = 'aurelia' AND {" AND ".join(f"{c} IS NOT NULL" for c in _DAYS)}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _DAYS)} FROM r),
idx AS (SELECT county, year, {" + ".join(f"(CASE WHEN s_{c} = 0 THEN 0 ELSE ({c} - m_{c}) / s_{c} END)" for c in _DAYS)}
               AS pollution_index FROM r, s)"""
POLLUTION_INDEX_SQL = f"WITH {POLLUTION_INDEX_CTE}\nSELECT * FROM idx"
POLLUTION_TREND_SQL = f"""WITH {POLLUTION_INDEX_CTE}
SELECT regr_slope(pollution_index, year) AS slope, regr_intercept(pollution_index, year) AS intercept,
       regr_r2(pollution_index, year) AS r2, count(*) AS n FROM idx"""
