"""Health-outcome jobs: cleaned ED visits, deaths and prevalence per county and year.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_SQL`` constants state
the same results in SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpanel.operators import health
from airpanel.session import HOME_STATE
from airpanel.sources.tables import read_table


def ed_clean_frame(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    return health.clean_ed_visits(read_table(spark, data_dir, "ed_visits"), state)


def clean_ed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed child and adult ED visit rates (per 10,000) per county and year of the home state."""
    return ed_clean_frame(spark, data_dir)


def safe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """ED visit counts and rates read from text; text that is not a number becomes null."""
    return health.safe_numeric(read_table(spark, data_dir, "ed_visits"))


def _health_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, t) for t in ("ed_visits", "asthma_deaths", "asthma_prevalence")]


def normalize_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw county text of the health tables with its normalised spelling."""
    return health.county_names(*_health_tables(spark, data_dir))


def dim_lookup(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    """FIPS code of each normalised county name of the health tables (null when not a county)."""
    names = health.county_names(*_health_tables(spark, data_dir)).select("name").distinct()
    return health.attach_fips(names, read_table(spark, data_dir, "county_ref"), state).select("name", "fips")


def expand_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rows spread to one row per calendar year of their period."""
    deaths = read_table(spark, data_dir, "asthma_deaths").distinct()
    return health.expand_periods(deaths, "age_adjusted_mortality_rate", ["county", "years", "age"])


def death_rates_frame(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    deaths = read_table(spark, data_dir, "asthma_deaths").select("county", "years", "age_adjusted_mortality_rate", "age")
    return health.yearly_values(deaths, "age_adjusted_mortality_rate", read_table(spark, data_dir, "county_ref"), state)


def death_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asthma mortality per county and single year, both ages averaged, with FIPS."""
    return death_rates_frame(spark, data_dir)


def prevalence_frame(spark: SparkSession, data_dir: str, state: str = HOME_STATE) -> DataFrame:
    prev = read_table(spark, data_dir, "asthma_prevalence").select("county", "years", "age_group", "current_prevalence")
    return health.yearly_values(prev, "current_prevalence", read_table(spark, data_dir, "county_ref"), state)


def prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current asthma prevalence per county and single year, age groups averaged, with FIPS."""
    return prevalence_frame(spark, data_dir)


def ed_rate_summary(spark: SparkSession, data_dir: str, age: str = "child") -> DataFrame:
    """Per county: mean, sample std and count of yearly ED rates of one age group, ranked."""
    return health.rate_summary(ed_clean_frame(spark, data_dir), age)


def ed_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average ED visit rate per year and age group across counties."""
    return health.rate_by_year(ed_clean_frame(spark, data_dir))


def ed_rate_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """ED visit rate of each race or ethnicity group relative to the whole population."""
    return health.rate_disparity(read_table(spark, data_dir, "ed_visits"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted integer codes of county, year and age next to each ED rate row."""
    return health.label_encode(ed_clean_frame(spark, data_dir))


# --- the same results in SQL -------------------------------------------------------------------

def _trim_sql(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def norm_sql(c: str) -> str:
    """SQL form of the county-name rule (drop 'county', trim, title case after non-letters)."""
    t = _trim_sql(rf"regexp_replace({c}, '(?i)\s*county\s*', '', 'g')")
    return (f"array_to_string(list_transform(string_split({t}, ''), lambda ch, i: CASE WHEN i = 1 OR NOT "
            rf"regexp_matches(string_split({t}, '')[i - 1], '^\p{{L}}$') THEN upper(ch) ELSE lower(ch) END), '')")


_DECIMAL_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def decimal_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({_trim_sql(c)}, {_DECIMAL_SQL}) THEN TRY_CAST({_trim_sql(c)} AS DOUBLE) END"


ED_CLEAN_CTE = f"""
ed_clean AS (
  SELECT county, year, age, avg(rate) AS rate FROM (
    SELECT {norm_sql('county')} AS county, TRY_CAST(year AS INTEGER) AS year,
           CASE strata_name WHEN '0-17' THEN 'child' ELSE 'adult' END AS age,
           {decimal_sql('age_adjusted_ed_visit_rate')} AS rate
    FROM (SELECT DISTINCT county, year, strata, strata_name, age_adjusted_ed_visit_rate FROM ed_visits
          WHERE strata = 'Age groups' AND strata_name IN ('0-17', '18+'))
  ) WHERE rate IS NOT NULL AND county <> 'Aurelia'
  GROUP BY county, year, age
)"""

CLEAN_ED_VISITS_SQL = f"WITH {ED_CLEAN_CTE}\nSELECT * FROM ed_clean"

ED_RATE_DISPARITY_SQL = f"""
WITH r AS (SELECT {norm_sql('county')} AS county, TRY_CAST(year AS INTEGER) AS year, strata, strata_name,
                  {decimal_sql('age_adjusted_ed_visit_rate')} AS rate
           FROM (SELECT DISTINCT * FROM ed_visits)),
t AS (SELECT county, year, avg(rate) AS total_rate FROM r WHERE strata = 'Total population' GROUP BY county, year),
g AS (SELECT county, year, strata_name AS population_group, avg(rate) AS rate
      FROM r WHERE strata = 'Race/ethnicity' GROUP BY county, year, strata_name)
SELECT g.*, total_rate, rate / nullif(total_rate, 0) AS ratio
FROM g LEFT JOIN t ON g.county = t.county AND g.year = t.year WHERE rate IS NOT NULL"""

SAFE_NUMERIC_SQL = f"""
SELECT county, year, strata, strata_name,
       CASE WHEN regexp_matches({_trim_sql('number_of_ed_visits')}, '^[0-9]+$')
            THEN TRY_CAST({_trim_sql('number_of_ed_visits')} AS BIGINT) END AS visits,
       {decimal_sql('age_adjusted_ed_visit_rate')} AS rate
FROM (SELECT DISTINCT * FROM ed_visits)
"""

RAW_NAMES_CTE = """
raw_names AS (SELECT county AS raw FROM ed_visits UNION SELECT county FROM asthma_deaths
              UNION SELECT county FROM asthma_prevalence)"""

NORMALIZE_COUNTY_SQL = f"WITH {RAW_NAMES_CTE}\nSELECT raw, {norm_sql('raw')} AS name FROM raw_names"

HOME_COUNTIES_CTE = """
home AS (SELECT county_name AS county, fips FROM county_ref WHERE state_name = 'Aurelia')"""

DIM_LOOKUP_SQL = f"""WITH {RAW_NAMES_CTE}, {HOME_COUNTIES_CTE}
SELECT n.name, h.fips FROM (SELECT DISTINCT {norm_sql('raw')} AS name FROM raw_names) n
LEFT JOIN home h ON n.name = h.county"""


def periods_cte(name: str, table: str, replaced: tuple[str, ...] = ()) -> str:
    """Rows of ``table`` (copies once) spread over the years of their period; ``replaced``
    names input columns that the new ``year`` column supersedes."""
    excluded = ", ".join(("s", "e", "cl", *replaced))
    cl = r"regexp_replace(regexp_replace(years, '[^0-9]+', '-', 'g'), '^-+|-+$', '', 'g')"
    return f"""
{name} AS (
  SELECT * EXCLUDE ({excluded}), CAST(UNNEST(CASE WHEN e >= s THEN range(s, e + 1) ELSE [] END) AS INTEGER) AS year
  FROM (SELECT *, TRY_CAST(split_part(cl, '-', 1) AS INTEGER) AS s,
               COALESCE(TRY_CAST(split_part(cl, '-', 2) AS INTEGER), TRY_CAST(split_part(cl, '-', 1) AS INTEGER)) AS e
        FROM (SELECT *, {cl} AS cl FROM (SELECT DISTINCT * FROM {table})))
)"""


EXPAND_YEARS_SQL = f"""WITH {periods_cte('deaths_years', 'asthma_deaths', ('year',))}
SELECT county, years, age, year, age_adjusted_mortality_rate FROM deaths_years"""


def yearly_value_cte(name: str, periods: str, value: str) -> str:
    return f"""
{name} AS (
  SELECT county, year, fips, avg(v) AS value
  FROM (SELECT {norm_sql('county')} AS county, year, {value} AS v FROM {periods}) d
  JOIN home USING (county)
  WHERE v IS NOT NULL GROUP BY county, year, fips
)"""


DEATHS_CTE = (periods_cte("deaths_years", "asthma_deaths", ("year",)) + "," + HOME_COUNTIES_CTE + "," +
              yearly_value_cte("deaths", "deaths_years", "age_adjusted_mortality_rate"))
PREVALENCE_CTE = (periods_cte("prev_years", "asthma_prevalence") + "," +
                  yearly_value_cte("prevalence", "prev_years", "current_prevalence"))

DEATH_RATES_BY_YEAR_SQL = f"WITH {DEATHS_CTE}\nSELECT * FROM deaths"
PREVALENCE_BY_YEAR_SQL = f"WITH {HOME_COUNTIES_CTE}, {PREVALENCE_CTE}\nSELECT * FROM prevalence"

ED_RATE_SUMMARY_SQL = f"""WITH {ED_CLEAN_CTE},
s AS (SELECT county, avg(rate) AS mean_rate, stddev_samp(rate) AS std_rate, count(rate) AS n
      FROM ed_clean WHERE age = 'child' GROUP BY county)
SELECT *, CAST(row_number() OVER (ORDER BY mean_rate DESC, county) AS INTEGER) AS rank FROM s"""

ED_RATE_BY_YEAR_SQL = f"""WITH {ED_CLEAN_CTE}
SELECT year, age, avg(rate) AS avg_rate, count(DISTINCT county) AS n_counties FROM ed_clean GROUP BY year, age"""

LABEL_ENCODE_SQL = f"""WITH {ED_CLEAN_CTE}
SELECT county, year, age, rate,
       CAST(dense_rank() OVER (ORDER BY county) - 1 AS INTEGER) AS county_code,
       CAST(dense_rank() OVER (ORDER BY year) - 1 AS INTEGER) AS year_code,
       CAST(dense_rank() OVER (ORDER BY age) - 1 AS INTEGER) AS age_code
FROM ed_clean"""

