"""Cleaning of the health-outcome tables: names, periods, suppressed values, FIPS codes.

The health tables are published as text: counties spelled several ways, periods such as
'2014\\u20132016', counts with thousands commas and suppressed rates left empty. These
operators turn them into typed (county, year, value) rows that join with the exposure data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.text import count_or_null, decimal_or_null, normalize_county, period_years

AGE_STRATA = {"0-17": "child", "18+": "adult"}


def county_names(*tables: DataFrame) -> DataFrame:
    """Every distinct raw county text of the given tables with its normalised name."""
    raw = None
    for t in tables:
        part = t.select(F.col("county").alias("raw"))
        raw = part if raw is None else raw.unionByName(part)
    return raw.distinct().select("raw", normalize_county(F.col("raw")).alias("name"))


def state_counties(county_ref: DataFrame, state: str) -> DataFrame:
    """(county_name, fips) of one state; the dimension is a few hundred rows at most."""
    return county_ref.where(F.col("state_name") == state).select("county_name", "fips")


def attach_fips(names: DataFrame, county_ref: DataFrame, state: str, name_col: str = "name") -> DataFrame:
    """Left join of normalised names with the state's counties (exact, case-sensitive match)."""
    dim = state_counties(county_ref, state).withColumnRenamed("county_name", name_col)
    return names.join(dim, name_col, "left")


def clean_ed_visits(ed: DataFrame, state: str = "Aurelia") -> DataFrame:
    """Typed child and adult ED visit rates per (county, year, age).

    Copies collapse first, then names are normalised; two spellings of one county in the same
    year and age are averaged. Suppressed (null) rates are dropped, zeros kept.
    """
    age = F.when(F.col("strata_name") == "0-17", F.lit("child")).when(F.col("strata_name") == "18+", F.lit("adult"))
    rows = (ed.where((F.col("strata") == "Age groups") & F.col("strata_name").isin(*AGE_STRATA))
              .select("county", "year", "strata", "strata_name", "age_adjusted_ed_visit_rate")
              .distinct()
              .select(normalize_county(F.col("county")).alias("county"),
                      F.col("year").try_cast("int").alias("year"),
                      age.alias("age"),
                      decimal_or_null(F.col("age_adjusted_ed_visit_rate")).alias("rate"))
              .where(F.col("rate").isNotNull() & (F.col("county") != state)))
    return rows.groupBy("county", "year", "age").agg(F.avg("rate").alias("rate"))


def safe_numeric(ed: DataFrame) -> DataFrame:
    """Counts and rates read from text without failing: bad text gives null, never NaN."""
    return (ed.distinct()
              .select("county", "year", "strata", "strata_name",
                      count_or_null(F.col("number_of_ed_visits")).alias("visits"),
                      decimal_or_null(F.col("age_adjusted_ed_visit_rate")).alias("rate")))


def rate_disparity(ed: DataFrame) -> DataFrame:
    """ED visit rate of each race or ethnicity group next to the whole population's, per county and year.

    Copies count once; rows of one county under several spellings are averaged. Suppressed rates are left
    out, zeros are real.
    """
    rates = (ed.where(F.col("strata").isin("Race/ethnicity", "Total population")).distinct()
               .select(normalize_county(F.col("county")).alias("county"), F.col("year").try_cast("int").alias("year"),
                       "strata", F.col("strata_name").alias("population_group"),
                       decimal_or_null(F.col("age_adjusted_ed_visit_rate")).alias("rate"))
               .groupBy("county", "year", "strata", "population_group").agg(F.avg("rate").alias("rate")))
    total = F.avg(F.when(F.col("strata") == "Total population", F.col("rate"))).over(Window.partitionBy("county", "year"))
    return (rates.withColumn("total_rate", total)
                 .where((F.col("strata") == "Race/ethnicity") & F.col("rate").isNotNull())
                 .select("county", "year", "population_group", "rate", "total_rate",
                         F.try_divide("rate", "total_rate").alias("ratio")))


def expand_periods(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """One row per source row and calendar year of its period (``years`` column)."""
    return df.select(*keep, F.explode(period_years(F.col("years"))).alias("year"), value)


def yearly_values(df: DataFrame, value: str, county_ref: DataFrame, state: str) -> DataFrame:
    """Period rows -> mean value per (county, year, fips) of the state's matched counties."""
    expanded = expand_periods(df.distinct(), value, ["county"])
    named = expanded.select(normalize_county(F.col("county")).alias("county"), "year", F.col(value).alias("value"))
    dim = state_counties(county_ref, state).withColumnRenamed("county_name", "county")
    return (named.where(F.col("value").isNotNull())
                 .join(dim, "county")
                 .groupBy("county", "year", "fips")
                 .agg(F.avg("value").alias("value")))


def rate_summary(clean: DataFrame, age: str = "child") -> DataFrame:
    """Per county: mean, sample std and count of yearly rates of one age group, ranked by mean.

    The ranking window runs over one row per county (a bounded set), not over raw rows.
    """
    per_county = (clean.where(F.col("age") == age).groupBy("county")
                       .agg(F.avg("rate").alias("mean_rate"), F.stddev_samp("rate").alias("std_rate"),
                            F.count("rate").alias("n")))
    order = Window.orderBy(F.col("mean_rate").desc(), F.col("county"))
    return per_county.withColumn("rank", F.row_number().over(order))


def rate_by_year(clean: DataFrame) -> DataFrame:
    """Average rate over the counties present, per (year, age)."""
    return (clean.groupBy("year", "age")
                 .agg(F.avg("rate").alias("avg_rate"), F.count_distinct("county").alias("n_counties")))


def dense_codes(df: DataFrame, column: str, code: str) -> DataFrame:
    """(value, code) with code = number of distinct smaller values, from the distinct values only."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return values.withColumn(code, (F.dense_rank().over(Window.orderBy(column)) - 1).cast("int"))


def label_encode(clean: DataFrame) -> DataFrame:
    """Integer codes 0..k-1 for county, year and age in sorted order."""
    out = clean
    for column, code in (("county", "county_code"), ("year", "year_code"), ("age", "age_code")):
        out = out.join(dense_codes(clean, column, code), column, "left")
    return out.select("county", "year", "age", "rate", "county_code", "year_code", "age_code")
