"""Yearly per-county summary statistics of daily values.

Particle statistics group readings by (year, source group, county). One county can hold a
large share of all readings, so nothing here gathers a group's rows in one place: moments are
partial/final hash aggregates, distinct days come from a (group, day) pre-aggregate, the exact
quantiles use the counted-values operator, and the descriptive labels of the group's first
reading are taken from the rows of its first day only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.operators.quantiles import exact_quantiles
from airpanel.sources.sinks import staged

PROBS = [0.10, 0.25, 0.75, 0.90]
QUANTILE_COLUMNS = ["percentile_10", "percentile_25", "percentile_75", "percentile_90"]

# A sketch answers fixed ranks only, so it is asked for a grid of them.
RANKS = [(i + 0.5) / 200 for i in range(200)]

PARTICLE_GROUP = ["year", "grp", "county"]
PARTICLE_COLUMNS = PARTICLE_GROUP + [
    "city", "particle", "measurement", "days_recorded", "avg_val", "variance", "min_val",
    *QUANTILE_COLUMNS, "max_val",
]
FIRST_ROW_ORDER = ["date_local", "site_num", "poc", "parameter_code", "source_file"]


def particle_stats(readings: DataFrame, state: str = "Aurelia") -> DataFrame:
    """Summary statistics of daily means per (year, grp, county) of one state.

    Two branches, each a chain of aggregates that combine map-side before their shuffle:
      values:  (group, value) counts -> mean, variance (two-pass, from the counted values), min,
               max and exact quantiles from sorted slices (see ``exact_quantiles``);
      labels:  distinct days recorded and the first day, then the smallest (day, site, instrument,
               parameter, file) row among those of the first day only.
    Both start from the columns they need, stored once, so ``readings`` may be costly to compute.
    """
    base = staged(readings.where(F.col("state_name") == state)
                          .select("year", "grp", F.col("county_name").alias("county"), *FIRST_ROW_ORDER,
                                  "city_name", "parameter_name", "units_of_measure",
                                  F.col("arithmetic_mean").alias("x")))
    g = PARTICLE_GROUP
    values = value_summary(base, g, "x")
    # Stored, so that its size is known before the join: the many rows of ``base`` stay where they are if it is small.
    days = staged(base.groupBy(*g).agg(F.count_distinct("date_local").alias("days_recorded"), F.min("date_local").alias("date_local"))
                      .select(*[F.col(k).alias(f"_{k}") for k in g], "days_recorded", F.col("date_local").alias("_first")))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in g] + [F.col("date_local").eqNullSafe(F.col("_first"))]
    first = F.min(F.struct(*FIRST_ROW_ORDER, F.col("city_name").alias("city"),
                           F.col("parameter_name").alias("particle"),
                           F.col("units_of_measure").alias("measurement")))
    labels = (base.join(days, same).groupBy(*g, "days_recorded").agg(first.alias("_l"))
                  .select(*g, "days_recorded", "_l.city", "_l.particle", "_l.measurement"))
    return labels.join(values, g, "left").select(*PARTICLE_COLUMNS)


def value_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """avg_val, variance, min_val, max_val and the exact quantiles of ``value`` per group,
    all from the (group, value) counts of ``exact_quantiles``' pre-aggregate."""
    return exact_quantiles(df, keys, value, PROBS, moments=True)


def approx_particle_stats(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Particle statistics for every state with quantile sketches of a fixed size per group.

    A quantile is the value whose rank is nearest to p*(n-1): exactly for groups of up to 200 values, with
    an error of well under 1 % of the ranks beyond. Sketches merge map-side before the shuffle. A group has
    at most a year of days, so these are counted exactly.
    """
    keys = ["year", "grp", "state_code", "county_code"]
    x = F.col("arithmetic_mean")
    values = readings.groupBy(*keys).agg(F.avg(x).alias("avg_val"), F.min(x).alias("min_val"), F.max(x).alias("max_val"),
                                         F.count(x).alias("_n"), F.percentile_approx(x, RANKS, accuracy).alias("_grid"))
    days = readings.select(*keys, "date_local").distinct().groupBy(*keys).agg(F.count("date_local").alias("days_recorded"))


    def nearest(p: float) -> Column:
        rank = F.try_divide(F.round(F.lit(p) * (F.col("_n") - 1)) + 0.5, F.col("_n"))
        return F.get("_grid", F.floor(rank * len(RANKS)).cast("int"))

    return days.join(values, keys).select(
        *keys, "days_recorded", "avg_val", "min_val",
        *[nearest(p).alias(c) for p, c in zip(PROBS, QUANTILE_COLUMNS)], "max_val")


AQI_GROUP = ["year", "county"]
AQI_COLUMNS = ["year", "county", "definition", "aqi", "days_recorded", "avg_val", "variance", "min_val",
               *QUANTILE_COLUMNS, "max_val", "sites_avg"]


def aqi_stats(daily_aqi: DataFrame, state: str = "Aurelia") -> DataFrame:
    """Summary statistics of daily county AQI per (year, county) of one state.

    Input rows are one per county and day after deduplication, so a group holds at most one
    value per day and reporting site set: the built-in exact ``percentile`` is bounded here.
    """
    base = (daily_aqi.where(F.col("state_name") == state).dropDuplicates()
                     .select(F.year("date").alias("year"), F.col("county_name").alias("county"),
                             "date", "defining_parameter", F.col("aqi").cast("double").alias("x"),
                             "number_of_sites_reporting"))
    return (base.groupBy(*AQI_GROUP)
                .agg(F.count_distinct("defining_parameter").alias("definition"),
                     F.count_distinct("date").alias("days_recorded"),
                     F.avg("x").alias("avg_val"), F.var_samp("x").alias("variance"),
                     F.min("x").alias("min_val"), F.max("x").alias("max_val"),
                     F.percentile("x", PROBS).alias("_q"),
                     F.avg("number_of_sites_reporting").alias("sites_avg"))
                .select("year", "county", "definition", F.col("avg_val").alias("aqi"), "days_recorded",
                        "avg_val", "variance", "min_val",
                        *[F.col("_q")[i].alias(c) for i, c in enumerate(QUANTILE_COLUMNS)],
                        "max_val", "sites_avg"))


def unhealthy_episodes(daily: DataFrame, threshold: int = 100) -> DataFrame:
    """Unbroken runs of calendar dates with an AQI above ``threshold``, one row per county and run.

    ``daily`` has one row per county and day. Consecutive dates of a county keep the same distance to
    their row number, which names the run.
    """
    county = ["state_code", "county_code"]
    bad = daily.where((F.col("aqi") > threshold) & F.col("date").isNotNull())
    run = F.date_sub("date", F.row_number().over(Window.partitionBy(*county).orderBy("date")))
    return (bad.withColumn("_run", run).groupBy(*county, "_run")
               .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                    F.count(F.lit(1)).cast("int").alias("days"), F.max("aqi").alias("peak_aqi"),
                    F.min_by("date", F.struct(-F.col("aqi"), "date")).alias("peak_date"), F.avg("aqi").alias("mean_aqi"))
               .drop("_run"))


RECONCILE_COLUMNS = ["state", "county", "year", "daily_days", "summary_days", "daily_good", "summary_good",
                     "days_diff", "good_diff"]


def aqi_day_reconciliation(daily: DataFrame, summaries: DataFrame) -> DataFrame:
    """Days with an AQI and good days per county-year, counted from the daily rows (one per county
    and day) next to the yearly summary's figures, with the differences.

    Both sides are aggregated to one row per (state, county, year) before a full outer join, so
    county-years present on one side only appear with nulls on the other. State names are
    compared case-insensitively; the summaries' case variants of a county-year collapse to one.
    """
    day_side = (daily.groupBy(F.lower("state_name").alias("_s"), F.col("county_name").alias("county"),
                              F.year("date").alias("year"))
                     .agg(F.min("state_name").alias("_sd"),
                          F.count_distinct("date").alias("daily_days"),
                          F.count_distinct(F.when(F.col("category") == "Good", F.col("date"))).alias("daily_good")))
    sum_side = (summaries.groupBy(F.lower("state").alias("_s"), "county", "year")
                         .agg(F.min("state").alias("_ss"), F.max("days_with_aqi").alias("summary_days"),
                              F.max("good_days").alias("summary_good")))
    joined = day_side.join(sum_side, ["_s", "county", "year"], "full")
    return joined.select(
        F.coalesce(F.col("_sd"), F.col("_ss")).alias("state"), "county", F.col("year").cast("int").alias("year"),
        "daily_days", "summary_days", "daily_good", "summary_good",
        (F.col("daily_days") - F.col("summary_days")).alias("days_diff"),
        (F.col("daily_good") - F.col("summary_good")).alias("good_diff"))
