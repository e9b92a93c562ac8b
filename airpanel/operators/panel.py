"""The county-year model panel: exposure joined with outcome, reshaped, demeaned, imputed.

Panel rows are one per (year, county, age), so every window here is partitioned by county
and holds at most years x ages rows. Whole-table constants (global means, standard
deviations) come from one-row aggregates whose few numbers are applied as literals instead of
an unpartitioned window or a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.operators.views import POLLUTANTS

POLLUTANT_COLUMNS = list(POLLUTANTS.values())          # ozone, no, no2
PANEL_COLUMNS = ["year", "county", "age", "rate", *POLLUTANT_COLUMNS]


def _pollutant_means(particle: Column, value: Column) -> list[Column]:
    return [F.avg(F.when(particle == name, value)).alias(col) for name, col in POLLUTANTS.items()]


def _any_not_null(cols: Sequence[str]) -> Column:
    return F.coalesce(*[F.col(c) for c in cols]).isNotNull()


def pollutant_wide(particle_stats: DataFrame) -> DataFrame:
    """(year, county) rows with the mean yearly level of ozone, NO and NO2 side by side."""
    return (particle_stats.where(F.col("particle").isin(*POLLUTANTS)
                                 & F.col("year").isNotNull() & F.col("county").isNotNull())
                          .groupBy("year", "county")
                          .agg(*_pollutant_means(F.col("particle"), F.col("avg_val")))
                          .where(_any_not_null(POLLUTANT_COLUMNS)))


def exposure_outcome(wide: DataFrame, ed_clean: DataFrame) -> DataFrame:
    """Pollutant levels of each county-year next to its child and adult ED rates."""
    return wide.join(ed_clean, ["year", "county"]).select(*PANEL_COLUMNS)


def county_baseline(panel: DataFrame, before_year: int) -> DataFrame:
    return (panel.where(F.col("year") < before_year).groupBy("county")
                 .agg(F.avg("rate").alias("baseline_mean"), F.count(F.lit(1)).alias("n")))


def demean_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each column minus the mean of its non-null values within ``keys`` (nulls stay null)."""
    w = Window.partitionBy(*keys)
    return df.select(*[(F.col(c) - F.avg(c).over(w)).alias(c) if c in columns else F.col(c) for c in df.columns])


def fill_by_group_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys)
    return df.select(*[F.coalesce(F.col(c), F.avg(c).over(w)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def impute_group_mean(demeaned: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Fill gaps with the county mean of the demeaned values, drop incomplete rows, flag children.

    Rows that differ in the columns ``within`` belong to separate panels.
    """
    filled = fill_by_group_mean(demeaned, [*within, "county"], POLLUTANT_COLUMNS)
    return (filled.dropna(subset=["rate", *POLLUTANT_COLUMNS])
                  .withColumn("is_child", is_child())
                  .select(*within, "year", "county", "age", "is_child", "rate", *POLLUTANT_COLUMNS))


def is_child() -> Column:
    return (F.col("age") == "child").cast("int")


def histories(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """``panel`` with a column ``target``: each row once for every one of ``years`` after its own.

    The rows with one target are what was known before that year.
    """
    later = F.filter(F.array(*map(F.lit, years)), lambda y: y > F.col("year"))
    return panel.withColumn("target", F.explode(later))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Means of a few columns over the whole table: one aggregate, one row to the driver."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def tree_panel(particle_stats: DataFrame, ed_clean: DataFrame) -> DataFrame:
    """(year, county, age) rows that have any particle value, with the three pollutant means."""
    per_county_year = (particle_stats.groupBy("year", "county")
                                     .agg(F.count("avg_val").alias("_values"),
                                          *_pollutant_means(F.col("particle"), F.col("avg_val"))))
    return (per_county_year.where(F.col("_values") > 0)
                           .join(ed_clean, ["year", "county"])
                           .select(*PANEL_COLUMNS))


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c)
                       for c in df.columns])


def age_code(age: Column) -> Column:
    return F.when(age == "child", 1).when(age == "adult", 0).cast("int")


def hist_demean(new_wide: DataFrame, history: DataFrame) -> DataFrame:
    """New-year levels minus each county's historical mean (counties without history drop out)."""
    hist = history.groupBy("county").agg(*[F.avg(c).alias(f"_h_{c}") for c in POLLUTANT_COLUMNS])
    return (new_wide.join(hist, "county")
                    .select("year", "county", *[(F.col(c) - F.col(f"_h_{c}")).alias(c) for c in POLLUTANT_COLUMNS]))


def long_pollutants(wide: DataFrame) -> DataFrame:
    return wide.unpivot(["county", "year"], POLLUTANT_COLUMNS, "pollutant", "value")


def latest_non_null(wide: DataFrame) -> DataFrame:
    """Per (county, pollutant): the largest year with a value and that value."""
    return (long_pollutants(wide).where(F.col("value").isNotNull())
                                 .groupBy("county", "pollutant")
                                 .agg(F.max("year").alias("year"), F.max_by("value", "year").alias("value")))


def latest_features(demeaned_new: DataFrame) -> DataFrame:
    """Per county the latest non-null value of each pollutant; counties lacking one drop out."""
    latest = latest_non_null(demeaned_new)
    per_county = latest.groupBy("county").agg(
        *[F.max(F.when(F.col("pollutant") == c, F.col("value"))).alias(c) for c in POLLUTANT_COLUMNS],
        F.max("year").alias("reference_year"))
    return per_county.dropna(subset=POLLUTANT_COLUMNS)


def for_both_ages(df: DataFrame) -> DataFrame:
    return df.withColumn("age", F.explode(F.array(F.lit("child"), F.lit("adult"))))


def feature_variance(panel: DataFrame, features: Sequence[str]) -> DataFrame:
    long = panel.unpivot(["age"], list(features), "feature", "value")
    return (long.groupBy("age", "feature")
                .agg(F.var_samp("value").alias("variance"), F.count("value").alias("n")))


def null_profile(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count and fraction per column and rows with any null, from one aggregate."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    counts = panel.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
                       F.count(F.when(any_null, 1)).alias("*any*"))
    long = counts.unpivot(["rows"], [*columns, "*any*"], "column_name", "null_count")
    return long.select("column_name", "null_count",
                       F.try_divide(F.col("null_count").cast("double"), F.col("rows")).alias("null_fraction"), "rows")


def home_rows(annual_rows: DataFrame, state: str) -> DataFrame:
    """Yearly AQI summary rows of one state, matching its name in any letter case."""
    return annual_rows.where(F.lower(F.col("state")) == state.lower())


def aqi_outcome(annual_rows: DataFrame, ed_clean: DataFrame, state: str) -> DataFrame:
    aqi = (home_rows(annual_rows, state).groupBy("county", "year")
                                        .agg(F.avg(F.col("median_aqi").cast("double")).alias("median_aqi")))
    return aqi.join(ed_clean, ["county", "year"]).select("county", "year", "age", "median_aqi", "rate")


def range_profile(joined: DataFrame) -> DataFrame:
    both = F.col("median_aqi").isNotNull() & F.col("rate").isNotNull()
    return (joined.groupBy("age")
                  .agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                       F.min("median_aqi").alias("min_x"), F.max("median_aqi").alias("max_x"),
                       F.min("rate").alias("min_y"), F.max("rate").alias("max_y"),
                       F.count(F.when(both, 1)).alias("n"), F.count_distinct("county").alias("n_counties")))


def good_day_pct(annual_rows: DataFrame, state: str) -> DataFrame:
    pct = F.try_divide(F.lit(100.0) * F.col("good_days"), F.col("days_with_aqi"))
    return home_rows(annual_rows, state).groupBy("county", "year").agg(F.avg(pct).alias("pct"))


# AQI defining-pollutant day columns and the pollutant label each stands for
DAY_COLUMNS = {"CO": "days_co", "NO2": "days_no2", "Ozone": "days_ozone", "PM2.5": "days_pm25", "PM10": "days_pm10"}


def pollutant_days_long(annual_rows: DataFrame, state: str) -> DataFrame:
    rows = home_rows(annual_rows, state).select("county", "year", *DAY_COLUMNS.values())
    long = rows.select("county", "year", F.explode(F.array(*[
        F.struct(F.lit(label).alias("pollutant"), F.col(c).alias("days")) for label, c in DAY_COLUMNS.items()
    ])).alias("_p")).select("county", "year", "_p.pollutant", "_p.days")
    return long.groupBy("county", "year", "pollutant").agg(F.max("days").alias("days"))


def pollution_index(annual_rows: DataFrame, state: str) -> DataFrame:
    """Sum of z-scores (population std) of the five defining-day counts; a constant column adds 0."""
    cols = list(DAY_COLUMNS.values())
    rows = home_rows(annual_rows, state).dropna(subset=cols)
    row = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = []
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        z.append(F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    total = z[0]
    for term in z[1:]:
        total = total + term
    return rows.select("county", "year", total.alias("pollution_index"))


def demean_particle_age(particle_stats: DataFrame, ed_clean: DataFrame) -> DataFrame:
    """Per pollutant and age, county-demeaned yearly level and ED rate."""
    x = (particle_stats.join(ed_clean, ["year", "county"])
                       .groupBy("particle", "year", "county", "age")
                       .agg(F.avg("avg_val").alias("x"), F.max("rate").alias("rate"))
                       .where(F.col("x").isNotNull()))
    w = Window.partitionBy("particle", "age", "county")
    return x.select("particle", "age", "county", "year",
                    (F.col("x") - F.avg("x").over(w)).alias("x_demeaned"),
                    (F.col("rate") - F.avg("rate").over(w)).alias("y_demeaned"),
                    F.avg("x").over(w).alias("x_mean"))
