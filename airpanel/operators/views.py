"""Tables behind the dashboard: metric slices, colour ranges, cards, rankings and trends.

The dashboard's data is one long table (metric, county, year, fips, value). Every view is a
small query over it; the table is written partitioned by metric and year, so a view reads only
the partition it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEALTH_METRICS = ["deaths", "ed_visits", "prevalence"]
POLLUTANTS = {"Ozone": "ozone", "Nitric oxide (NO)": "no", "Nitrogen dioxide (NO2)": "no2"}

# display label and unit of the health and AQI metrics; pollutant metrics take the unit stored
# with their readings
METRIC_LABELS = [
    ("deaths", "Age-adjusted asthma mortality rate", "per 100,000", "health"),
    ("ed_visits", "Age-adjusted asthma ED visit rate", "per 10,000", "health"),
    ("prevalence", "Current asthma prevalence", "%", "health"),
    ("aqi", "AQI (yearly mean of daily values)", "AQI", "air"),
]


def metric_rows(deaths: DataFrame, prevalence: DataFrame, ed_clean: DataFrame, aqi_stats: DataFrame,
                particle_stats: DataFrame, counties: DataFrame) -> DataFrame:
    """Union of every metric as (metric, county, year, fips, value) rows.

    ``counties`` is (county, fips) of the home state. Rows without FIPS or value are dropped;
    pollutant metrics keep every matching statistics row.
    """
    ed = ed_clean.groupBy("county", "year").agg(F.avg("rate").alias("value")).join(counties, "county")
    aqi = aqi_stats.select("county", "year", F.col("avg_val").alias("value")).join(counties, "county")
    pollutants = (particle_stats.where(F.col("particle").isin(*POLLUTANTS))
                                .select(F.col("particle").alias("metric"), "county", "year",
                                        F.col("avg_val").alias("value"))
                                .join(counties, "county"))
    cols = ["metric", "county", "year", "fips", "value"]
    parts = [
        deaths.withColumn("metric", F.lit("deaths")).select(*cols),
        ed.withColumn("metric", F.lit("ed_visits")).select(*cols),
        prevalence.withColumn("metric", F.lit("prevalence")).select(*cols),
        aqi.withColumn("metric", F.lit("aqi")).select(*cols),
        pollutants.select(*cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull() & F.col("fips").isNotNull())


def metric_registry(spark, particle_stats: DataFrame) -> DataFrame:
    """(metric, label, unit, grp): fixed rows for health and AQI, pollutant rows from the data."""
    fixed = spark.createDataFrame(METRIC_LABELS, "metric string, label string, unit string, grp string")
    pollutants = (particle_stats.where(F.col("particle").isin(*POLLUTANTS))
                                .groupBy(F.col("particle").alias("metric"))
                                .agg(F.min("measurement").alias("unit"))
                                .select("metric", F.concat(F.lit("Pollutant: "), F.col("metric")).alias("label"),
                                        "unit", F.lit("air").alias("grp")))
    return fixed.unionByName(pollutants)


def year_slice(metric_long: DataFrame, metric: str, year: int) -> DataFrame:
    return (metric_long.where((F.col("metric") == metric) & (F.col("year") == year) & F.col("value").isNotNull())
                       .select("county", "fips", "value"))


def color_range(slice_: DataFrame, lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    """Quantile bounds of one slice (one value per county, so a bounded set)."""
    q = F.percentile("value", [lo, hi])
    return slice_.agg(q.alias("_q")).select(F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def state_cards(slice_: DataFrame, counties: DataFrame) -> DataFrame:
    """Average, highest and lowest county, counties reporting and counties of the state.

    Slice rows and dimension rows are stacked and summarised in one aggregate, so no join of
    one-row results is needed.
    """
    stacked = (slice_.select("county", "value", F.lit(True).alias("_s"))
                     .unionByName(counties.select(F.col("county_name").alias("county"),
                                                  F.lit(None).cast("double").alias("value"),
                                                  F.lit(False).alias("_s"))))
    v = F.when(F.col("_s"), F.col("value"))
    row = F.when(F.col("_s"), F.struct("county", "value"))
    top = F.min_by(row, F.when(F.col("_s"), F.struct((-F.col("value")).alias("v"), "county")))
    low = F.min_by(row, F.when(F.col("_s"), F.struct("value", "county")))
    return (stacked.agg(F.avg(v).alias("average"), top.alias("_hi"), low.alias("_lo"),
                        F.count(v).alias("counties_reporting"),
                        F.count(F.when(~F.col("_s"), 1)).alias("counties_total"))
                   .select("average", F.col("_hi.county").alias("highest_county"),
                           F.col("_hi.value").alias("highest_value"),
                           F.col("_lo.county").alias("lowest_county"), F.col("_lo.value").alias("lowest_value"),
                           "counties_reporting", "counties_total"))


def ranked(slice_: DataFrame, descending: bool, k: int = 5) -> DataFrame:
    """The first ``k`` rows by value (ties by county, then fips) with their rank."""
    v = F.col("value").desc() if descending else F.col("value").asc()
    order = [v, F.col("county"), F.col("fips")]
    top = slice_.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "county", "value")


def county_series(metric_long: DataFrame, metric: str) -> DataFrame:
    """One value per (county, year) of a metric: repeated years are averaged."""
    return (metric_long.where((F.col("metric") == metric) & F.col("value").isNotNull())
                       .groupBy("county", "year").agg(F.avg("value").alias("value")))


def county_trend(series: DataFrame) -> DataFrame:
    return (series.groupBy("county")
                  .agg(F.min("year").alias("first_year"), F.min_by("value", "year").alias("first_value"),
                       F.max("year").alias("last_year"), F.max_by("value", "year").alias("last_value"))
                  .withColumn("direction", F.when(F.col("last_value") < F.col("first_value"), "decreasing")
                                            .otherwise("increasing")))


def spark_heights(series: DataFrame, full: int = 56, floor: int = 4) -> DataFrame:
    """Bar height of each year scaled to the county's maximum (maximum 0 counts as 1)."""
    peak = F.max("value").over(Window.partitionBy("county"))
    m = F.when(peak == 0, F.lit(1.0)).otherwise(peak)
    h = F.greatest(F.lit(floor), (F.col("value") / m * full).cast("int"))
    return series.select("county", "year", "value", h.alias("height"))


def metric_years(metric_long: DataFrame, metric: str) -> DataFrame:
    years = metric_long.where(F.col("metric") == metric).select("metric", "year").distinct()
    w = Window.partitionBy("metric")
    return years.select("year", F.min("year").over(w).alias("min_year"), F.max("year").over(w).alias("max_year"))


def metric_menu(metric_long: DataFrame) -> DataFrame:
    grp = F.when(F.col("metric").isin(*HEALTH_METRICS), "health").otherwise("air")
    return (metric_long.select("metric").distinct()
                       .groupBy(grp.alias("grp"))
                       .agg(F.array_sort(F.collect_set("metric")).alias("metrics")))


def map_features(shapes: DataFrame, counties: DataFrame) -> DataFrame:
    """Outline features whose id is the FIPS of one of the given counties."""
    ring = F.get(F.col("geometry.coordinates"), 0)
    return (shapes.join(counties.select(F.col("fips").alias("id")), "id", "left_semi")
                  .select("id", F.col("properties.name").alias("name"),
                          F.when(F.col("geometry").isNull(), None).otherwise(F.size(ring)).cast("int").alias("n_points")))


def map_layer(slice_: DataFrame, features: DataFrame, low: float | None, high: float | None) -> DataFrame:
    """Values of a slice with the outline of their county and their place between ``low`` (0) and ``high`` (1)."""
    place = (F.col("value") - F.lit(low)) / F.lit((high or 0.0) - (low or 0.0))
    shade = F.greatest(F.lit(0.0), F.least(F.lit(1.0), place)) if low != high else F.lit(None).cast("double")
    return (slice_.join(features.withColumnRenamed("id", "fips"), "fips")
            .select(F.col("fips").alias("id"), F.col("properties.name").alias("name"), "value", shade.alias("shade"),
                    "geometry.coordinates"))


PROFILE_METRIC = ("struct<metric:string,last_year:int,last_value:double,rank:int,direction:string,"
                  "series:array<struct<year:int,value:double>>>")


def county_profiles(metric_long: DataFrame, counties: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per county of ``counties`` (fips, county_name) with all its metrics and its predicted risk.

    Every metric comes with its yearly series, its latest value and that value's rank among all counties of the
    year, 1 for the highest. Values less than 1e-9 apart are equal. A county of which nothing is known has no metrics.
    """
    yearly = metric_long.where("value is not null").groupBy("metric", "county", "year").agg(F.avg("value").alias("value"))
    above = F.expr("count(*) over (partition by metric, year order by value desc "
                   "range between unbounded preceding and 1e-9D preceding)")
    line = (yearly.withColumn("rank", (above + 1).cast("int")).groupBy("county", "metric")
            .agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("series"), F.max_by("rank", "year").alias("rank")))
    last, first = F.element_at("series", -1), F.element_at("series", 1)
    falls = first["value"] - last["value"] >= 1e-9
    metric = F.struct("metric", last["year"].alias("last_year"), last["value"].alias("last_value"), "rank",
                      F.when(falls, "decreasing").otherwise("increasing").alias("direction"), "series")
    metrics = line.groupBy("county").agg(F.array_sort(F.collect_list(metric)).cast(f"array<{PROFILE_METRIC}>").alias("metrics"))
    risk = predictions.groupBy("county").agg(*[F.max(F.when(F.col("age_group") == age, F.col("risk_score"))).alias(f"risk_{age}")
                                               for age in ("child", "adult")])
    return (counties.withColumnRenamed("county_name", "county").join(metrics, "county", "left").join(risk, "county", "left")
            .select("fips", "county", F.coalesce("metrics", F.array().cast(f"array<{PROFILE_METRIC}>")).alias("metrics"),
                    "risk_child", "risk_adult"))
