"""Daily air-quality results from monitor readings: gaps in the published AQI and the ozone standard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.text import nan_to_null

COUNTY_DAY = ["state_code", "county_code", "date"]

# Upper ends of the AQI categories.
CATEGORIES = [(50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive Groups"), (200, "Unhealthy"), (300, "Very Unhealthy")]

# Short names under which the AQI is published.
SHORT_NAMES = {"Carbon monoxide": "CO", "Nitrogen dioxide (NO2)": "NO2", "Sulfur dioxide": "SO2"}

OZONE_STANDARD_PPM = 0.071


def aqi_category(aqi: Column) -> Column:
    name = F.lit("Hazardous")
    for end, label in reversed(CATEGORIES):
        name = F.when(aqi <= end, label).otherwise(name)
    return name


def fill_aqi_gaps(published: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per county and day that has a published AQI or a reading with one.

    Published values stay as they are. For other days the highest AQI of the county's readings counts, with
    the pollutant it belongs to (ties: the first name) and the number of sites that report one.
    """
    top = F.min(F.struct((-F.col("aqi")).alias("aqi"), "parameter_name"))
    days = (readings.where("aqi is not null").groupBy("state_code", "county_code", F.col("date_local").alias("date"))
            .agg(top.alias("top"), F.count_distinct("site_num").cast("int").alias("number_of_sites_reporting")))
    name, aqi = F.col("top.parameter_name"), -F.col("top.aqi")
    short = F.coalesce(F.create_map(*[F.lit(x) for pair in SHORT_NAMES.items() for x in pair])[name], name)
    filled = (days.join(published, COUNTY_DAY, "left_anti")
              .select(*COUNTY_DAY, aqi.alias("aqi"), aqi_category(aqi).alias("category"), short.alias("defining_parameter"),
                      "number_of_sites_reporting", F.lit("readings").alias("source")))
    return published.withColumn("source", F.lit("published")).select(*filled.columns).unionByName(filled)


def ozone_design_values(readings: DataFrame) -> DataFrame:
    """Per county and year, the worst site's mean over three years of the fourth-highest daily ozone level.

    A site's day counts once, with its highest 8-hour mean. A year with fewer than four days has no level, and
    all three years must have one. Ties between sites go to the smallest number.
    """
    site = ["state_code", "county_code", "site_num"]
    days = (readings.where((F.col("parameter_name") == "Ozone") & (F.col("units_of_measure") == "Parts per million"))
            .groupBy(*site, "date_local").agg(F.max(nan_to_null(F.col("first_max_value"))).alias("level")).where("level is not null"))
    # A site has a year of days at most.
    highest = Window.partitionBy(*site, "year").orderBy(F.desc("level"), "date_local")
    years = (days.withColumn("year", F.year("date_local")).withColumn("rank", F.row_number().over(highest)).where("rank = 4"))
    three = Window.partitionBy(*site).orderBy("year").rangeBetween(-2, 0)
    values = (years.withColumn("n", F.count("level").over(three)).withColumn("design_value", F.avg("level").over(three)).where("n = 3"))
    worst = F.min(F.struct((-F.col("design_value")).alias("v"), "site_num"))
    return (values.groupBy("state_code", "county_code", "year").agg(worst.alias("worst"), F.count(F.lit(1)).alias("n_sites"))
            .select("state_code", "county_code", "year", "worst.site_num", (-F.col("worst.v")).alias("design_value"), "n_sites",
                    (F.round(-F.col("worst.v"), 12) >= OZONE_STANDARD_PPM).alias("exceeds")))
