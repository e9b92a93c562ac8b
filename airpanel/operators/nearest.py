"""Levels for places without a monitor: each borrows from the nearest place that has one.

Places are points on the unit sphere, in space rather than in degrees, so nothing special happens at the poles or
at the date line. Space is cut into cubes. All points nearer than the side of a cube lie in a place's own cube or
in one of the 26 around it; who finds nobody that near looks again among larger cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.sources.sinks import staged

EARTH_KM = 6371.0
FIRST_SIDE, GROWTH = 0.05, 4


def centres(shapes: DataFrame) -> DataFrame:
    """(fips, lon, lat): the mean corner of each outline's first ring; outlines without one are left out."""
    ring = F.get(F.col("geometry.coordinates"), 0)
    closed = (F.size(ring) > 1) & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1))
    corners = F.when(closed, F.slice(ring, 1, F.size(ring) - 1)).otherwise(ring)
    mean = lambda i: F.aggregate(corners, F.lit(0.0), lambda total, p: total + p[i]) / F.size(corners)
    return shapes.where(F.size(ring) > 0).select(F.col("id").alias("fips"), mean(0).alias("lon"), mean(1).alias("lat"))


def distance_km(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    chord = half(lat, other_lat) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cube(side: float) -> Column:
    """The cube that a place lies in."""
    lon, lat = F.radians("lon"), F.radians("lat")
    place = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct(*[F.floor(p / side).alias(axis) for p, axis in zip(place, "xyz")])


def _cubes_around(side: float) -> Column:
    own = _cube(side)
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    along = lambda axis: F.transform(steps, lambda step: own[axis] + step)
    return F.flatten(F.flatten(F.transform(along("x"), lambda x: F.transform(along("y"), lambda y: F.transform(
        along("z"), lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))


def nearest(places: DataFrame, donors: DataFrame, keys: list[str]) -> DataFrame:
    """(fips, *keys, donor_fips, distance_km): the nearest donor with the same ``keys`` for each place.

    Both tables have fips, lon, lat and the keys. At equal distances the smallest fips is taken. A place without
    any donor for its keys gives no row. Each round serves those for which a donor is certain to be the nearest.
    """
    line, side, found = ["fips", *keys], FIRST_SIDE, []
    left = staged(places.select(*line, "lon", "lat"))
    while True:
        offers = donors.select(*keys, _cube(side).alias("cube"), F.col("fips").alias("donor_fips"),
                               F.col("lon").alias("donor_lon"), F.col("lat").alias("donor_lat"))
        away = distance_km(F.col("lon"), F.col("lat"), F.col("donor_lon"), F.col("donor_lat"))
        best = (left.withColumn("cube", F.explode(_cubes_around(side))).join(offers, [*keys, "cube"])
                .groupBy(*line).agg(F.min(F.struct(away.alias("distance_km"), "donor_fips")).alias("best"))
                .select(*line, "best.donor_fips", "best.distance_km"))
        everywhere = side >= 2  # the widest a unit sphere is
        if not everywhere:
            best = best.where(F.col("distance_km") < 2 * EARTH_KM * F.asin(F.lit(side / 2)) * (1 - 1e-9))
        found.append(staged(best))
        left = staged(left.join(found[-1], line, "left_anti"))
        if everywhere or left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        side = min(2.0, side * GROWTH)


def county_levels(readings: DataFrame, pollutants: list[str]) -> DataFrame:
    """(fips, year, pollutant, value): mean level per county, year and pollutant over all its readings."""
    return (readings.where(F.col("parameter_name").isin(pollutants))
            .groupBy(F.concat("state_code", "county_code").alias("fips"), "year", F.col("parameter_name").alias("pollutant"))
            .agg(F.avg("arithmetic_mean").alias("value")).where("value is not null"))


def borrowed_levels(levels: DataFrame, counties: DataFrame, places: DataFrame) -> DataFrame:
    """fips, county, year, pollutant, value, donor_fips, distance_km for all ``counties``.

    A county with a level of its own keeps it, at distance 0. The others take the level of the nearest county
    that has one for that year and pollutant, if both have a place.
    """
    keys = ["year", "pollutant"]
    # A handful of pollutants and years, whatever the number of readings.
    measured = [F.struct(F.lit(r["year"]).alias("year"), F.lit(r["pollutant"]).alias("pollutant"))
                for r in levels.select(*keys).distinct().collect()]
    if not measured:
        return levels.select("fips", F.lit("").alias("county"), *keys, "value", F.col("fips").alias("donor_fips"),
                             F.lit(0.0).alias("distance_km"))
    wanted = counties.select("fips", F.col("county_name").alias("county"), F.explode(F.array(*measured)).alias("m")).select("fips", "county", "m.*")
    own = wanted.join(levels, ["fips", *keys]).select("fips", "county", *keys, "value", F.col("fips").alias("donor_fips"),
                                                     F.lit(0.0).alias("distance_km"))
    without = wanted.join(levels, ["fips", *keys], "left_anti").join(places, "fips")
    donor = nearest(without, levels.join(places, "fips"), keys)
    borrowed = (donor.join(wanted, ["fips", *keys]).join(levels.withColumnRenamed("fips", "donor_fips"), ["donor_fips", *keys]))
    return own.unionByName(borrowed.select(*own.columns))
