"""Dashboard documents and the nearest-donor search on made-up places and values."""

from __future__ import annotations

import math
import random

from airpanel.operators import nearest, views


def test_county_profiles(spark):
    metrics = spark.createDataFrame(
        [("deaths", "Ash", 2019, "01", 3.0), ("deaths", "Ash", 2020, "01", 1.0), ("deaths", "Ash", 2020, "01", 2.0),
         ("deaths", "Elk", 2020, "02", 1.5 + 1e-12), ("deaths", "Fir", 2020, "03", 9.0), ("aqi", "Ash", 2018, "01", 4.0),
         ("aqi", "Ash", 2019, "01", None)], "metric string, county string, year int, fips string, value double")
    counties = spark.createDataFrame([("Ash", "01"), ("Elk", "02"), ("Fir", "03"), ("Oak", "04")], "county_name string, fips string")
    risk = spark.createDataFrame([("Ash", "child", -0.5)], "county string, age_group string, risk_score double")
    found = {r.county: r for r in views.county_profiles(metrics, counties, risk).collect()}
    aqi, deaths = found["Ash"].metrics
    assert tuple(aqi) == ("aqi", 2018, 4.0, 1, "increasing", [(2018, 4.0)])
    assert tuple(deaths) == ("deaths", 2020, 1.5, 2, "decreasing", [(2019, 3.0), (2020, 1.5)])
    assert found["Elk"].metrics[0].rank == 2 and found["Fir"].metrics[0].rank == 1
    assert found["Oak"].metrics == [] and (found["Ash"].risk_child, found["Ash"].risk_adult) == (-0.5, None)


def _distance(a, b):
    (lon, lat), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_equals_brute_force_all_over_the_sphere(spark):
    rng = random.Random(3)
    places = {f"p{i:02}": (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for i in range(60)}
    places |= {"pole": (0.0, 90.0), "line": (179.99, 10.0), "far": (-60.0, -80.0)}
    donors = [(f"d{i:02}", y, rng.uniform(-180, 180), rng.uniform(5, 90)) for i in range(40) for y in (1, 2)]
    donors += [("east", 1, -179.99, 10.0), ("a", 3, 10.0, 0.0), ("b", 3, -10.0, 0.0)]
    places["between"] = (0.0, 0.0)
    asked = [(name, y, *at) for name, at in places.items() for y in (1, 2, 3, 4)]
    schema = "fips string, year int, lon double, lat double"
    found = {(r.fips, r.year): r for r in nearest.nearest(spark.createDataFrame(asked, schema), spark.createDataFrame(donors, schema), ["year"]).collect()}
    assert {y for _, y in found} == {1, 2, 3} and len(found) == 3 * len(places)
    for (name, year), r in found.items():
        distance, donor = min((_distance(places[name], d[2:]), d[0]) for d in donors if d[1] == year)
        assert r.donor_fips == donor and math.isclose(r.distance_km, distance, rel_tol=1e-9)
    assert found["between", 3].donor_fips == "a" and found["line", 1].donor_fips == "east"
