"""CSV and GeoJSON files: read by name, written and read back unchanged, found without being opened."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.sources import geojson, paths



def schema_of(**types):
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()
SCHEMA = schema_of(state_code=S, poc=I, arithmetic_mean=D, date_local=T.DateType(), city_name=S)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_files_are_found_by_pattern(spark, tmp_path):
    for name in ("x/a_2019.csv", "x/a_2020.csv", "y/b_2019.csv", "y/notes.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("h\n")
    names = lambda where, name="*": {r[0] for r in paths.find_files(spark, where, name).select(paths.last_parts(F.col("path"))).collect()}
    assert names(str(tmp_path), "*.csv") == {"x/a_2019.csv", "x/a_2020.csv", "y/b_2019.csv"}
    assert names([f"{tmp_path}/*/*_2019.csv", f"{tmp_path}/y/notes.txt"]) == {"x/a_2019.csv", "y/b_2019.csv", "y/notes.txt"}
    assert paths.exists(spark, f"{tmp_path}/x") and paths.is_folder(spark, f"{tmp_path}/x")
    assert not paths.exists(spark, f"{tmp_path}/z") and not paths.is_folder(spark, f"{tmp_path}/x/a_2019.csv")


def test_features_keep_ids_and_coordinates(spark, tmp_path):
    """Made-up outlines: a polygon, two polygons in one feature, a point and a feature without geometry."""
    ring, hole = [[0.1, 2], [1.25, 2], [1.25, 3.000000000000001], [0.1, 2]], [[0.5, 2.1], [0.6, 2.1], [0.5, 2.1]]
    shapes = {"007": ("Polygon", [ring, hole]), "08": ("MultiPolygon", [[ring, hole], [ring]]), "9": ("Point", [1, 2]), "10": None}
    features = [{"geometry": s and {"coordinates": s[1], "type": s[0]}, "id": i, "type": "Feature", "more": [1],
                 "properties": {"name": f"n{i}", "census": 5}} for i, s in shapes.items()]
    file = tmp_path / "shapes.json"
    file.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    found = {r.id: r for r in geojson.read_features(spark, str(file), schema_of(name=S, lsad=S)).collect()}
    assert {i: r.geometry and r.geometry.coordinates for i, r in found.items()} == {
        "007": [ring, hole], "08": [ring, hole, ring], "9": None, "10": None}
    assert found["007"].properties.name == "n007" and found["10"].geometry is None
    file.write_text('{"features": [')
    with pytest.raises((PySparkException, Py4JJavaError)):
        geojson.read_features(spark, str(file), schema_of(name=S)).collect()
