"""Outlines from GeoJSON files as one row per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RINGS = "array<array<array<double>>>"


def read_features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """id, type, properties and geometry of every feature of the FeatureCollections at ``path``.

    Ids stay text, with their leading zeros. A polygon keeps its coordinates as they are; the polygons of a
    multi-polygon give one list of rings. Other shapes have null coordinates, a feature without geometry a null
    geometry. A collection is one JSON document and so is read by one task, whatever the number of files.
    A file that is no JSON is an error.
    """
    geometry = "struct<type:string,coordinates:string>"
    schema = f"features array<struct<id:string,type:string,properties:{properties.simpleString()},geometry:{geometry}>>"
    feature = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST").select(F.explode("features").alias("f")).select("f.*")
    kind, text = F.col("geometry.type"), F.col("geometry.coordinates")
    rings = (F.when(kind == "Polygon", F.from_json(text, RINGS))
             .when(kind == "MultiPolygon", F.flatten(F.from_json(text, f"array<{RINGS}>"))))
    shape = F.when(F.col("geometry").isNotNull(), F.struct(kind.alias("type"), rings.alias("coordinates")))
    return feature.select("id", "type", "properties", shape.alias("geometry"))
