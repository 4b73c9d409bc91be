"""Read the station map (KML) into the placemarks table.

Spark's XML source reads every ``Placemark`` element as a row; the result has
the placemarks table's shape, ``name`` and ``point.coordinates``, which
:func:`hydrolake.operators.spatial.placemark_coordinates` turns into numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLACEMARK_SCHEMA = "name string, Point struct<coordinates: string>"


def read_kml(spark: SparkSession, path: str) -> DataFrame:
    """Placemarks of one or more KML files as (name, point struct<coordinates>)."""
    raw = (spark.read.format("xml").option("rowTag", "Placemark")
           .schema(PLACEMARK_SCHEMA).load(path))
    return raw.select("name", F.col("Point").alias("point"))
