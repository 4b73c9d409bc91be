"""Approximate statistics that stay cheap over the whole history.

Quantiles come from counts per distinct value, distinct sensors from a
mergeable sketch (HyperLogLog++), so partial results combine map-side and no
task sorts all readings of a sensor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.operators.joins import join_dimension

#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_reading_quantiles(settled: DataFrame, probabilities=(0.05, 0.5, 0.95)) -> DataFrame:
    """Count and 5th, 50th and 95th percentiles of every sensor, at the nearest rank.

    Readings are first counted per distinct value, which combines map-side and
    leaves few rows, as sensors report with limited precision. A running sum of
    the counts then gives each value's ranks, and a percentile is the first
    value that reaches rank round(q n).
    """
    key = ["metric", "sensor_id"]
    counts = (settled.where(F.col("value").isNotNull())
              .groupBy(*key, "value").agg(F.count("*").alias("copies")))
    sensor = Window.partitionBy(*key)
    ranked = counts.select(*key, "value", F.sum("copies").over(sensor.orderBy("value")).alias("upto"),
                           F.sum("copies").over(sensor).alias("n"))

    def nearest(p: float) -> Column:
        rank = F.greatest(F.lit(1), F.round(F.col("n") * p).cast("bigint"))
        return F.min(F.when(F.col("upto") >= rank, F.col("value")))

    names = ["p05", "p50", "p95"]
    return ranked.groupBy(*key, "n").agg(*[nearest(p).alias(c) for p, c in zip(probabilities, names)])


def approx_reporting_sensors(readings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Approximate distinct sensors reporting a value per province and day."""
    r = readings.where(F.col("value").isNotNull()).select("station_id", "sensor_id", "hour")
    r = join_dimension(r, sheet.select("station_id", "province"), "station_id")
    return (r.groupBy("province", F.to_date("hour").alias("day"))
            .agg(F.approx_count_distinct("sensor_id", DISTINCT_RSD).alias("sensors_estimate")))
