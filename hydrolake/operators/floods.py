"""Storms before floods, and design rainfall pooled over a region's gauges."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hydrolake.functions.geo import planar_m
from hydrolake.functions.timeparts import epoch_hours
from hydrolake.operators.joins import join_dimension

#: Return periods of the design rainfall, in years.
RETURN_PERIODS = (10, 100, 500)

#: Years that a gauge's record needs, and the least mean and spread of its maxima.
LEAST_YEARS, LEAST_MM = 3, 1e-6


def sensor_stations(settled: DataFrame, metric: str) -> DataFrame:
    """Each sensor of a metric with its station, the smallest id among its readings."""
    return settled.where(F.col("metric") == metric).groupBy("sensor_id").agg(F.min("station_id").alias("station_id"))


def storm_flood_links(episodes: DataFrame, storms: DataFrame, settled: DataFrame, stations: DataFrame,
                      radius_m: float = 30_000.0, window_hours: int = 48) -> DataFrame:
    """Every high-water episode with the storms nearby that ended shortly before it began or still went on.

    Gauges within ``radius_m`` of a river sensor are found through square cells of that
    side. Storms and the ``window_hours`` before each episode are then matched by stretches
    of time as long as this window; two spans that overlap are joined once, in the
    stretch where the later one begins. An episode without a storm keeps one row.
    """
    places = stations.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("station_id", "x", "y")
    cells = [F.floor(F.col(c) / radius_m).cast("bigint") for c in ("x", "y")]
    around = F.array(*[F.struct((cells[0] + i).alias("cx"), (cells[1] + j).alias("cy"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1)])
    rivers = join_dimension(sensor_stations(settled, "river"), places, "station_id").select(
        F.col("sensor_id").alias("river"), F.col("x").alias("rx"), F.col("y").alias("ry"), F.inline(around))
    gauges = join_dimension(sensor_stations(settled, "pluviometer"), places, "station_id").select(
        F.col("sensor_id").alias("gauge"), "x", "y", cells[0].alias("cx"), cells[1].alias("cy"))
    near = rivers.join(gauges, ["cx", "cy"]).select(
        "river", "gauge", planar_m(F.col("rx"), F.col("ry"), F.col("x"), F.col("y")).alias("distance_m")
    ).where(F.col("distance_m") <= radius_m)

    def stretch(hour):
        return F.floor(epoch_hours(hour) / max(window_hours, 1)).cast("bigint")

    opens = F.timestamp_add("HOUR", F.lit(-window_hours), F.col("start_hour"))
    asked = episodes.select(F.col("sensor_id").alias("river_sensor"), "start_hour")
    windows = asked.join(near, F.col("river_sensor").eqNullSafe(F.col("river"))).select(
        "river_sensor", "start_hour", "gauge", "distance_m", opens.alias("opens"), stretch(opens).alias("first"),
        F.explode(F.sequence(stretch(opens), stretch(F.col("start_hour")))).alias("stretch"))
    spans = storms.select(
        F.col("sensor_id").alias("rain_sensor"), "storm_start", "storm_end", "rain_mm", "peak_hour",
        stretch(F.col("storm_start")).alias("storm_first"),
        F.explode(F.sequence(stretch(F.col("storm_start")), stretch(F.col("storm_end")))).alias("storm_stretch"))
    links = windows.join(spans, F.col("gauge").eqNullSafe(F.col("rain_sensor"))
                         & (F.col("stretch") == F.col("storm_stretch"))).where(
        (F.col("stretch") == F.greatest("first", "storm_first"))
        & (F.col("storm_start") <= F.col("start_hour")) & (F.col("storm_end") >= F.col("opens")))
    lag = F.timestamp_diff("SECOND", F.col("peak_hour"), F.col("start_hour")) / 3600
    links = links.select(F.col("river_sensor").alias("of"), F.col("start_hour").alias("at"), "rain_sensor",
                         "storm_start", "distance_m", "rain_mm", lag.alias("lag_hours"))
    return asked.join(links, F.col("river_sensor").eqNullSafe(F.col("of")) & (F.col("start_hour") == F.col("at")),
                      "left").drop("of", "at")


@F.pandas_udf(DoubleType())
def _gamma(x: pd.Series) -> pd.Series:
    return x.map(math.gamma, na_action="ignore")


def regional_rain_frequency(maxima: DataFrame, settled: DataFrame, sheet: DataFrame) -> DataFrame:
    """Rainfall of every gauge and duration for long return periods, pooled over its province.

    Annual maxima of one gauge are too few for rare events. Their shape, given by
    ratios of L-moments, is averaged over the province's gauges by length of record;
    the gauge's own mean gives the scale. A generalised extreme value law fits both.
    """
    gauge = ["sensor_id", "duration_hours"]
    order = Window.partitionBy(*gauge).orderBy("max_mm")
    # The share of the record below each value, and below it once more for pairs.
    n, i = F.col("n"), F.col("i")
    ranked = maxima.select(*gauge, F.col("max_mm").alias("x"), F.row_number().over(order).alias("i"),
                           F.count("*").over(Window.partitionBy(*gauge)).alias("n")).where(n >= LEAST_YEARS)
    moments = ranked.groupBy(*gauge, "n").agg(
        F.avg("x").alias("b0"), F.avg(F.col("x") * (i - 1) / (n - 1)).alias("b1"),
        F.avg(F.col("x") * (i - 1) * (i - 2) / ((n - 1) * (n - 2))).alias("b2")
    ).withColumn("l2", 2 * F.col("b1") - F.col("b0")).where((F.col("b0") >= LEAST_MM) & (F.col("l2") >= LEAST_MM))
    regions = join_dimension(sensor_stations(settled, "pluviometer"),
                             sheet.where(F.col("province").isNotNull()).select("station_id", "province"), "station_id")
    known = join_dimension(moments, regions.select("sensor_id", "province"), "sensor_id").withColumns({
        "t": F.col("l2") / F.col("b0"), "t3": (6 * F.col("b2") - 6 * F.col("b1") + F.col("b0")) / F.col("l2")})

    region = ["province", "duration_hours"]
    pooled = known.groupBy(*region).agg(
        F.count("*").alias("gauges"), (F.sum(n * F.col("t")) / F.sum("n")).alias("spread"),
        (F.sum(n * F.col("t3")) / F.sum("n")).alias("skew"))
    c = 2 / (3 + F.col("skew")) - math.log(2) / math.log(3)
    k = 7.859 * c + 2.9554 * c * c
    # A shape of exactly 0 is the limit of the shapes around it.
    pooled = pooled.withColumn("k", F.when(F.abs(k) < 1e-7, 1e-7).otherwise(k)).withColumn("g", _gamma(1 + F.col("k")))
    k, g = F.col("k"), F.col("g")
    pooled = pooled.withColumn("a", F.col("spread") * k / ((1 - F.pow(F.lit(2.0), -k)) * g))
    levels = [(F.col("b0") * (1 + F.col("a") * (g - F.pow(F.lit(-math.log(1 - 1 / years)), k)) / k)).alias(f"rl_{years}")
              for years in RETURN_PERIODS]
    return join_dimension(known, pooled, region).select(
        "province", *gauge, n.cast("int").alias("years"), "gauges", *levels)
