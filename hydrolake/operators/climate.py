"""Water balance, storms, droughts and long-term trends from settled readings."""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hydrolake.operators.catalog import station_positions, typed_stations
from hydrolake.operators.joins import join_dimension

#: Temperature readings a day needs for its evapotranspiration.
LEAST_DAILY_READINGS = 20
#: Solar constant in MJ per square metre and minute.
SOLAR_CONSTANT = 0.0820
#: Standard score beyond which a trend counts at the 5 % level.
TREND_SCORE = 1.96
#: Months over which the precipitation index adds up rain.
INDEX_MONTHS = (1, 3, 12)
#: Totals that vary less than this (log of mean minus mean of logs) have no gamma fit.
LEAST_SPREAD = 1e-6


def extraterrestrial_radiation(latitude: Column, day: Column) -> Column:
    """Daily radiation above the atmosphere in MJ/m2; NULL where the sun does not rise or set."""
    f, w = F.radians(latitude), 2 * math.pi * F.dayofyear(day) / 365
    d = 0.409 * F.sin(w - 1.39)
    sunset = F.acos(-F.tan(f) * F.tan(d))
    radiation = (1440 / math.pi * SOLAR_CONSTANT * (1 + 0.033 * F.cos(w))
                 * (sunset * F.sin(f) * F.sin(d) + F.cos(f) * F.cos(d) * F.sin(sunset)))
    return F.when(~F.isnan(sunset), radiation)


def daily_evapotranspiration(settled: DataFrame, sheet: DataFrame) -> DataFrame:
    """Reference evapotranspiration per temperature sensor and day (Hargreaves-Samani).

    Days with fewer than 20 readings and stations without coordinates are left out.
    """
    days = (settled.where(F.col("metric") == "temperature")
            .groupBy("sensor_id", F.to_date("hour").alias("day"))
            .agg(F.min("station_id").alias("station_id"), F.count("value").alias("readings"),
                 F.min("value").alias("low"), F.max("value").alias("high"))
            .where(F.col("readings") >= LEAST_DAILY_READINGS))
    places = (station_positions(typed_stations(sheet)).where("x IS NOT NULL AND y IS NOT NULL")
              .select("station_id", "latitude"))
    placed = join_dimension(days, places, "station_id").withColumn(
        "ra", extraterrestrial_radiation(F.col("latitude"), F.col("day")))
    mean = (F.col("high") + F.col("low")) / 2
    et0 = 0.0023 * 0.408 * F.col("ra") * (mean + 17.8) * F.sqrt(F.col("high") - F.col("low"))
    return placed.select("sensor_id", "day", "station_id", "ra", et0.alias("et0_mm"))


def rain_storm_events(settled: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Storms of each rain gauge: wet readings at most ``dry_hours`` hours apart."""
    wet = settled.where((F.col("metric") == "pluviometer") & (F.col("value") > 0))
    order = Window.partitionBy("sensor_id").orderBy("hour")
    dry = F.timestamp_diff("SECOND", F.lag("hour").over(order), F.col("hour")) > dry_hours * 3600
    storms = (wet.select("sensor_id", "hour", "value", dry.alias("new"))
              .withColumn("storm", F.count_if("new").over(order)))
    return (storms.groupBy("sensor_id", "storm")
            .agg(F.min("hour").alias("storm_start"), F.max("hour").alias("storm_end"),
                 F.count("*").alias("wet_readings"), F.sum("value").alias("rain_mm"),
                 F.max("value").alias("peak_mm"),
                 F.min_by("hour", F.struct(-F.col("value"), F.col("hour"))).alias("peak_hour"))
            .drop("storm"))


def monthly_means(settled: DataFrame) -> DataFrame:
    """Mean ``x`` of every sensor's values per year and month; angles have none."""
    known = settled.where(F.col("value").isNotNull() & (F.col("metric") != "wind_direction"))
    return known.groupBy("metric", "sensor_id", F.month("hour").alias("month"), F.year("hour").alias("year")).agg(
        F.round(F.avg("value"), 6).alias("x"))


def seasonal_trend_test(settled: DataFrame) -> DataFrame:
    """Seasonal Kendall test and slope of every sensor's monthly means.

    Only values of the same month of the year are compared, so the seasons
    do not count. One month of the year holds one value per year of record,
    which bounds the arrays that are paired.
    """
    sensor = ["metric", "sensor_id"]
    seasons = monthly_means(settled).groupBy(*sensor, "month").agg(F.collect_list(F.struct("year", "x")).alias("v"))
    slopes = F.flatten(F.transform("v", lambda a: F.transform(
        F.filter("v", lambda b: b["year"] > a["year"]),
        lambda b: (b["x"] - a["x"]) / (b["year"] - a["year"]))))
    n = F.size("v").cast("bigint")
    # A group of t equal values takes t (t - 1) (2t + 5) off, a share of (t - 1) (2t + 5) for each.
    ties = F.aggregate(
        F.transform("v", lambda a: F.size(F.filter("v", lambda b: b["x"] == a["x"])).cast("bigint")),
        F.lit(0).cast("bigint"), lambda total, t: total + (t - 1) * (2 * t + 5))
    spread = (n * (n - 1) * (2 * n + 5) - ties) / 18
    pairs = seasons.select(*sensor, spread.alias("spread"), F.posexplode(slopes).alias("at", "slope"))
    tested = pairs.groupBy(*sensor).agg(
        F.count("*").alias("pairs"), F.sum(F.signum("slope")).cast("bigint").alias("s"),
        F.median("slope").alias("slope_per_year"),
        F.sum(F.when(F.col("at") == 0, F.col("spread"))).alias("variance"))
    z = F.when(F.col("variance") > 0, (F.col("s") - F.signum("s")) / F.sqrt("variance"))
    trend = F.when(z > TREND_SCORE, "rising").when(z < -TREND_SCORE, "falling").otherwise("none")
    return tested.select(*sensor, "pairs", "s", "slope_per_year", z.alias("z"), trend.alias("trend"))


def gamma_share(shape: float, x: float) -> float:
    """Distribution function of the gamma law with scale 1, by its power series."""
    if x <= 0:
        return 0.0
    term = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    if not term:
        return float(x > shape)
    total, n = 0.0, shape
    while term > total * 1e-17 or n < x:
        total += term
        n += 1
        term *= x / n
    return min(total, 1.0)


@F.pandas_udf(DoubleType())
def _normal_score(total: pd.Series, dry: pd.Series, shape: pd.Series, scale: pd.Series) -> pd.Series:
    """Standard normal quantile of a total's place in its fitted distribution."""
    normal, ends = NormalDist(), (5e-324, 1 - 2**-53)

    def score(x: float, q: float, a: float, b: float) -> float | None:
        if math.isnan(a):
            return None
        return normal.inv_cdf(min(max(q + (1 - q) * gamma_share(a, x / b), ends[0]), ends[1]))

    return pd.Series([score(*row) for row in zip(total, dry, shape, scale)], dtype="float64")


def standardized_precipitation_index(province_days: DataFrame) -> DataFrame:
    """Drought index of every province and month over 1, 3 and 12 months.

    ``province_days`` is the areal mean rain per province and day. Totals are
    compared with those of the same month in all years through a gamma law,
    with dry totals as a share of their own.
    """
    month = F.trunc("day", "month")
    monthly = province_days.groupBy("province", month.alias("month")).agg(F.avg("rain_mm").alias("mean")).select(
        "province", "month", (F.col("mean") * F.dayofmonth(F.last_day("month"))).alias("rain_mm"),
        (F.year("month") * 12 + F.month("month")).alias("at"))
    order, totals = Window.partitionBy("province").orderBy("at"), []
    for months in INDEX_MONTHS:
        span = order.rangeBetween(1 - months, 0)
        totals.append(F.struct(F.lit(months).alias("months"), F.sum("rain_mm").over(span).alias("total_mm"),
                               (F.count("rain_mm").over(span) == months).alias("whole")))
    summed = monthly.select("province", "month", F.array(*totals).alias("totals")).select(
        "province", "month", F.inline("totals")).where("whole")
    season = Window.partitionBy("province", "months", F.month("month"))
    wet = F.when(F.col("total_mm") > 0, F.col("total_mm"))
    fitted = summed.withColumns({
        "dry": F.avg((F.col("total_mm") <= 0).cast("double")).over(season),
        "mean": F.avg(wet).over(season), "log_mean": F.avg(F.log(wet)).over(season)})
    a = F.log("mean") - F.col("log_mean")
    shape = F.when(a >= LEAST_SPREAD, (1 + F.sqrt(1 + 4 * a / 3)) / (4 * a))
    fitted = fitted.withColumn("shape", shape)
    return fitted.select("province", "month", "months", "total_mm", _normal_score(
        "total_mm", "dry", "shape", F.col("mean") / F.col("shape")).alias("spi"))
