"""Hydrological and meteorological analyses of the settled readings.

All take the settled readings (one row per metric, sensor and hour, late
corrections applied). Per-sensor series are bounded by the hours of the
record, so per-sensor windows stay small however many sensors there are;
nothing here sorts a whole metric in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.timeparts import (epoch_hours, from_epoch_hours, hours_in_year,
                                           hydro_year, is_whole_hour)
from hydrolake.operators.joins import join_dimension

#: Durations of the rainfall intensity-duration analysis, in hours.
RAIN_DURATIONS = (1, 3, 6, 12, 24, 48)
#: Rain is summed in integer millionths of a millimetre, exact and fast.
MICRO = 1_000_000
#: Euler-Mascheroni constant, used by the Gumbel method of moments.
EULER_GAMMA = 0.5772156649
#: Magnus formula coefficients for the dew point over water.
MAGNUS_A = 17.62
MAGNUS_B = 243.12
SMOOTH_METRICS = ("temperature", "atmospheric_pressure", "relative_humidity", "river",
                  "reservoir")


def _metric(settled: DataFrame, metric: str, non_null: bool = True) -> DataFrame:
    s = settled.where(F.col("metric") == metric)
    return s.where(F.col("value").isNotNull()) if non_null else s


# --- Rainfall -----------------------------------------------------------------------

def sensor_daily_rainfall(settled: DataFrame) -> DataFrame:
    """Daily rainfall total of every rain gauge."""
    rain = _metric(settled, "pluviometer", non_null=False)
    return (rain.groupBy("sensor_id", F.to_date("hour").alias("day"))
            .agg(F.min("station_id").alias("station_id"), F.sum("value").alias("rain_mm"),
                 F.count("value").alias("hours_reported")))


def hydrological_year_rainfall(settled: DataFrame) -> DataFrame:
    """Rainfall per gauge and hydrological year (October-September), with completeness."""
    rain = _metric(settled, "pluviometer")
    out = (rain.groupBy("sensor_id", hydro_year(F.col("hour")).alias("hydro_year"))
           .agg(F.sum("value").alias("rain_mm"), F.count("*").alias("hours_reported")))
    # The span (Y-1)-10-01 .. Y-09-30 contains 29 February exactly when Y is a leap year.
    in_year = hours_in_year(F.col("hydro_year"))
    return out.select("sensor_id", "hydro_year", "rain_mm", "hours_reported",
                      in_year.alias("hours_in_year"),
                      (F.col("hours_reported") / in_year).alias("completeness"))


def rain_duration_maxima(settled: DataFrame, durations: tuple[int, ...] = RAIN_DURATIONS
                         ) -> DataFrame:
    """Annual maximum rainfall over D consecutive hours per gauge.

    A window starting at whole hour s sums the readings with
    s <= hour < s + D. The earliest start reaching a year's maximum is always
    one of three candidates: a window ending at a reading's hour, the hour
    just after a reading (a negative reading leaving), or the year's first
    hour (reached as the hour after a value-less probe placed just before
    it). Each candidate's sum is a range-frame window aggregate over the
    gauge's hourly totals, so one sort per gauge serves every duration.
    Sums are whole micro-millimetres, exact in a double below 2**53, so equal
    windows tie exactly and the earliest start wins.
    """
    rain = _metric(settled, "pluviometer")
    hourly = (rain.groupBy("sensor_id", epoch_hours(F.col("hour")).alias("h"))
              .agg(F.sum(F.round(F.col("value") * MICRO)).alias("mm")))
    # Derived from the hourly totals, so every branch shares one scan of the readings.
    years = hourly.select("sensor_id", F.year(from_epoch_hours(F.col("h"))).alias("year")).distinct()
    # A value-less probe one hour before each year: its "next hours" frame is the
    # window starting at the year's first hour.
    probes = years.select(
        "sensor_id",
        (epoch_hours(F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                          F.lit(0))) - 1).alias("h"),
        F.lit(None).cast("double").alias("mm"))
    points = hourly.unionByName(probes)
    order = Window.partitionBy("sensor_id").orderBy("h")
    sums, kept = {}, []
    for d in durations:
        frames = {"end": (order.rangeBetween(-(d - 1), 0), F.col("h") - (d - 1)),
                  "next": (order.rangeBetween(1, d), F.col("h") + 1)}
        windows = []
        for kind, (frame, start) in frames.items():
            sums[f"{kind}_{d}"] = F.struct(
                F.sum("mm").over(frame).alias("total"), (-start).alias("before"),
                F.year(from_epoch_hours(start)).alias("year"), F.lit(d).alias("duration_hours"))
            windows.append(F.when(F.col(f"{kind}_{d}.total").isNotNull(), F.col(f"{kind}_{d}")))
        # A probe has no hour of its own, so no window ends at it.
        end, following = F.when(F.col("mm").isNotNull(), windows[0]), windows[1]
        # Of two windows of one year only the better one is kept: more rain, then the earlier start.
        one_year = end["year"] == following["year"]
        kept += [F.when(one_year, F.greatest(end, following)).otherwise(end), F.when(~F.coalesce(one_year, F.lit(False)), following)]
    best = (points.withColumns(sums).select("sensor_id", F.inline(F.filter(F.array(*kept), lambda w: w.isNotNull())))
            .groupBy("sensor_id", "year", "duration_hours")
            .agg(F.max(F.struct("total", "before")).alias("best")))
    return best.join(years, ["sensor_id", "year"], "left_semi").select(
        "sensor_id", "year", "duration_hours", (F.col("best.total") / MICRO).alias("max_mm"),
        from_epoch_hours(-F.col("best.before")).alias("window_start"))


def gumbel_annual_maxima(daily: DataFrame) -> DataFrame:
    """Gumbel fit (method of moments) of each gauge's annual maximum daily rainfall."""
    annual = (daily.where(F.col("rain_mm").isNotNull())
              .groupBy("sensor_id", F.year("day").alias("year"))
              .agg(F.max("rain_mm").alias("x")))
    fit = (annual.groupBy("sensor_id")
           .agg(F.count("*").cast("int").alias("years"), F.avg("x").alias("m"),
                F.stddev_samp("x").alias("s"))
           .where(F.col("years") >= 2))
    beta = F.col("s") * math.sqrt(6) / math.pi
    fit = fit.withColumn("beta", beta).withColumn("mu", F.col("m") - EULER_GAMMA * F.col("beta"))

    def level(t: int):
        return F.col("mu") - F.col("beta") * math.log(-math.log(1 - 1 / t))

    return fit.select("sensor_id", "years", "mu", "beta", level(10).alias("rl_10"),
                      level(100).alias("rl_100"))


def province_daily_rainfall(daily: DataFrame, sheet: DataFrame) -> DataFrame:
    """Areal mean daily rainfall of each province: the mean of its gauges' totals."""
    d = daily.where(F.col("rain_mm").isNotNull())
    d = join_dimension(d, sheet.select("station_id", "province"), "station_id")
    return (d.groupBy("province", "day")
            .agg(F.avg("rain_mm").alias("rain_mm"), F.count("*").alias("gauges")))


def top_rain_hours(settled: DataFrame, sheet: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` wettest hourly readings of each province and year.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per group in each
    task before the shuffle, so a huge province-year never travels whole.
    """
    rain = _metric(settled, "pluviometer")
    rain = join_dimension(rain, sheet.select("station_id", "province"), "station_id")
    w = (Window.partitionBy("province", "year")
         .orderBy(F.col("value").desc(), F.col("hour").asc(), F.col("sensor_id").asc()))
    ranked = rain.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("province", "year", F.col("rank").cast("int"), "sensor_id",
                         "station_id", "hour", "value")


# --- Snow, sun, reservoirs, rivers --------------------------------------------------

def snow_season_summary(settled: DataFrame) -> DataFrame:
    """Snow days, first and last snowy day and peak per gauge and hydrological year."""
    snow = _metric(settled, "snowmeter")
    snowy_day = F.when(F.col("value") > 0, F.to_date("hour"))
    return (snow.groupBy("sensor_id", hydro_year(F.col("hour")).alias("hydro_year"))
            .agg(F.countDistinct(snowy_day).alias("snow_days"),
                 F.min(snowy_day).alias("first_snow_day"),
                 F.max(snowy_day).alias("last_snow_day"),
                 F.max("value").alias("max_value")))


def solar_daily_energy(settled: DataFrame) -> DataFrame:
    """Daily energy per radiation sensor: hourly mean irradiance times one hour."""
    sun = _metric(settled, "solar_radiation")
    return (sun.groupBy("sensor_id", F.to_date("hour").alias("day"))
            .agg(F.sum("value").alias("energy_wh_m2"), F.count("*").alias("hours_reported"),
                 F.max("value").alias("peak_wm2")))


def reservoir_daily_change(settled: DataFrame) -> DataFrame:
    """End-of-day volume per reservoir sensor and its change from the previous day."""
    res = settled.where((F.col("metric") == "reservoir") & F.col("volume_hm3").isNotNull())
    daily = (res.groupBy("sensor_id", F.to_date("hour").alias("day"))
             .agg(F.max("hour").alias("end_hour"),
                  F.max_by("volume_hm3", "hour").alias("end_volume")))
    w = Window.partitionBy("sensor_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_volume = F.lag("end_volume").over(w)
    change = F.when(F.date_diff(F.col("day"), prev_day) == 1, F.col("end_volume") - prev_volume)
    return daily.select("sensor_id", "day", "end_hour", "end_volume", change.alias("change"))


def river_high_water_episodes(settled: DataFrame, quantile_pct: int = 99) -> DataFrame:
    """Runs of consecutive whole hours above each river gauge's own percentile level.

    The threshold is the value at 1-based position ceil(q n) of the gauge's
    sorted values, computed with integer arithmetic so no rounding moves it.
    """
    river = _metric(settled, "river")
    w = Window.partitionBy("sensor_id").orderBy("value")
    ranked = river.select("sensor_id", "value", F.row_number().over(w).alias("pos"),
                          F.count("*").over(Window.partitionBy("sensor_id")).alias("n"))
    target = (F.col("n") * quantile_pct + 99) / 100
    thresholds = (ranked.where(F.col("pos") == F.floor(target))
                  .select("sensor_id", F.col("value").alias("threshold")))
    high = river.where(is_whole_hour(F.col("hour"))).join(thresholds, "sensor_id")
    high = high.where(F.col("value") > F.col("threshold"))
    run = epoch_hours(F.col("hour")) - F.row_number().over(
        Window.partitionBy("sensor_id").orderBy("hour"))
    return (high.withColumn("run", run)
            .groupBy("sensor_id", "run", "threshold")
            .agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                 F.count("*").alias("hours"), F.max("value").alias("peak_m"))
            .select("sensor_id", "start_hour", "end_hour", "hours", "peak_m", "threshold"))


def rain_river_lag_correlation(settled: DataFrame, max_lag: int = 48) -> DataFrame:
    """Pearson correlation of rain at hour h with river level at h + L, per station.

    Every pair of a river and a rain sensor that share a station has a row for each lag
    from 0 to ``max_lag``; lags without common hours have 0 pairs. Hours are dealt into
    blocks longer than the largest lag, so a river reading meets the rain of its own and the
    previous block: two copies of each rain reading, whatever the number of lags.
    """
    whole = settled.where(F.col("value").isNotNull() & is_whole_hour(F.col("hour")))
    width = max_lag + 1

    def side(metric: str, sensor: str, hour: str, value: str) -> DataFrame:
        return whole.where(F.col("metric") == metric).select(
            "station_id", F.col("sensor_id").alias(sensor), epoch_hours(F.col("hour")).alias(hour),
            F.col("value").alias(value))

    rain, river = side("pluviometer", "rain_sensor", "h", "x"), side("river", "river_sensor", "rh", "y")
    block = F.floor(F.col("h") / width)
    near = rain.withColumn("block", F.explode(F.array(block, block + 1)))
    lag = F.col("rh") - F.col("h")
    pairs = (near.join(river.withColumn("block", F.floor(F.col("rh") / width)), ["station_id", "block"])
             .where(lag.between(0, max_lag)).withColumn("lag_hours", lag.cast("int")))
    key = ["river_sensor", "rain_sensor", "lag_hours", "station_id"]
    stats = pairs.groupBy(*key).agg(
        F.count("*").alias("n"), F.covar_pop("x", "y").alias("cov"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    sensors = (river.select("station_id", "river_sensor").distinct()
               .join(rain.select("station_id", "rain_sensor").distinct(), "station_id")
               .withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))))
    usable = (F.col("n") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy")))
    return sensors.join(stats, key, "left").select(
        "river_sensor", "rain_sensor", "lag_hours", "station_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("pairs"), F.when(usable, r).alias("correlation"))


def stage_storage_curve_fit(settled: DataFrame) -> DataFrame:
    """Least-squares quadratic volume = a + b u + c u^2 of each reservoir sensor's level.

    ``u`` is the level minus its mean, which keeps the normal equations well
    conditioned. Three aggregations (mean, moment sums, residuals) and two
    joins of a one-row-per-sensor table; the 3x3 system is solved by
    Cramer's rule in column expressions.
    """
    rows = settled.where((F.col("metric") == "reservoir") & F.col("value").isNotNull()
                         & F.col("volume_hm3").isNotNull()).select(
        "sensor_id", F.col("value").alias("level"), F.col("volume_hm3").alias("v"))
    means = (rows.groupBy("sensor_id")
             .agg(F.count("*").alias("n"), F.avg("level").alias("level_mean"),
                  F.countDistinct("level").alias("levels"))
             .where(F.col("levels") >= 3).drop("levels"))
    centred = rows.join(means, "sensor_id").withColumn(
        "u", F.col("level") - F.col("level_mean"))
    u, v = F.col("u"), F.col("v")
    sums = centred.groupBy("sensor_id", "n", "level_mean").agg(
        F.sum(u).alias("s1"), F.sum(u * u).alias("s2"), F.sum(u * u * u).alias("s3"),
        F.sum(u * u * u * u).alias("s4"), F.sum(v).alias("t0"), F.sum(u * v).alias("t1"),
        F.sum(u * u * v).alias("t2"))
    s0, s1, s2, s3, s4 = (F.col("n").cast("double"), F.col("s1"), F.col("s2"), F.col("s3"),
                          F.col("s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    det = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    coef = sums.select(
        "sensor_id", "n", "level_mean",
        (det3(t0, s1, s2, t1, s2, s3, t2, s3, s4) / det).alias("a"),
        (det3(s0, t0, s2, s1, t1, s3, s2, t2, s4) / det).alias("b"),
        (det3(s0, s1, t0, s1, s2, t1, s2, s3, t2) / det).alias("c"))
    resid = rows.join(coef, "sensor_id").withColumn("u", F.col("level") - F.col("level_mean"))
    err = F.col("v") - (F.col("a") + F.col("b") * F.col("u") + F.col("c") * F.col("u") * F.col("u"))
    return (resid.groupBy("sensor_id", "n", "level_mean", "a", "b", "c")
            .agg(F.sqrt(F.avg(err * err)).alias("rmse")))


# --- Station and temperature summaries ----------------------------------------------

def station_annual_extremes(settled: DataFrame) -> DataFrame:
    """Yearly maximum and minimum of every sensor, with the first hour of each."""
    s = settled.where(F.col("value").isNotNull() & (F.col("metric") != "wind_direction"))
    return (s.groupBy("metric", "sensor_id", "year")
            .agg(F.max("value").alias("max_value"),
                 F.min_by("hour", F.struct(-F.col("value"), F.col("hour"))).alias("max_hour"),
                 F.min("value").alias("min_value"),
                 F.min_by("hour", F.struct(F.col("value"), F.col("hour"))).alias("min_hour")))


#: Daily summary columns: (column, metric, readings column, aggregate).
DAILY_SUMMARY = (
    ("tmp_mean", "temperature", "value", F.avg),
    ("ap_mean", "atmospheric_pressure", "value", F.avg),
    ("rh_mean", "relative_humidity", "value", F.avg),
    ("ws_mean", "wind_speed", "value", F.avg),
    ("sr_mean", "solar_radiation", "value", F.avg),
    ("rv_mean", "river", "value", F.avg),
    ("res_level_mean", "reservoir", "value", F.avg),
    ("res_volume_mean", "reservoir", "volume_hm3", F.avg),
    ("et_mean", "evaporation_tank", "value", F.avg),
    ("pr_sum", "pluviometer", "value", F.sum),
    ("sn_max", "snowmeter", "value", F.max),
)


def station_daily_summary(settled: DataFrame) -> DataFrame:
    """One row per station and day with the daily statistic of each metric."""
    aggs = [agg(F.when(F.col("metric") == metric, F.col(src))).alias(name)
            for name, metric, src, agg in DAILY_SUMMARY]
    return settled.groupBy("station_id", F.to_date("hour").alias("day")).agg(*aggs)


def temperature_climatology(settled: DataFrame) -> DataFrame:
    """Mean and spread of every temperature sensor per calendar month and hour of day."""
    t = _metric(settled, "temperature")
    return (t.groupBy("sensor_id", F.month("hour").alias("month"),
                      F.hour("hour").alias("hour_of_day"))
            .agg(F.count("*").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std")))


def temperature_anomalies(settled: DataFrame) -> DataFrame:
    """Departure of each temperature reading from its climatology cell.

    The cell statistics are window aggregates over (sensor, month, hour of
    day), so readings are shuffled once and never joined back.
    """
    t = _metric(settled, "temperature")
    cell = Window.partitionBy("sensor_id", F.month("hour"), F.hour("hour"))
    out = (t.select("sensor_id", "hour", "value",
                    F.avg("value").over(cell).alias("mean"),
                    F.stddev_samp("value").over(cell).alias("std"))
           .withColumn("anomaly", F.col("value") - F.col("mean")))
    return out.select("sensor_id", "hour", "value", "anomaly",
                      F.when(F.col("std") != 0, F.col("anomaly") / F.col("std")).alias("z"))


def temperature_daily_extremes(settled: DataFrame) -> DataFrame:
    """Daily minimum, maximum and mean per temperature sensor, with the hour of the maximum."""
    t = _metric(settled, "temperature")
    return (t.groupBy("sensor_id", F.to_date("hour").alias("day"))
            .agg(F.min("value").alias("t_min"), F.max("value").alias("t_max"),
                 F.avg("value").alias("t_mean"), F.count("*").alias("readings"),
                 F.min_by("hour", F.struct(-F.col("value"), F.col("hour")))
                 .alias("t_max_hour")))


def dew_point_hours(settled: DataFrame) -> DataFrame:
    """Dew point (Magnus formula) where a station has temperature and humidity at one hour."""
    t = _metric(settled, "temperature").select(
        "station_id", "hour", F.col("sensor_id").alias("temperature_sensor"),
        F.col("value").alias("t"))
    rh = (settled.where((F.col("metric") == "relative_humidity") & (F.col("value") > 0)
                        & (F.col("value") <= 100))
          .select("station_id", "hour", F.col("sensor_id").alias("humidity_sensor"),
                  F.col("value").alias("rh")))
    pairs = t.join(rh, ["station_id", "hour"])
    g = F.log(F.col("rh") / 100) + F.try_divide(MAGNUS_A * F.col("t"), MAGNUS_B + F.col("t"))
    return pairs.select("station_id", "hour", "temperature_sensor", "humidity_sensor",
                        F.try_divide(MAGNUS_B * g, MAGNUS_A - g).alias("dew_point"))


def wind_rose(settled: DataFrame) -> DataFrame:
    """Frequency of wind from 16 directions in four speed classes, per station."""
    speed = _metric(settled, "wind_speed").select("station_id", "hour",
                                                  F.col("value").alias("speed"))
    direction = _metric(settled, "wind_direction").select("station_id", "hour",
                                                          F.col("value").alias("direction"))
    pairs = speed.join(direction, ["station_id", "hour"])
    sector = F.floor(F.pmod(F.col("direction") + 11.25, F.lit(360.0)) / 22.5).cast("int")
    speed_class = (F.when(F.col("speed") < 5, 0).when(F.col("speed") < 15, 1)
                   .when(F.col("speed") < 30, 2).otherwise(3))
    counts = (pairs.groupBy("station_id", sector.alias("sector"),
                            speed_class.alias("speed_class"))
              .agg(F.count("*").alias("pairs")))
    station_total = F.sum("pairs").over(Window.partitionBy("station_id"))
    return counts.select("station_id", "sector", "speed_class", "pairs",
                         (F.col("pairs") / station_total).alias("share"))


def short_gap_interpolation(settled: DataFrame, max_missing: int = 3) -> DataFrame:
    """Straight-line fill of gaps of at most ``max_missing`` whole hours in smooth series."""
    known = (settled.where(F.col("metric").isin(*SMOOTH_METRICS) & F.col("value").isNotNull()
                           & is_whole_hour(F.col("hour")))
             .select("metric", "sensor_id", epoch_hours(F.col("hour")).alias("h1"),
                     F.col("value").alias("v1")))
    w = Window.partitionBy("metric", "sensor_id").orderBy("h1")
    spans = (known.withColumn("h2", F.lead("h1").over(w))
             .withColumn("v2", F.lead("v1").over(w))
             .withColumn("gap", F.col("h2") - F.col("h1"))
             .where((F.col("gap") >= 2) & (F.col("gap") <= max_missing + 1)))
    filled = spans.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("gap") - 1)))
    value = F.col("v1") + (F.col("v2") - F.col("v1")) * F.col("k") / F.col("gap")
    return filled.select("metric", "sensor_id",
                         from_epoch_hours(F.col("h1") + F.col("k")).alias("hour"),
                         value.alias("value"))



def latest_reading_per_sensor(settled: DataFrame) -> DataFrame:
    """Each sensor's most recent hour with a value, and that settled reading."""
    s = settled.where(F.col("value").isNotNull())
    latest = (s.groupBy("metric", "sensor_id")
              .agg(F.max("hour").alias("last_hour"),
                   F.max_by(F.struct("station_id", "value", "volume_hm3", "error_pct"), "hour")
                   .alias("r")))
    return latest.select("metric", "sensor_id", "r.station_id", "last_hour", "r.value",
                         "r.volume_hm3", "r.error_pct")
