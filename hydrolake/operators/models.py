"""Learned products: climate clusters, neighbour gap filling, anomaly scores, forecasts.

Models are fitted with Spark: MLlib for clustering, closed-form least
squares from grouped sums for the per-pair regressions, and per-sensor
pandas fits (``applyInPandas``) only where a small time-series model is
fitted per reservoir, whose daily history is bounded by the record length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.timeparts import epoch_hours, from_epoch_hours, is_whole_hour
from hydrolake.operators.hydrology import reservoir_daily_change, sensor_daily_rainfall
from hydrolake.operators.quality import sensor_data_gaps
from hydrolake.operators.spatial import nearest_neighbors
from hydrolake.registry import METRICS
from hydrolake.session import ensure_checkpoint_dir
from hydrolake.sources.staging import staged

MONTHS = list(range(1, 13))


def monthly_profiles(settled: DataFrame, stations: DataFrame) -> DataFrame:
    """Per sheet station: mean temperature and mean daily rainfall of each calendar month."""
    temp = (settled.where((F.col("metric") == "temperature") & F.col("value").isNotNull())
            .withColumn("m", F.month("hour"))
            .groupBy("station_id").pivot("m", MONTHS).agg(F.avg("value")))
    temp = temp.select("station_id", *[F.col(str(m)).alias(f"t{m:02d}") for m in MONTHS])
    rain = (sensor_daily_rainfall(settled).where(F.col("rain_mm").isNotNull())
            .withColumn("m", F.month("day"))
            .groupBy("station_id").pivot("m", MONTHS).agg(F.avg("rain_mm")))
    rain = rain.select("station_id", *[F.col(str(m)).alias(f"r{m:02d}") for m in MONTHS])
    base = stations.select("station_id").distinct()
    return base.join(temp, "station_id", "left").join(rain, "station_id", "left")


def station_profile_clusters(settled: DataFrame, stations: DataFrame, k: int = 4,
                             seed: int = 42) -> DataFrame:
    """Climate clusters of stations from their monthly temperature and rainfall profiles.

    Months a station does not measure are imputed with the network mean of
    that month, features are standardised, and k-means groups the stations.
    """
    ensure_checkpoint_dir(settled.sparkSession)
    profiles = monthly_profiles(settled, stations)
    features = [c for c in profiles.columns if c != "station_id"]
    known = F.lit(0)
    for c in features:
        known = known + F.col(c).isNotNull().cast("int")
    # One row per station: materialise it so k-means iterations do not re-read the readings.
    profiles = (profiles.withColumn("known_months", known).where(F.col("known_months") > 0)
                .checkpoint())
    n = profiles.count()
    if n == 0:
        return profiles.select("station_id", F.lit(0).alias("cluster"),
                               F.col("known_months").alias("profile_months"))
    profiles = profiles.withColumns({c: F.col(c).cast("double") for c in features})
    # A month no station measures cannot be imputed from the others: it becomes zero.
    counts = profiles.agg(*[F.count(c).alias(c) for c in features]).first()
    all_null = [c for c in features if counts[c] == 0]
    if all_null:
        profiles = profiles.fillna(0.0, subset=all_null)
    pipeline = Pipeline(stages=[
        Imputer(inputCols=features, outputCols=[f"{c}_i" for c in features]),
        VectorAssembler(inputCols=[f"{c}_i" for c in features], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "station_id", F.col("cluster").cast("int"), F.col("known_months").alias("profile_months"))


def neighbor_gap_fill(settled: DataFrame, stations: DataFrame, min_missing: int = 24,
                      neighbors: int = 3, min_overlap: int = 48) -> DataFrame:
    """Fill long outages of all sensors from correlated sensors at neighbouring stations.

    For every sensor and each same-metric sensor at its nearest stations, a
    line y = a + b x is fitted on the hours both report (closed form from
    grouped sums). Wind directions differ by a constant turn instead, and
    their r^2 is the share of y's circular variance that the turned x
    explains. Every missing hour of a long outage is filled by the donor with
    the highest r^2 (at least ``min_overlap`` shared hours) among those with a
    value in that hour. Filled values stay within the limits of their metric.
    """
    hourly = (settled.where(F.col("value").isNotNull() & is_whole_hour(F.col("hour")))
              .select("metric", "sensor_id", "station_id",
                      epoch_hours(F.col("hour")).alias("h"), "value"))
    near = nearest_neighbors(stations, neighbors).select(
        "station_id", F.col("neighbor_id").alias("donor_station"))
    sensors = hourly.select("metric", "sensor_id", "station_id").distinct()
    donors = sensors.select("metric", F.col("sensor_id").alias("donor_sensor"),
                            F.col("station_id").alias("donor_station"))
    pairs = sensors.join(near, "station_id").join(donors, ["metric", "donor_station"])
    x = hourly.select("metric", F.col("sensor_id").alias("donor_sensor"), "h",
                      F.col("value").alias("x"))
    overlap = (hourly.select("metric", "sensor_id", "h", F.col("value").alias("y"))
               .join(pairs.select("metric", "sensor_id", "donor_sensor"), ["metric", "sensor_id"])
               .join(x, ["metric", "donor_sensor", "h"]))
    circular = F.col("metric") == "wind_direction"
    turn, y = F.radians(F.col("y") - F.col("x")), F.radians("y")
    fit = (overlap.groupBy("metric", "sensor_id", "donor_sensor")
           .agg(F.count("*").alias("n"), F.covar_pop("x", "y").alias("cxy"),
                F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                F.avg("x").alias("mx"), F.avg("y").alias("my"),
                F.avg(F.sin(turn)).alias("st"), F.avg(F.cos(turn)).alias("ct"),
                F.hypot(F.avg(F.sin(y)), F.avg(F.cos(y))).alias("ry"))
           .where((F.col("n") >= min_overlap) & (F.col("vx") > 0) & (F.col("vy") > 0))
           .withColumn("b", F.when(circular, 1.0).otherwise(F.col("cxy") / F.col("vx")))
           .withColumn("a", F.when(circular, F.degrees(F.atan2("st", "ct")))
                       .otherwise(F.col("my") - F.col("b") * F.col("mx")))
           .withColumn("r2", F.when(circular & (F.col("ry") < 1),
                                    1 - (1 - F.hypot("st", "ct")) / (1 - F.col("ry")))
                       .when(~circular, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))))
           .where("r2 > 0"))
    gaps = sensor_data_gaps(settled, min_missing)
    missing = gaps.select("metric", "sensor_id", F.explode(F.sequence(
        epoch_hours(F.col("gap_start")), epoch_hours(F.col("gap_end")))).alias("h"))
    best = (missing.join(fit.select("metric", "sensor_id", "donor_sensor", "a", "b", "r2"),
                         ["metric", "sensor_id"])
            .join(x, ["metric", "donor_sensor", "h"])
            .groupBy("metric", "sensor_id", "h")
            .agg(F.min(F.struct((-F.col("r2")).alias("rank"), "donor_sensor",
                                (F.col("a") + F.col("b") * F.col("x")).alias("value"))).alias("best")))
    value = F.when(circular, F.pmod("best.value", F.lit(360.0)))
    for m in METRICS:
        low, high = m.value_limits
        value = value.when(F.col("metric") == m.name,
                           F.least(F.greatest("best.value", F.lit(low)), F.lit(high)))
    return best.select("metric", "sensor_id", from_epoch_hours(F.col("h")).alias("hour"),
                       value.alias("value"), "best.donor_sensor", (-F.col("best.rank")).alias("r2"))


def reading_anomaly_scores(settled: DataFrame, stations: DataFrame, neighbors: int = 3) -> DataFrame:
    """Abnormality of every settled reading against its own history and its neighbours.

    ``z`` is the reading's standard score in its sensor's (month, hour of day)
    cell; ``neighbor_z`` the mean score of the same metric at the nearest
    stations in the same hour. A wind direction's standard score is its angle
    from the cell's circular mean over the circular standard deviation. ``score`` is |z - neighbor_z| where neighbours
    report (a local anomaly the neighbours do not share), else |z|.
    """
    s = settled.where(F.col("value").isNotNull())
    cell = Window.partitionBy("metric", "sensor_id", F.month("hour"), F.hour("hour"))
    circular, angle = F.col("metric") == "wind_direction", F.radians("value")
    scored = s.select("metric", "sensor_id", "station_id", "hour", "value",
                      F.avg("value").over(cell).alias("mean"),
                      F.stddev_samp("value").over(cell).alias("std"),
                      F.avg(F.when(circular, F.sin(angle))).over(cell).alias("sin"),
                      F.avg(F.when(circular, F.cos(angle))).over(cell).alias("cos"))
    off = F.pmod(F.col("value") - F.degrees(F.atan2("sin", "cos")) + 180, F.lit(360.0)) - 180
    spread = F.degrees(F.sqrt(-2 * F.log(F.least(F.hypot("sin", "cos"), F.lit(1.0)))))
    # Equal directions leave a spread of up to a millionth of a degree by rounding.
    scored = scored.withColumn("z", F.when(circular, F.when(spread > 1e-5, off / spread)).when(
        F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std")))
    scored = staged(scored.select("metric", "sensor_id", "station_id", "hour", "value", "z"), "reading-scores")
    near = nearest_neighbors(stations, neighbors).select(
        "station_id", F.col("neighbor_id").alias("other"))
    others = scored.select("metric", F.col("station_id").alias("other"), "hour",
                           F.col("z").alias("oz")).where(F.col("oz").isNotNull())
    consensus = (scored.select("metric", "sensor_id", "station_id", "hour")
                 .join(near, "station_id")
                 .join(others, ["metric", "other", "hour"])
                 .groupBy("metric", "sensor_id", "hour").agg(F.avg("oz").alias("neighbor_z")))
    out = scored.join(consensus, ["metric", "sensor_id", "hour"], "left")
    score = F.when(F.col("neighbor_z").isNotNull(), F.abs(F.col("z") - F.col("neighbor_z"))
                   ).otherwise(F.abs(F.col("z")))
    return out.select("metric", "sensor_id", "hour", "value", "z", "neighbor_z",
                      score.alias("score"))


FORECAST_SCHEMA = ("sensor_id string, day date, forecast_volume_hm3 double, "
                   "last_observed_day date, model_rmse double")


def _fit_and_forecast(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        sensor = pdf["sensor_id"].iloc[0]
        last_day = pdf["day"].iloc[-1]
        volume = float(pdf["end_volume"].iloc[-1])
        change = pdf["change"].to_numpy(dtype=float)
        rain = pdf["basin_rain"].fillna(0.0).to_numpy(dtype=float)
        rain7 = pd.Series(rain).rolling(7, min_periods=1).sum().to_numpy()
        prev = np.concatenate([[np.nan], change[:-1]])
        ok = ~np.isnan(change) & ~np.isnan(prev)
        coef = np.zeros(3)
        rmse = float("nan")
        if ok.sum() >= 10:
            design = np.column_stack([np.ones(ok.sum()), prev[ok], rain7[ok]])
            coef, *_ = np.linalg.lstsq(design, change[ok], rcond=None)
            rmse = float(np.sqrt(np.mean((design @ coef - change[ok]) ** 2)))
        typical_rain7 = float(np.nanmean(rain7)) if len(rain7) else 0.0
        last_change = float(change[~np.isnan(change)][-1]) if (~np.isnan(change)).any() else 0.0
        days, values = [], []
        for step in range(1, horizon + 1):
            last_change = float(coef[0] + coef[1] * last_change + coef[2] * typical_rain7)
            volume = max(volume + last_change, 0.0)
            days.append(last_day + pd.Timedelta(days=step))
            values.append(volume)
        return pd.DataFrame({"sensor_id": sensor, "day": days, "forecast_volume_hm3": values,
                             "last_observed_day": last_day, "model_rmse": rmse})
    return fit


def reservoir_volume_forecast(settled: DataFrame, horizon: int = 30) -> DataFrame:
    """Daily stored volume of each reservoir sensor for the next ``horizon`` days.

    Daily volume change is regressed on the previous day's change and the
    basin's 7-day rainfall (mean daily total over all gauges); the forecast
    rolls the model forward with the typical 7-day rainfall. One small
    least-squares fit per sensor, run by ``applyInPandas`` on Spark-grouped
    daily series.
    """
    daily = reservoir_daily_change(settled)
    basin_rain = (sensor_daily_rainfall(settled).where(F.col("rain_mm").isNotNull())
                  .groupBy("day").agg(F.avg("rain_mm").alias("basin_rain")))
    series = daily.join(basin_rain, "day", "left").select(
        "sensor_id", "day", "end_volume", "change", "basin_rain")
    return series.groupBy("sensor_id").applyInPandas(_fit_and_forecast(horizon), FORECAST_SCHEMA)
