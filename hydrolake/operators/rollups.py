"""Period rollups of stored volume and temperature per station, province and basin.

Readings are hourly. A rollup picks an entity and a measure:

* a **station** averages its own readings over the period;
* a **province** or the **basin** pools readings of an *averaged* measure
  (temperature) directly, but for a *summed* measure (reservoir volume) first
  totals every reading of each hour, then averages those hourly totals.

NULL readings never count, gaps are never filled, and an all-NULL period
keeps its row with a NULL value. Rollups read the readings table, never the
wide table, whose row multiplication would distort sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.timeparts import period_start
from hydrolake.operators.joins import join_dimension
from hydrolake.registry import METRIC_NAMES

#: Measures of the general rollup: (measure, metric, readings column, kind).
MEASURES = (
    ("volume", "reservoir", "volume_hm3", "summed"),
    ("temperature", "temperature", "value", "averaged"),
)


def _with_period(df: DataFrame, step: str, time_col: str = "hour") -> DataFrame:
    return df.withColumn("period", period_start(F.col(time_col), step))


def _period_output(df: DataFrame, value_name: str) -> DataFrame:
    return df.select("period", F.year("period").alias("year"), value_name)


def province_stations(stations: DataFrame, province: str) -> DataFrame:
    """Ids of the stations whose province equals ``province`` byte for byte."""
    return stations.where(F.col("province") == F.lit(province)).select("station_id")


def station_period_average(readings: DataFrame, station_id: int, step: str = "year") -> DataFrame:
    """Mean reservoir volume of one station per period, all its sensors pooled."""
    r = readings.where((F.col("metric") == "reservoir") & (F.col("station_id") == station_id))
    out = _with_period(r, step).groupBy("period").agg(F.avg("volume_hm3").alias("volume_hm3"))
    return _period_output(out, "volume_hm3")


def province_hourly_total(readings: DataFrame, stations: DataFrame, province: str) -> DataFrame:
    """Sum of every reservoir volume reading of a province's stations, per hour."""
    r = readings.where(F.col("metric") == "reservoir").select("station_id", "hour", "volume_hm3")
    r = join_dimension(r, province_stations(stations, province), "station_id", "left_semi")
    return r.groupBy("hour").agg(F.sum("volume_hm3").alias("volume_hm3"))


def province_period_average(readings: DataFrame, stations: DataFrame, province: str,
                            step: str = "year") -> DataFrame:
    """Mean of a province's hourly volume totals per period (the flagship rollup)."""
    hourly = province_hourly_total(readings, stations, province)
    out = _with_period(hourly, step).groupBy("period").agg(F.avg("volume_hm3").alias("volume_hm3"))
    return _period_output(out, "volume_hm3")


def basin_period_average(readings: DataFrame, step: str = "year") -> DataFrame:
    """Mean of every temperature reading per period, each reading weighing one."""
    r = readings.where(F.col("metric") == "temperature")
    out = _with_period(r, step).groupBy("period").agg(F.avg("value").alias("temperature_degc"))
    return _period_output(out, "temperature_degc")


def province_hourly_totals(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly reservoir volume totals of every province: (province, hour, volume_hm3)."""
    r = readings.where(F.col("metric") == "reservoir").select("station_id", "hour", "volume_hm3")
    dim = stations.where(F.col("province").isNotNull()).select("station_id", "province")
    r = join_dimension(r, dim, "station_id")
    return r.groupBy("province", "hour").agg(F.sum("volume_hm3").alias("volume_hm3"))


def year_over_year_storage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly mean province storage beside the same month one year earlier."""
    monthly = (_with_period(province_hourly_totals(readings, stations), "month")
               .groupBy("province", "period").agg(F.avg("volume_hm3").alias("volume_hm3")))
    previous = monthly.select(
        "province",
        F.add_months(F.col("period"), 12).cast("timestamp_ntz").alias("period"),
        F.col("volume_hm3").alias("previous_year_hm3"))
    out = monthly.join(previous, ["province", "period"], "left")
    return out.select("province", "period", F.year("period").alias("year"), "volume_hm3",
                      "previous_year_hm3",
                      (F.col("volume_hm3") - F.col("previous_year_hm3")).alias("change_hm3"))


def chosen_entity_rollup(readings: DataFrame, stations: DataFrame, entity_kind: str, entity: str | int | None,
                         measure: str, kind: str | None = None, step: str = "month") -> DataFrame:
    """One station's, province's or the basin's value of any measure per period.

    ``measure`` is ``volume`` (reservoir volume) or a metric. ``kind`` says
    whether a province's or the basin's readings of one time add up (``sum``)
    or all readings are averaged alike (``mean``); only measures of
    :data:`MEASURES` have a default. Mean wind directions are mean angles.
    """
    if entity_kind not in ("station", "province", "basin"):
        raise ValueError(f"entity_kind must be station, province or basin, not {entity_kind!r}")
    known = {m: (metric, column, {"summed": "sum", "averaged": "mean"}[how]) for m, metric, column, how in MEASURES}
    metric, column, default = known.get(measure, (measure, "value", None))
    kind = kind or default
    if metric not in METRIC_NAMES:
        raise ValueError(f"unknown measure {measure!r}")
    if kind not in ("sum", "mean"):
        raise ValueError(f"kind of {measure!r} must be sum or mean")
    r = readings.where(F.col("metric") == metric).select("station_id", "hour", F.col(column).alias("value"))
    if entity_kind == "station":
        r = r.where(F.col("station_id").cast("string") == str(entity))
    elif entity_kind == "province":
        r = join_dimension(r, province_stations(stations, entity), "station_id", "left_semi")
    value = F.avg("value")
    if entity_kind != "station" and kind == "sum":
        r = r.groupBy("hour").agg(F.sum("value").alias("value"))
    elif metric == "wind_direction":
        angle = F.degrees(F.atan2(F.sum(F.sin(F.radians("value"))), F.sum(F.cos(F.radians("value")))))
        # An angle just below 0 rounds up to 360, which is 0 again.
        value = F.pmod(F.pmod(angle, F.lit(360.0)), F.lit(360.0))
    return _period_output(_with_period(r, step).groupBy("period").agg(value.alias("value")), "value")


def entity_period_rollup(readings: DataFrame, stations: DataFrame, step: str = "year") -> DataFrame:
    """Every station, province and the basin, for summed volume and averaged temperature.

    One scan and two aggregations. The first groups the readings by three
    grouping sets at once: (station, period) for stations, and (province,
    hour) and (hour) for provinces and the basin, which keeps the hourly
    totals that summed measures need. The second turns those partial sums
    into each entity's period value: a station's pooled mean, a province's or
    the basin's pooled mean (averaged measures) or mean of hourly totals
    (summed measures).
    """
    metric_to_measure = F.create_map(*[F.lit(x) for m in MEASURES for x in (m[1], m[0])])
    value = reduce(lambda acc, m: acc.when(F.col("metric") == m[1], F.col(m[2])),
                   MEASURES[1:], F.when(F.col("metric") == MEASURES[0][1], F.col(MEASURES[0][2])))
    base = (readings.where(F.col("metric").isin(*[m[1] for m in MEASURES]))
            .select(F.element_at(metric_to_measure, F.col("metric")).alias("measure"),
                    "station_id", "hour", value.alias("v")))
    dim = stations.where(F.col("province").isNotNull()).select("station_id", "province")
    base = _with_period(join_dimension(base, dim, "station_id", "left"), step)
    partial = (base.groupingSets(
        [["measure", "station_id", "period"],
         ["measure", "province", "period", "hour"],
         ["measure", "period", "hour"]],
        "measure", "station_id", "province", "period", "hour")
        .agg(F.sum("v").alias("s"), F.count("v").alias("c"),
             F.grouping_id().alias("level")))
    # grouping_id bits follow (measure, station_id, province, period, hour).
    station_level, province_level = 0b00101, 0b01000
    kind = (F.when(F.col("level") == station_level, F.lit("station"))
            .when(F.col("level") == province_level, F.lit("province"))
            .otherwise(F.lit("basin")))
    entity = (F.when(F.col("level") == station_level, F.col("station_id").cast("string"))
              .when(F.col("level") == province_level, F.col("province"))
              .otherwise(F.lit("basin")))
    partial = (partial.select(kind.alias("entity_kind"), entity.alias("entity"), "measure",
                              "period", "s", "c")
               .where(F.col("entity").isNotNull()))
    summed = [m[0] for m in MEASURES if m[3] == "summed"]
    hourly_mean = (F.col("entity_kind") != "station") & F.col("measure").isin(*summed)
    value = (F.when(hourly_mean, F.avg(F.when(F.col("c") > 0, F.col("s"))))
             .otherwise(F.sum("s") / F.sum("c")))
    out = partial.groupBy("entity_kind", "entity", "measure", "period").agg(value.alias("value"))
    return out.select("entity_kind", "entity", "measure", "period",
                      F.year("period").alias("year"), "value")
