"""One analysis-ready table of all readings: judged, cleaned and with short gaps filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.timeparts import epoch_hours, from_epoch_hours, is_whole_hour
from hydrolake.operators.hydrology import SMOOTH_METRICS
from hydrolake.operators.quality import FLATLINE_METRICS
from hydrolake.registry import METRICS, VOLUME_LIMITS

VALIDATED_COLUMNS = ("metric", "sensor_id", "hour", "station_id", "observed", "value", "volume_hm3", "status")


def validated_readings(settled: DataFrame, stuck_hours: int = 24, max_missing: int = 3) -> DataFrame:
    """Settled readings with a status, without bad values and with short gaps filled.

    ``status`` is the first that applies: ``missing`` (no value), ``out_of_range`` (a value
    beyond its metric's limits), ``stuck`` (part of at least ``stuck_hours`` consecutive hours
    with one value), ``good``. Only good values stay in ``value``; ``observed`` keeps them all.
    In smooth series, gaps of at most ``max_missing`` whole hours between good values are
    ``filled`` on the straight line between them, also where no reading was stored.

    A sensor's readings are shuffled and sorted once: runs, gaps and fills all come from
    windows over the same order, and hours without a reading leave the row before them.
    """
    limits = F.create_map(*[x for m in METRICS for x in (F.lit(m.name), F.array(*map(F.lit, m.value_limits)))])
    low, high = (F.element_at(limits, F.col("metric"))[i] for i in (0, 1))
    whole = is_whole_hour(F.col("hour"))
    sensor = Window.partitionBy("metric", "sensor_id")
    order = sensor.orderBy("at")
    rows = settled.select("metric", "sensor_id", "hour", "station_id", F.col("value").alias("observed"),
                          F.when(F.col("volume_hm3").between(*VOLUME_LIMITS), F.col("volume_hm3")).alias("volume_hm3"),
                          epoch_hours(F.col("hour")).alias("at"), whole.alias("whole"))

    # A run goes on while the reading one hour before holds the same value.
    steady = F.when(F.col("whole") & F.col("metric").isin(*FLATLINE_METRICS) & F.col("observed").isNotNull(),
                    F.struct("at", "observed"))
    rows = rows.withColumn("steady", steady).withColumn(
        "before", F.last("steady", True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    goes_on = (F.col("before.at") == F.col("at") - 1) & (F.col("before.observed") == F.col("observed"))
    begins = F.col("steady").isNotNull() & ~F.coalesce(goes_on, F.lit(False))
    rows = rows.withColumn("run", F.count_if(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    run_hours = F.count("steady").over(Window.partitionBy("metric", "sensor_id", "run"))
    status = (F.when(F.col("observed").isNull(), "missing")
              .when((F.col("observed") < low) | (F.col("observed") > high), "out_of_range")
              .when(F.col("steady").isNotNull() & (run_hours >= stuck_hours), "stuck").otherwise("good"))
    rows = rows.withColumn("status", status)

    known = F.when(F.col("whole") & (F.col("status") == "good") & F.col("metric").isin(*SMOOTH_METRICS),
                   F.struct("at", F.col("observed").alias("value")))
    rows = rows.withColumn("known", known).withColumns({
        "earlier": F.last("known", True).over(order.rangeBetween(-max_missing, -1)),
        "later": F.first("known", True).over(order.rangeBetween(1, max_missing + 1)),
        "stored": F.collect_list(F.when(F.col("whole"), F.col("at"))).over(order.rangeBetween(1, max_missing))})

    def line(start, end, at):
        return start["value"] + (end["value"] - start["value"]) * (at - start["at"]) / (end["at"] - start["at"])

    def row(hour, observed, value, volume, status):
        return F.struct(hour.alias("hour"), F.col("station_id"), observed.alias("observed"), value.alias("value"),
                        volume.alias("volume_hm3"), status.alias("status"))

    fillable = (F.col("whole") & (F.col("status") != "good") & F.col("metric").isin(*SMOOTH_METRICS)
                & (F.col("later.at") - F.col("earlier.at") <= max_missing + 1))
    own = row(F.col("hour"), F.col("observed"),
              F.when(fillable, line(F.col("earlier"), F.col("later"), F.col("at")))
              .when(F.col("status") == "good", F.col("observed")),
              F.col("volume_hm3"), F.when(fillable, "filled").otherwise(F.col("status")))
    gap = F.when(F.col("known").isNotNull() & (F.col("later.at") > F.col("at") + 1),
                 F.array_except(F.sequence(F.col("at") + 1, F.col("later.at") - 1), F.col("stored")))
    nothing = F.lit(None).cast("double")
    added = F.transform(F.coalesce(gap, F.array().cast("array<bigint>")), lambda at: row(
        from_epoch_hours(at), nothing, line(F.col("known"), F.col("later"), at), nothing, F.lit("filled")))
    return rows.select("metric", "sensor_id", F.inline(F.concat(F.array(own), added))).select(*VALIDATED_COLUMNS)
