"""Data-quality audits of the landed files, the readings and the dimensions.

``readings`` are the loaded rows (repeats kept); ``settled`` are readings
after late corrections were settled (one row per metric, sensor and hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.parsing import file_route, sensor_route
from hydrolake.functions.text import cosmetic_key
from hydrolake.functions.timeparts import (epoch_hours, from_epoch_hours, hours_in_year,
                                           is_whole_hour, month_start, whole_hour)
from hydrolake.operators.ingest import parse_data_lines
from hydrolake.operators.joins import join_dimension
from hydrolake.registry import (ERROR_METRICS, ERROR_PCT_LIMITS, METRIC_NAMES, METRICS,
                                VOLUME_LIMITS)

NOTICE_PREFIX = "Aviso:"
FLATLINE_METRICS = ("temperature", "atmospheric_pressure", "relative_humidity", "wind_speed",
                    "river", "reservoir")


def duplicate_reading_keys(readings: DataFrame) -> DataFrame:
    """Station-hours where a metric has more than one reading.

    Different values are collected rather than counted by Spark's distinct count, which
    would copy every reading for each column that it counts.
    """
    def different(column):
        return F.size(F.collect_set(column)).cast("bigint")

    return (readings.groupBy("metric", "station_id", "hour")
            .agg(F.count("*").alias("readings"),
                 different("sensor_id").alias("sensors"),
                 different(F.col("value") + 0.0).alias("distinct_values"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .where(F.col("readings") > 1))


def out_of_range_readings(settled: DataFrame) -> DataFrame:
    """Settled values outside the physical limits of their metric."""
    lo = F.create_map(*[x for m in METRICS for x in (F.lit(m.name), F.lit(m.value_limits[0]))])
    hi = F.create_map(*[x for m in METRICS for x in (F.lit(m.name), F.lit(m.value_limits[1]))])
    def check(name, observed, low, high):
        return F.struct(F.lit(name).alias("checked"), observed.alias("observed"),
                        low.alias("lo"), high.alias("hi"))

    checks = F.array(
        check("value", F.col("value"), F.element_at(lo, F.col("metric")),
              F.element_at(hi, F.col("metric"))),
        check("volume_hm3", F.col("volume_hm3"), F.lit(VOLUME_LIMITS[0]), F.lit(VOLUME_LIMITS[1])),
        check("error_pct", F.col("error_pct"), F.lit(ERROR_PCT_LIMITS[0]),
              F.lit(ERROR_PCT_LIMITS[1])))
    out = settled.select("metric", "sensor_id", "hour", F.explode(checks).alias("c"))
    out = out.select("metric", "sensor_id", "hour", "c.*")
    return (out.where(F.col("observed").isNotNull()
                      & ((F.col("observed") < F.col("lo")) | (F.col("observed") > F.col("hi"))))
            .select("metric", "sensor_id", "hour", "checked", "observed"))


def flatline_runs(settled: DataFrame, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hourly readings with one exact value.

    Within a (metric, sensor, value) partition, consecutive clock hours share
    ``epoch_hour - row_number``; the partition is finer than the sensor, so
    no window holds more than one value's readings.
    """
    s = settled.where(F.col("metric").isin(*FLATLINE_METRICS) & F.col("value").isNotNull()
                      & is_whole_hour(F.col("hour")))
    w = Window.partitionBy("metric", "sensor_id", "value").orderBy("hour")
    grouped = s.withColumn("run", epoch_hours(F.col("hour")) - F.row_number().over(w))
    runs = (grouped.groupBy("metric", "sensor_id", "value", "run")
            .agg(F.min("hour").alias("run_start"), F.max("hour").alias("run_end"),
                 F.count("*").alias("hours")))
    return (runs.where(F.col("hours") >= min_hours)
            .select("metric", "sensor_id", "run_start", "run_end", "hours", "value"))


def off_grid_readings(readings: DataFrame) -> DataFrame:
    """Readings whose time is not on a whole hour; they never meet the hourly grid."""
    return (readings.where(F.minute("hour") != 0)
            .select("file_name", "line_no", "metric", "sensor_id", "hour"))


def orphan_readings(readings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Readings of stations missing from the station sheet, per metric and station."""
    orphans = join_dimension(readings, sheet.select("station_id"), "station_id", "left_anti")
    return (orphans.groupBy("metric", "station_id")
            .agg(F.count("*").alias("readings"), F.min("hour").alias("first_hour"),
                 F.max("hour").alias("last_hour")))


def silent_catalog_sensors(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Catalog sensors of loadable types without a single loaded reading."""
    routed = sensors.withColumn("metric", sensor_route(F.col("sensor_id"))).where(
        F.col("metric").isNotNull())
    heard = readings.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    return routed.join(heard, "sensor_id", "left_anti").select("station_id", "sensor_id", "metric")


def station_name_conflicts(readings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Names in the files that differ from the sheet, cosmetic or real."""
    named = readings.where(F.col("name").isNotNull()).select("station_id", "name")
    sheet_names = sheet.select("station_id", F.col("name").alias("sheet_name"))
    joined = join_dimension(named, sheet_names, "station_id")
    counted = (joined.where(F.col("name") != F.col("sheet_name"))
               .groupBy("station_id", F.col("name").alias("reading_name"), "sheet_name")
               .agg(F.count("*").alias("readings")))
    return counted.select("station_id", "reading_name", "sheet_name", "readings",
                          (cosmetic_key(F.col("reading_name"))
                           == cosmetic_key(F.col("sheet_name"))).alias("cosmetic"))


def monthly_metric_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and month: rows, NULL values, distinct hours and value range."""
    return (readings.groupBy("metric", "sensor_id", month_start(F.col("hour")).alias("month"))
            .agg(F.count("*").alias("readings"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.countDistinct("hour").alias("hours"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("mean_value")))


def error_flag_summary(readings: DataFrame) -> DataFrame:
    """How often each sensor flags readings with an error percentage, per month."""
    r = readings.where(F.col("metric").isin(*ERROR_METRICS))
    return (r.groupBy("metric", "sensor_id", month_start(F.col("hour")).alias("month"))
            .agg(F.count("*").alias("readings"),
                 F.count_if(F.col("error_pct").isNull()).alias("error_null"),
                 F.count_if(F.col("error_pct") > 0).alias("error_positive"),
                 F.avg("error_pct").alias("mean_error")))


def sensor_coverage_by_year(settled: DataFrame) -> DataFrame:
    """Share of each year's hours in which a sensor delivered a value."""
    s = settled.where(F.col("value").isNotNull())
    out = (s.groupBy("metric", "sensor_id", "year")
           .agg(F.countDistinct(whole_hour(F.col("hour"))).alias("hours_with_value")))
    return out.select("metric", "sensor_id", "year", "hours_with_value",
                      hours_in_year(F.col("year")).alias("hours_in_year"),
                      (F.col("hours_with_value") / hours_in_year(F.col("year"))).alias("coverage"))


def sensor_data_gaps(settled: DataFrame, min_missing: int = 24) -> DataFrame:
    """Outages of at least ``min_missing`` hours between two hours with values."""
    hours = (settled.where(F.col("value").isNotNull())
             .select("metric", "sensor_id", epoch_hours(F.col("hour")).alias("h")).distinct())
    w = Window.partitionBy("metric", "sensor_id").orderBy("h")
    gaps = hours.withColumn("next_h", F.lead("h").over(w)).where(
        F.col("next_h") - F.col("h") - 1 >= min_missing)
    return gaps.select("metric", "sensor_id",
                       from_epoch_hours(F.col("h") + 1).alias("gap_start"),
                       from_epoch_hours(F.col("next_h") - 1).alias("gap_end"),
                       (F.col("next_h") - F.col("h") - 1).alias("missing_hours"))


def station_metric_matrix(readings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Reading counts of every sheet station for each of the eleven metrics."""
    counts = readings.groupBy("station_id").pivot("metric", list(METRIC_NAMES)).count()
    out = sheet.select("station_id", "name").join(counts, "station_id", "left")
    filled = {m: F.coalesce(F.col(m), F.lit(0)).cast("bigint") for m in METRIC_NAMES}
    out = out.withColumns(filled)
    total = sum((F.col(m) for m in METRIC_NAMES[1:]), F.col(METRIC_NAMES[0]))
    return out.select("station_id", "name", *METRIC_NAMES, total.alias("total"))


def landing_file_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Audit of every landed file: route, size, lines, loads, rejects, notice, time range.

    One scan of the lines feeds every count: data lines of loadable files are
    parsed in the same pass that counts lines and detects the notice.
    """
    routed = files.withColumn("metric", file_route(F.col("file_name")))
    loadable = routed.where((F.col("size_bytes") > 0) & F.col("metric").isNotNull()).select(
        "file_name", "metric")
    tagged = join_dimension(lines, loadable, "file_name", "left")
    parsed = parse_data_lines(tagged)
    data = (F.col("line_no") > 0) & F.col("metric").isNotNull()
    ok = data & F.col("reason").isNull()
    stats = parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(ok).alias("loaded"),
        F.count_if(data & F.col("reason").isNotNull()).alias("rejected"),
        F.max(F.when(F.col("line_no") == 0,
                     F.startswith(F.col("text"), F.lit(NOTICE_PREFIX)))).alias("has_notice"),
        F.min(F.when(ok, F.col("hour"))).alias("first_hour"),
        F.max(F.when(ok, F.col("hour"))).alias("last_hour"))
    out = routed.join(stats, "file_name", "left")
    return out.select("file_name", "metric", "size_bytes", "landed_at",
                      F.coalesce("lines", F.lit(0)).alias("lines"),
                      F.coalesce("loaded", F.lit(0)).alias("loaded"),
                      F.coalesce("rejected", F.lit(0)).alias("rejected"),
                      F.coalesce("has_notice", F.lit(False)).alias("has_notice"),
                      "first_hour", "last_hour")
