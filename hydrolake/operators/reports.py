"""Published monthly figures: the water bulletin, and what later files changed in it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.timeparts import hydro_year, month_start, ntz_literal
from hydrolake.operators.joins import join_dimension
from hydrolake.operators.rollups import MEASURES, entity_period_rollup

#: Differences up to this are rounding.
SAME = 1e-6


def monthly_water_bulletin(readings: DataFrame, sheet: DataFrame, province_days: DataFrame) -> DataFrame:
    """Stored water, rain and temperature of every province and month, each against its normal.

    ``province_days`` is the areal mean rain per province and day. A normal is the mean
    of the same month over all years.
    """
    figures = entity_period_rollup(readings, sheet, "month").where(F.col("entity_kind") == "province")
    key = ["province", "month"]
    stored = figures.groupBy(F.col("entity").alias("province"), F.to_date("period").alias("month")).agg(*[
        F.max(F.when(F.col("measure") == measure, F.col("value"))).alias(name)
        for measure, name in (("volume", "volume_hm3"), ("temperature", "temperature_degc"))])
    rain = province_days.where(F.col("province").isNotNull()).groupBy(
        "province", month_start(F.col("day")).alias("month")).agg(F.sum("rain_mm").alias("rain_mm"))
    months = stored.join(rain, key, "full")
    same_month = Window.partitionBy("province", F.month("month"))
    since_october = Window.partitionBy("province", hydro_year(F.col("month"))).orderBy("month")

    def share(column: str):
        normal = F.avg(column).over(same_month)
        return F.when(normal != 0, 100 * F.col(column) / normal)

    return months.select(
        *key, "volume_hm3", share("volume_hm3").alias("volume_pct"), "rain_mm", share("rain_mm").alias("rain_pct"),
        F.sum("rain_mm").over(since_october).alias("rain_year_mm"), "temperature_degc",
        (F.col("temperature_degc") - F.avg("temperature_degc").over(same_month)).alias("temperature_diff"))


def published_figure_revisions(readings: DataFrame, sheet: DataFrame, cut: datetime.datetime) -> DataFrame:
    """Monthly figures that files landed at or after ``cut`` added or changed.

    ``readings`` carry their file's ``landed_at``. Only months that late files hold
    readings of can change, so only these are rolled up, with and without the files.
    """
    late = F.col("landed_at") >= ntz_literal(cut)
    metrics = {metric: measure for measure, metric, _, _ in MEASURES}
    readings = readings.where(F.col("metric").isin(*metrics)).withColumn("month", month_start(F.col("hour")))
    # A record holds a dozen months per year.
    months = [r.month for r in readings.where(late).select("month").distinct().collect()]
    readings = readings.where(F.col("month").isin(*months)) if months else readings.limit(0)
    key = ["entity_kind", "entity", "measure", "period"]
    new, old = (entity_period_rollup(r, sheet, "month").select(*key, F.col("value").alias(name))
                for r, name in ((readings, "new_value"), (readings.where(~late), "old_value")))
    both = new.join(old.withColumn("published", F.lit(True)), key, "left")

    measure = F.element_at(F.create_map(*[F.lit(x) for pair in metrics.items() for x in pair]), F.col("metric"))
    files = readings.where(late).select(
        measure.alias("measure"), F.col("month").cast("timestamp_ntz").alias("period"), "station_id", "file_name").distinct()
    provinces = sheet.where(F.col("province").isNotNull()).select("station_id", "province")
    entity = F.array(*[F.struct(F.lit(kind).alias("entity_kind"), name.alias("entity")) for kind, name in (
        ("station", F.col("station_id").cast("string")), ("province", F.col("province")), ("basin", F.lit("basin")))])
    holding = join_dimension(files, provinces, "station_id", "left").select(
        "measure", "period", "file_name", F.inline(entity)).groupBy(*key).agg(
        F.count_distinct("file_name").alias("late_files"))
    gained = F.col("old_value").isNull() & F.col("new_value").isNotNull()
    change = F.when(F.col("published").isNull(), "added").when(
        gained | (F.abs(F.col("new_value") - F.col("old_value")) > SAME), "revised")
    return both.join(holding, key).withColumn("change", change).where(F.col("change").isNotNull()).select(
        *key, "change", "old_value", "new_value", "late_files")
