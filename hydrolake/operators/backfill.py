"""Plan the historical backfill: which responses to request and which are missing.

The service answers one sensor and one two-year window per request; each
response lands as ``<station>_<sensor>_01-01-Y_31-12-(Y+1).csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.joins import join_dimension

#: Backfill windows: every even year from 2012 to 2022, two years each.
FIRST_YEAR = 2012
LAST_YEAR = 2022
SPAN_YEARS = 2
#: Hourly aggregation requested from the service.
HOURLY_GROUPING = "60"
#: Placeholder base address; deployments pass their service's address.
DEFAULT_BASE_URL = "https://hydro-service.example/datos/csv"


def _text(c: Column) -> Column:
    return c.cast("string")


def backfill_manifest(sensors: DataFrame, sheet: DataFrame, base_url: str = DEFAULT_BASE_URL,
                      first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                      span_years: int = SPAN_YEARS) -> DataFrame:
    """Every request of the backfill: known stations' sensors times each window.

    Ordered by station, then sensor, then window start: the order in which
    the download works through its list.
    """
    known = join_dimension(sensors.select("station_id", "sensor_id"),
                           sheet.select("station_id"), "station_id", "left_semi")
    y = F.col("y")
    last = y + span_years - 1
    windows = known.withColumn("y", F.explode(F.sequence(F.lit(first_year), F.lit(last_year),
                                                         F.lit(span_years))))
    start_text = F.concat(F.lit("01/01/"), _text(y), F.lit(" 00:00"))
    end_text = F.concat(F.lit("31/12/"), _text(last), F.lit(" 23:00"))
    file_name = F.concat(_text(F.col("station_id")), F.lit("_"), F.col("sensor_id"),
                         F.lit("_01-01-"), _text(y), F.lit("_31-12-"), _text(last), F.lit(".csv"))
    url = F.concat(F.lit(base_url), F.lit("?agrupacion="), F.lit(HOURLY_GROUPING),
                   F.lit("&datepickerini="), F.url_encode(start_text),
                   F.lit("&datepickerfin="), F.url_encode(end_text),
                   F.lit("&estacion="), _text(F.col("station_id")),
                   F.lit("&sensor="), F.url_encode(F.col("sensor_id")))
    out = windows.select(
        "station_id", "sensor_id",
        F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        .alias("window_start"),
        F.make_timestamp_ntz(last, F.lit(12), F.lit(31), F.lit(23), F.lit(0), F.lit(0))
        .alias("window_end"),
        file_name.alias("file_name"), url.alias("url"))
    return out.orderBy("station_id", "sensor_id", "window_start")


def backfill_missing_windows(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Requests whose file never landed (``missing``) or landed empty (``empty``)."""
    landed = files.select("file_name", "size_bytes")
    joined = join_dimension(manifest, landed, "file_name", "left")
    status = (F.when(F.col("size_bytes").isNull(), F.lit("missing"))
              .when(F.col("size_bytes") == 0, F.lit("empty")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("station_id", "sensor_id", "window_start", "window_end", "file_name",
                    "status"))
