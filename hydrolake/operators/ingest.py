"""Load landed measurement files into one typed readings table.

A landed file is named ``<station>_<sensor>_<dd-MM-yyyy>_<dd-MM-yyyy>.csv``;
its sensor id routes it to one of the eleven metrics (see
:mod:`hydrolake.registry`). Line 0 is a header; every other line is
``;``-separated with a decimal comma, ``n/d`` (or an empty field) for no
value and one of four layouts chosen by the metric.

A line is either loaded or quarantined with the first rule it breaks, in
this order:

``fields``      wrong number of fields for the layout (6, or 7 for the tank);
``station_id``  the station field is not all digits;
``hour``        not a real time in the metric's format (two-digit years mean 20yy);
``number``      a numeric field that is not ``-?digits(,digits)?``.

The whole load is one scan of the lines joined to the (much smaller) file
listing, with every rule a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.parsing import (DECIMAL_COMMA_NUMBER, DIGITS, decimal_comma,
                                         file_route, null_token, reading_time)
from hydrolake.operators.joins import join_dimension
from hydrolake.registry import (LAYOUT_FIELDS, LEVEL_VOLUME, METRICS, NAMED_VALUE,
                                NAMED_VALUE_ERROR, VALUE_ERROR)

READINGS_COLUMNS = ("file_name", "line_no", "metric", "station_id", "name", "sensor_id",
                    "hour", "sensor_name", "value", "volume_hm3", "error_pct", "year")
REJECT_COLUMNS = ("file_name", "line_no", "metric", "text", "reason")
REJECT_REASONS = ("fields", "station_id", "hour", "number")

READINGS_SCHEMA = ("file_name string, line_no int, metric string, station_id bigint, "
                   "name string, sensor_id string, hour timestamp_ntz, sensor_name string, "
                   "value double, volume_hm3 double, error_pct double, year int")
REJECTS_SCHEMA = "file_name string, line_no int, metric string, text string, reason string"


def _metric_map(attr) -> Column:
    pairs = [x for m in METRICS for x in (F.lit(m.name), F.lit(attr(m)))]
    return F.create_map(*pairs)


def routed_files(files: DataFrame) -> DataFrame:
    """The file listing with each file's ``metric`` (NULL when it is not loaded)."""
    return files.withColumn("metric", file_route(F.col("file_name")))


def loadable_files(files: DataFrame) -> DataFrame:
    """Files the load reads: routed to a metric and not empty."""
    return (routed_files(files)
            .where((F.col("size_bytes") > 0) & F.col("metric").isNotNull())
            .select("file_name", "metric", "landed_at"))


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines that already carry their file's ``metric``.

    Adds the typed reading columns and ``reason`` (NULL for a loaded line).
    Used by both the batch load and the streaming load, so both apply the
    same rules.

    The parse is staged so each line is split once and every rule runs once:
    fields become columns first, and the typed result is emitted through a
    one-row generator, which keeps a later ``reason`` filter from being pushed
    back into (and re-evaluating) the parse.
    """
    layout = F.element_at(_metric_map(lambda m: m.layout), F.col("metric"))
    digits = F.element_at(_metric_map(lambda m: m.year_digits), F.col("metric"))
    expected = F.element_at(
        F.create_map(*[x for k, v in LAYOUT_FIELDS.items() for x in (F.lit(k), F.lit(v))]),
        F.col("_layout"))
    split = lines.withColumns({"_parts": F.split(F.col("text"), ";", -1),
                               "_layout": layout, "_digits": digits})
    fields = split.withColumns({"_n": F.size("_parts"), "_expected": expected,
                                **{f"_f{i}": F.get(F.col("_parts"), i) for i in range(7)}})
    named = F.col("_layout").isin(NAMED_VALUE, NAMED_VALUE_ERROR)
    texts = fields.withColumns({
        "_value": null_token(F.when(named, F.col("_f5")).otherwise(F.col("_f4"))),
        "_volume": null_token(F.when(F.col("_layout") == LEVEL_VOLUME, F.col("_f5"))),
        "_error": null_token(F.when(F.col("_layout") == VALUE_ERROR, F.col("_f5"))
                             .when(F.col("_layout") == NAMED_VALUE_ERROR, F.col("_f6"))),
        "_sensor_name": null_token(F.when(named, F.col("_f4"))),
    })
    numbers_ok = F.lit(True)
    for c in ("_value", "_volume", "_error"):
        numbers_ok = numbers_ok & (F.col(c).isNull() | F.col(c).rlike(DECIMAL_COMMA_NUMBER))
    station_id = F.when(F.col("_f0").rlike(DIGITS), F.col("_f0").try_cast("bigint"))
    checked = texts.withColumns({"_station_id": station_id,
                                 "_hour": reading_time(F.col("_f3"), F.col("_digits")),
                                 "_numbers_ok": numbers_ok})
    reason = (F.when(F.col("_n") != F.col("_expected"), F.lit("fields"))
              .when(F.col("_station_id").isNull(), F.lit("station_id"))
              .when(F.col("_hour").isNull(), F.lit("hour"))
              .when(~F.col("_numbers_ok"), F.lit("number")))
    typed = F.struct(
        reason.alias("reason"),
        F.col("_station_id").alias("station_id"),
        null_token(F.col("_f1")).alias("name"),
        null_token(F.col("_f2")).alias("sensor_id"),
        F.col("_hour").alias("hour"),
        F.col("_sensor_name").alias("sensor_name"),
        decimal_comma(F.col("_value")).alias("value"),
        decimal_comma(F.col("_volume")).alias("volume_hm3"),
        decimal_comma(F.col("_error")).alias("error_pct"),
        F.year(F.col("_hour")).alias("year"))
    return checked.select(*lines.columns, F.inline(F.array(typed)))


def parse_landing(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every data line of every loadable file, parsed.

    Columns: those of :data:`READINGS_COLUMNS` plus ``text``, ``reason`` and
    the file's ``landed_at`` (which later orders late corrections). Lines
    are parsed where they are read, without a shuffle.
    """
    joined = join_dimension(lines.where(F.col("line_no") > 0), loadable_files(files), "file_name")
    return parse_data_lines(joined).select(*READINGS_COLUMNS, "text", "reason", "landed_at")


def loaded(parsed: DataFrame) -> DataFrame:
    """The readings table: one row per loaded line, repeats kept."""
    return parsed.where(F.col("reason").isNull()).select(*READINGS_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected line, with the first rule it breaks."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def measurement_ingest(lines: DataFrame, files: DataFrame) -> DataFrame:
    return loaded(parse_landing(lines, files))


def ingest_rejects(lines: DataFrame, files: DataFrame) -> DataFrame:
    return quarantined(parse_landing(lines, files))


def metric_view(readings: DataFrame, metric: str) -> DataFrame:
    """A metric's typed view with its own column names, in file order."""
    m = next(x for x in METRICS if x.name == metric)
    cols = [F.col("station_id"), F.col("name"), F.col("sensor_id"), F.col("hour")]
    if m.layout in (NAMED_VALUE, NAMED_VALUE_ERROR):
        cols.append(F.col("sensor_name"))
    cols.append(F.col("value").alias(m.value_column))
    if m.layout == LEVEL_VOLUME:
        cols.append(F.col("volume_hm3"))
    if m.layout in (VALUE_ERROR, NAMED_VALUE_ERROR):
        cols.append(F.col("error_pct"))
    return readings.where(F.col("metric") == metric).select(*cols)
