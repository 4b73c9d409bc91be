"""The eleven metrics of the network and everything keyed by them.

One registry drives routing of landed files, parsing of their four line
layouts, the typed per-metric views, the wide table's column names and the
physical limits used by the quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass

# Line layouts: the fields that follow ``station;name;sensor;time``.
VALUE_ERROR = "value_error"              # value; error_pct
LEVEL_VOLUME = "level_volume"            # level_masl; volume_hm3
NAMED_VALUE = "named_value"              # sensor_name; accumulated value
NAMED_VALUE_ERROR = "named_value_error"  # sensor_name; level_mm; error_pct

#: Fields per data line of each layout.
LAYOUT_FIELDS = {VALUE_ERROR: 6, LEVEL_VOLUME: 6, NAMED_VALUE: 6, NAMED_VALUE_ERROR: 7}


@dataclass(frozen=True)
class Metric:
    name: str
    codes: tuple[str, ...]          # routing codes: 4th sensor character, or M + 5th-6th
    layout: str
    year_digits: int                # digits of the year in the time field
    prefix: str                     # wide-table column prefix
    value_column: str               # name of ``value`` in the metric's typed view
    wide_measures: tuple[tuple[str, str], ...]  # (wide column suffix, readings column)
    value_limits: tuple[float, float]           # inclusive physical limits of ``value``


METRICS: tuple[Metric, ...] = (
    Metric("evaporation_tank", ("D",), NAMED_VALUE_ERROR, 2, "et", "level_mm",
           (("level_mm", "value"), ("error_pct", "error_pct")), (0.0, 500.0)),
    Metric("reservoir", ("E", "L"), LEVEL_VOLUME, 2, "res", "level_masl",
           (("level_masl", "value"), ("volume_hm3", "volume_hm3")), (0.0, 3000.0)),
    Metric("temperature", ("M02",), VALUE_ERROR, 2, "tmp", "temperature_degc",
           (("degc", "value"), ("error_pct", "error_pct")), (-40.0, 60.0)),
    Metric("atmospheric_pressure", ("M03",), VALUE_ERROR, 2, "ap", "atmospheric_pressure_mb",
           (("mb", "value"), ("error_pct", "error_pct")), (850.0, 1100.0)),
    Metric("relative_humidity", ("M04",), VALUE_ERROR, 2, "rh", "relative_humidity_pct",
           (("pct", "value"), ("error_pct", "error_pct")), (0.0, 100.0)),
    Metric("wind_speed", ("M05",), VALUE_ERROR, 2, "ws", "wind_speed_kmh",
           (("kmh", "value"), ("error_pct", "error_pct")), (0.0, 250.0)),
    Metric("wind_direction", ("M06",), VALUE_ERROR, 2, "wd", "wind_direction_deg",
           (("deg", "value"), ("error_pct", "error_pct")), (0.0, 360.0)),
    Metric("solar_radiation", ("M07",), VALUE_ERROR, 2, "sr", "solar_radiation_wm2",
           (("wm2", "value"), ("error_pct", "error_pct")), (0.0, 1500.0)),
    Metric("snowmeter", ("N",), NAMED_VALUE, 4, "sn", "accumulated_snowfall_lm2",
           (("lm2", "value"),), (0.0, 1000.0)),
    Metric("pluviometer", ("P",), NAMED_VALUE, 4, "pr", "accumulated_rain_lm2",
           (("lm2", "value"),), (0.0, 200.0)),
    Metric("river", ("R",), VALUE_ERROR, 2, "rv", "level_m",
           (("level_m", "value"), ("error_pct", "error_pct")), (0.0, 50.0)),
)

METRIC_NAMES: tuple[str, ...] = tuple(m.name for m in METRICS)
BY_NAME: dict[str, Metric] = {m.name: m for m in METRICS}

#: Routing code -> metric name. Codes J, K, M01, other M subtypes and any other
#: letter are deliberately absent: those sensors are not loaded.
ROUTES: dict[str, str] = {code: m.name for m in METRICS for code in m.codes}

#: Inclusive limits of the secondary measures, checked on every metric.
VOLUME_LIMITS = (0.0, 10000.0)
ERROR_PCT_LIMITS = (0.0, 100.0)

#: Metrics whose layout carries an error percentage.
ERROR_METRICS: tuple[str, ...] = tuple(
    m.name for m in METRICS if any(src == "error_pct" for _, src in m.wide_measures))


def wide_columns() -> list[tuple[str, str, str]]:
    """(metric, wide column, readings column) in wide-table order, sensor ids included."""
    out = []
    for m in METRICS:
        out.append((m.name, f"{m.prefix}_sensor_id", "sensor_id"))
        for suffix, source in m.wide_measures:
            out.append((m.name, f"{m.prefix}_{suffix}", source))
    return out
