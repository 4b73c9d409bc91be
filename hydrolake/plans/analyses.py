"""Analysis queries over one folder of raw inputs.

Each function takes ``(spark, base_dir)`` plus optional parameters and
returns a DataFrame; the work itself lives in :mod:`hydrolake.operators`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators import (align, approx, backfill, catalog, changes, climate, floods, hydrology,
                                 models, quality, reports, spatial)
from hydrolake.plans.inputs import Inputs
from hydrolake.sources.staging import staged


# --- Load audits ----------------------------------------------------------------------

def duplicate_reading_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_reading_keys(Inputs(spark, base_dir).readings_by("station_id", "hour"))


def out_of_range_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.out_of_range_readings(Inputs(spark, base_dir).settled())


def flatline_runs(spark: SparkSession, base_dir: str, min_hours: int = 24) -> DataFrame:
    return quality.flatline_runs(Inputs(spark, base_dir).settled(), min_hours)


def off_grid_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.off_grid_readings(Inputs(spark, base_dir).readings())


def orphan_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return quality.orphan_readings(src.readings(), src.station_sheet)


def silent_catalog_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return quality.silent_catalog_sensors(catalog.sensor_dimension(src.sensor_catalog),
                                          src.readings())


def station_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return quality.station_name_conflicts(src.readings(), src.station_sheet)


def monthly_metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.monthly_metric_summary(Inputs(spark, base_dir).readings_by("sensor_id"))


def error_flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.error_flag_summary(Inputs(spark, base_dir).readings())


def sensor_coverage_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sensor_coverage_by_year(Inputs(spark, base_dir).settled())


def sensor_data_gaps(spark: SparkSession, base_dir: str, min_missing: int = 24) -> DataFrame:
    return quality.sensor_data_gaps(Inputs(spark, base_dir).settled(), min_missing)


def station_metric_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return quality.station_metric_matrix(src.readings(), src.station_sheet)


def landing_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return quality.landing_file_inventory(src.landing_files, src.landing_lines)


def approx_reading_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_reading_quantiles(Inputs(spark, base_dir).settled())


def approx_reporting_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return approx.approx_reporting_sensors(src.readings(), src.station_sheet)


# --- Hydrology ------------------------------------------------------------------------

def sensor_daily_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.sensor_daily_rainfall(Inputs(spark, base_dir).settled())


def hydrological_year_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.hydrological_year_rainfall(Inputs(spark, base_dir).settled())


def rain_duration_maxima(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.rain_duration_maxima(Inputs(spark, base_dir).settled())


def gumbel_annual_maxima(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = hydrology.sensor_daily_rainfall(Inputs(spark, base_dir).settled())
    return hydrology.gumbel_annual_maxima(daily)


def province_daily_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    daily = hydrology.sensor_daily_rainfall(src.settled())
    return hydrology.province_daily_rainfall(daily, src.station_sheet)


def top_rain_hours(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    src = Inputs(spark, base_dir)
    return hydrology.top_rain_hours(src.settled(), src.station_sheet, k)


def snow_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.snow_season_summary(Inputs(spark, base_dir).settled())


def solar_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.solar_daily_energy(Inputs(spark, base_dir).settled())


def reservoir_daily_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.reservoir_daily_change(Inputs(spark, base_dir).settled())


def river_high_water_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.river_high_water_episodes(Inputs(spark, base_dir).settled())


def rain_river_lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.rain_river_lag_correlation(Inputs(spark, base_dir).settled())


def stage_storage_curve_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.stage_storage_curve_fit(Inputs(spark, base_dir).settled())


def station_annual_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.station_annual_extremes(Inputs(spark, base_dir).settled())


def station_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.station_daily_summary(Inputs(spark, base_dir).settled())


def temperature_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.temperature_climatology(Inputs(spark, base_dir).settled())


def temperature_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.temperature_anomalies(Inputs(spark, base_dir).settled())


def temperature_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.temperature_daily_extremes(Inputs(spark, base_dir).settled())


def dew_point_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.dew_point_hours(Inputs(spark, base_dir).settled())


def wind_rose(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.wind_rose(Inputs(spark, base_dir).settled())


def short_gap_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.short_gap_interpolation(Inputs(spark, base_dir).settled())


def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    return hydrology.latest_reading_per_sensor(Inputs(spark, base_dir).settled())


# --- Climate --------------------------------------------------------------------------

def daily_evapotranspiration(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return climate.daily_evapotranspiration(src.settled(), src.station_sheet)


def rain_storm_events(spark: SparkSession, base_dir: str, dry_hours: int = 6) -> DataFrame:
    return climate.rain_storm_events(Inputs(spark, base_dir).settled(), dry_hours)


def seasonal_trend_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate.seasonal_trend_test(Inputs(spark, base_dir).settled())


def standardized_precipitation_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate.standardized_precipitation_index(province_daily_rainfall(spark, base_dir))


def sensor_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.sensor_change_points(Inputs(spark, base_dir).settled())


# --- Floods and reports ---------------------------------------------------------------

def storm_flood_links(spark: SparkSession, base_dir: str, radius_m: float = 30_000.0,
                      window_hours: int = 48) -> DataFrame:
    src = Inputs(spark, base_dir)
    settled = staged(src.settled().where(F.col("metric").isin("river", "pluviometer")), "flood-readings")
    return floods.storm_flood_links(
        hydrology.river_high_water_episodes(settled), climate.rain_storm_events(settled), settled,
        catalog.typed_stations(src.station_sheet), radius_m, window_hours)


def regional_rain_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    rain = staged(src.settled().where(F.col("metric") == "pluviometer"), "rain-readings")
    maxima = staged(hydrology.rain_duration_maxima(rain), "rain-maxima")
    return floods.regional_rain_frequency(maxima, rain, src.station_sheet)


def monthly_water_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return reports.monthly_water_bulletin(src.readings(), src.station_sheet, province_daily_rainfall(spark, base_dir))


def published_figure_revisions(spark: SparkSession, base_dir: str,
                               cut: datetime.datetime = datetime.datetime(2024, 3, 1)) -> DataFrame:
    src = Inputs(spark, base_dir)
    readings = src.parsed().where(F.col("reason").isNull() & F.col("metric").isin("reservoir", "temperature"))
    return reports.published_figure_revisions(staged(readings, "figure-readings"), src.station_sheet, cut)


# --- Space ----------------------------------------------------------------------------

def station_nearest_neighbors(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    stations = catalog.typed_stations(Inputs(spark, base_dir).station_sheet)
    return spatial.nearest_neighbors(stations, k)


def station_proximity_clusters(spark: SparkSession, base_dir: str,
                               radius_m: float = 5000.0) -> DataFrame:
    stations = catalog.typed_stations(Inputs(spark, base_dir).station_sheet)
    return spatial.proximity_clusters(stations, radius_m)


def idw_daily_rainfall_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    daily = hydrology.sensor_daily_rainfall(src.settled())
    return spatial.idw_daily_rainfall_grid(daily, catalog.typed_stations(src.station_sheet))


def kml_station_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return spatial.placemark_coordinates(Inputs(spark, base_dir).placemarks)


def placemark_station_match(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return spatial.placemark_station_match(catalog.typed_stations(src.station_sheet),
                                           src.placemarks)


# --- Backfill and alignment -----------------------------------------------------------

def backfill_manifest(spark: SparkSession, base_dir: str,
                      base_url: str = backfill.DEFAULT_BASE_URL) -> DataFrame:
    src = Inputs(spark, base_dir)
    return backfill.backfill_manifest(catalog.sensor_dimension(src.sensor_catalog),
                                      src.station_sheet, base_url)


def backfill_missing_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return backfill.backfill_missing_windows(backfill_manifest(spark, base_dir),
                                             src.landing_files)


def metric_time_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return align.metric_time_bounds(Inputs(spark, base_dir).readings())


def wide_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return align.wide_table_build(src.readings(), src.station_sheet)


# --- Learned products -----------------------------------------------------------------

def station_profile_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    src = Inputs(spark, base_dir)
    return models.station_profile_clusters(src.settled(), src.station_sheet, k)


def neighbor_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    values = staged(src.settled_values().select("metric", "sensor_id", "station_id", "hour", "value"), "known-values")
    return models.neighbor_gap_fill(values, catalog.typed_stations(src.station_sheet))


def reading_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Inputs(spark, base_dir)
    return models.reading_anomaly_scores(src.settled(), catalog.typed_stations(src.station_sheet))


def reservoir_volume_forecast(spark: SparkSession, base_dir: str, horizon: int = 30) -> DataFrame:
    return models.reservoir_volume_forecast(Inputs(spark, base_dir).settled(), horizon)
