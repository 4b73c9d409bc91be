"""Rollups and the wide table on a golden case small enough to check by hand.

Stations, sensors and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from hydrolake.operators import ingest, rollups

STATIONS = [(1, "PRESA  ALTA", "Norte"), (2, "PRESA AÑIL", "Norte"), (3, "PRESA BAJA", "Norte "),
            (4, "RÍO SECO", "Sur")]

H = dt.datetime
# metric, station, sensor, hour, value (volume for reservoirs)
READINGS = [
    ("reservoir", 1, "001E01", H(2021, 12, 31, 22), 10.0),
    ("reservoir", 1, "001E01", H(2021, 12, 31, 23), 20.0),
    ("reservoir", 1, "001E01", H(2022, 1, 1, 1), 30.0),
    ("reservoir", 1, "001L01", H(2022, 1, 1, 1), 32.0),
    ("reservoir", 2, "002E01", H(2021, 12, 31, 22), 100.0),
    ("reservoir", 2, "002E01", H(2021, 12, 31, 23), None),
    ("reservoir", 2, "002E01", H(2022, 1, 1, 2), None),
    ("reservoir", 3, "003E01", H(2021, 12, 31, 22), 7.0),
    ("temperature", 1, "001M02", H(2021, 12, 31, 22), 10.0),
    ("temperature", 1, "001M02", H(2021, 12, 31, 23), 14.0),
    ("temperature", 2, "002M02", H(2021, 12, 31, 22), 30.0),
    ("temperature", 99, "099M02", H(2022, 1, 1, 3), -2.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for i, (metric, st, sensor, hour, v) in enumerate(READINGS):
        volume = v if metric == "reservoir" else None
        value = None if metric == "reservoir" else v
        rows.append((f"f{i}", 1, metric, st, "X", sensor, hour, None, value, volume, None, hour.year))
    readings = spark.createDataFrame(rows, ingest.READINGS_SCHEMA)
    stations = spark.createDataFrame(STATIONS, "station_id bigint, name string, province string")
    return readings, stations


def _by_year(df, col):
    return {r.year: r[col] for r in df.collect()}


def test_station_mean_has_no_hourly_sum(golden):
    readings, _ = golden
    assert _by_year(rollups.station_period_average(readings, 1), "volume_hm3") == {2021: 15.0, 2022: 31.0}
    assert _by_year(rollups.station_period_average(readings, 2), "volume_hm3") == {2021: 100.0, 2022: None}


def test_province_sums_hours_then_averages(golden):
    readings, stations = golden
    got = _by_year(rollups.province_period_average(readings, stations, "Norte"), "volume_hm3")
    assert got == {2021: 65.0, 2022: 62.0}


def test_basin_temperature_pools_every_reading(golden):
    readings, _ = golden
    assert _by_year(rollups.basin_period_average(readings), "temperature_degc") == {2021: 18.0, 2022: -2.0}


def test_entity_rollup_all_six_cases(golden):
    readings, stations = golden
    out = {(r.entity_kind, r.entity, r.measure, r.year): r.value
           for r in rollups.entity_period_rollup(readings, stations).collect()}
    assert out[("province", "Norte", "volume", 2021)] == 65.0
    assert out[("province", "Norte", "volume", 2022)] == 62.0
    assert out[("basin", "basin", "volume", 2021)] == 68.5
    assert out[("basin", "basin", "volume", 2022)] == 62.0
    assert out[("province", "Norte", "temperature", 2021)] == 18.0
    assert ("province", "Norte", "temperature", 2022) not in out
    assert out[("basin", "basin", "temperature", 2022)] == -2.0
    assert out[("station", "2", "volume", 2022)] is None
    assert out[("province", "Norte ", "volume", 2021)] == 7.0


def test_daily_step(golden):
    readings, stations = golden
    out = rollups.province_period_average(readings, stations, "Norte", step="day").collect()
    assert {r.period: r.volume_hm3 for r in out} == {H(2021, 12, 31): 65.0, H(2022, 1, 1): 62.0}
