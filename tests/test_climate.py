"""Evapotranspiration, storms, trends and drought index on series made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from hydrolake.operators import climate, rollups
from test_hydrology import settled


def test_radiation_and_evapotranspiration_of_a_known_day(spark):
    day = dt.datetime(2021, 7, 19)  # the 200th day of the year
    values = [20.0, 33.0] + [25.0] * 18
    rows = [("temperature", "T1", day + dt.timedelta(hours=i), 1, v, None) for i, v in enumerate(values)]
    rows += [("temperature", "T2", day + dt.timedelta(hours=i), 1, 20.0, None) for i in range(19)]
    # Latitude 36.7 degrees on the central meridian.
    sheet = spark.createDataFrame([(1, "A", "P", "E", "500000", "4061628,5", None)],
                                  "station_id bigint, name string, province string, type_description string, "
                                  "x string, y string, z string")
    found = climate.daily_evapotranspiration(settled(spark, rows), sheet).collect()
    assert [r.sensor_id for r in found] == ["T1"]
    assert found[0].et0_mm == pytest.approx(6.07, abs=0.005)
    polar = spark.range(1).select(climate.extraterrestrial_radiation(F.lit(80.0), F.lit(dt.date(2021, 7, 1))))
    assert polar.first()[0] is None


def test_storms_split_after_more_than_six_dry_hours(spark):
    start = dt.datetime(2020, 12, 31, 20)
    at = {0: 1.0, 6: 4.0, 7: 0.0, 12: 4.0, 19: 2.0}  # hour: rain
    rows = [("pluviometer", "P1", start + dt.timedelta(hours=h), 1, v, None) for h, v in at.items()]
    found = sorted(climate.rain_storm_events(settled(spark, rows)).collect(), key=lambda r: r.storm_start)
    assert [(r.wet_readings, r.rain_mm, r.peak_mm) for r in found] == [(3, 9.0, 4.0), (1, 2.0, 2.0)]
    assert found[0].peak_hour == start + dt.timedelta(hours=6)
    assert found[0].storm_end == start + dt.timedelta(hours=12)


def test_trend_of_a_rising_and_a_constant_sensor(spark):
    rows = [("river", name, dt.datetime(2012 + y, m, 1), 1, m + y * slope, None)
            for name, slope in (("R1", 0.5), ("R2", 0.0)) for y in range(5) for m in (1, 7)]
    found = {r.sensor_id: r for r in climate.seasonal_trend_test(settled(spark, rows)).collect()}
    up, flat = found["R1"], found["R2"]
    assert (up.pairs, up.s, up.slope_per_year, up.trend) == (20, 20, 0.5, "rising")
    assert up.z == pytest.approx(19 / math.sqrt(2 * 5 * 4 * 15 / 18))
    assert (flat.s, flat.slope_per_year, flat.z, flat.trend) == (0, 0.0, None, "none")


def test_gamma_share_of_known_laws():
    assert climate.gamma_share(1.0, 2.0) == pytest.approx(1 - math.exp(-2))
    assert climate.gamma_share(3.0, 4.0) == pytest.approx(1 - math.exp(-4) * (1 + 4 + 8))
    assert climate.gamma_share(0.5, 0.5) == pytest.approx(math.erf(math.sqrt(0.5)))
    assert climate.gamma_share(4e5, 4e5) == pytest.approx(0.5, abs=1e-3)
    assert climate.gamma_share(2.0, 0.0) == 0.0 and climate.gamma_share(2.0, 1e4) == 1.0


def test_drought_index_against_the_formula(spark):
    rain = {2018: 0.0, 2019: 1.0, 2020: 2.0, 2021: 4.0}
    days = spark.createDataFrame([("P", dt.date(y, 1, d), v) for y, v in rain.items() for d in (1, 9)],
                                 "province string, day date, rain_mm double")
    found = {r.month.year: r for r in climate.standardized_precipitation_index(days).collect()}
    assert {r.months for r in found.values()} == {1} and found[2021].total_mm == 124.0
    wet = [31.0, 62.0, 124.0]
    a = math.log(sum(wet) / 3) - sum(map(math.log, wet)) / 3
    shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
    share = 0.25 + 0.75 * climate.gamma_share(shape, 62 * shape / (sum(wet) / 3))
    assert found[2020].spi == pytest.approx(NormalDist().inv_cdf(share))
    assert found[2018].spi == pytest.approx(NormalDist().inv_cdf(0.25))
    same = days.where("rain_mm = 2")
    assert [r.spi for r in climate.standardized_precipitation_index(same).collect()] == [None]


def test_rollup_of_a_chosen_entity(spark):
    hour = dt.datetime(2021, 3, 1)
    rows = [("wind_direction", "W1", hour, 1, 350.0, None), ("wind_direction", "W2", hour, 2, 20.0, None),
            ("reservoir", "E1", hour, 1, 9.0, 10.0), ("reservoir", "E2", hour, 2, 9.0, 30.0),
            ("reservoir", "E1", hour + dt.timedelta(minutes=30), 1, 9.0, None),
            ("reservoir", "E1", hour + dt.timedelta(hours=1), 1, 9.0, 20.0)]
    sheet = spark.createDataFrame([(1, "Norte"), (2, "Norte")], "station_id bigint, province string")

    def value(*args, **kwargs):
        return [r.value for r in rollups.chosen_entity_rollup(settled(spark, rows), sheet, *args, **kwargs).collect()]

    assert value("basin", None, "wind_direction", "mean") == [pytest.approx(5.0)]
    assert value("province", "Norte", "volume") == [30.0]
    assert value("station", 1, "volume") == [15.0]
    assert value("province", "norte", "volume") == []
    with pytest.raises(ValueError):
        value("basin", None, "river")
