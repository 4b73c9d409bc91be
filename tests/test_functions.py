"""Column functions: parsing, routing, time buckets and geodesy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrolake.functions import geo, parsing, timeparts


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize("text,digits,expected", [
    ("31/12/21 22:00", 2, dt.datetime(2021, 12, 31, 22, 0)),
    ("31/12/2021 22:00", 4, dt.datetime(2021, 12, 31, 22, 0)),
    ("05/03/23 10:30", 2, dt.datetime(2023, 3, 5, 10, 30)),
    ("26/03/23 02:30", 2, dt.datetime(2023, 3, 26, 2, 30)),   # a daylight-saving gap hour
    ("31/12/2021 22:00", 2, None),                            # other year width
    ("31/12/21 22:00", 4, None),
    ("31/02/23 01:00", 2, None),                              # no such day
    ("31/12/21 24:00", 2, None),
    ("1/1/23 01:00", 2, None),
    ("n/d", 2, None),
])
def test_reading_time(spark, text, digits, expected):
    expr = parsing.reading_time(F.col("t"), F.lit(digits))
    assert _one(spark, expr, text) == expected


def test_reading_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        expr = parsing.reading_time(F.col("t"), F.lit(2))
        assert _one(spark, expr, "26/03/23 02:00") == dt.datetime(2023, 3, 26, 2, 0)
        period = timeparts.period_start(parsing.reading_time(F.col("t"), F.lit(2)), "hour")
        assert _one(spark, period, "26/03/23 02:30") == dt.datetime(2023, 3, 26, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("text,expected", [
    ("12,5", 12.5), ("-3", -3.0), ("0,25", 0.25), ("1.234,5", None), ("NaN", None),
    (" 7,2", None), ("12,5,1", None), ("--", None), ("#VALOR", None), ("", None),
])
def test_decimal_comma(spark, text, expected):
    assert _one(spark, parsing.decimal_comma(F.col("t")), text) == expected


@pytest.mark.parametrize("sensor,metric", [
    ("001E01", "reservoir"), ("001L01", "reservoir"), ("001D01", "evaporation_tank"),
    ("001M02", "temperature"), ("001M07", "solar_radiation"), ("001N01", "snowmeter"),
    ("001P01", "pluviometer"), ("001R01", "river"), ("001M01", None), ("001J01", None),
    ("001K01", None), ("001X01", None), ("001e01", None), ("01E", None), ("", None),
])
def test_sensor_route(spark, sensor, metric):
    assert _one(spark, parsing.sensor_route(F.col("t")), sensor) == metric


def test_file_route_needs_an_underscore(spark):
    expr = parsing.file_route(F.col("t"))
    assert _one(spark, expr, "7_007P01_01-01-2012_31-12-2013.csv") == "pluviometer"
    assert _one(spark, expr, "no-underscore.csv") is None


@pytest.mark.parametrize("step,expected", [
    ("hour", dt.datetime(2023, 3, 26, 2, 0)), ("day", dt.datetime(2023, 3, 26)),
    ("month", dt.datetime(2023, 3, 1)), ("year", dt.datetime(2023, 1, 1)),
])
def test_period_start(spark, step, expected):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 26, 2, 45),)], "h timestamp_ntz")
    assert df.select(timeparts.period_start(F.col("h"), step).alias("p")).first().p == expected


def test_hydro_year_and_leap_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 10, 1, 0, 0),), (dt.datetime(2020, 9, 30, 23),)],
                               "h timestamp_ntz")
    rows = df.select(timeparts.hydro_year(F.col("h")).alias("y")).collect()
    assert [r.y for r in rows] == [2020, 2020]
    years = spark.createDataFrame([(2020,), (2021,), (1900,), (2000,)], "y int")
    got = [r.n for r in years.select(timeparts.hours_in_year(F.col("y")).alias("n")).collect()]
    assert got == [8784, 8760, 8760, 8784]


# Control points: easting, northing -> longitude, latitude (zone 30N, GRS80).
CONTROL_POINTS = [
    (500000.0, 0.0, -3.0, 0.0),
    (500000.0, 4000000.0, -3.0, 36.1447181),
    (300000.0, 4100000.0, -5.2483693, 37.0249155),
    (150000.0, 4150000.0, -6.9552391, 37.4306792),
    (580000.0, 4050000.0, -2.1056467, 36.5921318),
]


def test_reprojection_control_points(spark):
    df = spark.createDataFrame([p[:2] for p in CONTROL_POINTS], "x double, y double")
    lon, lat = geo.utm30_to_lonlat(F.col("x"), F.col("y"))
    got = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    for row, (_, _, want_lon, want_lat) in zip(got, CONTROL_POINTS):
        assert row.lon == pytest.approx(want_lon, abs=1e-7)
        assert row.lat == pytest.approx(want_lat, abs=1e-7)


def test_reprojection_round_trip_with_forward_series(spark):
    points = [(-7.3, 37.7), (-1.9, 37.4), (-4.96, 36.53), (-3.0, 36.0), (-6.1, 38.2)]
    xy = [geo.lonlat_to_utm30(lon, lat) for lon, lat in points]
    df = spark.createDataFrame(xy, "x double, y double")
    lon, lat = geo.utm30_to_lonlat(F.col("x"), F.col("y"))
    got = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    for row, (want_lon, want_lat) in zip(got, points):
        assert row.lon == pytest.approx(want_lon, abs=1e-8)
        assert row.lat == pytest.approx(want_lat, abs=1e-8)


def test_great_circle(spark):
    df = spark.createDataFrame([(-3.0, 36.0, -3.0, 37.0)], "a double, b double, c double, d double")
    d = df.select(geo.great_circle_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"))
    assert d.first().m == pytest.approx(6371008.8 * 3.141592653589793 / 180, rel=1e-12)
