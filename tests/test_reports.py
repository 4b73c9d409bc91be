"""The monthly bulletin and its revisions, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrolake.operators import reports

READINGS = ("file_name string, landed_at timestamp_ntz, metric string, station_id bigint, hour timestamp_ntz, "
            "value double, volume_hm3 double")
EARLY, LATE = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def sheet(spark):
    return spark.createDataFrame([(1, "N"), (2, "N"), (3, None)], "station_id bigint, province string")


def reading(file, landed, station, month, volume=None, value=None, hour=0):
    metric = "temperature" if volume is None and value is not None else "reservoir"
    return file, landed, metric, station, dt.datetime(*month, 5, hour), value, volume


def test_bulletin(spark):
    rows = [reading("a", EARLY, 1, (2020, 10), 10.0), reading("a", EARLY, 2, (2020, 10), 20.0),
            reading("a", EARLY, 1, (2021, 10), 10.0), reading("a", EARLY, 1, (2021, 10), value=12.0),
            reading("a", EARLY, 3, (2021, 12), 99.0)]
    days = [("N", dt.date(2020, 9, 30), 7.0), ("N", dt.date(2020, 10, 1), 1.0), ("N", dt.date(2020, 10, 9), 2.0),
            ("N", dt.date(2020, 12, 1), 4.0), ("N", dt.date(2021, 10, 1), 0.0)]
    found = reports.monthly_water_bulletin(
        spark.createDataFrame(rows, READINGS), sheet(spark), spark.createDataFrame(days, "province string, day date, rain_mm double"))
    got = {(r.month.year, r.month.month): tuple(r)[2:] for r in found.collect()}
    assert got == {
        (2020, 9): (None, None, 7.0, 100.0, 7.0, None, None),
        # Stored 30 against a normal of 20, rain 3 against 1.5.
        (2020, 10): (30.0, 150.0, 3.0, 200.0, 3.0, None, None),
        (2020, 12): (None, None, 4.0, 100.0, 7.0, None, None),
        (2021, 10): (10.0, 50.0, 0.0, 0.0, 0.0, 12.0, 0.0)}


def test_revisions(spark):
    rows = [reading("a", EARLY, 1, (2020, 1), 10.0), reading("a", EARLY, 1, (2020, 2), 10.0),
            reading("b", LATE, 1, (2020, 1), 20.0, hour=1), reading("c", LATE, 2, (2020, 1), 5.0),
            reading("c", LATE, 2, (2020, 2), None), reading("c", LATE, 3, (2020, 1), value=3.0)]
    readings = spark.createDataFrame(rows, READINGS)
    found = reports.published_figure_revisions(readings, sheet(spark), LATE)
    got = {(r.entity_kind, r.entity, r.measure, r.period.month): tuple(r)[4:] for r in found.collect()}
    assert got == {
        ("station", "1", "volume", 1): ("revised", 10.0, 15.0, 1),
        ("station", "2", "volume", 1): ("added", None, 5.0, 1),
        ("station", "2", "volume", 2): ("added", None, None, 1),
        # Hourly sums of 15 and 20 instead of 10.
        ("province", "N", "volume", 1): ("revised", 10.0, 17.5, 2),
        ("basin", "basin", "volume", 1): ("revised", 10.0, 17.5, 2),
        ("station", "3", "temperature", 1): ("added", None, 3.0, 1),
        ("basin", "basin", "temperature", 1): ("added", None, 3.0, 1)}
    assert reports.published_figure_revisions(readings, sheet(spark), dt.datetime(2025, 1, 1)).count() == 0
    everything = reports.published_figure_revisions(readings, sheet(spark), dt.datetime(2000, 1, 1)).collect()
    assert len(everything) == 10 and {r.change for r in everything} == {"added"}
    assert all(r.late_files > 0 for r in everything) and pytest.approx(17.5) in [r.new_value for r in everything]
