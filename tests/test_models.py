"""Learned products on series made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from hydrolake.operators import models

SETTLED = ("metric string, sensor_id string, hour timestamp_ntz, station_id bigint, name string, "
           "sensor_name string, value double, volume_hm3 double, error_pct double, year int, "
           "file_name string, line_no int")
STATIONS = [(1, 100000.0, 4000000.0), (2, 101000.0, 4000000.0), (3, 150000.0, 4050000.0),
            (4, 300000.0, 4100000.0)]
BASE = dt.datetime(2021, 1, 1)


def settled(spark, rows):
    full = [(m, s, h, st, None, None, v, vol, None, h.year, "f", i)
            for i, (m, s, h, st, v, vol) in enumerate(rows)]
    return spark.createDataFrame(full, SETTLED)


def stations(spark):
    return spark.createDataFrame(STATIONS, "station_id bigint, x double, y double")


def temperature(k):
    return 10 + 5 * math.sin(k / 24 * 2 * math.pi) + (k % 7) * 0.3


def test_gap_is_filled_from_the_correlated_neighbour(spark):
    rows = []
    for k in range(200):
        hour = BASE + dt.timedelta(hours=k)
        x = temperature(k)
        rows.append(("temperature", "002M02", hour, 2, x, None))
        if not 80 <= k < 110:  # a 30-hour outage at station 1
            rows.append(("temperature", "001M02", hour, 1, 2 * x + 1, None))
    out = models.neighbor_gap_fill(settled(spark, rows), stations(spark)).collect()
    filled = {r.hour: r for r in out if r.sensor_id == "001M02"}
    assert len(filled) == 30
    for k in range(80, 110):
        r = filled[BASE + dt.timedelta(hours=k)]
        assert r.donor_sensor == "002M02"
        assert r.value == pytest.approx(2 * temperature(k) + 1)
        assert r.r2 == pytest.approx(1.0)


def test_second_donor_fills_hours_that_the_best_one_lacks(spark):
    rows = []
    for k in range(200):
        hour = BASE + dt.timedelta(hours=k)
        x = 50 * temperature(k)
        if not 90 <= k < 100:
            rows.append(("solar_radiation", "002M07", hour, 2, x, None))
        rows.append(("solar_radiation", "003M07", hour, 3, x + k % 5, None))
        if not 80 <= k < 110:
            rows.append(("solar_radiation", "001M07", hour, 1, x, None))
    out = models.neighbor_gap_fill(settled(spark, rows), stations(spark)).collect()
    assert {r.hour: r.donor_sensor for r in out if r.sensor_id == "001M07"} == {
        BASE + dt.timedelta(hours=k): "003M07" if 90 <= k < 100 else "002M07" for k in range(80, 110)}


def test_wind_direction_is_filled_across_north(spark):
    rows = []
    for k in range(200):
        hour = BASE + dt.timedelta(hours=k)
        x = (340 + 7 * (k % 9)) % 360
        rows.append(("wind_direction", "002M06", hour, 2, float(x), None))
        if not 80 <= k < 110:
            rows.append(("wind_direction", "001M06", hour, 1, float((x + 15) % 360), None))
    out = models.neighbor_gap_fill(settled(spark, rows), stations(spark)).collect()
    assert len(out) == 30
    for r in out:
        k = (r.hour - BASE) // dt.timedelta(hours=1)
        off = (r.value - (355 + 7 * (k % 9)) + 180) % 360 - 180
        assert 0 <= r.value <= 360 and off == pytest.approx(0, abs=1e-6)
        assert r.r2 == pytest.approx(1.0)


def test_spike_scores_highest(spark):
    rows = []
    for day in range(60):
        for st in (1, 2, 3):
            hour = BASE + dt.timedelta(days=day, hours=12)
            v = 15.0 + (day % 5) * 0.5 + st * 0.1
            if st == 1 and day == 30:
                v = 45.0  # injected spike
            rows.append(("temperature", f"00{st}M02", hour, st, v, None))
    scores = models.reading_anomaly_scores(settled(spark, rows), stations(spark))
    top = scores.orderBy(scores.score.desc()).first()
    assert (top.sensor_id, top.hour) == ("001M02", BASE + dt.timedelta(days=30, hours=12))


def test_wind_direction_is_scored_by_its_angle_from_the_usual_one(spark):
    rows = [("wind_direction", "001M06", dt.datetime(2021, 1, 1 + d, 12), 1,
             180.0 if d == 20 else float((350 + 5 * (d % 5)) % 360), None) for d in range(31)]
    scores = models.reading_anomaly_scores(settled(spark, rows), stations(spark)).collect()
    assert len(scores) == 31
    top, second = sorted(scores, key=lambda r: -r.score)[:2]
    assert top.value == 180.0 and top.score > 5 * second.score


def test_forecast_horizon_and_positive_volumes(spark):
    rows = [("reservoir", "001E01", BASE + dt.timedelta(days=d, hours=23), 1, 100.0, 50.0 - 0.1 * d)
            for d in range(120)]
    out = models.reservoir_volume_forecast(settled(spark, rows), horizon=30).collect()
    assert len(out) == 30
    days = sorted(r.day for r in out)
    assert days[0] == (BASE + dt.timedelta(days=120)).date()
    assert all(r.forecast_volume_hm3 >= 0 for r in out)
    first = min(out, key=lambda r: r.day)
    assert first.forecast_volume_hm3 == pytest.approx(50.0 - 0.1 * 120, abs=0.05)


def test_clusters_cover_every_profiled_station(spark):
    rows = []
    for st in (1, 2, 3, 4):
        for m in range(1, 13):
            hour = dt.datetime(2021, m, 15, 12)
            rows.append(("temperature", f"00{st}M02", hour, st, 10.0 + st * 5 + m, None))
    sheet = spark.createDataFrame([(s,) for s, _, _ in STATIONS] + [(9,)], "station_id bigint")
    out = {r.station_id: r for r in
           models.station_profile_clusters(settled(spark, rows), sheet, k=2).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert {r.cluster for r in out.values()} <= {0, 1}
    assert all(r.profile_months == 12 for r in out.values())
