"""Hydrology operators against brute force on small series made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hydrolake.operators import hydrology

SETTLED = ("metric string, sensor_id string, hour timestamp_ntz, station_id bigint, name string, "
           "sensor_name string, value double, volume_hm3 double, error_pct double, year int, "
           "file_name string, line_no int")


def settled(spark, rows):
    full = [(m, s, h, st, None, None, v, vol, None, h.year, "f", 1) for m, s, h, st, v, vol in rows]
    return spark.createDataFrame(full, SETTLED)


def rain_series(seed=11):
    rng = random.Random(seed)
    start = dt.datetime(2020, 12, 30, 0)
    rows = []
    for k in range(0, 120):
        if rng.random() < 0.6:
            minute = 30 if rng.random() < 0.05 else 0
            rows.append(("pluviometer", "P1", start + dt.timedelta(hours=k, minutes=minute), 1,
                         float(rng.choice([0, 0.2, 1.5, 3.1])), None))
    return rows


def test_rain_duration_maxima_brute_force(spark):
    rows = rain_series()
    got = {(r.year, r.duration_hours): (r.max_mm, r.window_start)
           for r in hydrology.rain_duration_maxima(settled(spark, rows)).collect()}
    hours = [(r[2], r[4]) for r in rows]
    years = {h.year for h, _ in hours}
    for d in (1, 3, 6, 12, 24, 48):
        best = {}
        starts = {dt.datetime(h.year, h.month, h.day, h.hour) - dt.timedelta(hours=k)
                  for h, _ in hours for k in range(d)}
        for s in sorted(starts):
            total = round(sum(v for h, v in hours if s <= h < s + dt.timedelta(hours=d)), 6)
            if s.year in years and (s.year not in best or total > best[s.year][0]):
                best[s.year] = (total, s)
        for y, (total, s) in best.items():
            assert got[(y, d)][0] == pytest.approx(total)
            assert got[(y, d)][1] == s


def test_river_threshold_and_episodes(spark):
    base = dt.datetime(2021, 5, 1)
    values = [1.0] * 96 + [5.0, 6.0, 7.0, 1.0]
    rows = [("river", "R1", base + dt.timedelta(hours=i), 1, v, None) for i, v in enumerate(values)]
    out = hydrology.river_high_water_episodes(settled(spark, rows)).collect()
    # n = 100: the threshold is the 99th smallest value (6.0); only 7.0 lies above it.
    assert [(r.start_hour, r.hours, r.peak_m, r.threshold) for r in out] == [
        (base + dt.timedelta(hours=98), 1, 7.0, 6.0)]


def test_stage_storage_fit_matches_numpy(spark):
    rng = np.random.default_rng(5)
    levels = rng.uniform(90, 110, 50)
    volumes = 3 + 0.5 * (levels - 100) + 0.02 * (levels - 100) ** 2 + rng.normal(0, 0.1, 50)
    base = dt.datetime(2020, 1, 1)
    rows = [("reservoir", "E1", base + dt.timedelta(hours=i), 1, float(lv), float(vo))
            for i, (lv, vo) in enumerate(zip(levels, volumes))]
    r = hydrology.stage_storage_curve_fit(settled(spark, rows)).first()
    u = levels - levels.mean()
    c, b, a = np.polyfit(u, volumes, 2)
    rmse = math.sqrt(np.mean((volumes - (a + b * u + c * u * u)) ** 2))
    assert (r.a, r.b, r.c, r.rmse) == pytest.approx((a, b, c, rmse), rel=1e-7)
    assert r.level_mean == pytest.approx(levels.mean())


def test_gumbel_return_levels(spark):
    daily = spark.createDataFrame(
        [("P1", dt.date(2018, 3, 1), 10.0), ("P1", dt.date(2018, 4, 1), 30.0),
         ("P1", dt.date(2019, 2, 1), 50.0), ("P2", dt.date(2019, 2, 1), 5.0)],
        "sensor_id string, day date, rain_mm double")
    out = hydrology.gumbel_annual_maxima(daily).collect()
    assert len(out) == 1
    m, s = 40.0, math.sqrt(200.0)
    beta = s * math.sqrt(6) / math.pi
    mu = m - 0.5772156649 * beta
    assert out[0].rl_100 == pytest.approx(mu - beta * math.log(-math.log(0.99)))


def test_short_gaps_are_interpolated(spark):
    base = dt.datetime(2022, 1, 1)
    rows = [("temperature", "T1", base, 1, 0.0, None),
            ("temperature", "T1", base + dt.timedelta(hours=4), 1, 8.0, None),
            ("temperature", "T1", base + dt.timedelta(hours=10), 1, 1.0, None)]
    got = sorted((r.hour, r.value) for r in
                 hydrology.short_gap_interpolation(settled(spark, rows)).collect())
    assert got == [(base + dt.timedelta(hours=k), 2.0 * k) for k in (1, 2, 3)]


def test_wind_rose_sectors(spark):
    h = dt.datetime(2022, 1, 1)
    rows = []
    for i, (speed, direction) in enumerate([(3, 350), (10, 11.24), (20, 11.25), (40, -30)]):
        rows += [("wind_speed", "S", h + dt.timedelta(hours=i), 1, float(speed), None),
                 ("wind_direction", "D", h + dt.timedelta(hours=i), 1, float(direction), None)]
    got = defaultdict(int)
    for r in hydrology.wind_rose(settled(spark, rows)).collect():
        got[(r.sector, r.speed_class)] += r.pairs
    assert dict(got) == {(0, 0): 1, (0, 1): 1, (1, 2): 1, (15, 3): 1}


def test_lag_correlation_has_every_lag_and_odd_values_do_not_stop_queries(spark):
    # Made-up hours: rain at 0 to 3, a river that follows two hours later, and one absurd rain value.
    import datetime

    from hydrolake.operators import hydrology

    start = datetime.datetime(2020, 1, 1)
    rows = [("pluviometer", "P", 1, start + datetime.timedelta(hours=h), v)
            for h, v in enumerate([1.0, 5.0, 2.0, 99999999999999.0])]
    rows += [("river", "R", 1, start + datetime.timedelta(hours=h + 2), v) for h, v in enumerate([2.0, 10.0, 4.0])]
    rows += [("temperature", "T", 1, start, -243.12), ("relative_humidity", "H", 1, start, 50.0)]
    settled = spark.createDataFrame(
        rows, "metric string, sensor_id string, station_id long, hour timestamp_ntz, value double")
    found = {r.lag_hours: (r.pairs, r.correlation) for r in
             hydrology.rain_river_lag_correlation(settled).collect()}
    assert sorted(found) == list(range(49))
    assert found[2][0] == 3 and abs(found[2][1] - 1) < 1e-9
    assert found[5] == (0, None) and found[4] == (1, None) and found[1][0] == 3
    assert hydrology.rain_duration_maxima(settled).count() > 0
    assert [r.dew_point for r in hydrology.dew_point_hours(settled).collect()] == [None]
