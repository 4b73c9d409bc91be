"""Change points against a search over all cuts, and on made-up records with a known move."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from hydrolake.operators import changes


def test_best_cuts_equal_a_search_over_all_cuts():
    rng = random.Random(5)
    for n in (6, 9, 11):
        for price in (0.0, 0.5, 3.0):
            x = np.array([rng.choice([0, 0, 1, 4]) + rng.random() * (price > 0) for _ in range(n)], dtype=float)
            options = []
            for count in range(n // 3):
                for cuts in itertools.combinations(range(3, n - 2), count):
                    edges = [0, *cuts, n]
                    if min(np.diff(edges)) >= 3:
                        runs = [x[a:b] for a, b in zip(edges, edges[1:])]
                        cost = sum(((r - r.mean()) ** 2).sum() for r in runs) + price * count
                        options.append((round(cost, 9), count, cuts))
            assert changes.best_cuts(x, price) == min(options)[2]


def test_a_moved_sensor_is_found_and_shared_weather_is_not(spark):
    rng, rows = random.Random(1), []
    weather = [10 * rng.random() for _ in range(48)]
    for sensor in "ABC":
        for m in range(48):
            # Sensor A is moved after 20 months; all sensors share seasons and weather.
            value = (m % 12) + weather[m] + rng.random() * 0.2 + (5.0 if sensor == "A" and m >= 20 else 0.0)
            rows.append(("temperature", sensor, dt.datetime(2018 + m // 12, m % 12 + 1, 3), value))
    rows += [("river", "R", dt.datetime(2020, m, 1), float(m)) for m in range(1, 5)]  # too short
    rows += [("river", "Q", dt.datetime(2020, m, 1), 1.0) for m in range(6, 13)]      # no noise
    settled = spark.createDataFrame(rows, "metric string, sensor_id string, hour timestamp_ntz, value double")
    found = changes.sensor_change_points(settled).collect()
    moved = [r for r in found if r.sensor_id == "A" and r.mean_after - r.mean_before > 3]
    assert [r.change_month for r in moved] == [dt.date(2019, 9, 1)]
    assert {r.metric for r in found} == {"temperature"}
    assert changes.sensor_change_points(settled.limit(0)).count() == 0
    assert moved[0].mean_before == pytest.approx(-3, abs=3)
