"""Storm links and regional rain frequency against plain Python on small tables made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hydrolake.operators import floods

START = dt.datetime(2020, 12, 30)
SETTLED = "metric string, sensor_id string, station_id bigint"


def at(hours):
    return START + dt.timedelta(hours=hours)


def test_storms_are_linked_to_the_episodes_that_followed(spark):
    rng = random.Random(3)
    stations = [(i, rng.uniform(0, 90_000), rng.uniform(0, 90_000)) for i in range(12)] + [(12, None, 5.0)]
    settled = [("river" if i % 2 else "pluviometer", f"S{i}", i) for i in range(13)] + [
        ("river", "R12", 12), ("river", None, 0), ("river", "S1", 11), ("pluviometer", "S99", 99)]
    rivers = ["S1", "S3", "S5", "R12", None]
    episodes = [(r, at(rng.randint(0, 400))) for r in rivers for _ in range(3)]
    storms = []
    for gauge in [s for m, s, _ in settled if m == "pluviometer"]:
        hour = 0.0
        while hour < 420:
            end = hour + rng.choice([0, 3, 7.5, 120])
            storms.append((gauge, at(hour), at(end), 1.5, at(rng.choice([hour, end]))))
            hour = end + rng.randint(7, 60)
    found = floods.storm_flood_links(
        spark.createDataFrame(episodes, "sensor_id string, start_hour timestamp_ntz").distinct(),
        spark.createDataFrame(storms, "sensor_id string, storm_start timestamp_ntz, storm_end timestamp_ntz, "
                                      "rain_mm double, peak_hour timestamp_ntz"),
        spark.createDataFrame(settled, SETTLED), spark.createDataFrame(stations, "station_id bigint, x double, y double"))

    def place(metric, sensor):
        own = min(i for m, s, i in settled if (m, s) == (metric, sensor))
        return next(((x, y) for i, x, y in stations if i == own and x is not None), None)

    expected = set()
    for river, start in set(episodes):
        links = set()
        for gauge, begin, end, rain, peak in storms:
            a, b = place("river", river), place("pluviometer", gauge)
            if a and b and math.dist(a, b) <= 30_000 and begin <= start and end >= start - dt.timedelta(hours=48):
                links.add((river, start, gauge, begin, round(math.dist(a, b), 3), rain,
                           (start - peak).total_seconds() / 3600))
        expected |= links or {(river, start, None, None, None, None, None)}
    rows = found.select("river_sensor", "start_hour", "rain_sensor", "storm_start",
                        F.round("distance_m", 3), "rain_mm", "lag_hours").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert any(r.rain_sensor is None for r in rows) and sum(r.rain_sensor is not None for r in rows) > 10


def test_design_rainfall_pools_a_provinces_gauges(spark):
    rng = random.Random(8)
    records = {("A", 1): 9, ("B", 1): 4, ("C", 1): 2, ("D", 1): 5, ("E", 1): 6, ("A", 24): 7}
    values = {key: [round(10 + rng.expovariate(0.1), 1) for _ in range(n)] for key, n in records.items()}
    values["E", 1] = [4.0] * 6  # without spread
    maxima = [(s, 2000 + i, d, x) for (s, d), own in values.items() for i, x in enumerate(own)]
    settled = [("pluviometer", s, i) for i, s in enumerate("ABCDE")]
    sheet = [(0, "N"), (1, "N"), (2, "N"), (3, None), (4, "N")]
    found = floods.regional_rain_frequency(
        spark.createDataFrame(maxima, "sensor_id string, year int, duration_hours int, max_mm double"),
        spark.createDataFrame(settled, SETTLED), spark.createDataFrame(sheet, "station_id bigint, province string"))
    rows = {(r.sensor_id, r.duration_hours): r for r in found.collect()}
    assert set(rows) == {("A", 1), ("B", 1), ("A", 24)} and rows["A", 1].gauges == 2 and rows["A", 24].gauges == 1

    def ratios(x):
        x, n = sorted(x), len(x)
        b0, b1 = sum(x) / n, sum(v * i / (n - 1) for i, v in enumerate(x)) / n
        b2 = sum(v * i * (i - 1) / ((n - 1) * (n - 2)) for i, v in enumerate(x)) / n
        return b0, (2 * b1 - b0) / b0, (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0), n

    gauges = [ratios(values[s, 1]) for s in "AB"]
    t, t3 = (sum(g[3] * g[j] for g in gauges) / 13 for j in (1, 2))
    c = 2 / (3 + t3) - math.log(2) / math.log(3)
    k = 7.859 * c + 2.9554 * c * c
    a = t * k / ((1 - 2**-k) * math.gamma(1 + k))
    for years in (10, 100, 500):
        level = gauges[1][0] * (1 + a * (math.gamma(1 + k) - (-math.log(1 - 1 / years)) ** k) / k)
        assert rows["B", 1][f"rl_{years}"] == pytest.approx(level)
