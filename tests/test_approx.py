"""Sketch-based and sampled queries against exact brute force, within their error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from hydrolake.plans import analyses, readings
from hydrolake.plans.inputs import Inputs


def test_quantiles_lie_within_one_percent_of_rank(spark, small_dir):
    values = defaultdict(list)
    for r in Inputs(spark, small_dir).settled_values().select("metric", "sensor_id", "value").collect():
        values[(r.metric, r.sensor_id)].append(r.value)
    out = analyses.approx_reading_quantiles(spark, small_dir).collect()
    assert {(r.metric, r.sensor_id) for r in out} == set(values)
    for r in out:
        vs = sorted(values[(r.metric, r.sensor_id)])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            # Within 1% of the values, or as close as any rank can be for tiny sensors.
            best = min(abs(p / n - q) for p in range(1, n + 1))
            assert positions and min(abs(p / n - q) for p in positions) <= max(0.01, best) + 1e-12


def test_distinct_sensor_estimates(spark, small_dir):
    src = Inputs(spark, small_dir)
    province = {r.station_id: r.province for r in src.station_sheet.collect()}
    exact = defaultdict(set)
    for r in src.readings().where("value is not null").collect():
        if r.station_id in province:
            exact[(province[r.station_id], r.hour.date())].add(r.sensor_id)
    out = {(r.province, r.day): r.sensors_estimate
           for r in analyses.approx_reporting_sensors(spark, small_dir).collect()}
    assert set(out) == set(exact)
    for key, sensors in exact.items():
        assert abs(out[key] - len(sensors)) <= max(1, 0.05 * len(sensors))


def test_sample_is_reproducible_and_near_one_percent(spark, small_dir):
    a = readings.reading_sample_by_metric(spark, small_dir, seed=7)
    b = readings.reading_sample_by_metric(spark, small_dir, seed=7)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    totals = {r.metric: r["count"] for r in
              readings.measurement_ingest(spark, small_dir).groupBy("metric").count().collect()}
    kept = {r.metric: r["count"] for r in a.groupBy("metric").count().collect()}
    for metric, n in totals.items():
        assert abs(kept.get(metric, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert not a.exceptAll(readings.measurement_ingest(spark, small_dir)).head(1)
