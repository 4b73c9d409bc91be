"""Settling of late corrections."""

from __future__ import annotations

import datetime

from hydrolake.operators import changes, models, quality, settle


def test_readings_are_sorted_only_after_they_are_dealt_to_tasks(spark, monkeypatch):
    monkeypatch.setattr(settle, "ROWS_PER_TASK", 10)
    hour = datetime.datetime(2022, 1, 1)
    rows = [("river", str(i % 50), hour, 1, "a", None, float(i), None, None, 2022, "f", i, hour) for i in range(100)]
    readings = spark.createDataFrame(
        rows, "metric string, sensor_id string, hour timestamp_ntz, station_id long, name string, sensor_name string, "
        "value double, volume_hm3 double, error_pct double, year int, file_name string, line_no int, landed_at timestamp_ntz")
    settled = settle.settle(readings, len(rows))
    plan = settled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
    assert settled.rdd.getNumPartitions() == 10
    assert sorted(r.value for r in settled.collect()) == [float(i) for i in range(50, 100)]


def test_audits_of_readings_brought_together_need_no_further_shuffle(spark):
    hour = datetime.datetime(2022, 1, 1)
    rows = [("river", "a", 1, hour, -0.0), ("river", "b", 1, hour, 0.0), ("river", None, 1, hour, None),
            ("river", "a", 1, hour + datetime.timedelta(hours=1), 2.0)]
    readings = spark.createDataFrame(
        rows, "metric string, sensor_id string, station_id long, hour timestamp_ntz, value double")
    for audit, keys in ((quality.duplicate_reading_keys, ["station_id", "hour"]),
                        (quality.monthly_metric_summary, ["sensor_id"])):
        found = audit(settle.bring_together(readings, keys, len(rows)))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Expand" not in plan
    repeated = quality.duplicate_reading_keys(readings).collect()
    assert [(r.readings, r.sensors, r.distinct_values) for r in repeated] == [(3, 2, 1)]


def test_steps_that_use_a_result_repeatedly_do_not_settle_again(spark, tmp_path):
    source = str(tmp_path / "settled")
    spark.range(24 * 60).selectExpr(
        "'river' as metric", "'a' as sensor_id", "1L as station_id", "double(id % 7) as value",
        "timestampadd(HOUR, int(id), timestamp_ntz'2022-01-01') as hour").write.parquet(source)
    settled = spark.read.parquet(source)
    stations = spark.createDataFrame([(1, 0.0, 0.0), (2, 9.0, 9.0)], "station_id long, x double, y double")
    for found in (changes.sensor_change_points(settled), models.reading_anomaly_scores(settled, stations)):
        assert not [file for file in found.inputFiles() if source in file]
