"""Query results do not depend on the session time zone.

Readings are wall-clock hours; a zoned conversion anywhere would shift the
hours that fall in a daylight-saving gap or repeat in its overlap.
"""

from __future__ import annotations

import pytest

from hydrolake.plans import analyses, readings, rollups

QUERIES = {
    "measurement_ingest": readings.measurement_ingest,
    "entity_period_rollup": rollups.entity_period_rollup,
    "sensor_data_gaps": analyses.sensor_data_gaps,
    "rain_duration_maxima": analyses.rain_duration_maxima,
    "metric_time_bounds": analyses.metric_time_bounds,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_in_another_zone(spark, small_dir, tmp_path, name):
    query = QUERIES[name]
    query(spark, small_dir).write.parquet(str(tmp_path / "utc"))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        local = query(spark, small_dir)
        utc = spark.read.parquet(str(tmp_path / "utc")).select(*local.columns)
        assert local.exceptAll(utc).isEmpty() and utc.exceptAll(local).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
