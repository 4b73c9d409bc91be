"""Catalog parsing, the sensor dimension and the catalog history.

Catalog entries below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from hydrolake.operators import catalog

F1, F2, F3 = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 1)


def entry(tipo, sensors, names, sub="A"):
    return json.dumps({"tipoestacion": tipo, "subsistema": sub, "sensores": sensors,
                       "nombres": names})


ROWS = [
    (F1, "1", entry("Embalse", ["001E01", "001M02"], ["Nivel", "Temp"])),
    (F1, "1", entry("Embalse", ["001E01", "001M02"], ["Nivel", "Temp"])),   # exact copy
    (F1, "2", entry(["E"], ["002E01"], ["Nivel"], sub=None)),
    (F2, "1", entry("Embalse", ["001E01"], ["Nivel nuevo"])),                 # rename, removal
    (F3, "1", entry("Embalse", ["001E01", "001M02"], ["Nivel nuevo", "Temp"])),  # re-added
    (F3, "2", entry(["E"], ["002E01", "002P01"], ["Nivel"], sub=None)),       # key absent in F2
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, station_key string, entry string")


def test_latest_entries_and_type_code(spark):
    got = {r.station_key: r for r in catalog.latest_entries(frame(spark)).collect()}
    assert got["1"].type == "E" and got["1"].fetched_at == F3
    assert got["2"].type == "E" and got["2"].subsystem is None


def test_sensor_dimension_pairs_by_position(spark):
    sensors = catalog.sensor_dimension(frame(spark)).collect()
    assert sorted((r.station_id, r.position, r.sensor_id, r.name) for r in sensors) == [
        (1, 0, "001E01", "Nivel nuevo"), (1, 1, "001M02", "Temp"), (2, 0, "002E01", "Nivel")]
    rejects = catalog.sensor_rejects(frame(spark)).collect()
    assert [(r.sensor_id, r.name) for r in rejects] == [("002P01", None)]


def test_history_intervals(spark):
    got = sorted((r.station_id, r.sensor_id, r.valid_from, r.name, r.valid_to, r.is_current)
                 for r in catalog.sensor_catalog_history(frame(spark)).collect())
    assert got == [
        (1, "001E01", F1, "Nivel", F2, False),
        (1, "001E01", F2, "Nivel nuevo", None, True),
        (1, "001M02", F1, "Temp", F2, False),
        (1, "001M02", F3, "Temp", None, True),
        (2, "002E01", F1, "Nivel", F2, False),
        (2, "002E01", F3, "Nivel", None, True),
        (2, "002P01", F3, None, None, True),
    ]


def test_merging_fetches_one_by_one_equals_full_history(spark):
    df = frame(spark)
    history = catalog.sensor_catalog_history(df.where(F.col("fetched_at") == F.lit(F1)))
    closed_rows = history.where(~F.col("is_current"))
    for fetch in (F2, F3):
        closed, current = catalog.merge_catalog_fetch(
            history, df.where(F.col("fetched_at") == F.lit(fetch)), fetch)
        closed_rows = closed_rows.unionByName(closed)
        history = closed_rows.unionByName(current)
    full = catalog.sensor_catalog_history(df)
    history = history.select(*full.columns)
    assert history.exceptAll(full).isEmpty() and full.exceptAll(history).isEmpty()


def test_key_violations(spark):
    sheet = spark.createDataFrame([(1, "A"), (1, "A"), (2, None)], "station_id bigint, name string")
    sensors = spark.createDataFrame([("X",), ("X",), ("Y",)], "sensor_id string")
    got = sorted((r.table_name, r.key_text, r.occurrences)
                 for r in catalog.dimension_key_check(sheet, sensors).collect())
    assert got == [("sensors", "X", 2), ("stations", "1|A", 2), ("stations", "2|", 1)]
