"""The backfill request list and the requests still to fetch.

Stations, catalog entries and file names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import parse_qs, urlparse

from hydrolake.operators import backfill, catalog

FETCH = dt.datetime(2024, 2, 1, 6)


def inputs(spark):
    sheet = spark.createDataFrame([(1, "PRESA ALTA"), (2, "PRESA AÑIL"), (3, "PRESA BAJA"),
                                   (4, "RÍO SECO")], "station_id bigint, name string")
    entries = {
        "1": ("Embalse", ["001E01", "001L01", "001M02"], ["Nivel", "Nivel 2", "Temp"]),
        "2": (["E"], ["002E01", "002M02"], ["Nivel", "Temp", "Sobra"]),
        "3": ("Embalse", ["003E01"], ["Nivel"]),
        "99": ("Meteo", ["099M02"], ["Temp"]),
    }
    rows = [(FETCH, k, json.dumps({"tipoestacion": t, "subsistema": "A", "sensores": s,
                                   "nombres": n})) for k, (t, s, n) in entries.items()]
    cat = spark.createDataFrame(rows, "fetched_at timestamp_ntz, station_key string, entry string")
    return sheet, cat


def test_manifest_rows_names_and_order(spark):
    sheet, cat = inputs(spark)
    sensors = catalog.sensor_dimension(cat)
    assert sensors.count() == 7
    rows = backfill.backfill_manifest(sensors, sheet, "https://example.org/csv").collect()
    assert len(rows) == 36
    keys = [(r.station_id, r.sensor_id, r.window_start) for r in rows]
    assert keys == sorted(keys)
    first = rows[0]
    assert first.file_name == "1_001E01_01-01-2012_31-12-2013.csv"
    assert (first.window_start, first.window_end) == (dt.datetime(2012, 1, 1),
                                                      dt.datetime(2013, 12, 31, 23))
    query = parse_qs(urlparse(first.url).query)
    assert query == {"agrupacion": ["60"], "datepickerini": ["01/01/2012 00:00"],
                     "datepickerfin": ["31/12/2013 23:00"], "estacion": ["1"],
                     "sensor": ["001E01"]}


def test_missing_and_empty_windows(spark):
    sheet, cat = inputs(spark)
    manifest = backfill.backfill_manifest(catalog.sensor_dimension(cat), sheet)
    files = spark.createDataFrame(
        [("1_001E01_01-01-2012_31-12-2013.csv", 10, FETCH),
         ("1_001E01_01-01-2014_31-12-2015.csv", 0, FETCH)],
        "file_name string, size_bytes bigint, landed_at timestamp_ntz")
    out = {r.file_name: r.status for r in backfill.backfill_missing_windows(manifest, files).collect()}
    assert len(out) == 35
    assert out["1_001E01_01-01-2014_31-12-2015.csv"] == "empty"
    assert "1_001E01_01-01-2012_31-12-2013.csv" not in out
