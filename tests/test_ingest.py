"""The landing parser, the quarantine and settling of late corrections.

All station names, sensor ids, file names and values below are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hydrolake.operators import ingest, settle

LANDED = dt.datetime(2024, 2, 3, 0, 0)
LATE = dt.datetime(2024, 3, 5, 0, 0)

FILES = [
    ("1_001M02_01-01-2020_31-12-2021.csv", 100, LANDED),
    ("1_001E01_01-01-2020_31-12-2021.csv", 100, LANDED),
    ("1_001P01_01-01-2020_31-12-2021.csv", 100, LANDED),
    ("1_001D01_01-01-2020_31-12-2021.csv", 100, LANDED),
    ("1_001J01_01-01-2020_31-12-2021.csv", 100, LANDED),   # not a loaded type
    ("1_001M01_01-01-2020_31-12-2021.csv", 100, LANDED),   # not a loaded subtype
    ("1_001R01_01-01-2020_31-12-2021.csv", 0, LANDED),     # zero bytes
    ("nounderscore.csv", 100, LANDED),
    ("1_001M02_01-01-2020_31-12-2021b.csv", 100, LATE),    # late correction
]

LINES = [
    ("1_001M02_01-01-2020_31-12-2021.csv", 0, "Aviso: notice.Estación;Nombre;Sensor;Fecha;Valor;Error"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 1, "1;PRESA;001M02;31/12/21 22:00;-1,5;n/d"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 2, "1;PRESA;001M02;31/12/21 23:00;n/d;0"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 3, "1;PRESA;001M02;31/12/2021 23:00;4;0"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 4, "x1;PRESA;001M02;31/12/21 23:00;4;0"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 5, "1;PRESA;001M02;31/12/21 23:00;1.234,5;0"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 6, "<html>error</html>"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 7, "1;PRESA;001M02;01/01/22 00:30; 7,2;0"),
    ("1_001M02_01-01-2020_31-12-2021.csv", 8, "1;PRESA;001M02;01/01/22 01:00;3;0"),
    ("1_001E01_01-01-2020_31-12-2021.csv", 1, "1;PRESA;001E01;31/12/21 22:00;98,4;10,0"),
    ("1_001P01_01-01-2020_31-12-2021.csv", 1, "1;PRESA;001P01;31/12/2021 22:00;Lluvia;0,2"),
    ("1_001P01_01-01-2020_31-12-2021.csv", 2, "1;PRESA;001P01;31/12/21 22:00;Lluvia;0,2"),
    ("1_001D01_01-01-2020_31-12-2021.csv", 1, "1;PRESA;001D01;31/12/21 22:00;Tanque;120,5;0"),
    ("1_001D01_01-01-2020_31-12-2021.csv", 2, "1;PRESA;001D01;31/12/21 22:00;Tanque;120,5"),
    ("1_001J01_01-01-2020_31-12-2021.csv", 1, "1;PRESA;001J01;31/12/21 22:00;1;0"),
    ("1_001M01_01-01-2020_31-12-2021.csv", 1, "1;PRESA;001M01;31/12/21 22:00;1;0"),
    ("nounderscore.csv", 1, "1;PRESA;001M02;31/12/21 22:00;1;0"),
    ("1_001M02_01-01-2020_31-12-2021b.csv", 1, "1;PRESA;001M02;31/12/21 22:00;-2;0"),
    ("1_001M02_01-01-2020_31-12-2021b.csv", 2, "1;PRESA;001M02;01/01/22 01:00;n/d;n/d"),
]


def frames(spark):
    files = spark.createDataFrame(FILES, "file_name string, size_bytes bigint, landed_at timestamp_ntz")
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, text string")
    return lines, files


def test_reasons_and_loaded_rows(spark):
    lines, files = frames(spark)
    parsed = ingest.parse_landing(lines, files)
    reasons = {(r.file_name[:10] + r.file_name[-5:], r.line_no): r.reason
               for r in parsed.select("file_name", "line_no", "reason").collect()}
    m02 = "1_001M02_0" + "1.csv"
    assert reasons[(m02, 1)] is None
    assert reasons[(m02, 2)] is None
    assert reasons[(m02, 3)] == "hour"
    assert reasons[(m02, 4)] == "station_id"
    assert reasons[(m02, 5)] == "number"
    assert reasons[(m02, 6)] == "fields"
    assert reasons[(m02, 7)] == "number"
    assert reasons[("1_001P01_0" + "1.csv", 1)] is None
    assert reasons[("1_001P01_0" + "1.csv", 2)] == "hour"
    assert reasons[("1_001D01_0" + "1.csv", 2)] == "fields"
    loaded_files = {r.file_name for r in parsed.select("file_name").distinct().collect()}
    assert not any("J01" in f or "M01" in f or "R01" in f or f == "nounderscore.csv"
                   for f in loaded_files)


def test_typed_values_per_layout(spark):
    lines, files = frames(spark)
    rows = {(r.metric, r.line_no, r.file_name.endswith("b.csv")): r
            for r in ingest.measurement_ingest(lines, files).collect()}
    t = rows[("temperature", 1, False)]
    assert (t.station_id, t.value, t.error_pct, t.hour) == (1, -1.5, None, dt.datetime(2021, 12, 31, 22))
    assert rows[("temperature", 2, False)].value is None
    r = rows[("reservoir", 1, False)]
    assert (r.value, r.volume_hm3, r.error_pct, r.sensor_name) == (98.4, 10.0, None, None)
    p = rows[("pluviometer", 1, False)]
    assert (p.sensor_name, p.value, p.year) == ("Lluvia", 0.2, 2021)
    d = rows[("evaporation_tank", 1, False)]
    assert (d.sensor_name, d.value, d.error_pct) == ("Tanque", 120.5, 0.0)


def test_every_data_line_is_loaded_or_quarantined_once(spark):
    lines, files = frames(spark)
    loaded = ingest.measurement_ingest(lines, files).select("file_name", "line_no")
    rejected = ingest.ingest_rejects(lines, files).select("file_name", "line_no")
    both = loaded.unionByName(rejected)
    assert both.count() == both.distinct().count()
    loadable = ingest.loadable_files(files).select("file_name")
    expected = lines.where(F.col("line_no") > 0).join(loadable, "file_name", "left_semi")
    assert both.count() == expected.count()


def test_late_correction_wins_even_when_null(spark):
    lines, files = frames(spark)
    parsed = ingest.parse_landing(lines, files).where(F.col("reason").isNull())
    settled = {(r.metric, r.hour): r for r in settle.settled_view(settle.settle(parsed)).collect()}
    first = settled[("temperature", dt.datetime(2021, 12, 31, 22))]
    assert first.value == -2.0 and first.file_name.endswith("b.csv")
    second = settled[("temperature", dt.datetime(2022, 1, 1, 1))]
    assert second.value is None and second.file_name.endswith("b.csv")


def test_merge_settled_equals_settling_everything(spark):
    lines, files = frames(spark)
    parsed = ingest.parse_landing(lines, files).where(F.col("reason").isNull())
    early = parsed.where(F.col("landed_at") == F.lit(LANDED))
    late = parsed.where(F.col("landed_at") == F.lit(LATE))
    merged = settle.merge_settled(settle.settle(early), late)
    whole = settle.settle(parsed)
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()
