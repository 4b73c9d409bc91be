"""Lake maintenance and the landing folder, on tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from hydrolake.sources import lake


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="hydrolake-test-")


def store(spark, folder, name, rows):
    stored = lake.Lake(spark, folder)
    stored.replace(name, rows)
    stored.publish()


def odd_table(spark):
    # NULL, empty text, surrounding spaces, accents and a timestamp at a DST change.
    rows = [(1, None, dt.datetime(2023, 3, 26, 2, 30), 1.5), (2, "", None, None),
            (3, "  Peñaluz ", dt.datetime(2012, 1, 1), -0.0), (3, "  Peñaluz ", dt.datetime(2012, 1, 1), -0.0)]
    return spark.createDataFrame(rows, "station_id bigint, name string, hour timestamp_ntz, v double")


def test_dump_and_restore_round_trip(spark, scratch):
    src = f"{scratch}/lake"
    store(spark, src, "stations", odd_table(spark))
    assert lake.dump(spark, src, f"{scratch}/dump") == {"stations": 4}
    restored = lake.restore(spark, f"{scratch}/dump", f"{scratch}/restored").read("stations")
    assert lake.same_table(lake.read_table(spark, src, "stations"), restored)
    assert restored.where("name = ''").count() == 1
    assert not lake.same_table(restored, restored.limit(3).unionByName(restored.where("station_id = 1")))
    assert not lake.same_table(restored, restored.selectExpr("station_id", "name", "hour", "0D as v"))


def test_stored_tables_and_dumps_are_compressed_tightly(spark, scratch):
    store(spark, f"{scratch}/lake", "stations", odd_table(spark))
    lake.dump(spark, f"{scratch}/lake", f"{scratch}/dump")
    for folder in ("lake/stations", "dump/stations/rows"):
        files = list(pathlib.Path(scratch, folder).rglob("*.parquet"))
        codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files if f.is_file()}
        assert codecs == {"ZSTD"}


def test_readers_see_a_change_when_it_is_published(spark, scratch):
    src = f"{scratch}/lake"
    rows = spark.createDataFrame(
        [(1, dt.datetime(y, 5, 1)) for y in (2020, 2021, 2022)], "station_id bigint, hour timestamp_ntz")
    store(spark, src, "wide", rows)
    job = lake.Lake(spark, src)
    job.replace_partitions("wide", rows.where("year(hour) = 2021").selectExpr("station_id + 1 as station_id", "hour"))
    job.append("wide", rows.where("year(hour) = 2020"))
    def found(table):
        return sorted((r.hour.year, r.station_id) for r in table.collect())
    assert found(lake.read_table(spark, src, "wide")) == [(2020, 1), (2021, 1), (2022, 1)]
    assert found(job.read("wide")) == [(2020, 1), (2020, 1), (2021, 2), (2022, 1)]
    other = lake.Lake(spark, src)
    job.publish()
    assert found(lake.read_table(spark, src, "wide")) == found(job.read("wide"))
    with pytest.raises(RuntimeError):
        other.publish()
    # A table without rows keeps its columns.
    store(spark, src, "wide", rows.limit(0))
    assert lake.read_table(spark, src, "wide").columns == ["station_id", "hour"]
    assert lake.read_table(spark, src, "wide").count() == 0


def test_snapshot_refuses_an_existing_label(spark, scratch):
    src = f"{scratch}/lake"
    store(spark, src, "stations", odd_table(spark))
    when = dt.datetime(2024, 5, 6, 7, 8, 9)
    rows = lake.snapshot(spark, src, f"{scratch}/backups", when, tables=("stations",))
    assert rows == [("stations", "20240506_070809", 4)]
    with pytest.raises(FileExistsError):
        lake.snapshot(spark, src, f"{scratch}/backups", when, tables=("stations",))


def test_compaction_keeps_rows_and_points_readers(spark, scratch):
    src = f"{scratch}/lake"
    readings = spark.range(0, 5000).selectExpr(
        "cast(id as string) as file_name", "cast(id % 7 as int) as line_no",
        "if(id % 2 = 0, 'river', 'temperature') as metric", "id as station_id",
        "cast(null as string) as name", "'S' as sensor_id",
        "timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int), 0, 0) as hour",
        "cast(null as string) as sensor_name", "cast(id as double) as value",
        "cast(null as double) as volume_hm3", "cast(null as double) as error_pct",
        "2020 + cast(id % 2 as int) as year")
    store(spark, src, "readings", readings.repartition(40))
    before = lake.read_table(spark, src, "readings")
    report = lake.compact(spark, src, "readings", rows_per_file=1000)
    after = lake.read_table(spark, src, "readings")
    assert report["rows_before"] == report["rows_after"] == 5000
    assert report["files_after"] < report["files_before"]
    assert lake.same_table(before, after)


def network(spark, stations, readings):
    """Made-up inputs: a station sheet, one catalog fetch, and one temperature file per reading."""
    sheet = spark.createDataFrame([(i, f"S{i}", "N", "EMBALSE", "500000", "4000000", "1") for i in stations],
                                  "station_id bigint, name string, province string, type_description string, "
                                  "x string, y string, z string")
    entry = '{"tipoestacion": "E", "subsistema": null, "sensores": ["00%dM02"], "nombres": ["T"]}'
    entries = spark.createDataFrame([(dt.datetime(2024, 1, 1), str(i), entry % i) for i in stations],
                                    "fetched_at timestamp_ntz, station_key string, entry string")
    names = {r: f"{r[0]}_00{r[0]}M02_{n}.csv" for n, r in enumerate(readings)}
    lines = spark.createDataFrame([(names[r], 1, f"{r[0]};P;00{r[0]}M02;{r[1]};{r[2]};0") for r in readings],
                                  "file_name string, line_no int, text string")
    files = spark.createDataFrame([(n, 90, dt.datetime(2024, 2, 3)) for n in names.values()],
                                  "file_name string, size_bytes bigint, landed_at timestamp_ntz")
    return sheet, entries, lines, files


def values(spark, target):
    wide = lake.read_table(spark, target, "wide").where("tmp_degc is not null")
    return sorted((r.station_id, r.hour.year, r.tmp_degc) for r in wide.collect())


def test_partitioned_tables_are_written_without_sorting_them_by_partition(spark, scratch, monkeypatch):
    at_once, write = [], DataFrameWriter.parquet
    def recorded(writer, *args, **kwargs):
        at_once.append(int(spark.conf.get(lake.OPEN_FILES)))
        write(writer, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    before = spark.conf.get(lake.OPEN_FILES)
    rows = spark.createDataFrame(
        [(i, dt.datetime(2010 + i % 12, 5, 1)) for i in range(60)], "station_id bigint, hour timestamp_ntz")
    store(spark, f"{scratch}/lake", "wide", rows.coalesce(1))
    assert len(at_once) == 1 and at_once[0] >= 12
    assert spark.conf.get(lake.OPEN_FILES) == before
    assert lake.same_table(lake.read_table(spark, f"{scratch}/lake", "wide"), rows)
