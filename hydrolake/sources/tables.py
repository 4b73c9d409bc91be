"""Readers of the network's raw input tables.

Each raw input is a Parquet table in one folder: the station sheet, the
fetched sensor catalog, the listing and the lines of the landing folder, and
the placemarks of the station map. Readers project the columns the jobs use,
so scans never read more than they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("station_sheet", "sensor_catalog", "landing_files", "landing_lines", "placemarks")

#: Session setting: the number of partitions over which landed lines are spread before
#: they are parsed. Unset, they stay where they are read, which suits files of many row groups.
SPREAD_LINES = "spark.hydrolake.landingLines.partitions"

_COLUMNS = {
    "station_sheet": ("station_id", "name", "province", "type_description", "x", "y", "z"),
    "sensor_catalog": ("fetched_at", "station_key", "entry"),
    "landing_files": ("file_name", "size_bytes", "landed_at"),
    "landing_lines": ("file_name", "line_no", "text"),
    "placemarks": ("name", "point"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw input table with its documented columns."""
    if name not in _COLUMNS:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(table_path(base_dir, name)).select(*_COLUMNS[name])


class RawInputs:
    """The raw input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @property
    def station_sheet(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir, "station_sheet")

    @property
    def sensor_catalog(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir, "sensor_catalog")

    @property
    def landing_files(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir, "landing_files")

    @property
    def landing_lines(self) -> DataFrame:
        lines, spread = read_raw(self.spark, self.base_dir, "landing_lines"), self.spark.conf.get(SPREAD_LINES, None)
        return lines.repartition(int(spread)) if spread else lines

    @property
    def placemarks(self) -> DataFrame:
        return read_raw(self.spark, self.base_dir, "placemarks")
