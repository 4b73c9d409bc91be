"""The stored tables of the jobs ("the lake") and their maintenance.

Every write goes to a new folder, which no reader knows yet. What readers see is the
lake's latest list: one small file that names the folders of every table. A job writes
all it has to, then publishes a new list in one step. Until then readers find the
former tables, and a job that breaks off leaves nothing behind but unlisted folders,
so repeating it starts from the same state.

Maintenance jobs copy, dump, restore and compact tables with plain Spark reads and
writes, so they scale with the cluster rather than one machine.
"""

from __future__ import annotations

import contextlib
import datetime
import json
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.sources.staging import COMPRESSION

#: Partition columns of the stored tables that have some.
PARTITIONS: dict[str, tuple[str, ...]] = {
    "readings": ("metric", "year"),
    "settled": ("metric", "year"),
    "validated": ("metric", "year"),
    "wide": ("year",),
    "stream_settled": ("metric", "year", "month"),
    "stream_latest": ("metric", "year", "month"),
    "province_totals": ("year",),
}

#: Partition columns that tables don't hold themselves; readers don't see them.
DERIVED = {"year": F.year, "month": F.month}

LISTS = "_lists"

#: Session setting: how many partitions a task may write at once. Only the rows of further ones are sorted.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

#: More than the metrics and years that a task usually meets.
PARTITIONS_AT_ONCE = 200


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


@contextlib.contextmanager
def _unsorted_writes(spark: SparkSession):
    """Write partitioned tables in the order of their rows, instead of sorting each task's rows by partition."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, PARTITIONS_AT_ONCE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


class Lake:
    """The tables of one lake folder, and the changes a job makes to them.

    Changes are seen by this object at once and by all others after :meth:`publish`.
    One job at a time may change a lake.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._number, self._tables = 0, {}
        folder, fs = _hadoop_path(spark, f"{self.root}/{LISTS}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]
        if numbers:
            self._number = max(numbers)
            path, _ = _hadoop_path(spark, self._list_path(self._number))
            stream = fs.open(path)
            self._tables = json.loads(bytes(stream.readAllBytes()))
            stream.close()

    def _list_path(self, number: int) -> str:
        return f"{self.root}/{LISTS}/{number:012d}.json"

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """The stored tables."""
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Table ``name`` with the columns it was written with."""
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table['home']}").parquet(
            *[f"{self.root}/{folder}" for folder in table["folders"]])
        return found.select(*[F.col(f"`{c}`") for c in schema.names])

    def _write(self, name: str, rows: DataFrame, rows_per_file: int | None = None) -> dict:
        """Write ``rows`` to a new folder; returns its entry in the list of tables."""
        parts = PARTITIONS.get(name, ())
        folder = f"{name}/version=v{uuid.uuid4().hex}"
        derived = {c: DERIVED[c]("hour") for c in parts if c not in rows.columns}
        writer = rows.withColumns(derived).write.option("compression", COMPRESSION)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        if parts:
            writer = writer.partitionBy(*parts)
        with _unsorted_writes(self.spark):
            writer.parquet(f"{self.root}/{folder}")
        folders = [folder]
        if parts:
            pattern, fs = _hadoop_path(self.spark, f"{self.root}/{folder}" + "/*=*" * len(parts))
            found = [str(s.getPath().toString()) for s in fs.globStatus(pattern)]
            folders = [path[path.index(folder):] for path in found]
        return {"home": name, "schema": json.loads(rows.schema.json()), "folders": folders}

    def replace(self, name: str, rows: DataFrame, rows_per_file: int | None = None) -> None:
        """Store ``rows`` as the whole table; they may be derived from the table itself."""
        self._tables[name] = self._write(name, rows, rows_per_file)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to the table, which is created when absent."""
        self._add(name, self._write(name, rows), replaced=())

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Store ``rows`` in place of the partitions that they lie in; all others stay untouched."""
        entry = self._write(name, rows)
        self._add(name, entry, replaced={self._partition(f) for f in entry["folders"]})

    @staticmethod
    def _partition(folder: str) -> str:
        """The partition's part of a folder's path, after the table's name and the version."""
        return folder.split("/", 2)[2]

    def _add(self, name: str, entry: dict, replaced) -> None:
        if name in self._tables:
            kept = [f for f in self._tables[name]["folders"] if not replaced or self._partition(f) not in replaced]
            entry = self._tables[name] | {"folders": kept + entry["folders"]}
        self._tables[name] = entry

    def remember(self, name: str, source: str) -> None:
        """Keep table ``source`` as it is now under the name ``name``, without copying it."""
        self._tables[name] = dict(self._tables[source])

    def forget(self, name: str) -> None:
        """Take a table off the list, if it is there."""
        self._tables.pop(name, None)

    def publish(self) -> None:
        """Show all changes to readers in one step."""
        target, fs = _hadoop_path(self.spark, self._list_path(self._number + 1))
        if fs.exists(target):
            raise RuntimeError(f"another job has changed the lake at {self.root} meanwhile")
        draft, _ = _hadoop_path(self.spark, f"{self.root}/{LISTS}/.draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(json.dumps(self._tables).encode())
        stream.close()
        if not fs.rename(draft, target):
            raise OSError(f"cannot publish the lake's tables at {self.root}")
        self._number += 1


def read_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The published table ``name`` of the lake folder ``lake``."""
    return Lake(spark, lake).read(name)


def snapshot(spark: SparkSession, lake: str, backup_root: str, run_time: datetime.datetime,
             tables: Sequence[str] | None = None) -> list[tuple[str, str, int]]:
    """Copy every table (or ``tables``) under ``backup_root/<yyyyMMdd_HHmmss>``, which is a lake itself.

    Fails before writing anything when a backup with that label exists.
    Returns (table_name, label, rows) per table.
    """
    label = run_time.strftime("%Y%m%d_%H%M%S")
    target = f"{backup_root.rstrip('/')}/{label}"
    if path_exists(spark, target):
        raise FileExistsError(f"backup {label} already exists at {target}")
    source, backup = Lake(spark, lake), Lake(spark, target)
    for name in tables or source.names():
        backup.replace(name, source.read(name))
    backup.publish()
    return [(name, label, backup.read(name).count()) for name in backup.names()]


def dump(spark: SparkSession, lake: str, dump_dir: str, tables: Sequence[str] | None = None) -> dict[str, int]:
    """Export the rows of each table (or of ``tables``) and its schema (as JSON); returns rows exported per table.

    Rows are written as plain (unpartitioned) Parquet files, which keep NULL
    apart from the empty string, spaces, accents, doubles and zone-less
    timestamps exactly; the schema file alone is enough to read them back.
    """
    exported, source = {}, Lake(spark, lake)
    for name in tables or source.names():
        df = source.read(name)
        base = f"{dump_dir.rstrip('/')}/{name}"
        spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.text(f"{base}/schema")
        df.write.option("compression", COMPRESSION).parquet(f"{base}/rows")
        exported[name] = spark.read.schema(df.schema).parquet(f"{base}/rows").count()
    return exported


def restore(spark: SparkSession, dump_dir: str, new_lake: str) -> Lake:
    """Rebuild every table at ``new_lake`` from the dump alone."""
    folder, fs = _hadoop_path(spark, dump_dir.rstrip("/"))
    restored = Lake(spark, new_lake)
    for name in sorted(s.getPath().getName() for s in fs.listStatus(folder)):
        base = f"{dump_dir.rstrip('/')}/{name}"
        schema = StructType.fromJson(json.loads(spark.read.text(f"{base}/schema").first()[0]))
        restored.replace(name, spark.read.schema(schema).parquet(f"{base}/rows"))
    restored.publish()
    return restored


def fingerprint(df: DataFrame) -> tuple:
    """Row count and two sums of row hashes, which are equal for equal multisets of rows.

    One pass without a shuffle. NULLs enter the hashes too, so no value can move to
    another column unnoticed.
    """
    cells = [c for name in sorted(df.columns) for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())


def same_table(a: DataFrame, b: DataFrame) -> bool:
    """Equal column names and types in any order, and equal row multisets by their fingerprints."""
    def columns(df: DataFrame) -> list:
        return sorted((f.name, f.dataType.simpleString()) for f in df.schema)

    return columns(a) == columns(b) and fingerprint(a) == fingerprint(b)


def compact(spark: SparkSession, lake: str, name: str, rows_per_file: int,
            cluster_by: str = "hour") -> dict[str, int]:
    """Rewrite a table into fewer, larger, time-clustered files in a new folder.

    Rows are range-partitioned on (partition columns, ``cluster_by``) into
    about rows/rows_per_file tasks, so each task writes one contiguous slice
    of time per partition, capped at ``rows_per_file`` rows per file. Readers
    see the copy only after it has been written in full and its rows counted.
    """
    stored = Lake(spark, lake)
    source = stored.read(name)
    rows_before, files_before = source.count(), len(source.inputFiles())
    order = [c for c in (*PARTITIONS.get(name, ()), cluster_by) if c in source.columns] or source.columns[:1]
    tasks = max(1, math.ceil(rows_before / max(rows_per_file, 1)))
    stored.replace(name, source.repartitionByRange(tasks, *order).sortWithinPartitions(*order), rows_per_file)
    copy = stored.read(name)
    rows_after = copy.count()
    if rows_after != rows_before:
        raise RuntimeError(f"compaction of {name} changed the row count")
    stored.publish()
    return {"rows_before": rows_before, "rows_after": rows_after,
            "files_before": files_before, "files_after": len(copy.inputFiles())}
