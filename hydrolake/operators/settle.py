"""Settle late corrections and repeated lines of the readings.

Files re-landed later repeat hours they already delivered, usually with a
corrected value, and some lines are repeated verbatim. The settled table
keeps one reading per (metric, sensor_id, hour): the one written last, i.e.
from the file landed latest, then the greatest file name, then the greatest
line number. Its values are kept even when NULL.

Readings are first brought together by sensor, in tasks of bounded size, and settled there:
the kept reading is found by sorting, and a sort where the lines are read would hold as
many rows as a file has. What later looks at one sensor at a time needs no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.joins import join_dimension

SETTLED_KEY = ("metric", "sensor_id", "hour")
SETTLED_COLUMNS = ("metric", "sensor_id", "hour", "station_id", "name", "sensor_name",
                   "value", "volume_hm3", "error_pct", "year", "file_name", "line_no")
_PAYLOAD = ("station_id", "name", "sensor_name", "value", "volume_hm3", "error_pct", "year",
            "file_name", "line_no", "landed_at")

#: Readings that a task takes, on average, where their number is known.
ROWS_PER_TASK = 500_000


def with_landed_at(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each reading's file landing time from the file listing."""
    return join_dimension(readings, files.select("file_name", "landed_at"), "file_name")


def bring_together(readings: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """Readings with equal ``keys`` in one task each.

    ``rows`` is about how many readings there are, if known; the number of tasks follows it.
    """
    tasks = [] if rows is None else [
        max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))]
    return readings.repartition(*tasks, *keys)


def settle(readings: DataFrame, rows: int | None = None) -> DataFrame:
    """Keep the last-written reading per key. Input needs ``landed_at``.

    ``rows`` is about how many readings there are, if known; the number of tasks follows it.
    Output columns are :data:`SETTLED_COLUMNS` plus ``landed_at``, so a
    stored settled table can take later merges.
    """
    order = F.struct("landed_at", "file_name", "line_no")
    kept = (bring_together(readings.select(*SETTLED_KEY, *_PAYLOAD), ["sensor_id"], rows)
            .groupBy(*SETTLED_KEY)
            .agg(F.max_by(F.struct(*_PAYLOAD), order).alias("kept")))
    return kept.select(*SETTLED_KEY, *[F.col(f"kept.{c}").alias(c) for c in _PAYLOAD])


def merge_settled(stored: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Upsert newly loaded readings (with ``landed_at``) into a stored settled table.

    Keys absent from the new readings keep their stored row; other keys keep
    whichever of the stored row and the new readings was written last. The
    result is the same as settling all readings at once.
    """
    cols = [*SETTLED_KEY, *_PAYLOAD]
    return settle(stored.select(*cols).unionByName(new_readings.select(*cols)))


def settled_view(settled: DataFrame) -> DataFrame:
    """The settled table with its published columns only."""
    return settled.select(*SETTLED_COLUMNS)
