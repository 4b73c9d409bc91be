"""Queries over the loaded readings: the load itself, its quarantine and settling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators import ingest
from hydrolake.plans.inputs import Inputs
from hydrolake.plans.jobs import store_validated
from hydrolake.session import scratch_path


def measurement_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per loaded line of every loadable landed file."""
    return Inputs(spark, base_dir).readings()


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line the load cannot parse, with the first rule it breaks."""
    return Inputs(spark, base_dir).rejects()


def readings_settled(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reading per (metric, sensor_id, hour): the one written last."""
    return Inputs(spark, base_dir).settled()


def validated_readings(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """All readings judged, bad values taken out and short gaps filled, stored for readers.

    Without ``lake_dir`` the table goes to a new lake under the checkpoint folder.
    """
    return store_validated(spark, Inputs(spark, base_dir).settled(), lake_dir or scratch_path(spark, "lake"))


def readings_exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with exact repeats (equal in every measured column) collapsed."""
    cols = [c for c in ingest.READINGS_COLUMNS if c not in ("file_name", "line_no")]
    return Inputs(spark, base_dir).readings_by("sensor_id", "hour").select(*cols).dropDuplicates()


def reading_sample_by_metric(spark: SparkSession, base_dir: str, seed: int = 42,
                             fraction: float = 0.01) -> DataFrame:
    """A reproducible Bernoulli sample of readings for manual audit.

    Each row is kept when a hash of (seed, file_name, line_no) falls below
    ``fraction``, so the same seed and input give the same sample whatever the
    partitioning, and rows are kept independently of each other.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("file_name"), F.col("line_no")), F.lit(buckets))
    return Inputs(spark, base_dir).readings().where(h < F.lit(int(fraction * buckets)))
