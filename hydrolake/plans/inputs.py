"""Derived tables shared by the queries, built from one folder of raw inputs.

Queries take ``(spark, base_dir)``: the folder holding the raw Parquet
tables. In production the same operators run on the stored readings and
settled tables instead; here they are derived on the fly so every query can
run from the raw inputs alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators import ingest, settle
from hydrolake.sources.tables import RawInputs


class Inputs(RawInputs):
    """Raw inputs of one folder plus the load's derived tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)

    def parsed(self) -> DataFrame:
        """Every data line of every loadable file, parsed, with ``reason``/``landed_at``."""
        return ingest.parse_landing(self.landing_lines, self.landing_files)

    def readings(self) -> DataFrame:
        """The readings table (measurement ingest)."""
        return ingest.loaded(self.parsed())

    def readings_by(self, *keys: str) -> DataFrame:
        """The readings table, with readings of equal ``keys`` in one task each."""
        return settle.bring_together(self.readings(), keys, self.landing_lines.count())

    def rejects(self) -> DataFrame:
        return ingest.quarantined(self.parsed())

    def settled_full(self) -> DataFrame:
        """Settled readings with ``landed_at`` kept."""
        return settle.settle(self.parsed().where(F.col("reason").isNull()), self.landing_lines.count())

    def settled(self) -> DataFrame:
        """Settled readings with their published columns."""
        return settle.settled_view(self.settled_full())

    def settled_values(self, *metrics: str) -> DataFrame:
        """Settled readings of ``metrics`` that carry a value."""
        s = self.settled().where(F.col("value").isNotNull())
        return s.where(F.col("metric").isin(*metrics)) if metrics else s
