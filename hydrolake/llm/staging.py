"""Reading of the stored tables that the corpus operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolake.sources.tables import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
