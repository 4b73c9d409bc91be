"""Intermediate tables written once and read by several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydrolake.session import scratch_path

#: How stored and staged tables are compressed; a third smaller than Spark's default, and as fast to write.
COMPRESSION = "zstd"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder below the checkpoint folder, and read back.

    The files stay until the checkpoint folder is cleared, because the returned
    DataFrame reads them lazily.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
