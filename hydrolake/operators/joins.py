"""Joins of large fact tables to dimension-sized tables.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the join falls back to a shuffle join, where
adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows a dimension may have and still be shipped to every executor.
#: Dimension rows here are well under 200 bytes, so this caps a broadcast near 200 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most ``limit + 1``)."""
    return df.limit(limit + 1).count() <= limit


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | object,
                   how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when it is proven small."""
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti") \
            and fits_broadcast(dim, limit):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
