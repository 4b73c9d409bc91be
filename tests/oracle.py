"""Compare a Spark result with a DuckDB statement over the same raw tables.

Rows are compared as multisets. Floats are rounded to six decimals; rows
left unmatched after that are paired again with a relative tolerance, so a
value that rounds on either side of a boundary does not count as a
difference. Large results are written to Parquet and compared inside DuckDB.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter
from pathlib import Path

import duckdb

from hydrolake.sources.tables import RAW_TABLES

LARGE_RESULT_ROWS = 200_000


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_up(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    missing, extra = Counter(missing), Counter(extra)
    for row in list(missing.elements()):
        match = next((e for e in extra if extra[e] > 0 and _close(row, e)), None)
        if match is not None:
            missing[row] -= 1
            extra[match] -= 1
    return +missing, +extra


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, base_dir: str, columns: list[str]):
    cols = ", ".join(f'"{c}"' for c in columns)
    return connect(base_dir).execute(f"SELECT {cols} FROM ({sql}) AS q").fetchall()


def _assert_large(df, sql: str, base_dir: str, digits: int) -> None:
    folder = tempfile.mkdtemp(prefix="hydrolake-compare-")
    df.write.mode("overwrite").parquet(f"{folder}/result")
    con = connect(base_dir)
    types = dict(df.dtypes)

    def projection() -> str:
        return ", ".join(f'round("{c}", {digits}) AS "{c}"' if types[c] == "double"
                         else f'"{c}"' for c in df.columns)

    spark_side = f"SELECT {projection()} FROM read_parquet('{folder}/result/*.parquet')"
    oracle_side = f"SELECT {projection()} FROM ({sql}) AS q"
    missing = con.execute(f"SELECT count(*) FROM ({oracle_side} EXCEPT ALL {spark_side})").fetchall()
    extra = con.execute(f"SELECT count(*) FROM ({spark_side} EXCEPT ALL {oracle_side})").fetchall()
    assert missing[0][0] == 0 and extra[0][0] == 0, (
        f"{missing[0][0]} rows missing, {extra[0][0]} extra")


def assert_matches(df, sql: str, base_dir: str, digits: int = 6) -> None:
    """The Spark DataFrame and the statement return the same multiset of rows."""
    if df.count() > LARGE_RESULT_ROWS:
        _assert_large(df, sql, base_dir, digits)
        return
    columns = df.columns
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(duckdb_rows(sql, base_dir, columns), digits)
    missing, extra = _pair_up(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
