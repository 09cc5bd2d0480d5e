"""Comparison of a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tapledger.model import TABLE_NAMES


def duckdb_result(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal, int)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row: tuple) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) and not math.isnan(v) else v for v in row))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def differences(spark_df, sql: str, sf_dir: str) -> list[str]:
    """Human-readable differences between a Spark result and the DuckDB result of ``sql``."""
    cols, expected = duckdb_result(sql, sf_dir)
    if list(spark_df.columns) != cols:
        return [f"columns differ: spark {spark_df.columns} vs sql {cols}"]
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if same_rows(got, want):
        return []
    only_got = [r for r in got if r not in want][:5]
    only_want = [r for r in want if r not in got][:5]
    return [f"{len(got)} vs {len(want)} rows", f"only in spark: {only_got}", f"only in sql: {only_want}"]
