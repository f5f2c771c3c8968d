"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["feed_historical", "feed_recent", "city_country", "column_notes", "customer_contacts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    def one(v):
        if isinstance(v, float):
            v = round(v, 4)
        return (v is None, str(type(v)), v if v is not None else 0)

    return tuple(one(v) for v in row)


def _decimals(x: float) -> int | None:
    """Number of decimals (at most 4) a rounded value carries, else None."""
    for k in range(5):
        if abs(x - round(x, k)) < 1e-12 * max(1.0, abs(x)):
            return k
    return None


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if abs(a - b) <= tol * max(1.0, abs(a), abs(b)):
            return True
        # Values rounded to k places may differ by one unit in the last place
        # when the unrounded value sits on a rounding boundary. Reports round
        # to two decimals or more, so 0.5 is never taken for 0.6.
        ka, kb = _decimals(a), _decimals(b)
        if ka is not None and kb is not None:
            k = max(ka, kb, 2)
            return abs(a - b) <= 10 ** -k + 1e-9
        return False
    return a == b


def diff_multisets(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> list[str]:
    """Describe differences between two bags of rows; empty when they agree."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    ls = sorted(left, key=_key)
    rs = sorted(right, key=_key)
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 8:
                break
    return problems
