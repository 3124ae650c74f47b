"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "store_item_sales",
    "sells",
    "products",
    "stores",
    "store_transactions",
    "oil_prices",
    "holidays_events",
    "forecast_log",
]


class Result:
    """Rows and column names of a DuckDB query."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_result(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows, positions: list[int]) -> list[tuple]:
    return [tuple(_norm(r[i]) for i in positions) for r in rows]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(f"{float(v):.6g}") if math.isfinite(v) else float(v), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def assert_same_rows(spark_df, expected: Result) -> None:
    """Spark DataFrame ``spark_df`` holds the same multiset of rows as ``expected``."""
    cols = [c.lower() for c in spark_df.columns]
    exp_cols = [c.lower() for c in expected.columns]
    assert sorted(cols) == sorted(exp_cols), (cols, exp_cols)
    left = sorted(_rows(spark_df.collect(), list(range(len(cols)))), key=_key)
    right = sorted(_rows(expected.rows, [exp_cols.index(c) for c in cols]), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
