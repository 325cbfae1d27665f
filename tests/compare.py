"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLE_NAMES = ("customers", "homes", "deals", "csat", "solicitor_teams")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return ("nan", 0)
        return ("num", float(value))
    if value is None:
        return ("null", "")
    return ("str", str(value))


def _sort_key(row):
    return tuple((tag, round(v, 6) if tag == "num" else v) for tag, v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """``actual`` and ``expected`` are lists of tuples; compares as multisets."""
    a = [tuple(_norm(v) for v in row) for row in actual]
    e = [tuple(_norm(v) for v in row) for row in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (va, ve) in enumerate(zip(ra, re_)):
            assert _close(va, ve, rel=rel), f"row {i} col {j}: {ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_connection(folder: str):
    """A DuckDB connection with each delivered table as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
