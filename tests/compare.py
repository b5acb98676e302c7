"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("motion_samples", "sensor_lines", "sensor_files", "wear_devices", "activity_codes")


def data_root(sf: str) -> str:
    """Folder of one scale factor below the test-data folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


class Result:
    """Column names and rows of a query result."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)


def duckdb_result(root: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def spark_result(df) -> Result:
    return Result(df.columns, df.collect())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, bool):
            out.append((1, str(x)))
        elif isinstance(x, (int, float)):
            out.append((2, round(float(x), 6)))
        else:
            out.append((3, str(x)))
    return tuple(out)


def assert_same(actual: Result, expected: Result, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows; floats compared with a tolerance."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(([_norm(x) for x in r] for r in actual.rows), key=_key)
    e = sorted(([_norm(x) for x in r] for r in expected.rows), key=_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            elif isinstance(y, float) and isinstance(x, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)
