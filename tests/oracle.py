"""Compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables (each registered as a view under its table name)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("num", "nan")
        return ("num", float(f"{f:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null", "")
    return ("str", v)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == b[0] == "num" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-9)
    return False


def assert_same(spark_df, con, sql: str, label: str = "") -> None:
    got = normalized(spark_df.collect())
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[0]}"
