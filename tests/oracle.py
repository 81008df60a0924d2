"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb

TABLES_CACHE: dict[str, duckdb.DuckDBPyConnection] = {}


def connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    if data_dir not in TABLES_CACHE:
        con = duckdb.connect()
        for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        TABLES_CACHE[data_dir] = con
    return TABLES_CACHE[data_dir]


def _norm(v, digits):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def sql_rows(data_dir: str, sql: str):
    return connection(data_dir).sql(sql).fetchall()


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6):
    """Same columns (by position), same multiset of rows (doubles within a relative 1e-7)."""
    con = connection(data_dir)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns], (rel.columns, df.columns)
    raw_expected = [tuple(_norm(v, 17) for v in r) for r in rel.fetchall()]
    raw_got = [tuple(_norm(v, 17) for v in r) for r in df.collect()]

    def key(r):
        return tuple((x is None, repr(_norm(x, digits))) for x in r)

    expected = sorted(raw_expected, key=key)
    got = sorted(raw_got, key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    if bad:
        raise AssertionError(f"rows differ, first differences: {bad[:5]}")
