"""Compare a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "play_listings",
    "appstore_fetches",
    "workbook_sheets",
    "sheet_rows",
    "completions",
    "creative_drafts",
    "insight_docs",
)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _plain(v):
    if isinstance(v, Row):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row) -> tuple:
    def k(v):
        if isinstance(v, float):
            return (v is None, f"{v:.6g}")
        if isinstance(v, tuple):
            return (False, str(tuple(k(x) for x in v)))
        return (v is None, str(v))

    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches(df: DataFrame, data_dir: str, sql: str) -> None:
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = sorted((_plain(tuple(r)) for r in df.collect()), key=_key)
    want = sorted((_plain(r) for r in expected), key=_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
