"""Compare a Spark result with a DuckDB result (or with expected rows)."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

WEATHER_TABLES = [
    "poll_sites",
    "payloads",
    "locations",
    "weather_readings",
    "legacy_readings",
    "reading_vectors",
]


def duckdb_over_folder(folder: str):
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in WEATHER_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise_rows(rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in rows]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def assert_same_rows(actual, expected, columns, rel: float = 1e-9, ordered: bool = False):
    """Rows of ``actual`` and ``expected`` (lists of dicts) agree on ``columns``."""
    a = normalise_rows(actual, columns)
    e = normalise_rows(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9, ordered: bool = False):
    """A Spark DataFrame equals a DuckDB query, column by column, in any row order."""
    columns = df.columns
    assert_same_rows(spark_rows(df), duck_rows(con, sql), columns, rel=rel, ordered=ordered)
