"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["gps_fixes", "zone_shapes", "athletes", "activity_labels", "log_lines"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(recs, columns)


def close(a, b, rel=1e-7, abs_tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, con, sql, key, rel=1e-7, abs_tol=1e-7):
    """Assert equal row sets (keys exact, values within tolerance); returns the row count."""
    cols, got = spark_rows(spark_df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    idx = [cols.index(k) for k in key]

    def sort_key(row):
        return tuple((x is None, x if x is not None else 0) for x in (row[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    bad = []
    for g, w in zip(got, want):
        for c, x, y in zip(cols, g, w):
            if not close(x, y, rel, abs_tol):
                bad.append((c, g, w))
                break
        if len(bad) > 5:
            break
    assert not bad, f"mismatches (column, spark row, sql row): {bad[:5]}"
    return len(got)
