"""Small builders shared by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from stridekit.sources.tables import FIX_COLUMNS, FIX_SCHEMA, ZONE_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    """Parse an ISO instant ending in Z into an aware datetime."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def make_fixes(spark, rows, athlete_id=1, source_file="1/20240301090000.csv", uploaded_at=None):
    """Fix rows from dicts; absent columns are NULL."""
    uploaded_at = uploaded_at or ts("2024-12-31T00:00:00Z")
    out = []
    for r in rows:
        full = {c: None for c in FIX_COLUMNS}
        full.update({"athlete_id": athlete_id, "source_file": source_file, "uploaded_at": uploaded_at})
        full.update(r)
        if isinstance(full["time"], str):
            full["time"] = ts(full["time"])
        for c in ("lat", "lon", "elevation", "speed", "accuracy", "bearing", "satellites"):
            if full[c] is not None:
                full[c] = float(full[c])
        out.append(tuple(full[c] for c in FIX_COLUMNS))
    return spark.createDataFrame(out, FIX_SCHEMA)


def box_zones(spark, boxes):
    """Zone shapes from (zone_id, tz, min_lat, max_lat, min_lon, max_lon[, ring]) tuples."""
    rows = [tuple(b) + ((None,) if len(b) == 6 else ()) for b in boxes]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def pacific(spark):
    return box_zones(spark, [(1, "America/Los_Angeles", -90.0, 90.0, -180.0, 180.0)])


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def col_values(df, column, order):
    return [r[column] for r in df.orderBy(*order).select(column).collect()]


__all__ = ["F", "ts", "make_fixes", "box_zones", "pacific", "by_key", "approx", "col_values"]
