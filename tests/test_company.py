"""Who ran together, against a comparison of all pairs at all instants."""

import datetime as dt
import itertools

import numpy as np
import pytest

from helpers import ts
from stridekit.functions.geodesy import vincenty_inverse
from stridekit.operators import company

UTC = dt.timezone.utc


def plain(rows, max_m, min_sec):
    by_time = {}
    for athlete, time, lat, lon in rows:
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            by_time.setdefault(athlete, {}).setdefault(round(time.timestamp() * 1000), []).append((lat, lon))
    at = {}
    for athlete, fixes in by_time.items():
        fixes = sorted((t, *np.mean(p, axis=0)) for t, p in fixes.items())
        for (t, lat, lon), following in itertools.zip_longest(fixes, fixes[1:]):
            if t % 15_000 == 0:
                at[athlete, t // 15_000] = lat, lon
            if following and following[0] - t <= 60_000:
                for slot in range(t // 15_000 + 1, -(-following[0] // 15_000)):
                    share = (slot * 15_000 - t) / (following[0] - t)
                    turn = (following[2] - lon + 180) % 360 - 180
                    at[athlete, slot] = lat + share * (following[1] - lat), (lon + share * turn + 180) % 360 - 180
    out = []
    for a, b in itertools.combinations(sorted(by_time), 2):
        shared = sorted(s for x, s in at if x == a and (b, s) in at)
        apart = vincenty_inverse(*np.array([(*at[a, s], *at[b, s]) for s in shared]).reshape(-1, 4).T)
        together = [s for s, d in zip(shared, apart, strict=True) if d <= max_m]
        for _, series in itertools.groupby(enumerate(together), lambda p: p[1] - p[0]):
            slots = [s for _, s in series]
            if (slots[-1] - slots[0]) * 15 >= min_sec:
                out.append((a, b, slots[0] * 15, slots[-1] * 15, (slots[-1] - slots[0]) * 15))
    return sorted(out)


@pytest.mark.parametrize("place", [(45.0, 7.0), (-16.5, 179.9995), (89.99, 0.0)])
def test_equals_all_pairs(spark, place):
    random, rows = np.random.default_rng(5), []
    start = ts("2024-05-01T08:50:00Z")  # the group runs past a full hour
    for athlete in range(1, 7):
        t, offset = float(random.integers(0, 200)), random.uniform(0, 4e-4)
        while t < 2400:
            lat = place[0] + min(t, 1500) * 2e-6 + offset * (1 if t < 1000 + 100 * athlete else 3)
            lon = (place[1] + t * 1e-6 + random.normal() * 2e-5 + 180) % 360 - 180
            rows.append((athlete, start + dt.timedelta(milliseconds=int(t * 1000)), float(lat), float(lon)))
            t += float(random.choice([1, 7.5, 15, 40, 60, 61]))
    rows += rows[::7] + [(1, start, None, 3.0), (2, start, 95.0, 3.0), (2, start, 1.0, -999.0)]
    fixes = spark.createDataFrame(rows, "athlete_id long, time timestamp, lat double, lon double").repartition(3)
    got = sorted((r.athlete_a, r.athlete_b, int(r.start_ts.replace(tzinfo=UTC).timestamp()), int(r.end_ts.replace(tzinfo=UTC).timestamp()), r.together_sec)
                 for r in company.runs_together(fixes, min_sec=120).collect())
    assert got == plain(rows, 30.0, 120) and got
