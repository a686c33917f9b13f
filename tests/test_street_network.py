"""The street network and shared stretches of a small invented town."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from stridekit.operators.path_network import path_network
from stridekit.operators.shared_stretches import shared_stretches
from stridekit.sources.tables import STREET_SCHEMA

BLOCK = 200  # metres between the town's streets
LAT, LON = 45.0, 7.0
M_LAT = 111_132.0
M_LON = 78_847.0
START = dt.datetime(2024, 3, 1, 10)
RING = [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]


def run(athlete, corners, speed=3.0, hours=0, seed=0):
    """Fixes every 3 s along the streets between ``corners`` (in blocks), scattered by a few metres."""
    pick, rows, t, left = random.Random(f"{athlete} {seed}"), [], 0.0, 0.0
    for (x0, y0), (x1, y1) in zip(corners, corners[1:]):
        way = BLOCK * math.hypot(x1 - x0, y1 - y0)
        while left < way:
            x, y = (BLOCK * (a + (b - a) * left / way) + pick.gauss(0, 2) for a, b in ((x0, x1), (y0, y1)))
            rows.append((athlete, START + dt.timedelta(hours=hours, seconds=t), LAT + y / M_LAT, LON + x / M_LON, 5.0))
            t, left = t + 3, left + 3 * speed
        left -= way
    return rows


@pytest.fixture(scope="module")
def town(spark):
    rows = run(1, RING) + run(2, RING, speed=4.0) + run(3, RING[::-1]) + run(4, [(0, 1), (2, 1)]) + run(4, [(1, 2), (1, 0)], hours=3)
    odd = [(1, START + dt.timedelta(seconds=100.5), LAT + 0.01, LON + 0.01, None),  # a stray fix, over a kilometre away
           (2, START + dt.timedelta(seconds=50.5), None, LON, 5.0), (2, START + dt.timedelta(seconds=51.5), 95.0, LON, 5.0)]
    return spark.createDataFrame(rows + odd, STREET_SCHEMA)


def metres(lat, lon):
    return (lon - LON) * M_LON, (lat - LAT) * M_LAT


def off_street(x, y):
    """Distance to the nearest street; all streets of the town are used."""
    def beyond(v):
        return max(0.0, -v, v - 2 * BLOCK)
    return min(min(math.hypot(x - s * BLOCK, beyond(y)), math.hypot(y - s * BLOCK, beyond(x))) for s in range(3))


def test_network_has_each_street_once(spark, town):
    network, routes = path_network(town)
    paths = defaultdict(list)
    for r in network.orderBy("path_id", "vertex").collect():
        assert r.vertex == len(paths[r.path_id])
        paths[r.path_id].append(metres(r.lat, r.lon))
    assert all(len(p) > 1 for p in paths.values())
    assert max(off_street(*v) for p in paths.values() for v in p) < 15
    length = sum(math.dist(a, b) for p in paths.values() for a, b in zip(p, p[1:]))
    assert length == pytest.approx(12 * BLOCK, rel=0.1)
    ways = defaultdict(list)
    for r in routes.orderBy("athlete_id", "run_start", "step").collect():
        ways[r.athlete_id, r.run_start].append(r.path_id)
    assert len(ways) == 5
    for way in ways.values():
        for a, b in zip(way, way[1:]):
            assert {paths[a][0], paths[a][-1]} & {paths[b][0], paths[b][-1]}, "a route goes from path to path"

    again = path_network(town.union(town).repartition(7))[0]

    def rounded(df):
        return sorted((round(r.lat, 9), round(r.lon, 9)) for r in df.collect())
    assert rounded(again) == rounded(network)


def test_stretches_rank_athletes_of_one_direction(town):
    rows = shared_stretches(town).collect()
    stretches = defaultdict(dict)
    for r in rows:
        stretches[r.stretch_id][r.rank] = r
    assert stretches
    for ranked in stretches.values():
        assert [(k, r.athlete_id) for k, r in sorted(ranked.items())] == [(1, 2), (2, 1)]  # 3 ran the other way, 4 elsewhere
        for r, speed in ((ranked[1], 4.0), (ranked[2], 3.0)):
            assert (r.end_ts - r.start_ts).total_seconds() == r.effort_sec
            assert 500 < r.effort_sec * speed < 900


def test_no_fixes_no_network(spark):
    empty = spark.createDataFrame([], STREET_SCHEMA)
    network, routes = path_network(empty)
    assert network.count() == routes.count() == shared_stretches(empty).count() == 0
