"""The step-by-step segment operators agree with the fused point table; options behave as documented."""

from helpers import approx, make_fixes, pacific
from stridekit.operators import points as P
from stridekit.operators import segments as G


def _points(spark):
    rows = [dict(time=f"2024-03-01T17:00:{s:02d}.000Z", lat=45.0 + s * 1e-4, lon=-122.0, elevation=100 + s)
            for s in (0, 10, 20, 45)]
    return make_fixes(spark, rows)


def test_step_operators_match_fused_table(spark):
    fixes, zones = _points(spark), pacific(spark)
    fused = {r.ts: r for r in P.build_point_table(fixes, zones).collect()}
    pts = P.merged_points(fixes, zones)
    steps = pts.transform(G.adjacent_position).transform(G.segment_distance) \
        .transform(G.segment_duration).transform(G.segment_speed).transform(G.track_clock)
    for r in steps.collect():
        f = fused[r.ts]
        assert approx(r.distance_mi, f.distance_mi) and approx(r.calc_speed_mph, f.calc_speed_mph)
        assert r.runtime_sec == f.runtime_sec


def test_clock_from_start_and_segments_at_end(spark):
    pts = P.merged_points(_points(spark), pacific(spark))
    clock = {r.ts.second + 60 * r.ts.minute: r.runtime_sec for r in G.track_clock(pts, origin="start").collect()}
    assert clock == {0: 0, 10: 10, 20: 20, 45: 45}
    at_end = {r.ts.second: r.distance_mi for r in G.segment_distance(pts, attach="end").collect()}
    assert at_end[0] is None and at_end[10] is not None
