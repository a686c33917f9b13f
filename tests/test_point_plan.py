"""The point table shuffles the fixes once: by track, which serves the per-second merge and the track windows."""

import re

from stridekit.operators import points as P
from stridekit.sources import tables


def test_fixes_are_shuffled_once(spark, sf001):
    points = P.build_point_table(tables.fixes(spark, sf001), tables.zones(spark, sf001))
    plan = points._jdf.queryExecution().executedPlan().toString()
    measured = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(athlete_id#\d+L?, (ts|track_date)#", line)]
    assert not [line for line in measured if re.search(r"ts#\d+", line)]
    assert [line for line in measured if "REPARTITION_BY_COL" in line]
