"""Live workouts end as the batch job has them, whatever the batches, stops and late fixes."""

import os
import random
import tempfile

import pytest

from helpers import make_fixes, ts
from stridekit.plans import tracks
from stridekit.sources import tables
from stridekit.streaming import common, workouts

COLUMNS = ["athlete_id", "session_start", "session_end", "n_points", "runtime_sec", "distance_mi"]


def rows(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


def same(got, want):
    assert len(got) == len(want) > 0
    for a, b in zip(got, want, strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], rel=1e-9, abs=1e-12)


class Stopped(Exception):
    """Stands for a failure in the middle of a batch, made up for the test."""


def test_stops_and_random_batches_change_nothing(spark, sf001, monkeypatch):
    fixes = tables.fixes(spark, sf001)
    root, staged = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="staged-")
    for part in fixes.randomSplit([1.0, 2.0, 1.0], seed=3):  # every file is spread over the batches
        part.coalesce(1).write.mode("append").parquet(staged)
    write, stopped = workouts.write_batch, []

    def failing(df, base, table, batch):
        if (table, batch) == ("workouts", 1) and not stopped:
            stopped.append(True)
            raise Stopped
        write(df, base, table, batch)
    monkeypatch.setattr(workouts, "write_batch", failing)
    with pytest.raises(Exception, match="Stopped"):
        workouts.run_live_workouts(common.fix_stream(spark, staged), root, os.path.join(root, "_ckpt"))
    workouts.run_live_workouts(common.fix_stream(spark, staged), root, os.path.join(root, "_ckpt"))
    same(rows(workouts.read_live_workouts(spark, root, ended=True)), rows(tracks.split_sessions_by_gap(spark, sf001)))


def test_late_fixes_correct_what_was_reported(spark):
    def fixes(*minutes, athlete=1):
        return make_fixes(spark, [{"time": ts(f"2024-03-01T{(600 + m) // 60:02d}:{m % 60:02d}:00Z"), "lat": 45 + m * 1e-4, "lon": 7.0} for m in minutes], athlete)

    root, staged = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="staged-")

    def arrive(batch):
        batch.coalesce(1).write.mode("append").parquet(staged)
        workouts.run_live_workouts(common.fix_stream(spark, staged), root, os.path.join(root, "_ckpt"))
        return [(r.athlete_id, r.session_start.hour * 60 + r.session_start.minute - 600, r.n_points, r.runtime_sec // 60)
                for r in workouts.read_live_workouts(spark, root).orderBy("athlete_id", "session_start").collect()]

    assert arrive(fixes(0, 5, 100, 105)) == [(1, 0, 2, 5)]  # the second may still go on
    assert arrive(fixes(200, athlete=2)) == [(1, 0, 2, 5), (1, 100, 2, 5)]
    assert arrive(fixes(50, 120)) == [(1, 0, 2, 5), (1, 50, 1, 0), (1, 100, 3, 20)]  # one added, one longer
    assert arrive(fixes(25, 75)) == [(1, 0, 8, 120)]  # all joined, exactly 30 minutes never being too much
    assert arrive(fixes(-20)) == [(1, -20, 9, 140)]  # an earlier start replaces the old one


def test_a_batch_rewrites_only_the_workouts_it_touches(spark):
    pick = random.Random(1)
    root, staged = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="staged-")
    for day in range(1, 5):
        make_fixes(spark, [{"time": ts(f"2024-03-{day:02d}T10:{m:02d}:00Z"), "lat": 45 + pick.random() * 1e-3, "lon": 7} for m in range(20)]) \
            .coalesce(1).write.mode("append").parquet(staged)
    workouts.run_live_workouts(common.fix_stream(spark, staged), root, os.path.join(root, "_ckpt"))
    for batch in range(4):
        written = spark.read.parquet(os.path.join(root, "workouts", f"batch_id={batch}"))
        assert [r.session_start.day for r in written.collect()] == [batch + 1]
