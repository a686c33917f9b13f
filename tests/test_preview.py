"""The preview of an upload merge says what the merge then does."""

from pyspark.sql import functions as F

from helpers import make_fixes, ts
from stridekit.plans import ingest
from stridekit.sources import fix_store, log_lines, tables


def test_actions_and_counts(spark):
    t = [f"2024-03-01T10:00:0{i}Z" for i in range(5)]
    old, new = ts("2024-03-02T00:00:00Z"), ts("2024-03-03T00:00:00Z")

    def fixes(name, seconds, when, **more):
        return make_fixes(spark, [{"time": t[i], "lat": 1, "lon": None, **more} for i in seconds], source_file=name, uploaded_at=when)

    store = fixes("replaced", [0, 0, 1, 2], old, provider=" GPS").unionByName(fixes("removed", [0, 1], old)).unionByName(fixes("stale", [0, 1, 2], new))
    parsed = fixes("replaced", [0, 1, 1, 3], new, provider="gps").unionByName(fixes("stale", [0], old)).unionByName(fixes("added", [0, 0], old))
    names = {"replaced": new, "removed": new, "stale": old, "added": old, "unknown": old}
    uploads = spark.createDataFrame([(i, 1, n, w) for i, (n, w) in enumerate(names.items())],
                                    "upload_id long, athlete_id long, source_file string, uploaded_at timestamp")
    got = {r.source_file: (r.action, r.n_kept, r.n_added, r.n_removed) for r in fix_store.preview_upsert(store, parsed, uploads).collect()}
    assert got == {"replaced": ("replace", 2, 2, 2), "removed": ("remove", 0, 0, 2), "stale": ("ignore", 3, 0, 0),
                   "added": ("add", 0, 2, 0), "unknown": ("ignore", 0, 0, 0)}


def test_counts_add_up_to_the_merged_store(spark, sf001):
    seen = ingest.preview_upsert(spark, sf001).withColumns(
        {"before": F.col("n_kept") + F.col("n_removed"), "after": F.col("n_kept") + F.col("n_added")})
    uploads = log_lines.parse_log_lines(tables.log_lines(spark, sf001))[2]
    assert seen.count() == uploads.count() > 0
    for column, store in (("before", tables.fixes(spark, sf001)), ("after", ingest.merged_fix_store(spark, sf001))):
        rows = store.groupBy(*fix_store.FILE_KEYS).agg(F.count("*").alias("rows"))
        off = seen.join(rows, fix_store.FILE_KEYS, "left").where(F.col(column) != F.coalesce("rows", F.lit(0)))
        assert off.count() == 0
