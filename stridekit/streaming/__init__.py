"""Structured Streaming versions of the incremental jobs.

Every job reads a streaming DataFrame, keeps its progress in a Spark
checkpoint folder and writes through ``foreachBatch`` into folders keyed by
the micro-batch id, overwriting that batch's own folder. A batch replayed
after a failure therefore rewrites exactly what it wrote before, which makes
the output exactly-once across stops and restarts.
"""
