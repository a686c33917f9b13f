"""Releases: several tables that readers must always see from the same run.

The tables of a release are written first; a small list that names them makes
the release current once it is complete. A run that fails before that leaves the
previous release as it was. Older releases stay for readers that began before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridekit.sources.fix_store import new_version, store_versions


def publish_release(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> None:
    """Write ``tables`` and make them the current release at ``path``."""
    folder = f"{path}/data/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    rows = [(name, f"{folder}/{name}", table.schema.json()) for name, table in tables.items()]
    spark.createDataFrame(rows, "name string, folder string, columns string").coalesce(1).write.parquet(new_version(spark, path))


def read_release(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the current release at ``path`` by name."""
    versions = store_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete release at {path}")
    rows = spark.read.parquet(f"{path}/versions/{versions[-1]}").collect()
    return {r["name"]: spark.read.schema(StructType.fromJson(json.loads(r["columns"]))).parquet(r["folder"]) for r in rows}
