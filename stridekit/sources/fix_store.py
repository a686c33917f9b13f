"""The fix store: merging parsed uploads into stored fixes, file by file.

A file is the unit of replacement. An upload replaces every stored row of its
``(athlete_id, source_file)`` when the store has no row of that file or when
the upload is newer than the file's latest stored upload; otherwise the
stored rows stay. Re-running the merge with the same uploads changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.sources.tables import FIX_COLUMNS, FIX_SCHEMA

FILE_KEYS = ["athlete_id", "source_file"]


def replaced_files(store: DataFrame, uploads: DataFrame) -> DataFrame:
    """Files whose stored rows an upload replaces: new files and newer uploads.

    ``uploads`` has one row per file (athlete_id, source_file, uploaded_at).
    The per-file aggregate of the store is combined map-side.
    """
    stored = store.groupBy(*FILE_KEYS).agg(F.max("uploaded_at").alias("_stored_at"))
    return (
        uploads.select(*FILE_KEYS, "uploaded_at")
        .join(stored, FILE_KEYS, "left")
        .where(F.col("_stored_at").isNull() | (F.col("uploaded_at") > F.col("_stored_at")))
        .select(*FILE_KEYS)
    )


def upsert_fix_store(store: DataFrame, parsed: DataFrame, uploads: DataFrame, replace: DataFrame | None = None) -> DataFrame:
    """The merged store: untouched files as stored, replaced files as parsed.

    An upload with a header but no kept lines removes a file it supersedes.
    Duplicate rows stay as they are. ``replace`` is what :func:`replaced_files`
    gives, where it is known already.
    """
    replace = replaced_files(store, uploads) if replace is None else replace
    kept = store.select(*FIX_COLUMNS).join(replace, FILE_KEYS, "left_anti")
    incoming = parsed.join(replace, FILE_KEYS, "left_semi").select(*FIX_COLUMNS)
    return kept.unionByName(incoming)


#: Values by which a stored and an uploaded row of a file count as the same fix.
COMPARED_COLUMNS = ["time", "lat", "lon", "elevation", "speed", "provider"]


def preview_upsert(store: DataFrame, parsed: DataFrame, uploads: DataFrame) -> DataFrame:
    """What :func:`upsert_fix_store` would do with each upload, without doing it.

    ``action`` is ``add`` (a new file), ``replace``, ``remove`` (a newer upload
    without kept lines) or ``ignore``. Stored and parsed rows of a file match one to one on
    :data:`COMPARED_COLUMNS`, NULL matching NULL: ``n_kept`` counts matches,
    ``n_removed`` and ``n_added`` the rows left over on either side. An ignored
    upload keeps all stored rows. Rows are counted by value before they meet,
    so repeated rows never form pairs.
    """
    compared = [*COMPARED_COLUMNS[:-1], F.lower(F.trim("provider")).alias("provider")]
    no, yes = F.lit(0), F.lit(1)
    stored = (store.join(uploads.select(*FILE_KEYS), FILE_KEYS, "left_semi")
              .select(*FILE_KEYS, *compared, "uploaded_at", yes.alias("stored"), no.alias("parsed")))
    incoming = parsed.select(*FILE_KEYS, *compared, F.lit(None).cast("timestamp").alias("uploaded_at"),
                             no.alias("stored"), yes.alias("parsed"))
    files = (
        stored.unionByName(incoming)
        .groupBy(*FILE_KEYS, *COMPARED_COLUMNS)
        .agg(F.sum("stored").alias("stored"), F.sum("parsed").alias("parsed"), F.max("uploaded_at").alias("stored_at"))
        .groupBy(*FILE_KEYS)
        .agg(F.sum("stored").alias("stored"), F.sum("parsed").alias("parsed"), F.max("stored_at").alias("stored_at"),
             F.sum(F.least("stored", "parsed")).alias("same"))
    )
    has_lines = F.coalesce("parsed", no) > 0
    newer = F.col("uploaded_at") > F.col("stored_at")
    action = (F.when(F.col("stored_at").isNull() & has_lines, "add").when(newer & has_lines, "replace")
              .when(newer, "remove").otherwise("ignore"))
    ignored = F.col("action") == "ignore"

    def count(value: Column, if_ignored: Column) -> Column:
        return F.coalesce(F.when(ignored, if_ignored).otherwise(value), no).cast("long")

    return uploads.join(files, FILE_KEYS, "left").withColumn("action", action).select(
        "upload_id", *FILE_KEYS, "action",
        count(F.col("same"), F.col("stored")).alias("n_kept"),
        count(F.col("parsed") - F.col("same"), no).alias("n_added"),
        count(F.col("stored") - F.col("same"), no).alias("n_removed"))


#: Parts of a written store; a merge rewrites only parts that hold changed files.
PARTS = 64


def _part() -> Column:
    return F.pmod(F.xxhash64(*FILE_KEYS), F.lit(PARTS)).cast("int")


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [status.getPath().getName() for status in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]


def store_versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Numbers of the complete versions of the store at ``path``, oldest first; if not ``complete``, of all."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/versions")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath() for status in files.listStatus(folder)]
    return sorted(int(name.getName()) for name in names if not complete or files.exists(spark._jvm.org.apache.hadoop.fs.Path(name, "_SUCCESS")))


def new_version(spark: SparkSession, path: str) -> str:
    """Folder of the next version's list; numbers that a failed run has left incomplete are passed over."""
    return f"{path}/versions/{max(store_versions(spark, path, complete=False), default=-1) + 1}"


def _current_parts(spark: SparkSession, path: str) -> dict[int, str]:
    """Where each part of the newest complete version lies; a list of at most :data:`PARTS` rows."""
    versions = store_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete fix store at {path}")
    rows = spark.read.schema("part int, folder string").parquet(f"{path}/versions/{versions[-1]}").collect()
    return {r["part"]: r["folder"] for r in rows}


def _read_parts(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(FIX_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], FIX_SCHEMA)


def read_fix_store(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the fix store at ``path``."""
    return _read_parts(spark, sorted(_current_parts(spark, path).values()))


def _write_version(df: DataFrame, path: str, kept: dict[int, str]) -> None:
    """Write rows as new parts, then a version that lists them beside the ``kept`` ones.

    Readers see the version only when its list is complete, so a failed write
    leaves the store as it was. Older versions stay for readers that began before.
    """
    spark = df.sparkSession
    data = f"{path}/data/{uuid.uuid4().hex}"
    df.select(*FIX_COLUMNS, _part().alias("part")).hint("rebalance", "part").write.partitionBy("part").parquet(data)
    written = [name for name in _names(spark, data) if name.startswith("part=")]
    parts = kept | {int(name.removeprefix("part=")): f"{data}/{name}" for name in written}
    spark.createDataFrame(sorted(parts.items()), "part int, folder string").coalesce(1).write.parquet(new_version(spark, path))


def write_fix_store(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole content of the fix store at ``path``, in place of what it held."""
    _write_version(df, path, {})


def merge_into_fix_store(spark: SparkSession, path: str, parsed: DataFrame, uploads: DataFrame, base: DataFrame | None = None) -> None:
    """Merge uploads into the store at ``path`` (see :func:`upsert_fix_store`), rewriting only touched parts.

    With ``base``, a new store is written instead: those fixes with the uploads merged in.
    """
    parts = {} if base is not None else _current_parts(spark, path)
    # The list of replaced files is kept until the store is written. It is small, and as its size is
    # then known, the stored fixes need no shuffle to be joined to it.
    replace = replaced_files(_read_parts(spark, sorted(parts.values())) if base is None else base, uploads).persist()
    try:
        touched = {r["part"] for r in replace.select(_part().alias("part")).distinct().collect()}
        if base is not None:
            write_fix_store(upsert_fix_store(base, parsed, uploads, replace), path)
        elif touched:
            old = _read_parts(spark, sorted(folder for part, folder in parts.items() if part in touched))
            here = _part().isin(*touched)
            _write_version(upsert_fix_store(old, parsed.where(here), uploads.where(here), replace), path,
                           {part: folder for part, folder in parts.items() if part not in touched})
    finally:
        replace.unpersist()
