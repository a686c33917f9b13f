"""Tables that a job keeps between its steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.session import work_path

#: Separates words: the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared working folder and read it back.

    Later steps then start from files that survive any executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_text(column: str) -> Column:
    """An integer id as text, for Python functions: with a null beside it, a number would lose its last digits there."""
    return F.col(column).cast("long").cast("string")


def group_key(column: str) -> Column:
    """A string key that sorts by code point with null last, and joins null to null."""
    value = F.col(column).cast("string")
    return F.when(value.isNull(), F.lit("2")).otherwise(F.concat(F.lit("1"), value))
