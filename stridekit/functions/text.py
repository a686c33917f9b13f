"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _handle_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or v is pd.NA
                      else unicodedata.normalize("NFC", v).strip().lower())


def handle_key(handle: Column) -> Column:
    """Login name in Unicode NFC, trimmed of white space and lower-cased.

    Case, surrounding spaces and composed versus decomposed accents then no
    longer tell two spellings apart.
    """
    return _handle_key(handle)
