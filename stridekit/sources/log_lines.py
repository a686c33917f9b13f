"""Parse uploaded CSV log files from their raw lines into fix rows.

Uploaded files arrive as one row per line (``upload_id``, ``line_no``,
``line``). Only files named ``*.csv`` count, and of several uploads of the same
``(athlete_id, source_file)`` only the latest does (ties: larger upload id).
Line 1 is the header, and data fields are bound to fix columns **by header
name**, so files with reordered, missing or unknown columns line up. Quoting
follows CSV (double quotes, ``""`` inside quotes).

Everything is a Spark expression over lines joined to their upload's header,
so a file's lines are never gathered in one place; the header table has one
row per upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.sources.tables import LOG_COLUMNS

TEXT_COLUMNS = {"provider", "dgpsid", "activity", "annotation"}
NUMERIC_COLUMNS = [c for c in LOG_COLUMNS if c not in TEXT_COLUMNS and c != "time"]
OTHER_NUMERIC = [c for c in NUMERIC_COLUMNS if c not in ("lat", "lon")]

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# One CSV field after its leading comma: a double-quoted field (quotes inside
# doubled) that ends where the field ends, or else everything up to the next
# comma, so a stray quote in free text stays part of it. Possessive quantifiers
# keep matching linear in the line length, however long an annotation is.
FIELD_TOKEN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

# Reasons a data line is rejected, in the order they are checked.
REJECT_REASONS = ["field_count", "bad_time", "bad_position", "bad_number"]

PARSED_COLUMNS = ["upload_id", "line_no", "athlete_id", "source_file", *LOG_COLUMNS, "uploaded_at"]


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one leading byte-order mark from line 1 and one trailing carriage return."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"^\uFEFF", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """CSV fields of a line: every comma outside quotes separates two fields.

    A comma is put in front so that every field, the first included, is
    matched after its comma; quoted fields are then unquoted.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_TOKEN), 1)
    return F.transform(raw, _unquote)


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when((F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
                  F.regexp_replace(inner, '""', '"')).otherwise(f)


def is_decimal(v: Column) -> Column:
    """True for a finite decimal number written out (no NaN, no decimal comma)."""
    number = v.try_cast("double")
    return v.rlike(DECIMAL_PATTERN) & number.isNotNull() & ~F.isnan(number) & \
        (F.abs(number) < F.lit(float("inf")))


def counted_uploads(lines: DataFrame) -> DataFrame:
    """The upload that counts for each ``(athlete_id, source_file)`` of a ``.csv`` name.

    One row per counted upload: upload_id, athlete_id, source_file, uploaded_at.
    The upload table has one row per upload, far fewer than lines.
    """
    uploads = (
        lines.where(F.col("source_file").endswith(".csv"))
        .groupBy("upload_id", "athlete_id", "source_file")
        .agg(F.max("uploaded_at").alias("uploaded_at"))
    )
    w = Window.partitionBy("athlete_id", "source_file").orderBy(
        F.col("uploaded_at").desc(), F.col("upload_id").desc())
    return uploads.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def upload_headers(cleaned: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per counted upload with a non-empty line 1: header width and each log column's position.

    ``_pos_<column>`` is the 1-based position of the column's name in the
    trimmed header (0 when absent). Looked up once per upload, not per line.
    """
    names = F.transform(split_fields(F.col("line")), F.trim)
    return (
        cleaned.where((F.col("line_no") == 1) & (F.length("line") > 0))
        .select("upload_id", names.alias("header"))
        .select("upload_id", F.size("header").alias("n_header"),
                *[F.array_position("header", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in LOG_COLUMNS])
        .join(uploads, "upload_id", "inner")
    )


def bound_lines(lines: DataFrame, uploads: DataFrame | None = None) -> DataFrame:
    """Non-empty data lines of counted uploads, with fields bound to fix columns by name.

    Columns: upload_id, line_no, athlete_id, source_file, uploaded_at, line
    (cleaned), n_fields, n_header, and one string column ``_f_<name>`` per log
    column (NULL where the header lacks it).
    """
    if uploads is None:
        uploads = counted_uploads(lines)
    cleaned = lines.select(
        "upload_id", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("line"))
    headers = upload_headers(cleaned, uploads)
    data = cleaned.where((F.col("line_no") > 1) & (F.length("line") > 0))
    joined = data.join(headers, "upload_id", "inner")
    # The fields come out of a generator, so filters on values derived from
    # them stay above it and each line is tokenized once.
    joined = joined.select(*joined.columns, F.inline(F.array(F.struct(
        split_fields(F.col("line")).alias("_fields"))))).withColumn("n_fields", F.size("_fields"))
    bound = {f"_f_{c}": F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}")))
             for c in LOG_COLUMNS}
    return joined.withColumns(bound).drop("_fields", *[f"_pos_{c}" for c in LOG_COLUMNS])


def reject_reason() -> Column:
    """First failing acceptance check of a bound line, or NULL when it is kept."""
    t = F.col("_f_time")
    bad_time = t.isNull() | ~t.rlike(TIME_PATTERN) | F.try_to_timestamp(t, F.lit(TIME_FORMAT)).isNull()
    bad_pos = F.lit(False)
    for c in ("lat", "lon"):
        v = F.col(f"_f_{c}")
        bad_pos = bad_pos | v.isNull() | ~F.coalesce(is_decimal(v), F.lit(False))
    bad_num = F.lit(False)
    for c in OTHER_NUMERIC:
        v = F.col(f"_f_{c}")
        bad_num = bad_num | ((F.length(v) > 0) & ~F.coalesce(is_decimal(v), F.lit(False)))
    return (
        F.when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_pos, F.lit("bad_position"))
        .when(bad_num, F.lit("bad_number"))
    )


def typed_columns() -> list[Column]:
    """The bound fields of a kept line as columns of the fix table."""
    out = []
    for c in LOG_COLUMNS:
        v = F.col(f"_f_{c}")
        if c == "time":
            out.append(F.try_to_timestamp(v, F.lit(TIME_FORMAT)).alias(c))
        elif c in TEXT_COLUMNS:
            text = F.lower(F.trim(v)) if c == "provider" else v
            out.append(F.when(F.length(text) > 0, text).alias(c))
        else:
            out.append(F.when(F.length(v) > 0, v.try_cast("double")).alias(c))
    return out


def parse_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse raw upload lines.

    Returns ``(parsed, rejected, uploads)``: kept lines as typed fix rows
    (with upload_id and line_no), rejected data lines with the first failing
    ``reason``, and the counted uploads that have a header (one per file,
    header-only ones included).
    """
    judged, with_header = judge_log_lines(lines)
    return split_judged(judged) + (with_header,)


def judge_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bound data lines of counted uploads with ``reason`` (NULL when kept), and the uploads with a header."""
    uploads = counted_uploads(lines)
    cleaned = lines.select("upload_id", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("line"))
    with_header = upload_headers(cleaned, uploads).select("upload_id", "athlete_id", "source_file", "uploaded_at")
    return bound_lines(lines, uploads).withColumn("reason", reject_reason()), with_header


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept lines as typed fix rows and rejected lines with their reason."""
    parsed = judged.where(F.col("reason").isNull()).select(
        "upload_id", "line_no", "athlete_id", "source_file", *typed_columns(), "uploaded_at")
    rejected = judged.where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "athlete_id", "source_file", "reason", "line")
    return parsed, rejected


def ingest_log_files(lines: DataFrame) -> DataFrame:
    """Kept lines of counted CSV uploads as fix rows (see :func:`parse_log_lines`)."""
    return parse_log_lines(lines)[0]


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """Rejected data lines of counted CSV uploads with the first failing reason."""
    return parse_log_lines(lines)[1]
