"""Activity labels given to recordings by athletes and coaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_KEYS = ["athlete_id", "source_file"]


def label_preference():
    """Order of label rows within a file: latest first, then coach over self, then smaller activity."""
    return [F.col("labeled_at").desc(), F.when(F.col("labeled_by") == "coach", 0).otherwise(1),
            F.col("activity")]


def current_labels(labels: DataFrame) -> DataFrame:
    """The current label of every labelled file, with the number of label rows.

    The window is per file, bounded by the labels one file receives.
    """
    w = Window.partitionBy(*FILE_KEYS).orderBy(*label_preference())
    return (
        labels.withColumn("_r", F.row_number().over(w))
        .withColumn("n_labels", F.count(F.lit(1)).over(Window.partitionBy(*FILE_KEYS)))
        .where("_r = 1")
        .select(*FILE_KEYS, "activity", "labeled_at", "labeled_by", "n_labels")
    )


def labels_as_of(uploads: DataFrame, labels: DataFrame) -> DataFrame:
    """Every upload with the label of its file that was known when it arrived.

    ``uploads`` has athlete_id, source_file and uploaded_at; activity, labeled_at and
    labeled_by are added, NULL if the file had no label yet. A label given at that very
    instant counts. Labels and uploads are put in order day by day; what was known
    before a day comes from a table of one row per file and day.
    """
    day = F.floor(F.unix_micros("at") / 86_400_000_000)
    label = F.struct("activity", "labeled_at", "labeled_by")
    events = (
        uploads.withColumns({"at": F.col("uploaded_at"), "is_upload": F.lit(True)})
        .unionByName(labels.select(*FILE_KEYS, F.col("labeled_at").alias("at"), label.alias("label"), F.lit(False).alias("is_upload")),
                     allowMissingColumns=True).withColumn("day", day))
    # Of labels given at the same instant, the preferred one comes last, and uploads come after them.
    order = [F.col("at"), F.col("is_upload"), F.col("label.labeled_by") == "coach", F.col("label.activity").desc()]
    today = Window.partitionBy(*FILE_KEYS, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("known", F.last("label", ignorenulls=True).over(today))
    preferred = F.struct((-F.unix_micros("label.labeled_at")).alias("late"), (F.col("label.labeled_by") != "coach").alias("own"), "label.activity", "label")
    before = Window.partitionBy(*FILE_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.groupBy(*FILE_KEYS, "day").agg(F.min(F.when(~F.col("is_upload"), preferred)).alias("best"))
               .select(*FILE_KEYS, "day", F.last("best.label", ignorenulls=True).over(before).alias("earlier")))
    found = events.where("is_upload").join(earlier, [*FILE_KEYS, "day"]).withColumn("known", F.coalesce("known", "earlier"))
    return found.select(*uploads.columns, "known.activity", "known.labeled_at", "known.labeled_by")
