"""Reports over the upload log: lags, re-uploads and staff activity."""

from __future__ import annotations

import bisect
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from snapgrade.functions.times import hours_between


def upload_lag(times: DataFrame, uploads: DataFrame) -> DataFrame:
    """How long after its snapshot time each progress export was uploaded."""
    per_file = (
        uploads.where(F.col("kind") == "progress")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
    timed = times.where(F.col("snapshot_time").isNotNull()).select("course_code", "file_name", "snapshot_time")
    joined = timed.join(per_file, "file_name")
    return joined.select(
        "course_code",
        "file_name",
        "snapshot_time",
        "uploads",
        "first_uploaded_at",
        "last_uploaded_at",
        hours_between(F.col("first_uploaded_at"), F.col("snapshot_time")).alias("lag_hours"),
    )


OVERTAKEN_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("overtaken", T.LongType())]
)


def _count_overtaken(files: pd.DataFrame) -> pd.DataFrame:
    """For each file, the files with a later snapshot that were uploaded earlier.

    Files are visited from the latest snapshot back; the upload times of the
    strictly later snapshots are kept sorted, so each count is a bisection.
    """
    files = files.sort_values("snapshot_time", ascending=False, kind="mergesort").reset_index(drop=True)
    seen: list = []
    counts = [0] * len(files)
    i = 0
    n = len(files)
    while i < n:
        j = i
        while j < n and files.at[j, "snapshot_time"] == files.at[i, "snapshot_time"]:
            j += 1
        for k in range(i, j):
            counts[k] = bisect.bisect_left(seen, files.at[k, "first_uploaded_at"])
        for k in range(i, j):
            bisect.insort(seen, files.at[k, "first_uploaded_at"])
        i = j
    return pd.DataFrame({"file_name": files["file_name"], "overtaken": pd.Series(counts, dtype="int64")})


def late_uploads(lag: DataFrame, max_lag_hours: float = 48.0) -> DataFrame:
    """Exports uploaded more than two days late, or after newer exports arrived.

    Counting overtaking files compares each export with the other exports of
    its course, so it runs per course on the course's export list (one row
    per file) with a sorted sweep instead of pairing every two files.
    """
    # Ship this module's sweep with the task, so workers need not install the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    slim = lag.select(
        "course_code",
        "file_name",
        F.unix_micros("snapshot_time").alias("snapshot_time"),
        F.unix_micros("first_uploaded_at").alias("first_uploaded_at"),
    )
    counts = slim.groupBy("course_code").applyInPandas(
        lambda pdf: _count_overtaken(pdf[["file_name", "snapshot_time", "first_uploaded_at"]]), OVERTAKEN_SCHEMA
    )
    joined = lag.join(counts, "file_name")
    return joined.where((F.col("lag_hours") > max_lag_hours) | (F.col("overtaken") > 0)).select(
        "course_code", "file_name", "snapshot_time", "first_uploaded_at", "lag_hours", "overtaken"
    )


def reuploaded_files(uploads: DataFrame) -> DataFrame:
    """Files uploaded two or more times, with how often, by whom and over what span."""
    grouped = uploads.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("uploaded_by").alias("uploaders"),
        F.min("course_code").alias("course_code"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )
    return grouped.where(F.col("uploads") >= 2).select(
        "file_name",
        "kind",
        "course_code",
        "uploads",
        "uploaders",
        "first_uploaded_at",
        "last_uploaded_at",
        hours_between(F.col("last_uploaded_at"), F.col("first_uploaded_at")).alias("span_hours"),
    )


def staff_upload_activity(uploads: DataFrame) -> DataFrame:
    """Uploads per staff handle by kind, with files, courses and period."""
    return uploads.groupBy("uploaded_by").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_if(F.col("kind") == "progress").alias("progress_uploads"),
        F.count_if(F.col("kind") == "roster").alias("roster_uploads"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("course_code").alias("courses"),
        F.min("uploaded_at").alias("first_at"),
        F.max("uploaded_at").alias("last_at"),
    )


def first_uploads(uploads: DataFrame) -> DataFrame:
    """First upload time per file name (any kind)."""
    return uploads.groupBy("file_name").agg(F.min("uploaded_at").alias("first_uploaded_at"))


def upload_coverage(uploads: DataFrame, enrolled: DataFrame, base_due: DataFrame) -> DataFrame:
    """Per course and week of the upload log, the progress exports uploaded and the next usual due date.

    Weeks start on Monday, UTC, and are the same for all courses; those without
    uploads are rows too. An empty log has no weeks.
    """
    monday = lambda time: F.date_trunc("week", time).cast("date")
    span = uploads.agg(monday(F.min("uploaded_at")).alias("first"), monday(F.max("uploaded_at")).alias("last"))
    weeks = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    deadlines = enrolled.select("course_code", "roster_file").distinct().join(base_due, "roster_file")
    due = deadlines.groupBy("course_code").agg(F.collect_set("base_due").alias("dues"))
    courses = uploads.select("course_code").distinct().join(due, "course_code", "full")
    found = uploads.where("kind = 'progress'").groupBy("course_code", monday(F.col("uploaded_at")).alias("week_start")).agg(
        F.count_distinct("file_name").alias("exports"))
    rows = courses.join(F.broadcast(weeks)).join(found, ["course_code", "week_start"], "left")
    exports = F.coalesce("exports", F.lit(0))
    coming = F.filter("dues", lambda at: at >= F.col("week_start").cast("timestamp"))
    return rows.select("course_code", "week_start", exports.alias("exports"), (exports > 0).alias("covered"), F.array_min(coming).alias("next_due"))
