"""Data-quality findings: what grading skips, and why grades may surprise.

These reports help staff fix exports before grades go out: bad files and
lines, learners graded under two identities, activities split by a changed
maximum, exports that repeat or lose columns, and scores that went down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from snapgrade.functions.headers import activity_label
from snapgrade.model import KEY


def quarantine(progress_verdicts: DataFrame, roster_verdicts: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Every bad file (line_no null) and bad roster line, with the reason."""
    bad_progress = progress_verdicts.where(F.col("reason").isNotNull()).select(
        F.lit("progress").alias("kind"), "course_code", "file_name", F.lit(None).cast("int").alias("line_no"), "reason"
    )
    bad_roster = roster_verdicts.where(F.col("reason").isNotNull()).select(
        F.lit("roster").alias("kind"), "course_code", "file_name", F.lit(None).cast("int").alias("line_no"), "reason"
    )
    bad_lines = roster_rows.where(F.col("due_date").isNull()).select(
        F.lit("roster").alias("kind"),
        "course_code",
        F.col("roster_file").alias("file_name"),
        F.col("line_no").cast("int"),
        F.lit("bad_due_date").alias("reason"),
    )
    return bad_progress.unionByName(bad_roster).unionByName(bad_lines)


def duplicate_learner_lines(raw_data: DataFrame) -> DataFrame:
    """Files listing one learner on two or more distinct lines.

    Line numbers are gathered only for learners already known to repeat.
    """
    numbered = raw_data.select("course_code", "file_name", "line_no", *KEY).distinct()
    spans = numbered.groupBy("file_name", *KEY).agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"))
    repeated = spans.where(F.col("lo") < F.col("hi")).select("file_name", *KEY)
    grouped = numbered.join(repeated, ["file_name", *KEY], "left_semi").groupBy("file_name", *KEY).agg(
        F.min("course_code").alias("course_code"),
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_list("line_no")).alias("line_nos"),
    )
    return grouped.where(F.col("lines") > 1).select("course_code", "file_name", *KEY, "line_nos")


def learner_presence(good_lines: DataFrame) -> DataFrame:
    """Per course learner: number of good exports listing them and the latest time."""
    return good_lines.groupBy("course_code", *KEY).agg(
        F.count(F.lit(1)).alias("files"), F.max("snapshot_time").alias("last_snapshot_time")
    )


def unenrolled_learners(good_rosters: DataFrame, presence: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Learners in a course's exports but on no row of a roster file of it."""
    rosters = good_rosters.select("course_code", F.col("file_name").alias("roster_file"))
    pairs = presence.join(rosters, "course_code")
    missing = pairs.join(enrolled.select("roster_file", *KEY), ["roster_file", *KEY], "left_anti")
    return missing.select("roster_file", *KEY, F.col("files").cast("long"), "last_snapshot_time")


def learners_without_snapshots(enrolled: DataFrame, presence: DataFrame) -> DataFrame:
    """Enrolled learners listed in none of their course's good exports."""
    return enrolled.join(presence.select("course_code", *KEY), ["course_code", *KEY], "left_anti").select(
        "roster_file", *KEY, "due_date"
    )


def identity_splits(good_lines: DataFrame) -> DataFrame:
    """Student ids carried by two or more identities within a course."""
    ids = good_lines.where(F.col("student_id") != "").select("course_code", *KEY).distinct()
    grouped = ids.groupBy("course_code", "student_id").agg(
        F.count(F.lit(1)).alias("identities"),
        F.sort_array(F.collect_set("primary_email")).alias("primary_emails"),
    )
    return grouped.where(F.col("identities") >= 2).select(
        "course_code", "student_id", F.col("identities").cast("long"), "primary_emails"
    )


def activity_columns(layouts: DataFrame, good_files: DataFrame) -> DataFrame:
    """Activity columns of good files: kind, course, file, activity, max_points."""
    return layouts.join(good_files.select("file_name"), "file_name").select(
        "kind", "course_code", "file_name", F.inline("activities")
    )


def activity_max_conflicts(columns: DataFrame) -> DataFrame:
    """Labels whose maximum differs between a course's files."""
    labelled = columns.select(
        "course_code", "kind", "file_name", activity_label(F.col("activity")).alias("label"), "max_points"
    )
    grouped = labelled.groupBy("course_code", "label").agg(
        F.sort_array(F.collect_set("max_points")).alias("max_points_seen"),
        F.count_distinct("kind", "file_name").alias("files"),
    )
    return grouped.where(F.size("max_points_seen") >= 2).select(
        "course_code", "label", "max_points_seen", F.col("files").cast("long")
    )


def duplicate_exports(good_files: DataFrame, progress_lines: DataFrame) -> DataFrame:
    """Good exports of one course sharing a snapshot time, and whether equal.

    Content is compared exactly as sets of distinct line cells: the group's
    files hold the same content exactly when every distinct line of the group
    appears in all of its files.
    """
    shared = (
        good_files.groupBy("course_code", "snapshot_time")
        .agg(F.sort_array(F.collect_list("file_name")).alias("files"))
        .where(F.size("files") >= 2)
    )
    members = shared.select("course_code", "snapshot_time", F.explode("files").alias("file_name"), F.size("files").alias("n"))
    lines = progress_lines.select("file_name", "cells").join(members, "file_name")
    per_line = lines.groupBy("course_code", "snapshot_time", "cells").agg(
        F.count_distinct("file_name").alias("holders"), F.first("n").alias("n")
    )
    verdict = per_line.groupBy("course_code", "snapshot_time").agg(
        F.min(F.col("holders") == F.col("n")).alias("same_content")
    )
    return shared.join(verdict, ["course_code", "snapshot_time"], "left").select(
        "course_code", "snapshot_time", "files", F.coalesce(F.col("same_content"), F.lit(True)).alias("same_content")
    )


def missing_activity_columns(good_files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Activities missing from an export but present just before and after it.

    The window runs over one course's export list (one row per file), which
    is small next to the lines.
    """
    acts = layouts.select("file_name", F.transform("activities", lambda x: x["activity"]).alias("acts"))
    files = good_files.join(acts, "file_name")
    w = Window.partitionBy("course_code").orderBy("snapshot_time", "file_name")
    around = files.select(
        "course_code",
        "file_name",
        "snapshot_time",
        "acts",
        F.lag("acts").over(w).alias("before"),
        F.lead("acts").over(w).alias("after"),
    ).where(F.col("before").isNotNull() & F.col("after").isNotNull())
    missing = F.array_except(F.array_intersect("before", "after"), F.col("acts"))
    return around.select("course_code", "file_name", "snapshot_time", F.explode(missing).alias("activity"))


def score_decreases(increments: DataFrame) -> DataFrame:
    """Points that went down between consecutive exports of an activity."""
    return increments.where(F.col("gain") < 0).select(
        "course_code",
        *KEY,
        "activity",
        "file_name",
        "snapshot_time",
        (F.col("points") - F.col("gain")).alias("previous_points"),
        "points",
    )


def harmful_late_gains(credits: DataFrame) -> DataFrame:
    """Late work whose penalty is so large that it lowers the grade."""
    return credits.where((F.col("gain") > 0) & (F.col("credit_h") < 0)).select(
        "roster_file", *KEY, "activity", "file_name", "days_late", "gain", "credit"
    )


def last_before_due(ledger: DataFrame) -> DataFrame:
    """Per roster learner and activity, the points of the last export up to the due date: all gained by then."""
    return (
        ledger.where(F.col("snapshot_time") <= F.col("due_date"))
        .groupBy("roster_file", *KEY, "activity")
        .agg(F.sum("gain").alias("points_at_due"))
    )


def roster_score_reconciliation(scores: DataFrame, at_due: DataFrame) -> DataFrame:
    """Roster-reported points next to the points exported up to the due date."""
    joined = scores.join(at_due, ["roster_file", *KEY, "activity"], "left")
    snap = F.col("points_at_due")
    return joined.select(
        "roster_file",
        *KEY,
        "activity",
        F.col("points").alias("roster_points"),
        snap.alias("snapshot_points"),
        (snap.isNull() | (snap != F.col("points"))).alias("differs"),
    )
