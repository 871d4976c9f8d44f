"""Grades: sum credit per learner, compare with the points available.

``N`` (possible points) is the sum of the maxima of a roster file's
activities.  ``total`` is the credit as a percent of ``N``; ``final`` is 100
at or above the threshold, else ``total``.  Credit stays in exact hundredths
until the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from snapgrade.functions.scoring import credit_hundredths, grade_columns, hundredths_to_points
from snapgrade.functions.times import whole_days_late
from snapgrade.model import DEFAULT_PENALTY_PCT, DEFAULT_THRESHOLD, KEY, NO_THRESHOLD


def possible_points(good_rosters: DataFrame, activities: DataFrame) -> DataFrame:
    """Number of activities and N per good roster file (0 when none)."""
    per_file = activities.groupBy("roster_file").agg(
        F.count(F.lit(1)).alias("activities"), F.sum("max_points").alias("possible_points")
    )
    files = good_rosters.select("course_code", F.col("file_name").alias("roster_file"))
    joined = files.join(per_file, "roster_file", "left")
    return joined.select(
        "course_code",
        "roster_file",
        F.coalesce(F.col("activities"), F.lit(0)).cast("int").alias("activities"),
        F.coalesce(F.col("possible_points"), F.lit(0)).cast("long").alias("possible_points"),
    )


def effective_policies(good_rosters: DataFrame, policies: DataFrame) -> DataFrame:
    """The latest policy per roster file; ties go to the larger policy_id.

    No policy gives penalty 20 and threshold 70; a policy without a
    full-credit percent gives threshold 100.
    """
    latest = policies.groupBy("roster_file").agg(
        F.max(
            F.struct("updated_at", "policy_id", "penalty_pct", "full_grade_at")
        ).alias("p")
    )
    files = good_rosters.select("course_code", F.col("file_name").alias("roster_file"))
    joined = files.join(latest, "roster_file", "left")
    has = F.col("p").isNotNull()
    return joined.select(
        "course_code",
        "roster_file",
        F.col("p.policy_id").alias("policy_id"),
        F.when(has, F.col("p.penalty_pct")).otherwise(F.lit(DEFAULT_PENALTY_PCT)).cast("int").alias("penalty_pct"),
        F.when(has, F.coalesce(F.col("p.full_grade_at"), F.lit(NO_THRESHOLD)))
        .otherwise(F.lit(DEFAULT_THRESHOLD))
        .cast("int")
        .alias("threshold"),
    )


def finish_grades(rows: DataFrame) -> DataFrame:
    """Add total, final and final_pts to rows with credit_h and policy columns.

    The exact credit in hundredths stays on the result as ``credit_h`` for
    exact threshold tests downstream.
    """
    credit_h = F.coalesce(F.col("credit_h"), F.lit(0)).cast("long")
    cols = grade_columns(credit_h, F.col("possible_points"), F.col("threshold"))
    return rows.select(
        "course_code",
        "roster_file",
        *KEY,
        F.col("penalty_pct").cast("int").alias("penalty_pct"),
        F.col("threshold").cast("int").alias("threshold"),
        F.col("possible_points").cast("long").alias("possible_points"),
        hundredths_to_points(credit_h).alias("credit_points"),
        cols["total"].alias("total"),
        cols["final"].alias("final"),
        cols["final_pts"].alias("final_pts"),
        credit_h.alias("credit_h"),
    )


def grade(enrolled: DataFrame, credits: DataFrame, possible: DataFrame, policies: DataFrame) -> DataFrame:
    """Final grades of every enrolled learner; no snapshot means no credit."""
    sums = credits.groupBy("roster_file", *KEY).agg(F.sum("credit_h").alias("credit_h"))
    rows = (
        enrolled.select("course_code", "roster_file", *KEY)
        .join(sums, ["roster_file", *KEY], "left")
        .join(possible.select("roster_file", "possible_points"), "roster_file")
        .join(policies.select("roster_file", "penalty_pct", "threshold"), "roster_file")
    )
    return finish_grades(rows)


def grade_as_written(
    enrolled: DataFrame,
    scores: DataFrame,
    ledger: DataFrame,
    possible: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """Roster scores, all counted as gained at the learner's earliest export.

    This is how the original grading script behaves: its join keeps the
    roster's scores, so only the first export's lateness matters.
    """
    held = scores.groupBy("roster_file", *KEY).agg(F.sum("points").alias("held"))
    first = ledger.groupBy("roster_file", *KEY).agg(F.min("snapshot_time").alias("first"))
    rows = (
        enrolled.select("course_code", "roster_file", *KEY, "due_date")
        .join(held, ["roster_file", *KEY], "left")
        .join(first, ["roster_file", *KEY], "left")
        .join(possible.select("roster_file", "possible_points"), "roster_file")
        .join(policies.select("roster_file", "penalty_pct", "threshold"), "roster_file")
    )
    days = whole_days_late(F.col("first"), F.col("due_date"))
    credit_h = F.when(
        F.col("first").isNotNull(),
        credit_hundredths(F.coalesce(F.col("held"), F.lit(0)), days, F.col("penalty_pct")),
    ).otherwise(F.lit(0))
    return finish_grades(rows.withColumn("credit_h", credit_h))


def grade_without_deadlines(
    good_lines: DataFrame, histories: DataFrame, increments: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Grades from progress exports alone: the last points of every activity.

    Activities are all those in the course's good exports; gains telescope,
    so the credit is the sum of each activity's gains.  No penalty applies.
    """
    learners = good_lines.select("course_code", *KEY).distinct()
    possible = (
        histories.select("course_code", "activity", "max_points")
        .distinct()
        .groupBy("course_code")
        .agg(F.sum("max_points").alias("possible_points"))
    )
    earned = increments.groupBy("course_code", *KEY).agg((F.sum("gain") * 100).alias("credit_h"))
    rows = (
        learners.join(earned, ["course_code", *KEY], "left")
        .join(possible, "course_code", "left")
        .withColumn("possible_points", F.coalesce(F.col("possible_points"), F.lit(0)))
        .withColumn("threshold", F.lit(threshold))
    )
    credit_h = F.coalesce(F.col("credit_h"), F.lit(0)).cast("long")
    cols = grade_columns(credit_h, F.col("possible_points"), F.col("threshold"))
    return rows.select(
        "course_code",
        *KEY,
        F.col("possible_points").cast("long").alias("possible_points"),
        hundredths_to_points(credit_h).alias("credit_points"),
        cols["total"].alias("total"),
        cols["final"].alias("final"),
        cols["final_pts"].alias("final_pts"),
    )
