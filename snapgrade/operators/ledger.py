"""From cumulative snapshots to gains, deadlines and late credit.

Exports hold cumulative percents, so the work a learner did between two
exports is the difference of their points, taken within the learner's history
of each activity (see ``snapgrade.operators.histories``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from snapgrade.functions.scoring import credit_hundredths, hundredths_to_points
from snapgrade.functions.times import whole_days_late
from snapgrade.model import KEY
from snapgrade.operators.histories import assigned_histories, gains
from snapgrade.operators.ingest import PART

def point_increments(histories: DataFrame) -> DataFrame:
    """Points gained since the learner's previous export listing the activity.

    The first export keeps its points and decreases stay negative.  An export
    that lacks the activity is skipped, so 5, absent, 7 gives 5 then 2.  Rows keep
    their learner's ``part``: grouped by it too, they are summed up where they lie.
    """
    return gains(histories).select(*PART, *KEY, "activity", "file_name", "snapshot_time", "points", "gain")


def enrolled_activities(enrolled: DataFrame, activities: DataFrame, policies: DataFrame) -> DataFrame:
    """Every enrolled learner of a roster file paired with its activities.

    Each pair has the activity's maximum and the file's penalty.
    """
    penalties = policies.select("roster_file", "penalty_pct")
    acts = activities.select("roster_file", "activity", "max_points", "position").join(penalties, "roster_file")
    return enrolled.select("course_code", "roster_file", *KEY, "due_date").join(acts, "roster_file")


def enrolled_work(enrolled: DataFrame, activities: DataFrame, policies: DataFrame) -> DataFrame:
    """Every enrolled learner of a roster file with the file's penalty and ``assigned`` activities."""
    assigned = activities.groupBy("roster_file").agg(F.collect_list(F.struct("activity", "max_points")).alias("assigned"))
    files = assigned.join(policies.select("roster_file", "penalty_pct"), "roster_file")
    return enrolled.select("course_code", "roster_file", *KEY, "due_date").join(files, "roster_file")


def build_ledger(work: DataFrame, learners: DataFrame, large: DataFrame) -> DataFrame:
    """Gains of enrolled learners on their roster's activities, with lateness.

    One row per roster row, roster activity and good progress file of the
    course whose line for the learner has that activity; ``first`` marks the
    earliest of them.  All rows of a learner lie in one ``part`` of the course.
    """
    histories = assigned_histories(work, learners, large).withColumn("max_points", F.col("terms.max_points"))
    return gains(histories).select(
        *PART,
        "roster_file",
        *KEY,
        "activity",
        "file_name",
        "snapshot_time",
        "due_date",
        whole_days_late(F.col("snapshot_time"), F.col("due_date")).alias("days_late"),
        "points",
        "gain",
        "first",
        "max_points",
        "penalty_pct",
    )


def late_credit(ledger: DataFrame) -> DataFrame:
    """Each gain discounted by the roster file's penalty per whole day late.

    ``credit_h`` is the exact credit in hundredths of a point.
    """
    credit_h = credit_hundredths(F.col("gain"), F.col("days_late"), F.col("penalty_pct"))
    return ledger.select(
        *ledger.columns,
        credit_h.alias("credit_h"),
        hundredths_to_points(credit_h).alias("credit"),
    )


def learner_activity_credit(cells: DataFrame, credits: DataFrame) -> DataFrame:
    """Gain and credit per enrolled learner and roster activity, 0 when none."""
    sums = credits.groupBy("roster_file", *KEY, "activity").agg(
        F.sum("gain").alias("gain_points"), F.sum("credit_h").alias("credit_h")
    )
    joined = cells.join(sums, ["roster_file", *KEY, "activity"], "left")
    credit_h = F.coalesce(F.col("credit_h"), F.lit(0))
    return joined.select(
        "course_code",
        "roster_file",
        *KEY,
        "activity",
        "position",
        F.coalesce(F.col("gain_points"), F.lit(0)).cast("long").alias("gain_points"),
        credit_h.cast("long").alias("credit_h"),
        hundredths_to_points(credit_h).alias("credit"),
    )


def snapshot_totals(ledger: DataFrame) -> DataFrame:
    """Unpenalised points each enrolled learner gained at each export."""
    return ledger.groupBy("roster_file", *KEY, "file_name").agg(
        F.first("snapshot_time").alias("snapshot_time"),
        F.first("days_late").alias("days_late"),
        F.sum("gain").cast("long").alias("gain_points"),
    )
