"""Grade one roster file with explicit options, like a command-line run.

Options mirror the classic grading command: a penalty per whole day late
(default 20), the percent at which the grade becomes full credit (default
70) or no threshold at all (full credit only at 100).  Giving both a
threshold and "no threshold", or naming a roster file that is bad or
absent, is an error and nothing is written.  The run writes the wide grades
CSV and, when the course has two or more good progress exports, the by-day
summary CSV; it returns the grade rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapgrade.config import new_work_dir
from snapgrade.operators import grading, ledger as ledger_ops
from snapgrade.model import DEFAULT_PENALTY_PCT, DEFAULT_THRESHOLD, GRADES_COLUMNS, NO_THRESHOLD
from snapgrade.plans.gradebook import Gradebook
from snapgrade.plans.publish import publish
from snapgrade.sinks import csv_reports
from snapgrade.sources.tables import Tables, load_tables


class GradeOptionsError(ValueError):
    """Options that cannot be combined, or a roster file that cannot be graded."""


def resolve_threshold(full_grade_at: int | None, no_threshold: bool) -> int:
    if full_grade_at is not None and no_threshold:
        raise GradeOptionsError("give either full_grade_at or no_threshold, not both")
    if no_threshold:
        return NO_THRESHOLD
    return DEFAULT_THRESHOLD if full_grade_at is None else int(full_grade_at)


def course_tables(tables: Tables, roster_file: str) -> tuple[Tables, str]:
    """Tables narrowed to one roster file and its course's progress exports."""
    found = (
        tables.roster_lines.where(F.col("file_name") == roster_file)
        .agg(F.min("course_code").alias("course_code"))
        .first()
    )
    if found is None or found["course_code"] is None:
        raise GradeOptionsError(f"roster file not found: {roster_file}")
    course = found["course_code"]
    narrowed = tables.replace(
        roster_lines=tables.roster_lines.where(F.col("file_name") == roster_file),
        progress_lines=tables.progress_lines.where(F.col("course_code") == course),
    )
    return narrowed, course


def first_good_roster_file(tables: Tables) -> str:
    """The good roster file that sorts first by name."""
    row = Gradebook(tables).good_roster_files.agg(F.min("file_name").alias("f")).first()
    if row is None or row["f"] is None:
        raise GradeOptionsError("no good roster file to grade")
    return row["f"]


def grade_roster_file(
    spark: SparkSession,
    tables: Tables,
    roster_file: str,
    penalty: int = DEFAULT_PENALTY_PCT,
    full_grade_at: int | None = None,
    no_threshold: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Grade ``roster_file`` with the given options and write its CSV reports."""
    threshold = resolve_threshold(full_grade_at, no_threshold)
    narrowed, _ = course_tables(tables, roster_file)
    with Gradebook(narrowed) as gb:
        return _grade_one(gb, spark, roster_file, int(penalty), threshold, output_dir or new_work_dir(spark, "grade-run"))


def _grade_one(gb: Gradebook, spark: SparkSession, roster_file: str, penalty: int, threshold: int, out: str) -> DataFrame:
    """Write the CSV reports of one roster file below ``out`` and return its grades."""
    verdict = gb.roster_verdicts.where(F.col("file_name") == roster_file).select("reason").first()
    if verdict is None or verdict["reason"] is not None:
        reason = None if verdict is None else verdict["reason"]
        raise GradeOptionsError(f"roster file cannot be graded: {roster_file} ({reason or 'absent'})")
    policies = gb.good_roster_files.select(
        F.col("file_name").alias("roster_file"),
        F.lit(penalty).alias("penalty_pct"),
        F.lit(threshold).alias("threshold"),
    )
    cells = ledger_ops.enrolled_activities(gb.enrolled, gb.roster_activities, policies)
    work = ledger_ops.enrolled_work(gb.enrolled, gb.roster_activities, policies)
    credits = ledger_ops.late_credit(ledger_ops.build_ledger(work, gb.learner_histories, gb.large_courses))
    grades = publish(grading.grade(gb.enrolled, credits, gb.possible_points, policies), new_work_dir(spark, "grade-rows"))
    activity_credit = ledger_ops.learner_activity_credit(cells, credits)
    csv_reports.write_lines(
        csv_reports.grade_lines(grades, activity_credit, gb.roster_activities, gb.possible_points),
        f"{out}/grades",
    )
    if gb.good_progress_files.limit(2).count() >= 2:
        files = gb.good_roster_files.select(F.col("file_name").alias("roster_file"))
        csv_reports.write_lines(csv_reports.summary_lines(gb.summary_by_day, files), f"{out}/grades_by_day")
    return grades.select(*GRADES_COLUMNS)


def grade_command_run(
    spark: SparkSession,
    data_dir: str,
    roster_file: str | None = None,
    penalty: int = DEFAULT_PENALTY_PCT,
    full_grade_at: int | None = None,
    no_threshold: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Grade one roster file of the tables in ``data_dir``.

    Without ``roster_file`` the good roster file that sorts first is graded.
    """
    resolve_threshold(full_grade_at, no_threshold)
    tables = load_tables(spark, data_dir)
    name = roster_file or first_good_roster_file(tables)
    return grade_roster_file(spark, tables, name, penalty, full_grade_at, no_threshold, output_dir)
