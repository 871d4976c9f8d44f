"""Each job with a DuckDB statement of its rules returns exactly those rows.

The statements live beside the library (``snapgrade/sql``) and restate the
reading rules independently in SQL; results are compared as multisets,
with the column names and order.
"""

from __future__ import annotations

import pytest

from snapgrade import jobs
from snapgrade.sql import available, reference_sql
from tests.frames import diff, duck_connection, duck_rows, same_rows, spark_rows

CORE = [
    "snapshot_times",
    "ingest_progress_reports",
    "ingest_roster_reports",
    "point_increments",
    "build_ledger",
    "grade_assignments",
    "grade_as_written",
    "learner_activity_credit",
    "duplicate_learner_lines",
    "identity_splits",
    "unenrolled_learners",
]

REPORTS = [
    "activity_completion",
    "completion_pace",
    "course_overview",
    "days_late_distribution",
    "deadline_snapshot_coverage",
    "extensions_report",
    "first_completion_times",
    "grade_over_time",
    "grade_without_deadlines",
    "late_summary_by_day",
    "late_uploads",
    "late_share_by_activity",
    "learner_transcript",
    "missing_activity_columns",
    "on_time_completion_rate",
    "penalty_what_if",
    "progress_at_deadline",
    "progress_curve",
    "quarantine_bad_files",
    "roster_score_reconciliation",
    "score_source_diff",
    "top_penalized_learners",
    "weekly_points",
]


def check(spark, data_dir: str, name: str) -> None:
    con = duck_connection(data_dir)
    df = getattr(jobs, name)(spark, data_dir)
    columns, want = duck_rows(con, reference_sql(name))
    got = spark_rows(df)
    assert df.columns == columns
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", available())
def test_small_tables(spark, small_dir, name):
    check(spark, small_dir, name)
