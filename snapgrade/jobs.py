"""Ready-to-run jobs: each takes a SparkSession and the folder of input tables.

Every function reads ``<data_dir>/<table>.parquet`` and returns a DataFrame
with a fixed schema.  Jobs that write (tables, CSV files, streams) take an
optional output folder; without one they use a fresh folder below the
session's shared checkpoint folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapgrade.model import GRADES_COLUMNS, KEY, SNAPSHOT_COLUMNS
from snapgrade.operators import followup, lockstep, names, orders, quality, reports, research, term, uploads
from snapgrade.operators.grading import grade
from snapgrade.operators.ledger import enrolled_activities
from snapgrade.plans import publish
from snapgrade.plans.gradebook import Gradebook
from snapgrade.sources.tables import load_tables

#: Codes learners in research extracts that are given no secret.
PROCESS_SECRET = secrets.token_hex(32)

# Columns of the ledger as jobs return it.
LEDGER_VIEW = ["roster_file", *KEY, "activity", "file_name", "snapshot_time", "due_date", "days_late", "points", "gain"]


def gradebook(spark: SparkSession, data_dir: str) -> Gradebook:
    return Gradebook(load_tables(spark, data_dir))


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Where a writing job puts its tables: the given folder or a fresh shared one."""
    from snapgrade.config import new_work_dir

    return output_dir or new_work_dir(spark, "gradebook")


# ---- ingest -----------------------------------------------------------------
def snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each progress file's UTC export time from its name, or why it has none."""
    return gradebook(spark, data_dir).snapshot_times


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header cell of every uploaded file with the role its name gives it."""
    gb = gradebook(spark, data_dir)
    cols = ["kind", "course_code", "file_name", "position", "header", "normalized", "role", "max_points"]
    return gb.progress_header_cells.select(*cols).unionByName(gb.roster_header_cells.select(*cols))


def ingest_progress_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Long snapshot rows: one per good progress file, learner and activity.

    Writes the snapshot table (by course) and the progress part of the
    quarantine below ``output_dir``, and returns the written snapshot table.
    """
    with gradebook(spark, data_dir) as gb:
        return publish.snapshots(gb, output_folder(spark, output_dir))


def ingest_roster_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Enrolled learners of every good roster file with UTC due dates.

    Writes the roster table and the roster part of the quarantine (bad files
    and lines with bad due dates), and returns the written roster table.
    """
    with gradebook(spark, data_dir) as gb:
        return publish.roster(gb, output_folder(spark, output_dir))


def roster_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded activities of each good roster file with maximum and position."""
    return gradebook(spark, data_dir).roster_activities


def assignment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each enrolled learner holds per activity according to the roster."""
    return gradebook(spark, data_dir).assignment_scores


def possible_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of activities and points available per good roster file."""
    return gradebook(spark, data_dir).possible_points


def effective_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty and threshold in force for each good roster file."""
    return gradebook(spark, data_dir).policies


# ---- ledger -----------------------------------------------------------------
def point_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points gained between consecutive exports per course learner and activity."""
    return gradebook(spark, data_dir).increments


def build_ledger(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Gains per enrolled learner, activity and export, with deadline and days late.

    Writes the ledger table (by course) and returns it.
    """
    with gradebook(spark, data_dir) as gb:
        return publish.ledger(gb, output_folder(spark, output_dir)).select(*LEDGER_VIEW)


def late_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger gain with the roster file's penalty applied."""
    return gradebook(spark, data_dir).credits.select(
        "roster_file", *KEY, "activity", "file_name", "days_late", "gain", "penalty_pct", "credit"
    )


def learner_activity_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain and credit per enrolled learner and roster activity."""
    return gradebook(spark, data_dir).activity_credit.select(
        "roster_file", *KEY, "activity", "position", "gain_points", "credit"
    )


def snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised points each enrolled learner gained at each export."""
    from snapgrade.operators.ledger import snapshot_totals as totals

    return totals(gradebook(spark, data_dir).ledger)


# ---- header cells and activities ---------------------------------------------
def dropped_columns(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Header cells of every file that grading drops for ``role``."""
    return column_roles(spark, data_dir).where(F.col("role") == role)


def subtotal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header cells dropped because their name contains ``total``."""
    return dropped_columns(spark, data_dir, "subtotal")


def precomputed_grade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header cells dropped as grades the export computed itself."""
    return dropped_columns(spark, data_dir, "precomputed")


def activity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity columns of every good file with their maximum points."""
    gb = gradebook(spark, data_dir)
    return quality.activity_columns(gb.progress_layouts, gb.good_progress_files).unionByName(
        quality.activity_columns(gb.roster_layouts, gb.good_roster_files)
    )


# ---- grades -----------------------------------------------------------------
def grade_assignments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Final grades of every enrolled learner of every good roster file.

    Writes the grades table partitioned by course and the quarantine of the
    files and lines grading skipped; a rerun replaces the courses it grades.
    Returns the written grades table.
    """
    with gradebook(spark, data_dir) as gb:
        return publish.grades(gb, output_folder(spark, output_dir))


def grade_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades the way the original script computes them, from roster scores."""
    return gradebook(spark, data_dir).grades_as_written.select(*GRADES_COLUMNS)


def grade_without_deadlines(spark: SparkSession, data_dir: str, threshold: int = 70) -> DataFrame:
    """Grades from progress exports alone: no roster, deadline or penalty."""
    return gradebook(spark, data_dir).grades_without_deadlines(threshold)


def late_summary_by_day(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unpenalised gains by learner and days late, with margins, per roster file.

    Writes the summary table and returns it.
    """
    with gradebook(spark, data_dir) as gb:
        return publish.summary(gb, output_folder(spark, output_dir))


# ---- data quality -----------------------------------------------------------
def quarantine_bad_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every file or line grading must skip, with the reason.

    Writes the quarantine table (by kind) and returns it.
    """
    with gradebook(spark, data_dir) as gb:
        return publish.quarantine(gb, output_folder(spark, output_dir))


def unenrolled_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners in a course's exports who are not on a roster file of it."""
    gb = gradebook(spark, data_dir)
    return quality.unenrolled_learners(gb.good_roster_files, gb.learner_presence, gb.enrolled)


def learners_without_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled learners found in none of their course's good exports."""
    gb = gradebook(spark, data_dir)
    return quality.learners_without_snapshots(gb.enrolled, gb.learner_presence)


def score_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that went down between consecutive exports of an activity."""
    return quality.score_decreases(gradebook(spark, data_dir).increments)


def harmful_late_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late work whose penalty makes it lower the grade."""
    return quality.harmful_late_gains(gradebook(spark, data_dir).credits)


def activity_max_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities whose maximum differs between a course's files."""
    gb = gradebook(spark, data_dir)
    cols = quality.activity_columns(gb.progress_layouts, gb.good_progress_files).unionByName(
        quality.activity_columns(gb.roster_layouts, gb.good_roster_files)
    )
    return quality.activity_max_conflicts(cols)


def identity_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids graded under two or more identities within a course."""
    return quality.identity_splits(gradebook(spark, data_dir).good_progress_lines)


def duplicate_learner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress files listing one learner on more than one line."""
    return quality.duplicate_learner_lines(gradebook(spark, data_dir).progress_data)


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good exports of one course sharing a snapshot time."""
    gb = gradebook(spark, data_dir)
    return quality.duplicate_exports(gb.good_progress_files, gb.progress_lines)


def missing_activity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities missing from an export but present just before and after it."""
    gb = gradebook(spark, data_dir)
    return quality.missing_activity_columns(gb.good_progress_files, gb.progress_layouts)


def roster_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster-reported points against the exports up to the due date."""
    gb = gradebook(spark, data_dir)
    return quality.roster_score_reconciliation(gb.assignment_scores, gb.points_at_due)


# ---- uploads ------------------------------------------------------------------
def upload_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its snapshot time each export was first and last uploaded."""
    gb = gradebook(spark, data_dir)
    return uploads.upload_lag(gb.snapshot_times, gb.tables.uploads)


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports uploaded over two days late or after newer exports arrived."""
    gb = gradebook(spark, data_dir)
    return uploads.late_uploads(uploads.upload_lag(gb.snapshot_times, gb.tables.uploads))


def reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files uploaded more than once."""
    return uploads.reuploaded_files(gradebook(spark, data_dir).tables.uploads)


def staff_upload_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads per staff handle."""
    return uploads.staff_upload_activity(gradebook(spark, data_dir).tables.uploads)


# ---- course and learner reports ---------------------------------------------
def course_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, learners and snapshots per course and how many are usable."""
    gb = gradebook(spark, data_dir)
    return reports.course_overview(
        gb.progress_files, gb.progress_verdicts, gb.roster_files, gb.roster_verdicts, gb.good_progress_lines, gb.enrolled
    )


def cross_course_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids found in the exports of several courses."""
    return reports.cross_course_learners(gradebook(spark, data_dir).good_progress_lines)


def daily_active_learners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports and approximate distinct learners per course and UTC day."""
    gb = gradebook(spark, data_dir)
    return reports.daily_active_learners(gb.good_progress_files, gb.good_progress_lines)


def distinct_learners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports and approximate distinct learner identities per course."""
    gb = gradebook(spark, data_dir)
    return reports.distinct_learners(gb.good_progress_files, gb.good_progress_lines)


def progress_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course-wide mean percent at each export."""
    gb = gradebook(spark, data_dir)
    return reports.progress_curve(gb.good_progress_files, gb.good_progress_lines, gb.snapshots)


def weekly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points gained per course and week."""
    return reports.weekly_points(gradebook(spark, data_dir).increments_in_place)


def activity_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of learners who completed each activity, as of their latest export."""
    return reports.activity_completion(gradebook(spark, data_dir).latest_activity_rows)


def activity_pct_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of latest percents per activity."""
    return reports.activity_pct_quantiles(gradebook(spark, data_dir).latest_activity_rows)


def first_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each activity was first seen and first complete per learner."""
    return reports.first_completion_times(gradebook(spark, data_dir).activity_histories)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course learner's exports numbered in time order."""
    return reports.order_history(gradebook(spark, data_dir).good_progress_lines)


def extensions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners whose due date differs from the roster file's usual one."""
    gb = gradebook(spark, data_dir)
    return reports.extensions_report(gb.enrolled, gb.base_due)


def deadline_snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether exports bracket each roster file's usual due date."""
    gb = gradebook(spark, data_dir)
    return reports.deadline_snapshot_coverage(gb.enrolled, gb.base_due, gb.good_progress_files)


def days_late_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work per course and day relative to the deadline."""
    return reports.days_late_distribution(gradebook(spark, data_dir).ledger)


def late_share_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each roster activity's gains made after the due date."""
    return reports.late_share_by_activity(gradebook(spark, data_dir).ledger)


def progress_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each learner had at their own due date."""
    gb = gradebook(spark, data_dir)
    return reports.progress_at_deadline(gb.enrolled, gb.points_at_due, gb.ledger, gb.possible_points)


def on_time_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster activity, learners complete by their due date and ever."""
    gb = gradebook(spark, data_dir)
    return reports.on_time_completion_rate(gb.enrolled, gb.roster_activities, gb.points_at_due, gb.ledger)


def completion_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each learner started and finished the assigned work."""
    gb = gradebook(spark, data_dir)
    return reports.completion_pace(gb.enrolled, gb.ledger_in_place, gb.roster_activities)


def course_grade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment, mean total and full-credit counts per roster file."""
    gb = gradebook(spark, data_dir)
    return reports.course_grade_stats(gb.grades, gb.ledger)


def grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final grades per roster file in ten-point bins."""
    return reports.grade_histogram(gradebook(spark, data_dir).grades)


def full_credit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners at full credit per roster file for thresholds 50 to 100."""
    return reports.full_credit_sweep(gradebook(spark, data_dir).grades)


def grade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each learner's total within the roster file."""
    return reports.grade_rank(gradebook(spark, data_dir).grades)


def grade_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of totals per course."""
    return reports.grade_quantiles(gradebook(spark, data_dir).grades)


def learner_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades per student id over all roster files."""
    return reports.learner_transcript(gradebook(spark, data_dir).grades)


def penalty_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's final under penalty rates 0, 10, 20, 30 and 50."""
    gb = gradebook(spark, data_dir)
    return reports.penalty_what_if(gb.grades, gb.ledger)


def top_penalized_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, the ten learners who lost most to late penalties."""
    return reports.top_penalized_learners(gradebook(spark, data_dir).credits)


def grade_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's running grade after every export."""
    gb = gradebook(spark, data_dir)
    return reports.grade_over_time(gb.credits, gb.possible_points)


def score_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades from exports against the grades from roster scores."""
    gb = gradebook(spark, data_dir)
    return reports.score_source_diff(gb.grades, gb.grades_as_written)


def learner_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities linked by a shared student id or email, grouped transitively."""
    from snapgrade.operators.identity import identity_clusters

    return identity_clusters(gradebook(spark, data_dir).identities)


# ---- follow-up ---------------------------------------------------------------
def at_risk_learners(spark: SparkSession, data_dir: str, days_before: int = 2, min_pct: int = 35) -> DataFrame:
    """Enrolled learners with few points shortly before their due date."""
    gb = gradebook(spark, data_dir)
    return followup.at_risk_learners(gb.enrolled, gb.ledger, gb.good_progress_lines, gb.possible_points, days_before, min_pct)


def activity_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long learners take to complete each activity."""
    return followup.activity_difficulty(gradebook(spark, data_dir).activity_histories)


def snapshot_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's longest stretch without an export and the gains that fall in it."""
    gb = gradebook(spark, data_dir)
    return followup.snapshot_gap_report(gb.good_progress_files, gb.increments_in_place)


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many grades each policy update raised and lowered."""
    gb = gradebook(spark, data_dir)
    return followup.policy_change_impact(gb.enrolled, gb.ledger, gb.possible_points, gb.tables.grading_policies)


def grade_changes_since_posting(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Learners whose grade is new or changed since grades were posted, with the cause."""
    from snapgrade.plans import incremental

    cutoff = cutoff or incremental.DEFAULT_CUTOFF
    gb = gradebook(spark, data_dir)
    posted = Gradebook(incremental.tables_known_at(gb.tables, cutoff)).grades
    return followup.grade_changes(posted, gb.grades, incremental.files_new_since(gb.tables, gb.good_progress_files, cutoff))


def grade_by_student_id(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Grades with progress matched by student id, beside those by exact identity; writes the table and returns it."""
    with gradebook(spark, data_dir) as gb:
        cells = enrolled_activities(gb.enrolled, gb.roster_activities, gb.policies)
        credits = followup.credit_by_student_id(gb.enrolled, cells, gb.snapshots)
        regraded = grade(gb.enrolled, credits, gb.possible_points, gb.policies)
        found = followup.identities_by_student_id(gb.enrolled, gb.good_progress_lines)
        exact = gb.grades.select("roster_file", *KEY, F.col("final").alias("final_exact"))
        rows = regraded.join(exact, ["roster_file", *KEY]).join(found, ["roster_file", *KEY], "left").select(
            "course_code", "roster_file", *KEY, F.coalesce("identities", F.lit(0)).alias("identities"), "credit_points", "final", "final_exact")
        return publish.publish(rows, f"{output_folder(spark, output_dir)}/by_student_id")


def progress_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Periods of unchanged progress per learner and activity; writes the table and returns it."""
    history = followup.progress_history(gradebook(spark, data_dir).activity_histories)
    return publish.publish(history, f"{output_folder(spark, output_dir)}/history", "course_code")


def course_final_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's overall mark per course."""
    return followup.course_final_grades(gradebook(spark, data_dir).grades)


def term_gradebook_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all tables of a term in one run, and account for every delivered line."""
    out = output_folder(spark, output_dir)
    with gradebook(spark, data_dir) as gb:
        publish.snapshots(gb, out)
        publish.roster(gb, out)
        publish.grades(gb, out)
        set_aside = gb.roster_rows.where("due_date IS NULL").select(F.col("roster_file").alias("file_name"), "line_no")
        account = followup.line_account("progress", gb.tables.progress_lines, gb.progress_verdicts, set_aside.limit(0)).unionByName(
            followup.line_account("roster", gb.tables.roster_lines, gb.roster_verdicts, set_aside))
        return publish.publish(account, f"{out}/account")


def grade_by_policy_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades with the late penalty that was in force when the work was done, beside today's."""
    gb = gradebook(spark, data_dir)
    return term.grade_by_policy_in_force(gb.enrolled, gb.ledger, gb.tables.grading_policies, gb.possible_points, gb.policies)


def standings_over_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's standing at every deadline of the course."""
    gb = gradebook(spark, data_dir)
    return term.standings_over_term(gb.enrolled, gb.base_due, gb.roster_activities, gb.learner_histories, gb.large_courses)


def work_sessions(spark: SparkSession, data_dir: str, gap_days: int = 14) -> DataFrame:
    """Each learner's stretches of steady work and the break after each."""
    gb = gradebook(spark, data_dir)
    return term.work_sessions(gb.increments_in_place, gb.good_progress_files, gap_days)


def points_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points gained and learners active by course, roster file, activity and week, with every subtotal."""
    return term.points_subtotals(gradebook(spark, data_dir).ledger)


def learners_by_period_approx(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a sketch of the active learners per course and day; return the counts of weeks and the term from them."""
    sketches = term.learner_sketches(gradebook(spark, data_dir).increments)
    return term.learners_by_period(publish.publish(sketches, f"{output_folder(spark, output_dir)}/learner_sketches"))


def extension_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners whose extension raised their grade, and by how much."""
    gb = gradebook(spark, data_dir)
    extensions = reports.extensions_report(gb.enrolled, gb.base_due)
    extended = gb.enrolled.join(extensions.where("due_date > base_due"), ["roster_file", *KEY], "left_semi")
    return followup.extension_effect(extensions, gb.ledger_of(extended), gb.possible_points, gb.policies)


def upload_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and week, whether a progress export was uploaded, with the next deadline."""
    gb = gradebook(spark, data_dir)
    return uploads.upload_coverage(gb.tables.uploads, gb.enrolled, gb.base_due)


def lost_progress_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled learners without progress beside unenrolled ones with nearly the same name."""
    return names.lost_progress_suggestions(
        learners_without_snapshots(spark, data_dir), unenrolled_learners(spark, data_dir), gradebook(spark, data_dir).good_roster_files)


def lockstep_learners(spark: SparkSession, data_dir: str, min_similarity: float = 0.7, min_gains: int = 10) -> DataFrame:
    """Pairs of learners of a course who gained the same points in the same activities at the same times."""
    with gradebook(spark, data_dir) as gb:
        return lockstep.lockstep_learners(gb.increments, min_similarity, min_gains)


def usual_activity_orders(spark: SparkSession, data_dir: str, min_share: float = 0.2, max_length: int = 4) -> DataFrame:
    """Orders in which many learners of a course complete its activities, with how many do."""
    done = reports.first_completion_times(gradebook(spark, data_dir).activity_histories).where("completed_at IS NOT NULL")
    complete = done.select("course_code", *KEY, "activity", F.col("completed_at").alias("snapshot_time"), F.lit(100.0).alias("pct"))
    return orders.usual_orders(complete, min_share, max_length)


def research_extract(spark: SparkSession, data_dir: str, secret: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Progress histories with codes in place of identities; writes the table and returns it.

    Keep ``secret`` to give later extracts the same codes. Without one, a random
    secret is used that lasts as long as this process.
    """
    gb = gradebook(spark, data_dir)
    history = followup.progress_history(gb.activity_histories)
    extract = research.research_extract(history, gb.identities, PROCESS_SECRET if secret is None else secret)
    return publish.publish(extract, f"{output_folder(spark, output_dir)}/research")


# ---- runs and written reports -------------------------------------------------
def grade_command_run(spark: SparkSession, data_dir: str, roster_file: str | None = None, **options) -> DataFrame:
    """Grade one roster file with command-style options and write its CSVs."""
    from snapgrade.plans.command import grade_command_run as run

    return run(spark, data_dir, roster_file, **options)


def write_grade_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one wide grades CSV per roster file."""
    from snapgrade.plans import reports as plan

    with gradebook(spark, data_dir) as gb:
        written = plan.write_grade_files(gb, plan.default_output(spark, "grade-files", output_dir))
        return publish.publish(written, output_folder(spark, None))


def write_summary_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one by-day summary CSV per roster file of a course with two or more exports."""
    from snapgrade.plans import reports as plan

    with gradebook(spark, data_dir) as gb:
        written = plan.write_summary_files(gb, plan.default_output(spark, "summary-files", output_dir))
        return publish.publish(written, output_folder(spark, None))


def course_grade_files(spark: SparkSession, data_dir: str, threshold: int = 70, output_dir: str | None = None) -> DataFrame:
    """Write one grades CSV per course from exports alone; return the points in its activity columns."""
    from snapgrade.plans import reports as plan

    with gradebook(spark, data_dir) as gb:
        return plan.write_course_grade_files(gb, plan.default_output(spark, "course-grade-files", output_dir), threshold)


def grades_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """All roster files' grades with one credit column per roster activity."""
    from snapgrade.plans.reports import grades_wide as wide

    return wide(gradebook(spark, data_dir))


# ---- incremental tables --------------------------------------------------------
def upsert_snapshots(spark: SparkSession, data_dir: str, cutoff=None, table_dir: str | None = None) -> DataFrame:
    """Merge files uploaded after a cutoff into the snapshot table, which is built first if there is none."""
    from snapgrade.plans import incremental

    return incremental.upsert_snapshots(spark, data_dir, cutoff or incremental.DEFAULT_CUTOFF, table_dir)


def regrade_after_uploads(spark: SparkSession, data_dir: str, cutoff=None, table_dir: str | None = None) -> DataFrame:
    """Regrade roster files touched after a cutoff and merge them into the grades table, which is built first if there is none."""
    from snapgrade.plans import incremental

    return incremental.regrade_after_uploads(spark, data_dir, cutoff or incremental.DEFAULT_CUTOFF, table_dir)


# ---- streaming -------------------------------------------------------------------
def stream_ingest_progress(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Snapshot table kept current from streamed progress lines."""
    from snapgrade.streaming import jobs as streams

    return streams.stream_ingest_progress(spark, data_dir, **options)


def stream_grades(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Grades kept current from streamed progress and roster lines."""
    from snapgrade.streaming import jobs as streams

    return streams.stream_grades(spark, data_dir, **options)


def stream_quarantine(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine kept current from streamed lines."""
    from snapgrade.streaming import jobs as streams

    return streams.stream_quarantine(spark, data_dir, **options)


def stream_late_gains(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Late gains with penalised credit kept current from streamed lines."""
    from snapgrade.streaming import jobs as streams

    return streams.stream_late_gains(spark, data_dir, **options)


def stream_gain_corrections(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Gains corrected by exports that were uploaded late, kept current from streamed lines."""
    from snapgrade.streaming import jobs as streams

    return streams.stream_gain_corrections(spark, data_dir, **options)


def stream_upload_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Daily upload counts kept current from the streamed upload log."""
    from snapgrade.streaming import jobs as streams

    return streams.stream_upload_counts(spark, data_dir, **options)
