"""The gradebook: every derived table, built lazily from the input tables.

``Gradebook`` wires the operators together once, so that queries share the
same plans (Spark reuses identical exchanges within one query).  Nothing is
computed or kept until an action runs, so each query sees the files that are
there at that time.  A job that writes several results uses the gradebook as a
context manager; the tables they share are then kept until it ends.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from snapgrade.config import keep_lines_in_place
from snapgrade.model import KEY
from snapgrade.operators import grading, histories, ingest, ledger, summary
from snapgrade.sources.tables import Tables

#: What progress lines, and what is known of their files, are joined on.
FILE_PART = [*ingest.PART, "file_name"]


class Gradebook:
    """Derived tables of one set of input tables."""

    def __init__(self, tables: Tables):
        keep_lines_in_place(tables.progress_lines.sparkSession)
        self.tables = tables
        self._keeps = False
        self._kept: list[DataFrame] = []

    def __enter__(self) -> "Gradebook":
        self._keeps = True
        return self

    def __exit__(self, *_) -> None:
        """Drop what was kept; results must have been written by now."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()
        self._keeps = False

    # ---- lines and headers -------------------------------------------------
    @cached_property
    def large_courses(self) -> DataFrame:
        return ingest.large_courses(self.tables.progress_lines)

    @cached_property
    def progress_spread(self) -> DataFrame:
        return ingest.gather_lines(self.tables.progress_lines, self.progress_layouts, self.large_courses)

    @cached_property
    def roster_spread(self) -> DataFrame:
        return ingest.spread_lines(self.tables.roster_lines)

    @cached_property
    def progress_lines(self) -> DataFrame:
        return self._materialize(ingest.distinct_lines(self.progress_spread))

    @cached_property
    def roster_lines(self) -> DataFrame:
        return self._materialize(ingest.distinct_lines(self.roster_spread))

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Within a context, keep a DataFrame that several branches read.

        Blocks spill to disk and are rebuilt from lineage if an executor is lost.
        """
        if not self._keeps:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    @cached_property
    def progress_header_cells(self) -> DataFrame:
        return ingest.header_cells(self.tables.progress_lines, ingest.PROGRESS)

    @cached_property
    def roster_header_cells(self) -> DataFrame:
        return ingest.header_cells(self.tables.roster_lines, ingest.ROSTER)

    @cached_property
    def progress_layouts(self) -> DataFrame:
        return ingest.file_layouts(self.progress_header_cells)

    @cached_property
    def roster_layouts(self) -> DataFrame:
        return ingest.file_layouts(self.roster_header_cells)

    # ---- progress exports --------------------------------------------------
    @cached_property
    def progress_files(self) -> DataFrame:
        return ingest.file_list(self.tables.progress_lines)

    @cached_property
    def snapshot_times(self) -> DataFrame:
        return ingest.snapshot_times(self.progress_files, self.tables.zone_offsets)

    @cached_property
    def progress_file_parts(self) -> DataFrame:
        return ingest.file_parts(self.progress_layouts, self.tables.zone_offsets, self.large_courses)

    @cached_property
    def course_activities(self) -> DataFrame:
        return ingest.course_activities(self.progress_file_parts)

    @cached_property
    def progress_data(self) -> DataFrame:
        """Keyed data lines of progress files whose header has the key columns, with the file's time if it has one."""
        files = ingest.with_places(self.progress_file_parts, self.course_activities)
        return ingest.keyed_lines(self.progress_lines, files, FILE_PART, ["snapshot_time", "places"])

    @cached_property
    def progress_duplicate_files(self) -> DataFrame:
        return ingest.duplicate_key_files(self.progress_data, FILE_PART)

    @cached_property
    def progress_verdicts(self) -> DataFrame:
        return ingest.progress_verdicts(
            self.progress_files, self.progress_layouts, self.snapshot_times, self.progress_duplicate_files
        )

    @cached_property
    def good_progress_files(self) -> DataFrame:
        """course_code, file_name, snapshot_time of every good progress file."""
        return self.progress_verdicts.where(F.col("reason").isNull()).select(
            "course_code", "file_name", "snapshot_time"
        )

    @cached_property
    def good_progress_lines(self) -> DataFrame:
        """Keyed data lines of good progress files, with the file's time."""
        bad = ingest.for_every_part(self.progress_duplicate_files, self.large_courses)
        return self.progress_data.where("snapshot_time IS NOT NULL").join(bad.hint("shuffle_hash"), FILE_PART, "left_anti")

    @cached_property
    def percent_lines(self) -> DataFrame:
        return ingest.percent_lines(self.good_progress_lines)

    @cached_property
    def snapshots(self) -> DataFrame:
        return ingest.snapshot_rows(self.good_progress_lines)

    @cached_property
    def learner_histories(self) -> DataFrame:
        """One row per course learner with all their histories; what gains, ledger and grades start from."""
        return self._materialize(histories.learner_histories(self.percent_lines, self.course_activities))

    @cached_property
    def activity_histories(self) -> DataFrame:
        return histories.activity_histories(self.learner_histories)

    @cached_property
    def increments_in_place(self) -> DataFrame:
        """Increments with the part of the course in which all rows of their learner lie."""
        return ledger.point_increments(self.activity_histories)

    @cached_property
    def increments(self) -> DataFrame:
        return self.increments_in_place.drop("part")

    # ---- rosters -----------------------------------------------------------
    @cached_property
    def roster_files(self) -> DataFrame:
        return ingest.file_list(self.tables.roster_lines)

    @cached_property
    def roster_data(self) -> DataFrame:
        layouts = self.roster_layouts.where(F.col("pos_due_date").isNotNull())
        return ingest.keyed_lines(self.roster_lines, layouts)

    @cached_property
    def roster_duplicate_files(self) -> DataFrame:
        layouts = self.roster_layouts.where(F.col("pos_due_date").isNotNull())
        return ingest.duplicate_key_files(ingest.keyed_lines(self.roster_lines, layouts))

    @cached_property
    def roster_verdicts(self) -> DataFrame:
        return ingest.roster_verdicts(self.roster_files, self.roster_layouts, self.roster_duplicate_files)

    @cached_property
    def good_roster_files(self) -> DataFrame:
        return self.roster_verdicts.where(F.col("reason").isNull()).select("course_code", "file_name")

    @cached_property
    def roster_rows(self) -> DataFrame:
        """Data lines of good roster files with their parsed due date."""
        good = self.roster_data.join(self.roster_duplicate_files, "file_name", "left_anti")
        return ingest.roster_rows(good)

    @cached_property
    def enrolled_lines(self) -> DataFrame:
        return self.roster_rows.where(F.col("due_date").isNotNull())

    @cached_property
    def enrolled(self) -> DataFrame:
        """One row per enrolled learner of a good roster file (UTC due date)."""
        return self.enrolled_lines.select("course_code", "roster_file", *KEY, "due_date")

    @cached_property
    def roster_activities(self) -> DataFrame:
        return ingest.roster_activities(self.roster_layouts, self.good_roster_files)

    @cached_property
    def assignment_scores(self) -> DataFrame:
        return ingest.assignment_scores(self.enrolled_lines)

    @cached_property
    def possible_points(self) -> DataFrame:
        return grading.possible_points(self.good_roster_files, self.roster_activities)

    @cached_property
    def policies(self) -> DataFrame:
        return grading.effective_policies(self.good_roster_files, self.tables.grading_policies)

    # ---- ledger and grades -------------------------------------------------
    @cached_property
    def ledger(self) -> DataFrame:
        return self.ledger_of(self.enrolled)

    @cached_property
    def ledger_in_place(self) -> DataFrame:
        """The ledger with the part of the course in which all rows of their learner lie."""
        return self._ledger_in_place(self.enrolled)

    def ledger_of(self, enrolled: DataFrame) -> DataFrame:
        """The ledger of some of the enrolled learners."""
        return self._ledger_in_place(enrolled).drop("part")

    def _ledger_in_place(self, enrolled: DataFrame) -> DataFrame:
        work = ledger.enrolled_work(enrolled, self.roster_activities, self.policies)
        return ledger.build_ledger(work, self.learner_histories, self.large_courses)

    @cached_property
    def credits(self) -> DataFrame:
        return ledger.late_credit(self.ledger)

    @cached_property
    def grades(self) -> DataFrame:
        return self._materialize(grading.grade(self.enrolled, self.credits, self.possible_points, self.policies))

    def grades_with(self, policies: DataFrame) -> DataFrame:
        """Grades under other policies (roster_file, penalty_pct, threshold)."""
        terms = policies.select("roster_file", "penalty_pct")
        credits = ledger.late_credit(self.ledger.drop("penalty_pct").join(terms, "roster_file"))
        return grading.grade(self.enrolled, credits, self.possible_points, policies)

    @cached_property
    def grades_as_written(self) -> DataFrame:
        return grading.grade_as_written(
            self.enrolled, self.assignment_scores, self.ledger, self.possible_points, self.policies
        )

    def grades_without_deadlines(self, threshold: int = 70) -> DataFrame:
        return grading.grade_without_deadlines(self.good_progress_lines, self.activity_histories, self.increments, threshold)

    @cached_property
    def activity_credit(self) -> DataFrame:
        cells = ledger.enrolled_activities(self.enrolled, self.roster_activities, self.policies)
        return ledger.learner_activity_credit(cells, self.credits)

    @cached_property
    def summary_by_day(self) -> DataFrame:
        return summary.summary_by_day(self.ledger, keep=self._materialize)

    @cached_property
    def identities(self) -> DataFrame:
        """Every identity in a good export or on a roster."""
        return self.good_progress_lines.select(*KEY).unionByName(self.enrolled.select(*KEY)).distinct()

    # ---- shared pieces of the reports --------------------------------------
    @cached_property
    def learner_presence(self) -> DataFrame:
        from snapgrade.operators.quality import learner_presence

        return learner_presence(self.good_progress_lines)

    @cached_property
    def points_at_due(self) -> DataFrame:
        from snapgrade.operators.quality import last_before_due

        return last_before_due(self.ledger)

    @cached_property
    def latest_activity_rows(self) -> DataFrame:
        from snapgrade.operators.reports import latest_per_learner_activity

        return latest_per_learner_activity(self.activity_histories)

    @cached_property
    def base_due(self) -> DataFrame:
        from snapgrade.operators.reports import base_due_dates

        return base_due_dates(self.enrolled)

    @cached_property
    def quarantine(self) -> DataFrame:
        from snapgrade.operators.quality import quarantine

        return quarantine(self.progress_verdicts, self.roster_verdicts, self.roster_rows)
