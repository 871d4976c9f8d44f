"""Write the gradebook's result tables to shared storage.

Each table is written below one output folder:

* ``snapshots``  long snapshot rows, partitioned by ``course_code``
* ``roster``     enrolled learners with UTC due dates, by ``course_code``
* ``ledger``     gains with deadlines and days late, by ``course_code``
* ``grades``     final grades, by ``course_code``
* ``summary``    the by-day cross-tabulation of gains
* ``quarantine`` bad files and lines with the reason, one table per ``kind``

A write replaces the whole table, so a rerun leaves no rows of files that have
turned bad or gone.  Readers see the old table until the new one is complete, also
if the run fails (see ``snapgrade.sinks.published``).  Each kind of quarantine is a table of its own: ingesting
progress exports does not touch the roster part.

Before a partitioned write the rows are rebalanced on the partition column:
adaptive execution splits a course that holds a large share of the rows over
several tasks and merges small courses, which bounds both the size of a task
and the number of files per course.  Jobs read the written table back, so
what they return no longer depends on the lineage of the computation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from snapgrade.model import GRADES_COLUMNS, KEY, SNAPSHOT_COLUMNS
from snapgrade.operators import ingest
from snapgrade.plans.gradebook import Gradebook
from snapgrade.sinks.published import PublishedTable

QUARANTINE_COLUMNS = ["kind", "course_code", "file_name", "line_no", "reason"]
ROSTER_COLUMNS = ["course_code", "roster_file", *KEY, "due_date"]
LEDGER_COLUMNS = [
    "course_code", "roster_file", *KEY, "activity", "file_name", "snapshot_time", "due_date", "days_late", "points", "gain",
]


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Publish ``df`` to ``path`` and return the published table."""
    rows = df.hint("rebalance", partition_by) if partition_by else df
    return PublishedTable(df.sparkSession, path).replace(rows, partition_by)


def quarantine(gb: Gradebook, out: str, kinds: tuple[str, ...] = ("progress", "roster")) -> DataFrame:
    parts = [publish(gb.quarantine.where(F.col("kind") == kind).select(*QUARANTINE_COLUMNS), f"{out}/quarantine/{kind}") for kind in kinds]
    return reduce(DataFrame.unionByName, parts)


def snapshots(gb: Gradebook, out: str) -> DataFrame:
    quarantine(gb, out, ("progress",))
    # The lines of a course already lie together and are unfolded where they are written, so single cells are never moved.
    rows = gb.snapshots.select(*SNAPSHOT_COLUMNS)
    return PublishedTable(rows.sparkSession, f"{out}/snapshots").replace(rows, "course_code")


def roster(gb: Gradebook, out: str) -> DataFrame:
    quarantine(gb, out, ("roster",))
    return publish(gb.enrolled.select(*ROSTER_COLUMNS), f"{out}/roster", "course_code")


def ledger(gb: Gradebook, out: str) -> DataFrame:
    return publish(gb.ledger.select(*LEDGER_COLUMNS), f"{out}/ledger", "course_code")


def grades(gb: Gradebook, out: str) -> DataFrame:
    quarantine(gb, out)
    return publish(gb.grades.select(*GRADES_COLUMNS), f"{out}/grades", "course_code")


def summary(gb: Gradebook, out: str) -> DataFrame:
    from snapgrade.operators.summary import SUMMARY_COLUMNS

    return publish(gb.summary_by_day.select(*SUMMARY_COLUMNS), f"{out}/summary")
