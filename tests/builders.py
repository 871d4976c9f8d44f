"""Build tiny input tables from CSV text for rule-level tests.

All names, emails and scores below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from snapgrade.model import LINES_SCHEMA, POLICIES_SCHEMA, UPLOADS_SCHEMA, ZONES_SCHEMA
from snapgrade.plans.gradebook import Gradebook
from snapgrade.sources.tables import Tables

ZONES = [("EDT", -240), ("EST", -300), ("CDT", -300), ("PDT", -420), ("UTC", 0)]


def file_lines(course: str, name: str, text: str, start: int = 1) -> list[tuple]:
    """One row per line of a CSV text, numbered from ``start``."""
    rows = []
    for i, line in enumerate(text.strip("\n").split("\n")):
        rows.append((course, name, start + i, line.split(",")))
    return rows


def tables(spark, progress=(), roster=(), uploads=(), policies=(), zones=ZONES) -> Tables:
    return Tables(
        progress_lines=spark.createDataFrame(list(progress), LINES_SCHEMA),
        roster_lines=spark.createDataFrame(list(roster), LINES_SCHEMA),
        uploads=spark.createDataFrame(list(uploads), UPLOADS_SCHEMA),
        grading_policies=spark.createDataFrame(list(policies), POLICIES_SCHEMA),
        zone_offsets=spark.createDataFrame(list(zones), ZONES_SCHEMA),
    )


def gradebook(spark, **inputs) -> Gradebook:
    return Gradebook(tables(spark, **inputs))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
