"""Load the gradebook's input tables.

An upload of a CSV export arrives as one row per line: ``progress_lines`` for
cumulative progress reports and ``roster_lines`` for due-date rosters.  Both
share the schema ``course_code, file_name, line_no, cells`` with the cells of
the line as text.  ``uploads`` logs every upload, ``grading_policies`` sets the
late penalty and full-credit threshold per roster file and ``zone_offsets``
maps the zone abbreviations found in export names to UTC offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapgrade.config import use_utc

TABLE_NAMES = ("progress_lines", "roster_lines", "uploads", "grading_policies", "zone_offsets")


@dataclass(frozen=True)
class Tables:
    """The five input tables of one gradebook."""

    progress_lines: DataFrame
    roster_lines: DataFrame
    uploads: DataFrame
    grading_policies: DataFrame
    zone_offsets: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values.update(changes)
        return Tables(**values)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the five tables stored as ``<data_dir>/<name>.parquet``."""
    use_utc(spark)
    return Tables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})
