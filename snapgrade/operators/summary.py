"""Cross-tabulation of unpenalised gains by whole days late, with margins.

Per roster file the table has one cell per learner and observed
``days_late`` (0 when the learner gained nothing that day), an ``All`` column
per learner (``days_late`` null), an ``All`` row per day (``all_learners``
true, key null) and a grand total.  It is built from gains before the
penalty, so a learner's ``All`` can differ from their graded credit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from snapgrade.model import KEY

SUMMARY_COLUMNS = ["roster_file", "all_learners", *KEY, "days_late", "gain_points"]


def summary_cells(ledger: DataFrame) -> DataFrame:
    """Σ gain per roster file, learner and days late (partial aggregation)."""
    return ledger.groupBy("roster_file", *KEY, "days_late").agg(F.sum("gain").cast("long").alias("gain_points"))


def summary_by_day(ledger: DataFrame, keep=lambda df: df) -> DataFrame:
    """Learner × day grid with learner, day and grand margins, in long form.

    The grid pairs each learner with the distinct days of their roster file.
    Those days span at most one term, so the list per file is small.
    ``keep`` may persist the cells, which every part of the table reads.
    """
    cells = keep(summary_cells(ledger))
    learners = cells.select("roster_file", *KEY).distinct()
    days = cells.groupBy("roster_file").agg(F.array_sort(F.collect_set("days_late")).alias("days"))
    grid = learners.join(days, "roster_file").select("roster_file", *KEY, F.explode("days").alias("days_late"))
    filled = grid.join(cells, ["roster_file", *KEY, "days_late"], "left").select(
        "roster_file",
        F.lit(False).alias("all_learners"),
        *KEY,
        "days_late",
        F.coalesce(F.col("gain_points"), F.lit(0)).cast("long").alias("gain_points"),
    )
    learner_all = cells.groupBy("roster_file", *KEY).agg(F.sum("gain_points").alias("gain_points")).select(
        "roster_file",
        F.lit(False).alias("all_learners"),
        *KEY,
        F.lit(None).cast("int").alias("days_late"),
        F.col("gain_points").cast("long"),
    )
    day_all = cells.groupBy("roster_file", "days_late").agg(F.sum("gain_points").alias("gain_points")).select(
        "roster_file",
        F.lit(True).alias("all_learners"),
        *[F.lit(None).cast("string").alias(k) for k in KEY],
        "days_late",
        F.col("gain_points").cast("long"),
    )
    grand = cells.groupBy("roster_file").agg(F.sum("gain_points").alias("gain_points")).select(
        "roster_file",
        F.lit(True).alias("all_learners"),
        *[F.lit(None).cast("string").alias(k) for k in KEY],
        F.lit(None).cast("int").alias("days_late"),
        F.col("gain_points").cast("long"),
    )
    return filled.unionByName(learner_all).unionByName(day_all).unionByName(grand)
