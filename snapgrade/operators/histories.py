"""Each learner's exports, gathered once and read activity by activity.

An export has one line per learner and a cell for every activity.  Written out as
one row per cell, lines grow many times over, as each row repeats the learner and
the file.  So lines are moved to their learner whole and put in order there: a
*history* is one activity's percents in the order of the exports.  It grows with
the number of exports that list the learner, never with the course.  The names of
activities are the same for a whole course and reach each learner once, not with
every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from snapgrade.functions.headers import activity_max_points
from snapgrade.functions.scoring import percent_to_points
from snapgrade.model import KEY
from snapgrade.operators.ingest import PART, with_part

LEARNER = ["course_code", *KEY]


def learner_histories(lines: DataFrame, names: DataFrame) -> DataFrame:
    """One row per course learner of percent lines with ``histories``, an array of (activity, steps).

    A step is (snapshot_time, file_name, pct) of an export that lists the activity.
    ``names`` has the activities of each course in the order of the percents.
    """
    exports = lines.groupBy(*PART, *KEY).agg(
        F.sort_array(F.collect_list(F.struct("snapshot_time", "file_name", "percents"))).alias("exports"))

    def history(name: Column, i: Column) -> Column:
        steps = F.transform("exports", lambda e: F.struct(
            e["snapshot_time"].alias("snapshot_time"), e["file_name"].alias("file_name"), F.get(e["percents"], i).alias("pct")))
        return F.struct(name.alias("activity"), F.filter(steps, lambda s: s["pct"].isNotNull()).alias("steps"))

    named = exports.join(names.hint("shuffle_hash"), PART)
    return named.select(*PART, *KEY, F.filter(F.transform("names", history), lambda h: F.size(h["steps"]) > 0).alias("histories"))


def activity_histories(learners: DataFrame) -> DataFrame:
    """One row per course learner and activity with its maximum points and its steps, and the learner's ``part``."""
    # Spark repeats a plain column that is unfolded in a filter below it, where it would be computed again for each step.
    histories = F.transform("histories", lambda h: F.struct(h["activity"].alias("activity"), h["steps"].alias("steps")))
    return learners.select(*PART, *KEY, F.inline(histories)).select(
        *PART, *KEY, "activity", activity_max_points(F.col("activity")).alias("max_points"), "steps")


def assigned_histories(work: DataFrame, learners: DataFrame, large: DataFrame) -> DataFrame:
    """Rows of ``work`` with the learner's history of each activity that they assign.

    ``work`` has a learner and ``assigned``, an array of structs with an ``activity``;
    the struct of the history's activity becomes ``terms``.  Rows keep their ``part``.  Work is small next to the
    histories, so it is moved to their parts of the (``large``) courses and hashed; the
    histories are neither sorted nor moved.
    """
    terms = lambda h: F.get(F.filter("assigned", lambda a: a["activity"] == h["activity"]), F.lit(0))
    matched = F.transform("histories", lambda h: F.struct(
        h["activity"].alias("activity"), h["steps"].alias("steps"), terms(h).alias("terms")))
    rows = with_part(work, large).repartition(*PART).hint("shuffle_hash").join(learners, [*PART, *KEY])
    return rows.select("part", *[c for c in work.columns if c != "assigned"], F.inline(F.filter(matched, lambda h: h["terms"].isNotNull())))


def gains(histories: DataFrame) -> DataFrame:
    """One row per step with its points, the points gained since the step before, and whether it is the ``first``.

    ``histories`` has ``steps`` and ``max_points``; its other columns are kept.
    The first step keeps its points, and decreases stay negative.
    """
    stepped = F.transform("steps", lambda s, i: F.struct(
        s["snapshot_time"].alias("snapshot_time"), s["file_name"].alias("file_name"), s["pct"].alias("pct"),
        F.get("steps", i - 1)["pct"].alias("pct_before")))
    rows = histories.select(*[c for c in histories.columns if c != "steps"], F.inline(stepped))
    points, before = (percent_to_points(F.col("max_points"), F.col(pct)) for pct in ("pct", "pct_before"))
    return rows.select(
        "*", points.alias("points"), (points - F.coalesce(before, F.lit(0))).alias("gain"), F.col("pct_before").isNull().alias("first")
    ).drop("pct_before")
