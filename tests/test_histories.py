"""Cells of exports are never moved or sorted one by one, and histories bridge gaps.

All learners and scores are made up for the tests.
"""

from __future__ import annotations

import pytest

from snapgrade.operators import ingest, reports
from snapgrade.plans import publish
from tests.test_rules import ANN, EXPORTS, HEAD, book


def test_lines_of_files_are_moved_once(spark):
    """A null filter that only some branches have would make their exchanges differ, and each would run."""
    assert "isnotnull(course_code" not in book(spark).ledger._jdf.queryExecution().optimizedPlan().toString()


def test_histories_are_built_where_lines_are_read(spark):
    """What is read from a line, names of activities included, is not moved to its learner again."""
    plan = book(spark).ledger._jdf.queryExecution().executedPlan().toString()
    exports = plan[plan.index("collect_list(struct(snapshot_time"):]
    assert "Exchange" not in exports[:exports.index("from_json")]


@pytest.mark.parametrize("table", ["increments", "ledger", "grades", "snapshots", "progress_verdicts"])
def test_large_courses_are_split_by_learner(spark, monkeypatch, table):
    """Many parts give what one part gives, also with key columns elsewhere and with a file that lists Ann twice."""
    names = list(EXPORTS)
    people = [ANN, *[ANN.replace("Ann", f"Ann{i}") for i in range(9)]]
    text = {n: "\n".join([HEAD, *[f"{who},5,{10 * i},50" for who in people]]) for i, n in enumerate(names)}
    turned = lambda line: ",".join(reversed(line.split(",")))
    exports = text | {
        "C1_progress_2024-09-09_1200_UTC.csv": "\n".join(map(turned, text[names[0]].split("\n"))),
        "C1_progress_2024-09-10_1200_UTC.csv": f"{text[names[0]]}\n{ANN},5,100,100"}
    rows = lambda: sorted(map(str, getattr(book(spark, exports), table).collect()))
    whole = rows()
    monkeypatch.setattr(ingest, "LINES_PER_PART", 7)
    assert book(spark, exports).large_courses.first()["parts"] > 3
    assert whole and rows() == whole


def test_published_snapshots_are_unfolded_where_they_are_written(spark, monkeypatch):
    monkeypatch.setattr(publish.PublishedTable, "replace", lambda table, rows, partition_by=None: rows)
    plan = publish.snapshots(book(spark), "unused")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate inline")]


def test_lines_of_a_learner_are_moved_side_by_side(spark):
    """Like lines compress well only next to each other, so the sort must reach the exchange of lines."""
    plan = book(spark).ledger._jdf.queryExecution().executedPlan().toString().split("\n")
    sorts = [i for i, line in enumerate(plan) if "Sort [learner" in line]
    assert sorts and all(any("REPARTITION_BY_COL" in line for line in plan[i - 4:i]) for i in sorts)


def test_pace_is_found_where_gains_lie(spark):
    """Gains are moved only once there is one row for each learner, with the highest count of finished activities."""
    gb = book(spark)
    plan = reports.completion_pace(gb.enrolled, gb.ledger_in_place, gb.roster_activities)._jdf.queryExecution().executedPlan().toString()
    gains = plan[plan.index("max(struct(done"):]
    assert "Exchange" not in gains[:gains.index("Generate inline")]
