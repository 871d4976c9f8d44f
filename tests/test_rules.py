"""Grading rules on a tiny hand-made course.

All learners, emails and scores are made up for the tests.

Course C1 has three progress exports and one roster.  Points are worked out
by hand in the comments, so each test states the rule it checks.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapgrade.model import KEY
from snapgrade.plans import command
from tests.builders import file_lines, gradebook, ts

HEAD = "Last name,First name,Primary email,School email,Student ID,Total (30),1.1 - Lab (10),1.2 - Quiz (20)"
ANN = "Ames,Ann,ann@example.org,ann@school.example.edu,0001"
BEN = "Bell,Ben,ben@example.org,ben@school.example.edu,0002"
CAL = "Cole,Cal,cal@example.org,cal@school.example.edu,0003"

# Ann: lab 50% then 100%; quiz blank, 50%, 100%.  Ben: everything early.
# Cal is in the exports but not on the roster.
EXPORTS = {
    "C1_progress_2024-09-01_1200_UTC.csv": f"{HEAD}\n{ANN},5,50,\n{BEN},10,100,0\n{CAL},0,0,0",
    "C1_progress_2024-09-03_1200_UTC.csv": f"{HEAD}\n{ANN},20,100,50\n{BEN},30,100,100\n{CAL},0,0,0",
    "C1_progress_2024-09-06_1300_UTC.csv": f"{HEAD}\n{ANN},30,100,100\n{BEN},30,100,100\n{CAL},0,0,0",
}
ROSTER_HEAD = (
    "Last name,First name,Primary email,School email,Student ID,Due date,"
    "Points earned (out of 30),Percent grade,1.1 - Lab (10),1.2 - Quiz (20)"
)
ROSTER = "C1_ch1_due_dates.csv"
ROSTER_TEXT = (
    f"{ROSTER_HEAD}\n{ANN},2024-09-02T12:00:00+00:00,30,100,100,100\n{BEN},2024-09-10T12:00:00+00:00,30,100,100,100"
)


def progress(exports=EXPORTS):
    rows = []
    for name, text in exports.items():
        rows += file_lines("C1", name, text)
    return rows


def book(spark, exports=EXPORTS, policies=()):
    return gradebook(spark, progress=progress(exports), roster=file_lines("C1", ROSTER, ROSTER_TEXT), policies=policies)


def by_learner(df, *cols):
    return {r["first_name"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_gains_first_snapshot_keeps_its_value(spark):
    inc = book(spark).increments.where(F.col("first_name") == "Ann")
    got = sorted((r["activity"], r["file_name"][12:22], r["gain"]) for r in inc.collect())
    # Lab: 5 then +5 then 0.  Quiz: blank (0), +10, +10.
    assert [g for a, _, g in got if a.startswith("1.1")] == [5, 5, 0]
    assert [g for a, _, g in got if a.startswith("1.2")] == [0, 10, 10]


def test_days_late_floor_whole_days(spark):
    led = book(spark).ledger.where(F.col("first_name") == "Ann")
    days = {r["file_name"][12:22]: r["days_late"] for r in led.collect()}
    # Due 09-02 12:00: a day early is -1, 24 h late is 1, 4 days and 1 hour is 4.
    assert days == {"2024-09-01": -1, "2024-09-03": 1, "2024-09-06": 4}


def test_penalty_and_threshold(spark):
    grades = book(spark).grades
    got = by_learner(grades, "penalty_pct", "threshold", "possible_points", "credit_points", "final")
    # Ann: 5 on time, (5 + 10) one day late at 80%, 10 four days late at 20% -> 5 + 12 + 2 = 19 of 30.
    assert got["Ann"] == (20, 70, 30, 19.0, pytest.approx(100 * 19 / 30))
    assert got["Ben"] == (20, 70, 30, 30.0, 100.0)
    assert "Cal" not in got


def test_policy_sets_threshold(spark):
    policy = [(1, "C1", ROSTER, 20, 60, ts("2024-08-01T00:00:00"))]
    got = by_learner(book(spark, policies=policy).grades, "threshold", "final", "final_pts")
    # 63.3% reaches a 60% threshold: full credit and all possible points.
    assert got["Ann"] == (60, 100.0, 30.0)


def test_unbounded_penalty_lowers_grade(spark):
    policy = [(1, "C1", ROSTER, 30, 100, ts("2024-08-01T00:00:00"))]
    gb = book(spark, policies=policy)
    # At 30% per day, the quiz gain four days late is worth 10 * (100 - 120)% = -2 points.
    late = gb.credits.where((F.col("first_name") == "Ann") & (F.col("days_late") == 4) & (F.col("gain") != 0))
    assert [r["credit_h"] for r in late.collect()] == [-200]


def test_missing_middle_activity_is_bridged(spark):
    # The middle export lacks the quiz column: the last gain is 20 - 0 over the gap,
    # not a fresh 20 on top of the earlier points.
    exports = dict(EXPORTS)
    name = "C1_progress_2024-09-03_1200_UTC.csv"
    exports[name] = (
        "Last name,First name,Primary email,School email,Student ID,Total (10),1.1 - Lab (10)\n"
        f"{ANN},10,100\n{BEN},10,100\n{CAL},0,0"
    )
    inc = book(spark, exports).increments.where((F.col("first_name") == "Ann") & F.col("activity").startswith("1.2"))
    assert sum(r["gain"] for r in inc.collect()) == 20


def test_decrease_stays_negative(spark):
    exports = dict(EXPORTS)
    exports["C1_progress_2024-09-06_1300_UTC.csv"] = f"{HEAD}\n{ANN},30,50,100\n{BEN},30,100,100\n{CAL},0,0,0"
    inc = book(spark, exports).increments.where((F.col("first_name") == "Ann") & F.col("activity").startswith("1.1"))
    # 5, then 10 (+5), then back to 5 (-5).
    assert sorted(r["gain"] for r in inc.collect()) == [-5, 5, 5]


def test_bad_file_name_is_quarantined(spark):
    exports = dict(EXPORTS)
    exports["C1_progress_undated.csv"] = f"{HEAD}\n{ANN},30,100,100"
    q = book(spark, exports).quarantine.where(F.col("file_name") == "C1_progress_undated.csv").collect()
    assert len(q) == 1 and q[0]["kind"] == "progress"


def test_learner_twice_in_one_file_is_quarantined(spark):
    exports = dict(EXPORTS)
    name = "C1_progress_2024-09-06_1300_UTC.csv"
    exports[name] = exports[name] + f"\n{ANN},30,100,100"
    gb = book(spark, exports)
    assert gb.quarantine.where(F.col("file_name") == name).count() == 1
    assert gb.good_progress_files.where(F.col("file_name") == name).count() == 0


def test_summary_by_day_margins(spark):
    s = book(spark).summary_by_day.where(F.col("roster_file") == ROSTER)
    rows = {(r["all_learners"], r["first_name"], r["days_late"]): r["gain_points"] for r in s.collect()}
    # Ann's unpenalised gains: 5 at day -1, 15 at day 1, 10 at day 4; all 30.
    assert rows[(False, "Ann", -1)] == 5
    assert rows[(False, "Ann", 1)] == 15
    assert rows[(False, "Ann", 4)] == 10
    assert rows[(False, "Ann", None)] == 30
    # The grand total over both learners.
    assert rows[(True, None, None)] == 60


def test_command_options_conflict(spark, small_dir):
    with pytest.raises(command.GradeOptionsError):
        command.resolve_threshold(80, True)
    assert command.resolve_threshold(None, True) == 100
    assert command.resolve_threshold(None, False) == 70


def test_key_columns_stay_text(spark):
    snaps = book(spark).snapshots
    assert {r["student_id"] for r in snaps.select("student_id").distinct().collect()} == {"0001", "0002", "0003"}
    assert all(snaps.schema[k].dataType.simpleString() == "string" for k in KEY)
