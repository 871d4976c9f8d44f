"""Term reports against plain Python over the rows they start from."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from snapgrade import jobs
from snapgrade.model import KEY
from snapgrade.plans.gradebook import Gradebook
from snapgrade.sources.tables import load_tables
from tests.builders import tables

DAY = timedelta(days=1)


class Rows:
    """What the reports start from, as rows in memory."""

    def __init__(self, spark, data_dir):
        self.dir = data_dir
        with Gradebook(load_tables(spark, data_dir)) as gb:
            self.ledger, self.increments = gb.ledger.collect(), gb.increments.collect()
            self.enrolled, self.activities = gb.enrolled.collect(), gb.roster_activities.collect()
            self.base_due = {r.roster_file: r.base_due for r in gb.base_due.collect()}
            self.possible = {r.roster_file: r.possible_points for r in gb.possible_points.collect()}
            self.policies = {r.roster_file: r for r in gb.policies.collect()}
            self.updates = gb.tables.grading_policies.collect()
            self.last_export = defaultdict(lambda: datetime.min)
            for r in gb.good_progress_files.collect():
                self.last_export[r.course_code] = max(self.last_export[r.course_code], r.snapshot_time)


def learner(r):
    return (r.course_code, *[r[k] for k in KEY])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rows(request, spark, data_root):
    return Rows(spark, f"{data_root}/{request.param}")


def test_grades_by_the_policy_of_the_time(spark, rows):
    updates, credit, penalties = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows.updates:
        updates[r.roster_file].append((r.updated_at, r.policy_id, r.penalty_pct))
    for r in rows.ledger:
        then = [u for u in updates[r.roster_file] if u[0] <= r.snapshot_time]
        penalty = max(then)[2] if then else 20
        key = (r.roster_file, *learner(r)[1:])
        credit[key] += r.gain * (100 - max(r.days_late, 0) * penalty)
        if r.gain and r.days_late > 0:
            penalties[key].add(penalty)
    today = {(g.roster_file, *learner(g)[1:]): g.final for g in jobs.grade_assignments(spark, rows.dir).collect()}
    found = jobs.grade_by_policy_in_force(spark, rows.dir).collect()
    assert len(found) == len(today) > 0
    for r in found:
        key = (r.roster_file, *learner(r)[1:])
        n, threshold = rows.possible[r.roster_file], rows.policies[r.roster_file].threshold
        final = None if not n else 100.0 if credit[key] >= threshold * n else credit[key] / n
        assert (r.penalties, r.credit_points, r.final, r.final_today) == (sorted(penalties[key]), credit[key] / 100, final, today[key])


def test_standings_at_every_deadline(spark, rows):
    listed, due = defaultdict(dict), defaultdict(list)
    for r in rows.activities:
        due[r.roster_file].append((r.activity, r.max_points))
    first = {}
    for r in rows.enrolled:
        at = rows.base_due[r.roster_file]
        first[learner(r)] = min(first.get(learner(r), at), at)
        for activity, points in due[r.roster_file]:
            old = listed[learner(r)].get(activity, (at, points))
            listed[learner(r)][activity] = (min(old[0], at), points)
    deadlines = defaultdict(set)
    for r in rows.enrolled:
        deadlines[r.course_code].add(rows.base_due[r.roster_file])
    history = defaultdict(list)
    for r in rows.increments:
        history[learner(r), r.activity].append((r.snapshot_time, r.file_name, r.points))
    expected = {}
    for who, start in first.items():
        for at in (d for d in deadlines[who[0]] if d >= start):
            open_work = {a: p for a, (since, p) in listed[who].items() if since <= at}
            held = [max([h for h in history[who, a] if h[0] <= at], default=(0, 0, 0))[2] for a in open_work]
            expected[(who[0], at, *who[1:])] = (sum(held), sum(open_work.values()))
    found = {tuple(r)[:7]: (r.points, r.due_points) for r in jobs.standings_over_term(spark, rows.dir).collect()}
    assert expected and found == expected


def test_sessions_hold_every_gain_once(spark, rows):
    work = defaultdict(list)
    for r in rows.increments:
        if r.gain > 0:
            work[learner(r)].append((r.snapshot_time, r.gain))
    expected = {}
    for who, gains in work.items():
        sessions = []
        for time, gain in sorted(gains):
            if sessions and time - sessions[-1][1] <= 14 * DAY:
                sessions[-1][1:] = [time, sessions[-1][2] + gain]
            else:
                sessions.append([time, time, gain])
        for (start, end, points), after in zip(sessions, [*sessions[1:], None]):
            idle = (after[0] if after else rows.last_export[who[0]]) - end
            expected[(*who, start)] = (end, points, after is not None, idle / DAY)
    found = {tuple(r)[:7]: tuple(r)[7:] for r in jobs.work_sessions(spark, rows.dir).collect()}
    assert expected and found == expected


def test_subtotals(spark, rows):
    course_of = {r.roster_file: r.course_code for r in rows.enrolled}
    sums, learners = defaultdict(lambda: [0, 0]), defaultdict(set)
    for r in rows.ledger:
        day = r.snapshot_time.date()
        place = (course_of[r.roster_file], r.roster_file, r.activity)
        for n in range(4):
            for week in (day - timedelta(days=day.weekday()), None):
                cell = (*place[:n], *[None] * (3 - n), week)
                sums[cell][0] += r.gain
                sums[cell][1] += r.gain * (r.days_late > 0)
                if r.gain > 0:
                    learners[cell].add(learner(r)[1:])
    found = {tuple(r)[:4]: (r.gain_points, r.late_points, r.learners) for r in jobs.points_subtotals(spark, rows.dir).collect()}
    assert found and found == {cell: (*values, len(learners[cell])) for cell, values in sums.items()}


def test_learners_of_any_period_from_stored_sketches(spark, rows):
    active = defaultdict(set)
    for r in rows.increments:
        if r.gain > 0:
            day = r.snapshot_time.date()
            for week in (day - timedelta(days=day.weekday()), None):
                active[r.course_code, week].add(learner(r))
    found = {(r.course_code, r.week_start): r.learners for r in jobs.learners_by_period_approx(spark, rows.dir).collect()}
    assert found.keys() == active.keys()
    assert all(abs(found[k] - len(own)) <= 0.02 * len(own) for k, own in active.items())


def test_extensions_that_raised_a_grade(spark, rows):
    held = {(r.roster_file, *learner(r)[1:]): r for r in rows.enrolled}
    final = {(g.roster_file, *learner(g)[1:]): g.final for g in jobs.grade_assignments(spark, rows.dir).collect()}
    usual = defaultdict(int)
    for r in rows.ledger:
        late = max((r.snapshot_time - rows.base_due[r.roster_file]) // DAY, 0)
        usual[(r.roster_file, *learner(r)[1:])] += r.gain * (100 - late * rows.policies[r.roster_file].penalty_pct)
    expected = {}
    for key, r in held.items():
        n, threshold, base = rows.possible[key[0]], rows.policies[key[0]].threshold, rows.base_due[key[0]]
        if n and r.due_date > base:
            grade = 100.0 if usual[key] >= threshold * n else usual[key] / n
            if grade < final[key]:
                expected[key] = (r.due_date, base, (r.due_date - base) / timedelta(hours=1), final[key], grade, final[key] - grade)
    found = {tuple(r)[1:7]: tuple(r)[7:] for r in jobs.extension_effect(spark, rows.dir).collect()}
    assert expected and found == expected


def test_weeks_without_uploads(spark, rows):
    log = load_tables(spark, rows.dir).uploads.collect()
    monday = lambda time: time.date() - timedelta(days=time.weekday())
    weeks, last = [monday(min(r.uploaded_at for r in log))], monday(max(r.uploaded_at for r in log))
    while weeks[-1] < last:
        weeks.append(weeks[-1] + 7 * DAY)
    files, dues = defaultdict(set), defaultdict(set)
    for r in log:
        if r.kind == "progress":
            files[r.course_code, monday(r.uploaded_at)].add(r.file_name)
    for r in rows.enrolled:
        dues[r.course_code].add(rows.base_due[r.roster_file])
    expected = set()
    for course in {r.course_code for r in log} | set(dues):
        for week in weeks:
            exports = len(files[course, week])
            coming = min((d for d in dues[course] if d.date() >= week), default=None)
            expected.add((course, week, exports, exports > 0, coming))
    found = [tuple(r) for r in jobs.upload_coverage(spark, rows.dir).collect()]
    assert len(found) == len(expected) and set(found) == expected
