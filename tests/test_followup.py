"""Follow-up reports against plain Python over the tables they start from."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from snapgrade import jobs
from snapgrade.model import KEY
from snapgrade.plans.gradebook import Gradebook
from snapgrade.sinks.published import read_published
from snapgrade.sources.tables import load_tables


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def histories(spark, data_dir):
    """Snapshot rows by course, learner and activity, in order."""
    found = defaultdict(list)
    for r in Gradebook(load_tables(spark, data_dir)).snapshots.collect():
        found[(r.course_code, *[r[k] for k in KEY], r.activity)].append((r.snapshot_time, r.file_name.encode(), r.pct, r.points))
    return {k: sorted(v) for k, v in found.items()}


def test_progress_history(spark, data_dir, histories):
    expected = {}
    for key, rows in histories.items():
        last = {time: (pct, points) for time, _, pct, points in rows}
        periods = []
        for time, (pct, points) in sorted(last.items()):
            if periods and periods[-1][1] == pct:
                periods[-1][3] += 1
            else:
                periods.append([time, pct, points, 1])
        for period, following in zip(periods, [*periods[1:], [None]]):
            expected[(*key, period[0])] = (following[0], *period[1:])
    found = {tuple(r)[:8]: (r.valid_to, r.pct, r.points, r.snapshots) for r in jobs.progress_history(spark, data_dir).collect()}
    assert found == expected


def test_activity_difficulty(spark, data_dir, histories):
    spans = defaultdict(list)
    for key, rows in histories.items():
        done = min((t for t, _, pct, _ in rows if pct >= 100), default=None)
        begun = min((t for t, _, pct, _ in rows if pct > 0), default=None)
        spans[key[0], key[-1]].append(done and ((done - rows[0][0]) / timedelta(days=1), (done - begun) / timedelta(days=1)))

    def quantile(values, percent):
        return sorted(values)[math.ceil(percent * len(values) / 100) - 1] if values else None

    for r in jobs.activity_difficulty(spark, data_dir).collect():
        own = spans.pop((r.course_code, r.activity))
        days, work = ([x[i] for x in own if x] for i in (0, 1))
        assert (r.learners, r.completed) == (len(own), len(days))
        assert tuple(r)[4:] == pytest.approx((quantile(days, 50), quantile(days, 75), quantile(days, 90), quantile(work, 50), quantile(work, 90)))
    assert not spans


def test_at_risk_learners(spark, data_dir, histories):
    gb = Gradebook(load_tables(spark, data_dir))
    activities, possible = defaultdict(set), defaultdict(int)
    for r in gb.roster_activities.collect():
        activities[r.roster_file].add(r.activity)
        possible[r.roster_file] += r.max_points
    expected = {}
    for r in gb.enrolled.collect():
        key, as_of, standing = tuple(r[k] for k in KEY), r.due_date - timedelta(days=2), 0
        for activity in activities[r.roster_file]:
            known = [points for time, _, _, points in histories.get((r.course_code, *key, activity), []) if time <= as_of]
            standing += known[-1] if known else 0
        if possible[r.roster_file] and 100 * standing < 35 * possible[r.roster_file]:
            expected[(r.roster_file, *key)] = (as_of, standing, possible[r.roster_file])
    found = {tuple(r)[1:7]: (r.as_of, r.points_standing, r.possible_points) for r in jobs.at_risk_learners(spark, data_dir).collect()}
    assert found == expected


def test_policy_changes_agree_with_regrading(spark, data_dir):
    gb = Gradebook(load_tables(spark, data_dir))
    impact = jobs.policy_change_impact(spark, data_dir).collect()
    latest = {}
    for r in sorted(impact, key=lambda r: (r.updated_at, r.policy_id)):
        before = latest.get(r.roster_file)
        assert (r.penalty_before, r.threshold_before) == ((before.penalty_after, before.threshold_after) if before else (20, 70))
        latest[r.roster_file] = r
    sides = []
    for side in ("before", "after"):
        rows = [(f, getattr(r, f"penalty_{side}"), getattr(r, f"threshold_{side}")) for f, r in latest.items()]
        policies = spark.createDataFrame(rows, "roster_file string, penalty_pct int, threshold int")
        sides.append({(g.roster_file, *[g[k] for k in KEY]): g.final for g in gb.grades_with(policies).collect()})
    for name, r in latest.items():
        moves = [sides[1][k] - v for k, v in sides[0].items() if k[0] == name and v is not None]
        rises, drops = [m for m in moves if m > 0], [-m for m in moves if m < 0]
        assert (r.graded, r.moved, r.raised, r.lowered) == (len(moves), len(rises) + len(drops), len(rises), len(drops))
        assert r.mean_rise == (pytest.approx(sum(rises) / len(rises)) if rises else None)
        assert r.mean_drop == (pytest.approx(sum(drops) / len(drops)) if drops else None)


def test_gaps_hold_the_gains_at_their_end(spark, data_dir):
    gb = Gradebook(load_tables(spark, data_dir))
    times, gains = defaultdict(set), defaultdict(list)
    for r in gb.good_progress_files.collect():
        times[r.course_code].add(r.snapshot_time)
    for r in gb.increments.where("gain > 0").collect():
        gains[r.course_code, r.snapshot_time].append((tuple(r[k] for k in KEY), r.activity, r.gain))
    expected = set()
    for course, own in times.items():
        pairs = list(zip(sorted(own), sorted(own)[1:]))
        if pairs:
            start, end = max(pairs, key=lambda p: (p[1] - p[0], -p[0].timestamp()))
            points = defaultdict(int)
            for key, _, gain in gains[course, end]:
                points[key] += gain
            expected |= {(course, start, end, *key, total) for key, total in (points or {(None,) * 5: 0}).items()}
    found = {(r.course_code, r.gap_from, r.gap_to, *[r[k] for k in KEY], r.gained_points) for r in jobs.snapshot_gap_report(spark, data_dir).collect()}
    assert found == expected


def test_grade_changes(spark, data_dir):
    assert jobs.grade_changes_since_posting(spark, data_dir, "2030-01-01").count() == 0
    found = jobs.grade_changes_since_posting(spark, data_dir, "2000-01-01").collect()
    assert all(r.final_posted is None or r.final_posted != r.final_now for r in found)


def test_every_delivered_line_is_accounted_for(spark, data_dir, tmp_path):
    account = jobs.term_gradebook_run(spark, data_dir, str(tmp_path)).collect()
    assert all(r.delivered == r.repeated + r.bad_file_lines + r.header_lines + r.bad_lines + r.used_lines for r in account)
    graded = {r.course_code: r["count"] for r in read_published(spark, f"{tmp_path}/roster").groupBy("course_code").count().collect()}
    assert {r.course_code: r.used_lines for r in account if r.kind == "roster" and r.used_lines} == graded
    finals = jobs.course_final_grades(spark, data_dir).collect()
    assert sum(r.assignments for r in finals) == sum(graded.values())


def test_course_grade_files_hold_the_last_points(spark, data_dir, histories):
    expected = {key: rows[-1][3] for key, rows in histories.items()}
    found, totals, places = {}, defaultdict(int), defaultdict(dict)
    for r in jobs.course_grade_files(spark, data_dir).collect():
        key = (r.course_code, *[r[k] for k in KEY])
        found[(*key, r.activity)] = r.points
        totals[key] += r.points
        places[r.course_code][r.position] = r.activity
    assert {k: v for k, v in found.items() if v or k in expected} == expected
    assert all(sorted(own) == list(range(1, len(own) + 1)) for own in places.values())
    grades = jobs.grade_without_deadlines(spark, data_dir).collect()
    assert {(r.course_code, *[r[k] for k in KEY]): r.credit_points for r in grades if r.possible_points} == totals


def test_progress_under_another_identity_counts(spark, data_dir, histories):
    gb = Gradebook(load_tables(spark, data_dir))
    policies = {r.roster_file: r for r in gb.policies.collect()}
    activities, enrolled = defaultdict(list), gb.enrolled.collect()
    for r in gb.roster_activities.collect():
        activities[r.roster_file].append((r.activity, r.max_points))
    by_id, listed = defaultdict(list), defaultdict(set)
    for key, rows in histories.items():
        by_id[key[0], key[5], key[6]] += [(*row, key[1:6]) for row in rows]
    for r in gb.good_progress_lines.select("course_code", *KEY).distinct().collect():
        listed[r.course_code, r.student_id].add(tuple(r)[1:])
    ids = defaultdict(int)
    for r in enrolled:
        ids[r.roster_file, r.student_id] += 1
    expected = {}
    for r in enrolled:
        key, credit = tuple(r[k] for k in KEY), 0
        unique = r.student_id != "" and ids[r.roster_file, r.student_id] == 1
        for activity, _ in activities[r.roster_file]:
            points = {}
            for time, name, _, value, own in by_id[r.course_code, r.student_id, activity]:
                if unique or own == key:
                    points[time, name] = max(value, points.get((time, name), value))
            before = 0
            for (time, _), value in sorted(points.items()):
                late = max((time - r.due_date) // timedelta(days=1), 0)
                credit += (value - before) * (100 - late * policies[r.roster_file].penalty_pct)
                before = value
        own = listed[r.course_code, r.student_id]
        expected[(r.roster_file, *key)] = (len(own) if unique else len(own & {key}), credit / 100)
    found = jobs.grade_by_student_id(spark, data_dir).collect()
    assert {tuple(r)[1:7]: (r.identities, r.credit_points) for r in found} == expected
    exact = {(g.roster_file, *[g[k] for k in KEY]): g.final for g in jobs.grade_assignments(spark, data_dir).collect()}
    assert {tuple(r)[1:7]: r.final_exact for r in found} == exact
