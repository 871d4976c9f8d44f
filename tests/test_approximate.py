"""Approximate reports, checked against exact answers within their error bounds.

Distinct counts must be within 2% of the exact count.  A quantile must be a
value whose rank among the group's sorted values lies within 1% of the group
size from the exact rank q × n; ranks are whole numbers, so the nearest whole
rank is allowed as well.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from snapgrade import jobs
from snapgrade.sql import over_common
from tests.frames import duck_connection

KEYS = "last_name, first_name, primary_email, school_email, student_id"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def rank_distance(values: list[float], value: float, q: float) -> float:
    lo = bisect_left(values, value) + 1
    hi = bisect_right(values, value)
    assert hi >= lo, f"{value} is not among the values"
    target = q * len(values)
    if lo <= target <= hi:
        return 0.0
    return min(abs(lo - target), abs(hi - target))


def check_quantiles(got_rows, exact: dict, quantiles: dict[str, float]) -> None:
    assert {r[0] for r in got_rows} == set(exact)
    for row in got_rows:
        key, n, found = row[0], row[1], row[2:]
        values = sorted(exact[key])
        assert n == len(values)
        for (name, q), value in zip(quantiles.items(), found):
            assert rank_distance(values, value, q) <= 0.01 * n + 1, (key, name, value)


def grouped(rows) -> dict:
    out = defaultdict(list)
    for *key, value in rows:
        out[tuple(key)].append(value)
    return out


def test_activity_pct_quantiles(spark, data_dir):
    con = duck_connection(data_dir)
    latest = con.sql(over_common(f"""
        SELECT course_code, activity, pct FROM snap
        QUALIFY row_number() OVER (PARTITION BY course_code, {KEYS}, activity
                                   ORDER BY snapshot_time DESC, file_name DESC) = 1""")).fetchall()
    exact = grouped(latest)
    got = [((r.course_code, r.activity), r.n, r.p50, r.p90)
           for r in jobs.activity_pct_quantiles_approx(spark, data_dir).collect()]
    check_quantiles(got, exact, {"p50": 0.5, "p90": 0.9})


def test_grade_quantiles(spark, data_dir):
    con = duck_connection(data_dir)
    totals = con.sql(over_common("SELECT course_code, total FROM grades WHERE total IS NOT NULL")).fetchall()
    exact = grouped(totals)
    got = [((r.course_code,), r.n, r.p25, r.p50, r.p75, r.p90)
           for r in jobs.grade_quantiles_approx(spark, data_dir).collect()]
    check_quantiles(got, exact, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})


def test_distinct_learners(spark, data_dir):
    con = duck_connection(data_dir)
    exact = {
        c: (files, learners)
        for c, files, learners in con.sql(over_common(f"""
            SELECT g.course_code, count(DISTINCT g.file_name),
              count(DISTINCT (l.{KEYS.replace(', ', ', l.')}))
            FROM pgood g LEFT JOIN pgl l ON l.file_name = g.file_name GROUP BY g.course_code""")).fetchall()
    }
    got = {r.course_code: (r.files, r.learners) for r in jobs.distinct_learners_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for course, (files, learners) in exact.items():
        assert got[course][0] == files
        assert abs(got[course][1] - learners) <= 0.02 * learners, course


def test_daily_active_learners(spark, data_dir):
    con = duck_connection(data_dir)
    exact = {
        (c, d): (files, learners)
        for c, d, files, learners in con.sql(over_common(f"""
            SELECT g.course_code, g.snapshot_time::DATE, count(DISTINCT g.file_name),
              count(DISTINCT (l.{KEYS.replace(', ', ', l.')}))
            FROM pgood g LEFT JOIN pgl l ON l.file_name = g.file_name
            GROUP BY g.course_code, g.snapshot_time::DATE""")).fetchall()
    }
    got = {(r.course_code, r.day): (r.files, r.learners) for r in jobs.daily_active_learners_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, (files, learners) in exact.items():
        assert got[key][0] == files
        assert abs(got[key][1] - learners) <= 0.02 * learners, key
