"""Usual orders of activities against a search through every learner's completions. All learners are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest

from snapgrade.operators.orders import usual_orders

SCHEMA = ("course_code string, last_name string, first_name string, primary_email string, school_email string, student_id string, "
          "activity string, snapshot_time timestamp, pct double")


def searched(rows, min_share, max_length):
    done = defaultdict(dict)
    for course, *who, activity, time, pct in rows:
        if pct >= 100:
            held = done[course, tuple(who)]
            held[activity] = min(held.get(activity, time), time)
    support, learners = Counter(), Counter(course for course, _ in done)
    for (course, _), held in done.items():
        steps = [[a for a in held if held[a] == time] for time in sorted(set(held.values()))]
        for length in range(2, max_length + 1):
            for i in range(len(steps) - length + 1):
                support.update((course, chain) for chain in product(*steps[i:i + length]))
    return {key: (n, n / learners[key[0]]) for key, n in support.items() if n / learners[key[0]] >= min_share}


@pytest.mark.parametrize("min_share, max_length", [(0.3, 4), (0.05, 2)])
def test_orders_equal_a_full_search(spark, min_share, max_length):
    pick, start, rows = random.Random(3), datetime(2024, 9, 1), []
    for course, n in product("CD", range(40)):
        # Most learners follow the planted order a, b, c, d; the rest work in any order, some steps at once.
        order = list("abcdef") if n % 4 else pick.sample("abcdef", 6)
        day = 0
        for activity in order[:pick.randrange(7)]:
            day += pick.choice([0, 1, 1, 1])
            rows += [(course, "L", str(n), "", "", "", activity, start + timedelta(days=day + late), pct) for late, pct in ((-1, 50.0), (0, 100.0), (3, 100.0))]
    found = {(r.course_code, tuple(r.activities)): (r.learners, r.share) for r in usual_orders(spark.createDataFrame(rows, SCHEMA), min_share, max_length).collect()}
    assert ("C", ("a", "b")) in found and found == searched(rows, min_share, max_length)


def test_no_completions_no_orders(spark):
    assert usual_orders(spark.createDataFrame([], SCHEMA), 0.2, 3).collect() == []


def test_only_numbers_are_kept_for_each_step(spark, monkeypatch):
    rows = [("C", "L", str(n), "", "", "", activity, datetime(2024, 9, day), 100.0) for n in range(3) for day, activity in enumerate("abc", 1)]
    completions, kept = spark.createDataFrame(rows, SCHEMA), []
    checkpoint = type(completions).checkpoint
    monkeypatch.setattr(type(completions), "checkpoint", lambda df, *args: kept.append(dict(df.dtypes)) or checkpoint(df, *args))
    assert usual_orders(completions, 0.5, 3).count() == 3
    steps = [types for types in kept if "step" in types]
    assert steps and all(t in ("int", "bigint") for types in steps for t in types.values())
