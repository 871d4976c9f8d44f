"""Lockstep learners, near names and research codes against plain Python.

All names, emails, ids and the secret are made up for the tests.
"""

from __future__ import annotations

import hmac
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from snapgrade import jobs
from snapgrade.model import KEY
from snapgrade.operators import names, research
from tests.frames import spark_rows

GAINS = "course_code string, last_name string, first_name string, primary_email string, school_email string, student_id string, file_name string, activity string, gain long"


def learner(r):
    return tuple(r[k] for k in KEY)


def pairs_in_step(rows, similarity, min_gains):
    """Every pair of every course, compared in full."""
    held = defaultdict(set)
    for r in rows:
        if r["gain"] > 0:
            held[r["course_code"], learner(r)].add((r["file_name"], r["activity"], r["gain"]))
    found = {}
    for (a, one), (b, two) in combinations(sorted(held.items()), 2):
        if a[0] == b[0] and min(len(one), len(two)) >= min_gains:
            common = len(one & two)
            share = common / (len(one) + len(two) - common)
            if share >= similarity:
                found[a[0], *a[1], *b[1]] = (len(one), len(two), common, share)
    return found


def in_step(df):
    return {tuple(r)[:11]: tuple(r)[11:] for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_lockstep_of_given_courses(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = [r.asDict() for r in jobs.point_increments(spark, folder).collect()]
    assert in_step(jobs.lockstep_learners(spark, folder, 0.1, 3)) == pairs_in_step(rows, 0.1, 3)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    pick = random.Random(7)
    word = lambda: "".join(pick.choice("abé杰 ") for _ in range(pick.choice([0, 1, 2, 3, 5, 8, 14])))
    wanted = [("C", word(), word()) for _ in range(150)]
    changed = lambda text: "".join(pick.choice(["", "a", c + "b"]) if pick.random() < 0.1 else c for c in text)
    listed = [("C", changed(a), changed(b)) for _, a, b in wanted] + [("C", word(), word()) for _ in range(100)] + [("D", *w[1:]) for w in wanted]
    columns = "course_code string, last string, first string"
    found = {tuple(r) for r in names.near_names(spark.createDataFrame(wanted, columns), spark.createDataFrame(listed, columns)).collect()}
    expected = set()
    for _, last, first in wanted:
        for course, other_last, other_first in listed:
            apart = edits(last, other_last) + edits(first, other_first)
            if course == "C" and last + first and 5 * apart <= len(last + first):
                expected.add(("C", last, first, other_last, other_first, apart))
    assert any(row[-1] > 1 for row in expected) and found == expected


def test_misspelt_learners_are_suggested(spark):
    schema = "roster_file string, " + ", ".join(f"{k} string" for k in KEY)
    without = spark.createDataFrame([("r.csv", " Lindqvist", "Maja", "m@example.com", "", "7"), ("r.csv", "", " ", "", "", "")], schema)
    unenrolled = spark.createDataFrame([
        ("r.csv", "lindkvist", "Maja", "old@example.com", "", "7"), ("r.csv", "Lindqvist", "Maya", "", "", ""),
        ("r.csv", "Lundberg", "Maja", "", "", "7"), ("r.csv", "", "", "", "", ""), ("other.csv", "Lindqvist", "Maja", "", "", "7")], schema)
    rosters = spark.createDataFrame([("C", "r.csv"), ("C", "other.csv")], "course_code string, file_name string")
    found = names.lost_progress_suggestions(without, unenrolled, rosters).select("found_last_name", "found_first_name", "edits", "same_student_id")
    assert spark_rows(found) == [("Lindqvist", "Maya", 1, False), ("lindkvist", "Maja", 1, True)]


@pytest.mark.parametrize("secret", ["", "made-up secret", "é" * 60])
def test_keyed_hash(spark, secret):
    row, = spark.createDataFrame([("Zoë 杰",)], "text string").select(research.keyed_hash(secret, F.col("text"))).collect()
    assert row[0] == hmac.digest(secret.encode(), "Zoë 杰".encode(), "sha256").hex()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_research_codes_follow_learners(spark, data_root, tables, tmp_path):
    folder = f"{data_root}/{tables}"
    history = jobs.progress_history(spark, folder).drop("snapshots")
    clusters = {learner(r): tuple(r[f"rep_{k}"] for k in KEY) for r in jobs.learner_identity_clusters(spark, folder).collect()}
    extract = jobs.research_extract(spark, folder, "one", str(tmp_path))
    assert extract.columns == ["learner_code", "course_code", "activity", "valid_from", "valid_to", "pct", "points"]
    rest = lambda r: tuple(r[c] for c in extract.columns[1:])

    def profiles(rows, who):
        """What is said of each learner, without the name."""
        held = defaultdict(Counter)
        for r in rows:
            held[who(r)][rest(r)] += 1
        return Counter(frozenset(h.items()) for h in held.values())

    first = extract.collect()
    assert profiles(first, lambda r: r.learner_code) == profiles(history.collect(), lambda r: clusters[learner(r)])
    again, other = (jobs.research_extract(spark, folder, secret).collect() for secret in ("one", "two"))
    assert Counter(again) == Counter(first)
    assert not {r.learner_code for r in first} & {r.learner_code for r in other}
