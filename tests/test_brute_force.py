"""Jobs without a SQL statement, checked against plain Python versions.

Each test computes the same answer the slow, obvious way on the driver over
the small test tables, and compares it with the distributed job.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from snapgrade import jobs
from snapgrade.model import KEY
from snapgrade.operators import uploads as upload_ops
from snapgrade.plans.gradebook import Gradebook
from snapgrade.sources.tables import load_tables
from tests.frames import diff, normalize_rows, same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_identity_clusters_match_union_find(spark, data_dir):
    gb = Gradebook(load_tables(spark, data_dir))
    nodes = sorted({tuple(r) for r in gb.good_progress_lines.select(*KEY).union(gb.enrolled.select(*KEY)).collect()})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    owner = {}
    for n in nodes:
        last, first, primary, school, sid = n
        for value in (("id", sid), ("pe", (primary or "").lower()), ("se", (school or "").lower())):
            if not value[1]:
                continue
            if value in owner:
                a, b = find(owner[value]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[value] = n
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = sorted((*n, len(members[find(n)]), *min(members[find(n)])) for n in nodes)
    got = spark_rows(jobs.learner_identity_clusters(spark, data_dir))
    assert same_rows(got, want), diff(got, want)


def test_overtaken_exports_match_pair_count(spark, data_dir):
    gb = Gradebook(load_tables(spark, data_dir))
    lag = upload_ops.upload_lag(gb.snapshot_times, gb.tables.uploads)
    rows = lag.collect()
    want = []
    for r in rows:
        overtaken = sum(
            1
            for o in rows
            if o["course_code"] == r["course_code"]
            and o["snapshot_time"] > r["snapshot_time"]
            and o["first_uploaded_at"] < r["first_uploaded_at"]
        )
        if r["lag_hours"] > 48 or overtaken > 0:
            want.append((r["course_code"], r["file_name"], r["snapshot_time"], r["first_uploaded_at"], r["lag_hours"], overtaken))
    got = spark_rows(jobs.late_uploads(spark, data_dir))
    assert same_rows(got, normalize_rows(want)), diff(got, normalize_rows(want))


def test_top_penalized_learners_match_full_sort(spark, data_dir):
    gb = Gradebook(load_tables(spark, data_dir))
    sums = defaultdict(lambda: [0, 0])
    for r in gb.credits.select("course_code", *KEY, "gain", "credit_h").collect():
        s = sums[(r["course_code"], *[r[k] for k in KEY])]
        s[0] += r["gain"] or 0
        s[1] += r["credit_h"] or 0
    by_course = defaultdict(list)
    for key, (gain, credit_h) in sums.items():
        lost_h = gain * 100 - credit_h
        if lost_h > 0:
            by_course[key[0]].append((-lost_h, key[1:], gain, credit_h))
    want = []
    for course, items in by_course.items():
        for rank, (neg_lost, learner, gain, credit_h) in enumerate(sorted(items)[:10], start=1):
            want.append((course, rank, *learner, gain, credit_h / 100, -neg_lost / 100))
    got = spark_rows(jobs.top_penalized_learners(spark, data_dir))
    assert same_rows(got, normalize_rows(want)), diff(got, normalize_rows(want))


def test_penalty_what_if_at_policy_rate_is_the_grade(spark, data_dir):
    grades = jobs.grade_assignments(spark, data_dir)
    what_if = jobs.penalty_what_if(spark, data_dir)
    # At the roster file's own rate the what-if grade is the grade itself.
    joined = grades.join(what_if, ["roster_file", *KEY, "penalty_pct"]).select(
        grades["total"].alias("t1"), what_if["total"].alias("t2"), grades["final"].alias("f1"), what_if["final"].alias("f2")
    )
    rows = joined.collect()
    assert rows
    for r in rows:
        assert r["t1"] == pytest.approx(r["t2"]) and r["f1"] == pytest.approx(r["f2"])
    # Every learner gets every rate.
    assert what_if.count() == 5 * grades.count()


def test_incremental_merge_equals_full_rebuild(spark, small_dir):
    work = tempfile.mkdtemp(prefix="merge-")
    for cutoff in ["2024-09-15T00:00:00", "2024-11-01T00:00:00"]:
        merged = spark_rows(jobs.upsert_snapshots(spark, small_dir, cutoff, table_dir=f"{work}/snap-{cutoff[:10]}"))
        full = spark_rows(jobs.ingest_progress_reports(spark, small_dir))
        assert merged == full, diff(merged, full)
        regraded = spark_rows(jobs.regrade_after_uploads(spark, small_dir, cutoff, table_dir=f"{work}/grades-{cutoff[:10]}"))
        graded = spark_rows(jobs.grade_assignments(spark, small_dir))
        assert regraded == graded, diff(regraded, graded)


def split_lines(src: str, dst: str, table: str, parts: int = 3) -> None:
    """Write a line table as several files, whole uploaded files per part."""
    data = pq.read_table(f"{src}/{table}.parquet")
    names = sorted(set(data.column("file_name").to_pylist()))
    for i in range(parts):
        chosen = set(names[i::parts])
        mask = [n in chosen for n in data.column("file_name").to_pylist()]
        pq.write_table(data.filter(mask), f"{dst}/{table}_{i}.parquet")


def test_stream_grades_restart_equals_batch(spark, small_dir):
    source = tempfile.mkdtemp(prefix="stream-source-")
    split_lines(small_dir, source, "progress_lines")
    split_lines(small_dir, source, "roster_lines")
    work = tempfile.mkdtemp(prefix="stream-work-")
    # A planned stop after the first batch, then a restart from the checkpoint.
    jobs.stream_grades(spark, small_dir, source_dir=source, work_dir=work, max_files=1, stop_after=1)
    got = spark_rows(jobs.stream_grades(spark, small_dir, source_dir=source, work_dir=work, max_files=1))
    want = spark_rows(jobs.grade_assignments(spark, small_dir))
    assert same_rows(got, want), diff(got, want)


def test_stream_quarantine_equals_batch(spark, small_dir):
    source = tempfile.mkdtemp(prefix="stream-source-")
    split_lines(small_dir, source, "progress_lines")
    split_lines(small_dir, source, "roster_lines")
    got = spark_rows(jobs.stream_quarantine(spark, small_dir, source_dir=source, max_files=2))
    gb = Gradebook(load_tables(spark, small_dir))
    want = spark_rows(gb.quarantine.select("kind", "course_code", "file_name", "line_no", "reason"))
    assert same_rows(got, want), diff(got, want)


def split_rows(src: str, dst: str, table: str, order) -> None:
    """Write a table as several files, one per value of ``order(row)``, in ascending order."""
    data = pq.read_table(f"{src}/{table}.parquet")
    rows = data.to_pylist()
    labels = [order(r) for r in rows]
    for i, label in enumerate(sorted(set(labels))):
        mask = [x == label for x in labels]
        pq.write_table(data.filter(mask), f"{dst}/{table}_{i}.parquet")


def test_stream_ingest_progress_headers_last_restart_equals_batch(spark, small_dir):
    source = tempfile.mkdtemp(prefix="stream-source-")
    # Data lines arrive first, spread over two files; every header line arrives last.
    split_rows(small_dir, source, "progress_lines", lambda r: 2 if r["line_no"] == 1 else r["line_no"] % 2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.stream_ingest_progress(spark, small_dir, source_dir=source, work_dir=work, max_files=1, stop_after=1)
    got = spark_rows(jobs.stream_ingest_progress(spark, small_dir, source_dir=source, work_dir=work, max_files=1))
    want = spark_rows(jobs.ingest_progress_reports(spark, small_dir, output_dir=tempfile.mkdtemp(prefix="batch-")))
    assert same_rows(got, want), diff(got, want)


def test_stream_late_gains_newest_first_equals_batch(spark, small_dir):
    source = tempfile.mkdtemp(prefix="stream-source-")
    # Rosters first, then progress exports with the newest file names first, so
    # older snapshots arrive after newer ones and earlier alerts get replaced.
    names = sorted(set(pq.read_table(f"{small_dir}/progress_lines.parquet").column("file_name").to_pylist()))
    rank = {n: i for i, n in enumerate(reversed(names))}
    split_rows(small_dir, source, "roster_lines", lambda r: 0)
    split_rows(small_dir, source, "progress_lines", lambda r: rank[r["file_name"]] // max(1, len(names) // 3))
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.stream_late_gains(spark, small_dir, source_dir=source, work_dir=work, max_files=1, stop_after=2)
    got = spark_rows(jobs.stream_late_gains(spark, small_dir, source_dir=source, work_dir=work, max_files=1))
    late = jobs.late_credit(spark, small_dir)
    want = spark_rows(late.where((late.days_late > 0) & (late.gain != 0)))
    assert same_rows(got, want), diff(got, want)


def test_stream_upload_counts_restart_equals_batch(spark, small_dir):
    source = tempfile.mkdtemp(prefix="stream-source-")
    # Upload rows in three interleaved files, so a day's rows come in separate batches.
    counter = iter(range(10**9))
    split_rows(small_dir, source, "uploads", lambda r: next(counter) % 3)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.stream_upload_counts(spark, small_dir, source_dir=source, work_dir=work, max_files=1, stop_after=1)
    got = spark_rows(jobs.stream_upload_counts(spark, small_dir, source_dir=source, work_dir=work, max_files=1))
    counts = defaultdict(lambda: [0, set()])
    for r in pq.read_table(f"{small_dir}/uploads.parquet").to_pylist():
        at = r["uploaded_at"]
        cell = counts[(r["course_code"], r["kind"], at.astimezone(timezone.utc).date() if at else None)]
        cell[0] += 1
        cell[1].add(r["file_name"])
    want = normalize_rows((c, k, d, n, len(f)) for (c, k, d), (n, f) in counts.items())
    assert same_rows(got, want), diff(got, want)
