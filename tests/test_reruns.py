"""Jobs see what is there when they run, and replace all that they wrote before."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from snapgrade import jobs
from snapgrade.config import new_work_dir
from snapgrade.model import KEY
from snapgrade.operators.identity import identity_clusters


@pytest.fixture
def term(small_dir, tmp_path):
    """A copy of the small tables that a test may change."""
    for name in ("progress_lines", "roster_lines", "uploads", "grading_policies", "zone_offsets"):
        os.makedirs(tmp_path / f"{name}.parquet")
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    return str(tmp_path)


def test_a_new_export_is_seen_by_the_next_query(spark, term):
    before = jobs.snapshot_times(spark, term).count()
    lines = spark.read.parquet(f"{term}/progress_lines.parquet")
    one = lines.agg(F.min("file_name")).first()[0]
    lines.where(F.col("file_name") == one).withColumn("file_name", F.lit("new_progress_2024-12-19_1200.csv")).write.mode("append").parquet(
        f"{term}/progress_lines.parquet")
    assert jobs.snapshot_times(spark, term).count() == before + 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_a_rerun_leaves_no_rows_of_a_course_that_turned_bad(spark, term, tmp_path):
    out = str(tmp_path / "out")
    first = {r[0] for r in jobs.grade_assignments(spark, term, out).select("course_code").distinct().collect()}
    gone = min(first)
    rest = spark.read.parquet(f"{term}/roster_lines.parquet").where(F.col("course_code") != gone).collect()
    spark.createDataFrame(rest).write.mode("overwrite").parquet(f"{term}/roster_lines.parquet")
    again = {r[0] for r in jobs.grade_assignments(spark, term, out).select("course_code").distinct().collect()}
    assert again == first - {gone}


def test_header_roles_read_only_header_lines(spark, small_dir):
    plan = jobs.column_roles(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(line_no,1)" in plan


def test_shared_folder_does_not_move(spark):
    assert len({len(new_work_dir(spark, "x")) for _ in range(200)}) == 1


def test_a_long_chain_of_identities_is_one_cluster(spark):
    # Made-up learners: each shares an email with the next one and nothing with others.
    linked = [(f"L{i}", "F", f"m{i // 2}@example.com", f"m{(i + 1) // 2}@example.edu", "") for i in range(500)]
    found = identity_clusters(spark.createDataFrame([*linked, ("Alone", "A", "", "", "")], KEY)).collect()
    assert {r.cluster_size for r in found if r.last_name != "Alone"} == {500}
    assert [(r.cluster_size, r.rep_last_name) for r in found if r.last_name == "Alone"] == [(1, "Alone")]
