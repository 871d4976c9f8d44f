"""Published tables stay whole while runs write to them, fail or replace a part."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapgrade import jobs
from snapgrade.sinks.published import PublishedTable, read_published
from tests.frames import spark_rows


def rows(spark, values):
    return spark.createDataFrame(values, "course_code string, learner long")


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_failed_run_leaves_the_old_table(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "grades"))
    assert not table.exists()
    table.replace(rows(spark, [("007", 1), ("b", 2)]), "course_code")
    before = table.read()
    fails = F.when(F.col("id") == 999, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id"))
    broken = spark.range(1000).coalesce(1).select(F.lit("007").alias("course_code"), fails.alias("learner"))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(broken, "course_code")
    assert found(table.read()) == found(before) == [("007", 1), ("b", 2)]
    assert len(table.unused_folders()) == 1
    table.replace(rows(spark, [("c", 3)]), "course_code")
    # A state once read stays as it was.
    assert found(before) == [("007", 1), ("b", 2)]
    assert found(read_published(spark, str(tmp_path / "grades"))) == [("c", 3)]


def test_replacing_parts_writes_those_alone(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    table.replace(rows(spark, [("a", 1), ("b", 2), ("c", 3), (None, 4)]), "course_code")
    old = set(os.listdir(tmp_path / "t" / "rows"))
    changed = table.replace_parts(rows(spark, [("b", 20)]), spark.createDataFrame([("b",), ("c",)], "course_code string"))
    assert found(changed) == [("a", 1), ("b", 20), (None, 4)]
    new, = set(os.listdir(tmp_path / "t" / "rows")) - old
    assert [name for name in os.listdir(tmp_path / "t" / "rows" / new) if "=" in name] == ["course_code=b"]
    changed = table.replace_parts(rows(spark, [(None, 5), ("d", 6)]), spark.createDataFrame([(None,), ("d",)], "course_code string"))
    assert found(changed) == [("a", 1), ("b", 20), ("d", 6), (None, 5)]
    table.replace(rows(spark, []), "course_code")
    assert found(table.read()) == []


def test_one_run_at_a_time_may_publish(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    table.replace(rows(spark, [("a", 1)]))
    state = table._state()[1]
    with pytest.raises(RuntimeError, match="another run"):
        table._switch(1, state)
    assert found(table.read()) == [("a", 1)]


def test_late_exports_are_merged_into_the_snapshots(spark, small_dir, tmp_path):
    expected, path = spark_rows(jobs.ingest_progress_reports(spark, small_dir)), str(tmp_path / "snapshots")
    for _ in range(2):
        assert spark_rows(jobs.upsert_snapshots(spark, small_dir, table_dir=path)) == expected
