"""Session settings and shared storage locations.

The library works in UTC: every timestamp it produces is an instant, and
dates such as "the UTC day of a snapshot" are taken in UTC.  ``use_utc`` pins
the session time zone so that date functions agree with that.

Jobs that must survive executor loss cut their lineage with reliable
checkpoints or by writing tables to shared storage.  The shared folder is the
one the cluster names in ``spark.checkpoint.dir``; only when that is unset
(a local session, as in tests) does the library make a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; the library never forces them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all instants here are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_lines_in_place(spark: SparkSession) -> None:
    """Let joins use rows as they are spread if that is by some of the join's columns.

    Progress lines are spread by parts of courses and joined by file and by learner
    within them; by default Spark would move them again for each of these joins.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Whether driver and executors are one process that shares local folders."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, also set as Spark's checkpoint folder.

    Spark nests a new subfolder each time its checkpoint folder is set, so it
    is set once per session and left alone after that.  A cluster session that
    names no shared folder is an error: files written to one machine's disk
    would be missing on the others.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not folder and not runs_on_one_machine(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="snapgrade-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can inspect a path."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API."""
    if is_local(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
