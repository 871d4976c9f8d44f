"""Write and read result tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Partitions that one task writes side by side. Beyond them Spark sorts a task's remaining rows first.
OPEN_PARTITIONS = 256
OPEN_PARTITIONS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``, whatever the session's overwrite mode.

    Partitions that have no rows any more go too.  A task keeps the files of its
    partitions open, so that it need not sort (and spill) all its rows by partition.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    settings = df.sparkSession.conf
    before = settings.get(OPEN_PARTITIONS_SETTING)
    settings.set(OPEN_PARTITIONS_SETTING, OPEN_PARTITIONS)
    try:
        writer.parquet(path)
    finally:
        settings.set(OPEN_PARTITIONS_SETTING, before)


def read_table(spark: SparkSession, path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """Read a written table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*columns)
