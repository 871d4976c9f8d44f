"""A result table replaced one course at a time, readable at any moment.

Each micro-batch recomputes the courses it touched and writes their rows
under ``rows/course_code=<c>/version=<batch>``, and records the touched
courses under ``versions/version=<batch>``.  A reader takes, per course, the
rows of the latest recorded version, so a course whose new result is empty
(for example, every file turned out bad) correctly reads as empty, and a
replayed batch rewrites exactly the same partitions.  Writes replace only
the partitions they contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapgrade.config import path_exists

SCOPE = "course_code"
VERSION = "version"


class VersionedTable:
    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]

    def _rows_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])

    def _versions_schema(self) -> T.StructType:
        return T.StructType([T.StructField(SCOPE, T.StringType()), T.StructField(VERSION, T.LongType())])

    def write(self, rows: DataFrame, scopes: DataFrame, version: int) -> None:
        """Replace the rows of ``scopes`` (a ``course_code`` column) as ``version``."""
        (
            rows.select(*self.columns)
            .withColumn(VERSION, F.lit(version).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SCOPE, VERSION)
            .parquet(f"{self.path}/rows")
        )
        (
            scopes.select(SCOPE)
            .distinct()
            .withColumn(VERSION, F.lit(version).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(f"{self.path}/versions")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per course, the rows of its latest version."""
        if not path_exists(spark, f"{self.path}/versions"):
            return spark.createDataFrame([], self.schema)
        latest = (
            spark.read.schema(self._versions_schema())
            .parquet(f"{self.path}/versions")
            .groupBy(SCOPE)
            .agg(F.max(VERSION).alias(VERSION))
        )
        if not path_exists(spark, f"{self.path}/rows"):
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self._rows_schema()).parquet(f"{self.path}/rows")
        return rows.join(latest, [SCOPE, VERSION], "left_semi").select(*self.columns)
