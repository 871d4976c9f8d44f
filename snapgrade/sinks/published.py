"""Tables that stay readable while new rows are written to them.

A published table is a folder with

* ``rows/version=<v>``: the rows that one run wrote, by partition if it has one;
* ``manifests/<n>``: a small file for each published state; the highest number counts;
* ``index/<v>``: after a run that replaced some partitions only, the version that
  holds each partition's rows.

A run first writes all its rows to a new version and then adds a manifest, in one
rename. Readers never look at versions that no manifest names. So they find one
complete table at every moment, also while a run writes and after one has failed.

Nothing is ever removed here, as someone may still read an older state.
``unused_folders`` lists what the latest state no longer needs, for a clean-up
at a time when nobody reads or publishes.
"""

from __future__ import annotations

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapgrade.sinks.tables import write_table

VERSION = "version"


class PublishedTable:
    """One published table by its folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _file(self, name: str) -> tuple[JavaObject, JavaObject]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        files, path = self._file(folder)
        return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []

    def _state(self) -> tuple[int, dict | None]:
        """The latest manifest and its number; 0 and None if nothing was published."""
        numbers = [name for name in self._names("manifests") if name.isdigit()]
        if not numbers:
            return 0, None
        files, path = self._file(f"manifests/{numbers[-1]}")
        stream = files.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(numbers[-1]), json.loads(text)

    def _switch(self, number: int, state: dict) -> None:
        """Make a state the latest; fails if another run has published the same number."""
        files, draft = self._file(f"manifests/_{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        _, path = self._file(f"manifests/{number:012d}")
        if files.exists(path) or not files.rename(draft, path):
            raise RuntimeError(f"another run has published to {self.path} meanwhile; run again")

    def _rows_of(self, version: str) -> str:
        return f"{self.path}/rows/{VERSION}={version}"

    def exists(self) -> bool:
        return self._state()[1] is not None

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Publish the whole table anew and return it as read back."""
        version = uuid.uuid4().hex
        write_table(df, self._rows_of(version), [partition_by] if partition_by else None)
        self._switch(self._state()[0] + 1, {
            "schema": df.schema.json(), "partition": partition_by, "versions": [version], "index": None})
        return self.read()

    def replace_parts(self, df: DataFrame, parts: DataFrame) -> DataFrame:
        """Publish the rows of some partitions anew and leave the others' files as they are.

        ``parts`` names the partitions, one a row. Those without rows in ``df`` become
        empty; ``df`` must have no rows of other partitions.
        """
        number, state = self._state()
        key, version = state["partition"], uuid.uuid4().hex
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        write_table(df.select(*schema.names), self._rows_of(version), [key])
        renewed = parts.select(key).distinct().withColumn(VERSION, F.lit(version))
        kept = self._index(state).alias("kept").join(
            renewed.alias("new"), F.col(f"kept.{key}").eqNullSafe(F.col(f"new.{key}")), "left_anti")
        state = {**state, "index": version}
        write_table(kept.unionByName(renewed).coalesce(1), f"{self.path}/index/{version}")
        in_use = [row[0] for row in self._index(state).select(VERSION).distinct().collect()]
        self._switch(number + 1, {**state, "versions": sorted({*in_use, version})})
        return self.read()

    def _index(self, state: dict) -> DataFrame:
        """Which version holds each partition's rows."""
        key = state["partition"]
        field = T.StructType.fromJson(json.loads(state["schema"]))[key]
        if state["index"]:
            schema = T.StructType([field, T.StructField(VERSION, T.StringType())])
            return self.spark.read.schema(schema).parquet(f"{self.path}/index/{state['index']}")
        return self._version_rows(state).select(key).distinct().withColumn(VERSION, F.lit(state["versions"][0]))

    def _version_rows(self, state: dict) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        return self.spark.read.schema(schema).parquet(self._rows_of(state["versions"][0])).select(*schema.names)

    def read(self) -> DataFrame:
        """The latest published state; it stays the same however long it is read."""
        state = self._state()[1]
        if state is None:
            raise FileNotFoundError(f"nothing was published to {self.path}")
        if not state["index"]:
            return self._version_rows(state)
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        rows = (
            self.spark.read.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())]))
            .option("basePath", f"{self.path}/rows").parquet(*map(self._rows_of, state["versions"])))
        index, key = self._index(state), state["partition"]
        current = (rows[VERSION] == index[VERSION]) & rows[key].eqNullSafe(index[key])
        return rows.join(index, current, "left_semi").select(*schema.names)

    def unused_folders(self) -> list[str]:
        """Folders that the latest state doesn't need: older versions, and those of runs that failed."""
        state = self._state()[1] or {"versions": [], "index": None}
        used = {f"{VERSION}={version}" for version in state["versions"]}
        rows = [f"{self.path}/rows/{name}" for name in self._names("rows") if name not in used]
        return rows + [f"{self.path}/index/{name}" for name in self._names("index") if name != state["index"]]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a published table as of now."""
    return PublishedTable(spark, path).read()
