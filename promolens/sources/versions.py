"""Tables that stay readable while they change.

A stream changes the totals of a few outlets at a time.  Each change is written
as one more version that holds the changed keys only, and a small pointer file
that names the versions to read is switched once everything is in place.  A
reader so gets one whole version, whatever is being written, and a small change
costs what it changes.  Once the changes have grown as large as the table, the
next version holds the whole table again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_CHANGES = 50  # versions after which the whole table is written again, however small they were


class VersionedTable:
    """A table under ``path`` whose rows are replaced by key.

    ``key`` names the columns that a change is about: all rows of a changed key
    are replaced together, and keys may be null.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark, self.path, self.key = spark, path.rstrip("/"), list(key)

    def state(self) -> dict | None:
        """What the pointer says: version, batch, schema and the folders to read; None before the first version."""
        current = self._path("current")
        system = current.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not system.exists(current):
            return None
        source = system.open(current)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """The rows of the latest version."""
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"nothing was published to {self.path} yet")
        return self._rows(state)

    def batch(self) -> int:
        """The batch that was published last, -1 before the first."""
        state = self.state()
        return -1 if state is None else state["batch"]

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Publish ``rows`` as the whole table."""
        self._publish(rows, None, batch)

    def update(self, keys: DataFrame, rows: DataFrame, batch: int) -> None:
        """Publish a change: ``rows`` are now all rows of the distinct ``keys``,
        which may have none.  A batch that was published before changes nothing."""
        state = self.state()
        if state is not None and state["batch"] >= batch:
            return
        if state is None:
            self._publish(rows, None, batch)
            return
        changed = keys.select(*self.key).count()
        if len(state["changes"]) >= MAX_CHANGES or state["changed"] + changed > state["rows"]:
            kept = self._without(self._rows(state), keys.select(*self.key))
            self._publish(kept.unionByName(rows.select(*kept.columns)), None, batch)
        else:
            self._publish(self._joined(keys.select(*self.key), rows), {**state, "changed": state["changed"] + changed}, batch)

    def _named(self, keys: DataFrame) -> tuple[DataFrame, Column]:
        """``keys`` under names of their own, and the condition that they are those of a row."""
        same = F.lit(True)
        for k in self.key:
            keys = keys.withColumnRenamed(k, f"_key_{k}")
            same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
        return keys, same

    def _without(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return rows.join(*self._named(keys), "left_anti")

    def _joined(self, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Changed keys with their rows; a key without any has one row that says so."""
        keys, same = self._named(keys)
        both = keys.join(rows.withColumn("_present", F.lit(True)), same, "left")
        return both.select(*[F.col(f"_key_{k}").alias(k) for k in self.key], *[c for c in rows.columns if c not in self.key],
                           F.coalesce("_present", F.lit(False)).alias("_present"))

    def _rows(self, state: dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        whole = self.spark.read.schema(schema).parquet(state["whole"])
        if not state["changes"]:
            return whole
        stored = StructType.fromJson(state["schema"]).add("_present", "boolean").add("_version", "long")
        changes = self.spark.read.schema(stored).parquet(*state["changes"])
        newest = changes.groupBy(*self.key).agg(F.max("_version").alias("_newest"))
        keys, same = self._named(newest)
        latest = changes.join(keys, same & (F.col("_version") == F.col("_newest")), "left_semi")
        return self._without(whole, newest).unionByName(latest.where("_present").select(*whole.columns))

    def _publish(self, rows: DataFrame, before: dict | None, batch: int) -> None:
        """Write a version, whole or on top of the one ``before``, and point to it."""
        state = self.state()
        version = 1 if state is None else state["version"] + 1
        folder = f"{self.path}/versions/{version:08d}-{uuid.uuid4().hex[:8]}"
        if before is None:
            rows.write.parquet(folder)
            size = self.spark.read.schema(rows.schema).parquet(folder).count()
            state = {"whole": folder, "changes": [], "rows": size, "changed": 0, "schema": rows.schema.jsonValue()}
        else:
            rows.withColumn("_version", F.lit(version).cast("long")).write.parquet(folder)
            state = {**before, "changes": [*before["changes"], folder]}
        self._point(json.dumps({**state, "version": version, "batch": batch}))

    def _point(self, text: str) -> None:
        """Replace the pointer file in one step, by renaming a new one over it."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsc.hadoopConfiguration()
        current, new = self._path("current"), self._path(f"_new-{uuid.uuid4().hex}")
        system = current.getFileSystem(conf)
        out = system.create(new)
        out.write(bytearray(text.encode()))
        out.close()
        rename = getattr(hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        hadoop.FileContext.getFileContext(system.getUri(), conf).rename(system.makeQualified(new), system.makeQualified(current), options)
