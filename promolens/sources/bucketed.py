"""Tables bucketed by a key, to which only rows with new keys are added.

What is stored lies hashed and sorted by its key already.  New rows are shuffled
once, to where their keys would be, and meet the stored ones there; the stored
table is neither shuffled nor written again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.sources.tables import is_missing_path


def open_bucketed(spark: SparkSession, location: str, columns: str, key: str, buckets: int | None = None) -> tuple[str, int]:
    """Open the table at ``location``, or start it; returns its catalog name and number of buckets.

    A row is looked for in the bucket of its key only, so the number of buckets
    is stored beside the table: ``buckets`` is for a new one (by default the
    session's number of shuffle partitions), and a table with another number
    refuses it.
    """
    location = location.rstrip("/")
    settings = f"{location}.buckets"
    try:
        found = spark.read.schema("buckets int").parquet(settings).first()["buckets"]
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        found = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(found).alias("buckets")).write.parquet(settings)
    if buckets not in (None, found):
        raise ValueError(f"the table at {location} has {found} buckets, not {buckets}")
    # One catalog entry for each location, however often it is opened.
    name = f"bucketed_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {found} BUCKETS LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return name, found


class KeyedLog:
    """A report log that holds each submission once, under its row id ``key``."""

    def __init__(self, spark: SparkSession, location: str, like: DataFrame, key: str = "seq", buckets: int | None = None):
        self.spark, self.key, self.taken = spark, key, f"{location.rstrip('/')}.taken"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        self.table, self.buckets = open_bucketed(spark, location, columns, key, buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Append one row for each key that the log lacks; adding the same rows again changes nothing."""
        stored = self.rows()
        once = rows.select(*stored.columns).repartition(self.buckets, self.key).dropDuplicates([self.key])
        once.join(stored.select(self.key), self.key, "left_anti").select(*stored.columns).write.insertInto(self.table)

    def follow(self, path: str) -> int:
        """Add what has come to the log files under ``path`` since the last time;
        returns the number of files read.

        A file counts as new when its name, size or time is, so one that was
        exported again is read again.  Files are noted once their rows are
        stored: after a failure in between they are read twice, which adds nothing.
        """
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path", "modificationTime", "length"))
        try:
            files = files.join(self.spark.read.schema(files.schema).parquet(self.taken), files.columns, "left_anti")
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
        new = files.collect()
        if new:
            self.add(self.spark.read.schema(self.rows().schema).parquet(*[f["path"] for f in new]))
            self.spark.createDataFrame(new, files.schema).coalesce(1).write.mode("append").parquet(self.taken)
        return len(new)
