"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of
documents is reduced to one row per digest, joined against the index by a
sort-merge anti join that reads the index as it lies, and the digests that are
new are appended.  Digests, never texts, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.common import BLANKS, partitions_for, read, spread, stored, with_row_ids
from promolens.session import work_folder
from promolens.sources.bucketed import open_bucketed


def text_digest() -> Column:
    """SHA-256 of the text with every run of blanks as one space; null as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "), 256))


class DigestIndex:
    """Digests seen so far, each with the document that was kept for it.

    ``location`` is a folder that all executors reach; opening an index that
    exists there continues it, with the number of buckets it was started with.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.table, self.buckets = open_bucketed(spark, location, "digest BINARY, keep_id BIGINT", "digest", buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """De-duplicate a batch and remember its new digests.

        Returns one row per document: doc_id, keep_id (the document that stays
        for this text: the smallest id of the batch that first brought it),
        group_size (documents of this batch with the text), kept, text_sha256.
        Texts are equal when they are after every run of blanks became one
        space; a null text counts as empty.  A document given again in a later
        batch under its own id stays kept; of rows with the same doc_id and text
        in one batch, one does.  Other columns of ``docs`` are not looked at.
        """
        found = self._add(docs.select(F.col("doc_id").alias("row_id"), "doc_id", "text"))
        return (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
                .select("doc_id", "keep_id", "group_size", (F.col("kept") & (F.col("copy") == 1)).alias("kept"), "text_sha256"))

    def first_rows(self, rows: DataFrame) -> DataFrame:
        """Add (row_id, doc_id, text) like a batch and return the row_ids that stay, one for each text."""
        return self._add(rows).where("kept").select("row_id")

    def _add(self, rows: DataFrame) -> DataFrame:
        """One row per doc_id and text, with the smallest row_id and how many times it was given."""
        part = spread("doc_id", partitions_for(rows)).alias("part")
        digests = stored(rows.select("row_id", "doc_id", part, text_digest().alias("digest")), "text_digests")
        digests = digests.groupBy("digest", "part", "doc_id").agg(F.min("row_id").alias("row_id"), F.count("*").alias("times"))
        # A text may have a third of all rows: its copies are counted in parts, and each part is told the result.
        parts = digests.groupBy("digest", "part").agg(F.min("doc_id").alias("keep_id"), F.sum("times").alias("group_size"))
        groups = parts.groupBy("digest").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                                             F.collect_list("part").alias("parts"))
        groups = stored(groups, "text_groups")
        new = groups.hint("merge").join(self.rows(), "digest", "left_anti").select("digest", "keep_id")
        new = stored(new, "new_digests")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        known = (groups.select("digest", "group_size", "parts").hint("merge").join(self.rows(), "digest")
                 .withColumn("part", F.explode("parts")).drop("parts"))
        return digests.join(known, ["digest", "part"]).select(
            "row_id", "doc_id", "times", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, location: str | None = None) -> DataFrame:
    """The documents that stay, one row for each text, with all their columns.

    ``location`` names an index to continue; without one, only copies within
    ``docs`` are dropped.
    """
    spark = docs.sparkSession
    index = DigestIndex(spark, location or work_folder(spark, "digest_index"))
    rows = with_row_ids(docs)
    first = index.first_rows(rows.select("row_id", "row.doc_id", "row.text"))
    return rows.join(first, "row_id", "left_semi").select("row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, over a new index."""
    docs = read(spark, folder, "documents")
    return DigestIndex(spark, work_folder(spark, "digest_index")).add(docs)
