"""Helpers shared by the operators: table access, stored intermediates and
the whole-text view of an Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.operators.sales import with_position
from promolens.session import work_folder
from promolens.sources.tables import table_path

# Characters between words: the ASCII blanks, so words can be cut on UTF-8 bytes.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with the columns it has."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back: later steps start from files that outlive any executor."""
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a doc_id that no other row has."""
    return docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def with_row_ids(docs: DataFrame) -> DataFrame:
    """(row_id, row): each row of ``docs`` as a struct under an id of its own.

    Row ids follow the order of doc_id and are the doc_ids themselves if those
    are unique.  Where a doc_id is null or repeated, rows are numbered in order
    of their values, so the same table always gets the same numbers, and stored.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    if has_own_ids(docs):
        return rows.withColumnRenamed("doc_id", "row_id")
    others = ["text", *(name for name, kind in docs.dtypes if name not in ("doc_id", "text") and "map<" not in kind)]
    values = {f"_value_{k}": F.col("row")[name] for k, name in enumerate(others)}
    numbered = with_position(rows.withColumns(values), ["doc_id", *values], "row_id")
    return stored(numbered.select("row_id", "row"), "numbered_rows")


def on_own_ids(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of an operator that needs a doc_id for each document.

    Rows without a doc_id, which come first, and rows that share one are
    documents of their own.
    """
    if has_own_ids(docs):
        return operator(docs.select("doc_id", "text"))
    rows = with_row_ids(docs)
    found = operator(rows.select(F.col("row_id").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "row_id")
    return rows.select("row_id", "row.doc_id").join(found, "row_id").drop("row_id")


def partitions_for(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which is set for the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(column: str, parts: int) -> Column:
    """One of ``parts`` numbers for the values of a column, to divide the rows of a large group."""
    return F.pmod(F.xxhash64(column), F.lit(parts))


class TextBlock(NamedTuple):
    """Whole texts of some rows as one run of UTF-8 bytes.

    Text ``i`` of the block is ``data[bounds[i]:bounds[i + 1]]`` and belongs to
    ``ids[i]``.
    """

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 20) -> Iterator[TextBlock]:
    """Cut Arrow batches of (id, text) into blocks of about ``max_bytes``.

    Work arrays are several times the text, so blocks bound the memory; a
    longer text is a block of its own.  A null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        text = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
        bounds = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(ids):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
            yield TextBlock(ids[row:end], data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
            row = end
