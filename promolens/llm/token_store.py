"""Token ids on disk as compressed byte planes.

Ids of whole documents are gathered into chunks.  A chunk is cut into blocks
of fixed size, each block is transposed so that all lowest bytes stand
together, then all second bytes and so on, and every plane is compressed by
itself: the upper planes of small ids nearly vanish.  Chunks are rows of a
Parquet table, so Spark's commit protocol guards the writes and any store
works; the chunk index says which documents and ids a chunk holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.llm.common import read, text_blocks
from promolens.llm.encoding import encoder, tokenizer_file
from promolens.session import work_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CHUNKS = ("part int, chunk int, first_doc bigint, last_doc bigint, n_ids bigint, "
          "doc_ids array<bigint>, lengths array<bigint>, planes array<binary>")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Blocks of 65,536 unsigned 32-bit ids as four compressed byte planes each."""
    pack, planes = zstandard.ZstdCompressor(level=3), []
    for i in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[i:i + BLOCK_IDS].astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T)
        planes += [pack.compress(plane.tobytes()) for plane in block]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack, blocks = zstandard.ZstdDecompressor(), []
    for i in range(0, len(planes), 4):
        rows = [np.frombuffer(unpack.decompress(p), dtype=np.uint8) for p in planes[i:i + 4]]
        blocks.append(np.ascontiguousarray(np.stack(rows).T).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, dtype="<u4")


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaces: bool = True) -> None:
    """Encode every whole text, end it with ``end_id`` and write the chunks to
    ``path`` in ascending doc_id order.

    A null or empty text is one end id.  Documents that share a doc_id are all
    written, next to each other.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer, spaces), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def chunk() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(ids), dtype="<u4")
            row = {"part": part, "chunk": number, "first_doc": doc_ids[0], "last_doc": doc_ids[-1],
                   "n_ids": len(joined), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids],
                   "planes": to_planes(joined)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for block in text_blocks(batches):
            raw = block.data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(block.bounds[:-1], block.bounds[1:])]
            for doc_id, x in zip(block.ids.tolist(), encode(texts)):
                doc_ids.append(doc_id)
                ids.append(x + end)
                size += len(x) // 4 + 1
                if size >= CHUNK_IDS:
                    yield chunk()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if doc_ids:
            yield chunk()

    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_doc", pa.int64()),
                        ("last_doc", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(chunks, CHUNKS).write.option("compression", "none").parquet(path))


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each chunk lies: part, chunk, first_doc, last_doc, n_ids and
    start, the number of ids in all chunks before it."""
    chunks = spark.read.schema(CHUNKS).parquet(path).select("part", "chunk", "first_doc", "last_doc", "n_ids")
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.join(parts, "part").withColumn(
        "start", F.col("part_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).drop("part_start")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens, ids_crc32 per document."""
    schema = "part int, chunk int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, chunk, doc_ids, lengths, planes = (c[0].as_py() for c in batch.slice(row, 1).columns)
                raw, ends = from_planes(planes).tobytes(), np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(doc_ids), pa.int32()), "chunk": pa.array([chunk] * len(doc_ids), pa.int32()),
                    "doc_id": doc_ids, "place": starts, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]})

    found = (spark.read.schema(CHUNKS).parquet(path).select("part", "chunk", "doc_ids", "lengths", "planes")
             .mapInArrow(documents, schema))
    return found.join(chunk_index(spark, path).select("part", "chunk", "start"), ["part", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents and report each document's from the files."""
    path = work_folder(spark, "token_ids")
    write_ids(read(spark, folder, "documents"), path, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_ids(spark, path)
