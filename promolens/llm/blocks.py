"""Questions that blocks of documents put to each other.

Finding repeats needs every position of every text to meet its equals.  To
keep that small, documents are gathered into blocks that follow the order of
doc_id; a block sends each bucket of digests one packed row instead of a
row per position, and the bucket answers the same way.  The documents are shuffled
once: every later step reads the same exchange again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import TextBlock, partitions_for

BLOCKS_PER_PARTITION = 2
CELLS_PER_BLOCK = 8
ANSWERS = "block int, places binary, marks binary"
_ANSWERS = pa.schema([("block", pa.int32()), ("places", pa.binary()), ("marks", pa.binary())])


def _cut(docs: DataFrame, bounds: list[float]) -> DataFrame:
    """Number the ranges of doc_id between ascending bounds: (block, doc_id, text)."""
    if not bounds:
        return docs.select(F.lit(0).alias("block"), "doc_id", "text")
    splits = [-float("inf"), *bounds, float("inf")]
    numbered = docs.select("doc_id", F.col("doc_id").cast("double").alias("place"), "text")
    numbered = Bucketizer(splits=splits, inputCol="place", outputCol="block").transform(numbered)
    return numbered.select(F.col("block").cast("int").alias("block"), "doc_id", "text")


def in_blocks(docs: DataFrame) -> DataFrame:
    """(block, doc_id, text): a lower block holds lower doc_ids only.

    Blocks have about equally much text however ids and lengths are spread: the
    text is measured in cells of equally many documents, and neighbouring cells
    are joined.  The driver sees a number for each cell.
    """
    n = BLOCKS_PER_PARTITION * partitions_for(docs)
    cells = CELLS_PER_BLOCK * n
    ids = docs.agg(F.percentile_approx("doc_id", [i / cells for i in range(1, cells)], 5 * cells)).first()[0] or []
    edges = sorted({float(i) for i in ids})
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    sizes = np.zeros(len(edges) + 1)
    for cell, found in _cut(docs, edges).groupBy("block").agg(size).collect():
        sizes[cell] = found
    number = np.floor((np.cumsum(sizes) - sizes) * n / max(sizes.sum(), 1))
    return _cut(docs, [edge for edge, new in zip(edges, np.diff(number) > 0) if new])


def block_text(table: pa.Table) -> TextBlock:
    """The documents of one block in order of doc_id, then of text."""
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    text = table["text"].cast(pa.large_binary()).fill_null(b"")
    text = text.chunk(0) if text.num_chunks else pa.array([], pa.large_binary())
    bounds = np.frombuffer(text.buffers()[1], dtype=np.int64, count=len(text) + 1 + text.offset)[text.offset:]
    data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
    return TextBlock(table["doc_id"].to_numpy(), data[bounds[0]:bounds[-1]], bounds - bounds[0])


def pack_places(places: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences."""
    return zstandard.compress(np.diff(places, prepend=0).astype("<u4").tobytes(), 1)


def unpack_places(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), dtype="<u4"), dtype=np.int64)


def by_bucket(digests: np.ndarray, n_buckets: int):
    """Yield (bucket, rows of ``digests`` that belong to it), rows ascending."""
    bucket = ((digests >> np.uint64(33)) % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=n_buckets))
    for b, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        if start < end:
            yield b, order[start:end]


def repeats_inside(digests: np.ndarray, more: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which digests equal one before them, and which equal any other.

    ``more`` holds further bits of the same digests.
    """
    order = np.argsort(digests, kind="stable") if more is None else np.lexsort((more, digests))
    same = digests[order[1:]] == digests[order[:-1]]
    if more is not None:
        same &= more[order[1:]] == more[order[:-1]]
    later = np.zeros(len(digests), dtype=bool)
    later[order[1:]] = same
    repeated = later.copy()
    repeated[order[:-1]] |= same
    return later, repeated


def packed_rows(rows: list[tuple], *binary: str) -> pa.Table:
    """Rows of (bucket, block, binary columns...) for the buckets."""
    schema = question_schema(*binary)
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(schema.types)], schema=schema)


def question_schema(*binary: str) -> pa.Schema:
    return pa.schema([("bucket", pa.int32()), ("block", pa.int32()), *[(name, pa.binary()) for name in binary]])


def question_columns(*binary: str) -> str:
    return ", ".join(["bucket int", "block int", *[f"{name} binary" for name in binary]])


def settled(table: pa.Table, column: str) -> tuple[pa.Table, list[tuple]]:
    """Take apart the rows of a bucket: questions in order of block, and places
    that a block has settled itself, which are rows without ``column``."""
    own = table.filter(pc.is_null(table[column]))
    rows = [(b, unpack_places(p), None) for b, p in zip(own["block"].to_pylist(), own["places"].to_pylist())]
    return table.filter(pc.is_valid(table[column])).sort_by("block"), rows


def answers(rows: list[tuple[int, np.ndarray, np.ndarray | None]]) -> pa.Table:
    """Answers to blocks: places and, where given, a byte for each."""
    return pa.Table.from_pydict({
        "block": [r[0] for r in rows], "places": [pack_places(r[1]) for r in rows],
        "marks": [None if r[2] is None else r[2].astype(np.uint8).tobytes() for r in rows]}, schema=_ANSWERS)


def answered(table: pa.Table, size: int) -> np.ndarray:
    """The largest mark that a block got for each of its ``size`` places: 0 where none, 1 for a bare answer."""
    marks = np.zeros(size, dtype=np.uint8)
    for packed, given in zip(table["places"].to_pylist(), table["marks"].to_pylist()):
        places = unpack_places(packed)
        marks[places] = np.maximum(marks[places], 1 if given is None else np.frombuffer(given, dtype=np.uint8))
    return marks


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` from one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, size), -1)
    return np.cumsum(change[:-1]) > 0
